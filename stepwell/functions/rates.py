"""Count-based percentages that round and compare like exact fractions.

Published metrics must not depend on floating-point error: 1 of 16 is a rounding tie at 6.25, and a change from 40 to
54 is exactly 35%. Each metric is therefore computed with a single division of two integers. That division is
correctly rounded, so equal fractions produce equal doubles and exact halves stay exact,
as long as both integers are below 2^53.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwell.functions.columns import ColumnOrName, column
from stepwell.settings import Profile


def round_to_integer(value: Column, profile: Profile = Profile.DASHBOARD) -> Column:
    """Round to the nearest integer. Ties round to even in the batch profile, otherwise toward positive infinity."""
    return F.floor(F.rint(value) if profile is Profile.BATCH else value + 0.5)


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null when `total` is 0."""
    return F.try_divide(column(count) * 100, total)


def percent_or_zero(count: ColumnOrName, total: ColumnOrName) -> Column:
    return F.coalesce(percent(count, total), F.lit(0.0))


def rounded_percent(
    count: ColumnOrName, total: ColumnOrName, profile: Profile = Profile.DASHBOARD
) -> Column:
    """Return the percentage rounded to one decimal place, or null when `total` is 0."""
    return round_to_integer(F.try_divide(column(count) * 1000, total), profile) / 10


def whole_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    return round_to_integer(percent(count, total)).cast("int")


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round half up to one decimal place. Return null when the denominator is 0."""
    return round_to_integer(F.try_divide(column(numerator) * 10, denominator)) / 10


def to_tenths(rounded_value: ColumnOrName) -> Column:
    """Convert a value with one decimal place to an integer number of tenths, so further arithmetic is exact."""
    return round_to_integer(column(rounded_value) * 10)


def product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts exactly, for cross-multiplying fractions. A bigint would overflow at 3 billion rows."""
    return column(left).cast("decimal(18,0)") * column(right)


def rate_difference_fraction(
    count: ColumnOrName,
    total: ColumnOrName,
    baseline_count: ColumnOrName,
    baseline_total: ColumnOrName,
) -> tuple[Column, Column]:
    """Return the numerator and denominator of count/total - baseline_count/baseline_total."""
    numerator = product(count, baseline_total) - product(baseline_count, total)
    return numerator.cast("double"), product(total, baseline_total).cast("double")


def round_float_noise(value: ColumnOrName) -> Column:
    """Round off the last digits of a mean or deviation, which vary with the order in which partitions are merged."""
    return F.round(value, 11)


def rounded_mean(value: ColumnOrName) -> Column:
    """Round half up to one decimal place, for values that do not come from a single division."""
    return round_to_integer(round_float_noise(column(value) * 10)) / 10
