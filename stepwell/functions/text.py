"""Helpers for parsing loosely typed strings and formatting values into messages."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwell.functions.columns import ColumnOrName, column

# Unicode whitespace, including tabs and non-breaking spaces. Spark's built-in trim removes only plain spaces.
WHITESPACE = r"\p{IsWhite_Space}"
TRIMMED_TEXT = r"\P{IsWhite_Space}(?s:.*\P{IsWhite_Space})?"

# Boolean values accepted in uploads, in lowercase.
TRUE_WORDS = ["1", "true", "yes", "y", "activated"]
FALSE_WORDS = ["0", "false", "no", "n"]

NOT_AVAILABLE = "N/A"

DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
DOUBLE_DIGITS = 15

SHORT_INTEGER = r"\A[+-]?\d{1,18}+(?:\.0*+)?\z"
NUMBER_PARTS = r"\A([+-]?)(\d*+)\.?(\d*+)[eE]?(.*)"
INTEGER_DIGITS = 19


def strip(text: ColumnOrName) -> Column:
    return F.regexp_extract(text, TRIMMED_TEXT, 0)


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def to_flag(text: ColumnOrName) -> Column:
    """Parse a boolean case-insensitively. Return null for unrecognized values."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin(TRUE_WORDS), True).when(
        lowercased.isin(FALSE_WORDS), False
    )


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept NaN, Infinity, 0x1p3 and 3d."""
    number = column(text).try_cast("double")
    return F.when(
        column(text).rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number
    )


def to_whole_number(text: ColumnOrName) -> Column:
    """Return the floor of `to_number`. Long fractions are parsed as decimals, as a double rounds 5.99...9 up to 6."""
    number = to_number(text)
    truncated = F.regexp_replace(text, r"(\.\d{24})0*+([1-9]?)\d*+", "$1$2")
    exact_value = F.when(
        (F.length(text) > DOUBLE_DIGITS) & number.isNotNull(),
        truncated.try_cast("decimal(38,30)"),
    )
    return F.coalesce(F.floor(exact_value).cast("bigint"), F.floor(number))


def to_integer(text: ColumnOrName) -> Column:
    """Parse a decimal number that is exactly a 64-bit integer, such as 4, 4.0 or 0.4e1. Otherwise return null.

    The decimal point is shifted with string operations, since a double would read 4.00000000000000001 as 4 and lose
    precision on the largest values.
    """
    text = column(text)
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, NUMBER_PARTS, group) for group in range(1, 5)
    )
    digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    n_zeros = (
        F.coalesce(empty_to_null(exponent).try_cast("double"), F.lit(0))
        + F.length(integer_part)
        - F.length(digits)
    )
    expanded = F.when(
        n_zeros.between(0, INTEGER_DIGITS),
        F.concat(sign, digits, F.repeat(F.lit("0"), n_zeros)),
    )
    exact_value = F.when(digits == "", 0).otherwise(expanded.try_cast("bigint"))
    fast_path_value = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(SHORT_INTEGER), fast_path_value).when(
        text.rlike(DECIMAL_NUMBER), exact_value
    )


def to_snake_case(text: ColumnOrName) -> Column:
    """Convert a string to snake case, e.g. 'Verify  Email' to 'verify_email'."""
    return F.regexp_replace(F.lower(text), f"{WHITESPACE}+", "_")


def format_one_decimal(rounded_value: ColumnOrName) -> Column:
    """Format an already rounded value as a string with exactly one decimal place."""
    return column(rounded_value).cast("decimal(38,1)").cast("string")


def sentence(template: str, **values: Column) -> Column:
    """Fill a template's {placeholders} from `values`, falling back to columns by name. Return null if any is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(column(values.get(name, name)).cast("string"))
    return F.concat(*parts)
