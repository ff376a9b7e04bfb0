"""Exact ranks and quantiles, computed without sorting a large group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stepwell.functions.columns import ColumnOrName, literal_struct_array
from stepwell.settings import Profile
from stepwell.workspace import materialize

# Fractional values are sorted in log-scale buckets, each about 1/4096 as wide as the magnitude of its values.
BUCKETS_PER_LOG_UNIT = 4096

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
IDS_PER_PARTITION = 2**33

DATE_BUCKET_BITS = 16


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes are collected,
    to offset each partition by the number of preceding rows. The sort is materialized because its range bounds
    are sampled, and both passes must see the same bounds.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int({output_column} div {IDS_PER_PARTITION})")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = F.get(
        literal_struct_array(({"start": offset} for offset in offsets), "start bigint"),
        partition_id,
    )["start"]
    return sorted_df.withColumn(
        output_column, partition_offset + F.col(output_column) % IDS_PER_PARTITION
    )


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str, positions: Mapping[str, str]
) -> DataFrame:
    """Return the exact values at the given positions in each group's ascending order, along with the group size `n`.

    `df` must have a weight column `cnt`; null values are ignored. `positions` maps each output column to a SQL
    expression of `n` that gives a 1-based position, such as "n div 2 + 1".

    Rows are first aggregated into a histogram. Integer values, such as days, have low enough cardinality to sort
    per group. Fractional values may all be distinct, so they are counted in narrow buckets, and only buckets that
    contain a requested position are sorted.
    """
    weight = F.sum(F.when(F.isnotnull(value_column), F.col("cnt"))).alias("cnt")
    histogram = df.groupBy(*keys, value_column).agg(weight).filter("cnt > 0")
    if isinstance(df.schema[value_column].dataType, IntegralType):
        cumulative = _with_running_count(histogram, keys, value_column)
    else:
        bucket = F.floor(
            F.signum(value_column) * F.log1p(F.abs(value_column)) * BUCKETS_PER_LOG_UNIT
        )
        histogram = histogram.withColumn("band", bucket)
        buckets = _with_running_count(
            histogram.groupBy(*keys, "band").agg(F.sum("cnt").alias("cnt")),
            keys,
            "band",
        )
        target_buckets = buckets.filter(
            " OR ".join(
                f"({pos}) BETWEEN up_to - cnt + 1 AND up_to"
                for pos in positions.values()
            )
        )
        bucket_running_count = F.sum("cnt").over(
            Window.partitionBy(*keys, "band").orderBy(value_column)
        )
        cumulative = histogram.join(
            target_buckets.selectExpr(*keys, "band", "n", "up_to - cnt AS below"),
            [*keys, "band"],
        )
        cumulative = cumulative.withColumn(
            "up_to", F.col("below") + bucket_running_count
        )
    statistics = [
        F.expr(f"min(CASE WHEN up_to >= ({pos}) THEN {value_column} END) AS {name}")
        for name, pos in positions.items()
    ]
    return cumulative.groupBy(*keys).agg(F.max("n").alias("n"), *statistics)


def _with_running_count(
    histogram: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "up_to": F.sum("cnt").over(running_window),
            "n": F.sum("cnt").over(group_window),
        }
    )


def median_days(
    population: DataFrame, keys: Sequence[str], profile: Profile = Profile.DASHBOARD
) -> DataFrame:
    """Compute `median_days` to activate per group, omitting groups with no non-null values."""
    middle_values = compute_order_statistics(
        population,
        keys,
        "days_to_activate",
        {"lower": "(n + 1) div 2", "upper": "n div 2 + 1"},
    )
    median = "lower / 2 + upper / 2" if profile is Profile.BATCH else "upper"
    return middle_values.selectExpr(*keys, f"{median} AS median_days")


def with_running_totals(
    calendar: DataFrame, date_column: str, sums: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums to a table with one row per date. `sums` maps output columns to source columns.

    The window is partitioned into date buckets (`era`) of about 180 years, each offset by the total of the few
    buckets that precede it.
    """
    bucketed = calendar.withColumn(
        "era", F.shiftright(F.unix_date(date_column), DATE_BUCKET_BITS)
    )
    bucket_totals = bucketed.groupBy("era").agg(
        *(F.sum(source).alias(name) for name, source in sums.items())
    )
    collected_totals = bucket_totals.agg(
        F.collect_list(F.struct("*")).alias("eras")
    ).select("eras", F.explode("eras.era").alias("era"))
    offset_exprs = (
        f"aggregate(eras, 0L, (total, other) -> total + if(other.era < era, other.{name}, 0))"
        for name in sums
    )
    offsets = collected_totals.selectExpr(
        "era", f"array({', '.join(offset_exprs)}) AS starts"
    )
    bucket_window = Window.partitionBy("era").orderBy(date_column)
    totals = {
        name: F.col("starts")[index] + F.sum(source).over(bucket_window)
        for index, (name, source) in enumerate(sums.items())
    }
    return (
        bucketed.join(offsets, "era", "left").withColumns(totals).drop("era", "starts")
    )
