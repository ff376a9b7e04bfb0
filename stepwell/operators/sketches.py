"""Approximate aggregates from mergeable sketches. Each task shuffles one small sketch per group, not its merchants."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.dates import hours_between, week_start_date
from stepwell.funnel import Funnel
from stepwell.operators.progress import (
    extract_event_measures,
    merge_measures,
    step_events,
)
from stepwell.settings import LOOKBACK_WEEKS

# 2^13 HyperLogLog buckets: at most 8 kB per sketch and a standard error near 1%. Small sets are nearly exact.
HLL_LOG_BUCKETS = 13

# The relative rank error of a quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
LAUNCH_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# An account with at least this share of a week's rows is a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def _merchant_sketch() -> Column:
    # Hash the IDs because sketches ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LOG_BUCKETS)


def estimate_step_reach(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Count rows and estimate distinct merchants per week, event-level channel and step."""
    grouped = step_events(events, funnel).groupBy(
        week_start_date("event_ts").alias("week_start"), "channel", "step_order"
    )
    return grouped.agg(
        funnel.key_at("step_order").alias("step_key"),
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(_merchant_sketch()).alias("merchants"),
    ).drop("step_order")


def weekly_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of active merchants per channel and week, suitable for persisting."""
    grouped = events.filter("channel IS NOT NULL").groupBy(
        "channel", week_start_date("event_ts").alias("week_start")
    )
    return grouped.agg(_merchant_sketch().alias("sketch"))


def estimate_rolling_merchants(
    sketches: DataFrame, weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Estimate distinct merchants in the lookback window ending at each active week, using only `weekly_sketches`."""
    exploded = sketches.withColumn(
        "age_days", F.explode(F.lit(list(range(0, 7 * weeks, 7))))
    )
    rolling_counts = exploded.groupBy(
        "channel", F.date_add("week_start", "age_days").alias("week_start")
    ).agg(
        F.min("age_days").alias("newest"),
        F.expr("int(count(*)) AS active_weeks"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("merchants"),
    )
    return rolling_counts.filter("newest = 0").drop("newest")


def estimate_launch_time_quantiles(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Estimate quantiles of the hours from first signup to last launch, per channel."""
    merchants = merge_measures(extract_event_measures(events, funnel))
    durations = merchants.select(
        "channel", hours_between("signup_ts", "launch_ts").alias("hours")
    ).dropna()
    quantiles = F.percentile_approx(
        "hours", list(LAUNCH_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return durations.groupBy("channel").agg(
        F.count("*").alias("n"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAUNCH_QUANTILES)),
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every account with at least `min_share` of an arrival week's rows, and none with under half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the rows. The sketch is sized to keep
    the error below a quarter of `min_share`, and the reporting threshold is three quarters of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    weekly_top_k = events.groupBy(
        week_start_date("received_ts").alias("week_start")
    ).agg(
        F.count("*").alias("week_rows"),
        F.expr(f"approx_top_k(user_id, {top_k}, {num_counters}) AS busiest"),
    )
    accounts = weekly_top_k.select(
        "week_start",
        "week_rows",
        F.inline("busiest").alias("user_id", "estimated_rows"),
    )
    is_heavy_hitter = F.col("estimated_rows") >= F.col("week_rows") * (0.75 * min_share)
    return accounts.filter(is_heavy_hitter).select(
        "week_start", "user_id", "week_rows", "estimated_rows"
    )
