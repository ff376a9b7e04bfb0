"""Plans that require the raw event log: step order, timing, attribution and approximate aggregations."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stepwell.funnel import Funnel
from stepwell.operators import journeys, sketches
from stepwell.operators.funnels import build_event_funnel
from stepwell.plans.inputs import RUN_DATE, read_events_and_funnel, resolve_output_dir
from stepwell.sources.batches import publish
from stepwell.sources.tables import read_table


def journey_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List merchants whose journeys distort the rollup: skipped steps, out-of-order steps or multiple channels."""
    return journeys.find_journey_anomalies(*read_events_and_funnel(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the furthest-step funnel with a strict funnel requiring every step, in order, within two weeks of signup."""
    return journeys.build_ordered_funnel(*read_events_and_funnel(spark, data_dir))


def step_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down time to launch into typical and tail latencies between consecutive steps, per channel."""
    return journeys.compute_step_latencies(*read_events_and_funnel(spark, data_dir))


def step_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchants by channel and observed step sequence."""
    return journeys.step_paths(*read_events_and_funnel(spark, data_dir))


def cohort_activation_curve(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Compute the cumulative launch rate by days since signup, to compare weekly cohorts at the same age."""
    return journeys.build_activation_curve(
        *read_events_and_funnel(spark, data_dir), as_of
    )


def channel_attribution_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's merchant and launch counts across attribution rules."""
    return journeys.compare_attribution_rules(*read_events_and_funnel(spark, data_dir))


def custom_step_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "events",
    event_name: str = "event_type",
    steps: Sequence[str] = ("signup", "view", "click", "purchase"),
    entity: Sequence[str] = ("user_id", "CAST(ts AS date) AS day"),
    cohort_table: str = "customer",
    cohort_key: str = "c_custkey AS user_id",
    cohort: str = "c_mktsegment",
) -> DataFrame:
    """Build a funnel from a custom event log. Defaults to daily shopper visits by market segment.

    `entity`, `cohort_key` and `cohort` are SQL expressions. The cohort key's name must match an entity column.
    """
    events = read_table(spark, data_dir, table).selectExpr(event_name, *entity)
    cohorts = read_table(spark, data_dir, cohort_table).selectExpr(
        cohort_key, f"{cohort} AS cohort"
    )
    return build_event_funnel(
        events,
        Funnel.of_events(*steps),
        event_name=event_name,
        entity=events.columns[1:],
        cohort="cohort",
        cohorts=cohorts,
    ).drop("step_label", "pct_batch")


def approx_step_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct merchant count per step, week and channel, without a per-merchant rollup."""
    return sketches.estimate_step_reach(*read_events_and_funnel(spark, data_dir))


def approx_rolling_merchants(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a sketch per channel and week, and merge the sketches to estimate rolling eight-week active merchants."""
    weekly_sketches = sketches.weekly_sketches(
        read_table(spark, data_dir, "onboarding_events")
    )
    return sketches.estimate_rolling_merchants(
        publish(
            weekly_sketches,
            resolve_output_dir(spark, out, "sketches"),
            "weekly_sketches",
        )
    )


def approx_launch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of time to launch per channel."""
    return sketches.estimate_launch_time_quantiles(
        *read_events_and_funnel(spark, data_dir)
    )


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's heavy hitters in the event log, such as test accounts and bots."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "onboarding_events"))
