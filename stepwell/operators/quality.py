"""Data quality checks for the raw inputs: the merchant export and the tracker's event deliveries."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.funnel import Funnel

# An event is late if its first delivery arrives more than this long after its event time.
LATE_EVENT_THRESHOLD = dt.timedelta(hours=24)


def find_export_check_failures(export: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row per merchant and failed check, with the number of failing export rows."""
    failure_conditions = {
        "no_channel": F.expr("coalesce(channel, '') = ''"),
        "no_week": F.expr("cohort_week IS NULL"),
        "steps_out_of_range": F.expr(
            f"steps_completed NOT BETWEEN 0 AND {funnel.last}"
        ),
        "flag_mismatch": F.expr(f"activated != int(steps_completed = {funnel.last})"),
        "drop_step_mismatch": ~F.equal_null(
            "dropped_at_step", funnel.key_after("steps_completed")
        ),
        "bad_days": F.expr(
            "days_to_activate < 0 OR (days_to_activate IS NOT NULL AND activated != 1)"
        ),
    }
    failure_counts = export.groupBy("user_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        F.expr("if(count(*) > 1, count(*), 0) AS repeated_user"),
    )
    return failure_counts.unpivot("user_id", None, "check_name", "failing_rows").filter(
        "failing_rows > 0"
    )


def first_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Deduplicate events by `keys`, keeping the earliest delivery and adding `n_deliveries`.

    Uses an aggregation instead of a window so that heavily duplicated events are combined before the shuffle.
    """
    value_cols = [name for name in deliveries.columns if name not in keys]
    deduplicated = deliveries.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), "received_ts").alias("first"),
        F.count("*").alias("n_deliveries"),
    )
    return deduplicated.select(*keys, "first.*", "n_deliveries")


def is_late() -> Column:
    return F.col("received_ts") - F.col("event_ts") > LATE_EVENT_THRESHOLD


def compute_daily_quality_metrics(
    archive: DataFrame, discarded_duplicates: DataFrame, funnel: Funnel
) -> DataFrame:
    """Count events, merchants, unmapped events, late events and duplicates per `event_date` of the archive.

    `discarded_duplicates` has `event_id` and `n_discarded` for the few events that were redelivered.
    """
    duplicate_counts = discarded_duplicates.groupBy("event_id").agg(
        F.sum("n_discarded").alias("n_discarded")
    )
    # Reduce the event name and timestamps to two flags before the join, which may shuffle every event.
    is_unmapped = ~F.col("event_name").isin(funnel.event_names)
    return (
        archive.select(
            "event_id",
            "event_date",
            "user_id",
            is_unmapped.alias("unmapped"),
            is_late().alias("late"),
        )
        .join(duplicate_counts, "event_id", "left")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_merchants"),
            F.count_if("unmapped").alias("n_unmapped"),
            F.count_if("late").alias("n_late"),
            F.expr("coalesce(sum(n_discarded), 0) AS n_duplicates"),
        )
    )
