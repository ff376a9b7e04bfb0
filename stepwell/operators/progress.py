"""Aggregate an event log into one row of funnel progress per merchant.

Each merchant is summarized by a few min/max aggregates, called *measures*. Merging them is order-independent
and idempotent, so a skewed account is reduced to one row per task before the shuffle, duplicate events have
no effect, and a stored result can be updated incrementally.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.dates import timestamp_ntz_literal, week_start_date
from stepwell.funnel import Funnel
from stepwell.operators.dictionaries import MAX_DICTIONARY_BYTES, OrderedCodes
from stepwell.settings import ATTRIBUTES, LOOKBACK_WEEKS

MEASURE_AGGREGATES = {
    "channel": F.max,
    **dict.fromkeys(ATTRIBUTES, F.max),
    "first_ts": F.min,
    "steps_completed": F.max,
    "signup_ts": F.min,
    "launch_ts": F.max,
}
MEASURE_FIELDS = (
    "channel string, business_type string, seller_type string, device string, first_ts timestamp_ntz, "
    "steps_completed int, signup_ts timestamp_ntz, launch_ts timestamp_ntz"
)
MERCHANT_SCHEMA = f"user_id string, {MEASURE_FIELDS}"
PROGRESS_SCHEMA = (
    "user_id string, channel string, business_type string, seller_type string, device string, cohort_week date, "
    "steps_completed int, dropped_at_step string, activated int, days_to_activate int"
)

# Start time of the weekly run, as an offset from Monday 00:00.
RUN_START_OFFSET = dt.timedelta(hours=8)


def step_events(
    events: DataFrame, funnel: Funnel, event_name_col: str = "event_name"
) -> DataFrame:
    """Filter to events that complete a funnel step and add their `step_order`."""
    funnel_events = events.filter(F.col(event_name_col).isin(funnel.event_names))
    return funnel_events.withColumn("step_order", funnel.order_of_event(event_name_col))


def filter_lookback_window(
    events: DataFrame, run_date: dt.date, weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Keep events from `weeks` weeks before the run date onward. Earlier signup events are dropped too.

    If the log is partitioned by `event_date`, as the archive is, earlier partitions are pruned.
    """
    start_date = run_date - dt.timedelta(weeks=weeks)
    recent_events = events.filter(
        F.col("event_ts") >= timestamp_ntz_literal(start_date)
    )
    return (
        recent_events.filter(F.col("event_date") >= start_date)
        if "event_date" in events.columns
        else recent_events
    )


def extract_event_measures(
    events: DataFrame, funnel: Funnel, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Project each step event to one row of unaggregated measures."""
    return step_events(events, funnel).select(*keys, *measure_columns(funnel))


def measure_columns(funnel: Funnel) -> list[Column]:
    """Return the input columns of `MEASURE_AGGREGATES` for a single event. Requires `step_order`."""
    measure_exprs = (
        "channel",
        *ATTRIBUTES,
        "event_ts AS first_ts",
        "step_order AS steps_completed",
        "CASE WHEN step_order = 1 THEN event_ts END AS signup_ts",
        f"CASE WHEN step_order = {funnel.last} THEN event_ts END AS launch_ts",
    )
    return [F.expr(expr) for expr in measure_exprs]


def merge_measures(
    measures: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    return measures.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in MEASURE_AGGREGATES.items())
    )


def progress_columns(funnel: Funnel, prefix: str = "") -> list[Column]:
    """Derive the output columns from the measure columns whose names start with `prefix`.

    Progress is the furthest step reached, even if earlier steps were not tracked. `days_to_activate` counts
    calendar days and is negative if the signup was repeated after the launch.
    """
    steps_completed = F.col(f"{prefix}steps_completed")
    signup_date, launch_date = (
        F.col(prefix + name).cast("date") for name in ("signup_ts", "launch_ts")
    )
    return [
        *(F.col(prefix + name).alias(name) for name in ("channel", *ATTRIBUTES)),
        week_start_date(f"{prefix}first_ts").alias("cohort_week"),
        steps_completed.alias("steps_completed"),
        funnel.key_after(steps_completed).alias("dropped_at_step"),
        (steps_completed == funnel.last).cast("int").alias("activated"),
        F.datediff(launch_date, signup_date).alias("days_to_activate"),
    ]


def compute_merchant_progress(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one progress row per merchant with a step event, using one scan and one shuffle."""
    return merge_measures(extract_event_measures(events, funnel)).select(
        "user_id", *progress_columns(funnel)
    )


def compute_merchant_progress_encoded(
    events: DataFrame, funnel: Funnel, max_bytes: int = MAX_DICTIONARY_BYTES
) -> DataFrame:
    """Return the same rows as `compute_merchant_progress`, using a hash aggregate over dictionary-encoded columns.

    Encoding the four string columns with `OrderedCodes` avoids sorting events and shuffling attribute strings. It costs
    a second scan of those columns, so it only pays off for millions of events in a columnar source. If the distinct
    values exceed `max_bytes`, this skips the broadcast and falls back to aggregating the raw strings.
    """
    measures = extract_event_measures(events, funnel)
    encoder = OrderedCodes.of(measures, ("channel", *ATTRIBUTES), max_bytes)
    if encoder is None:
        return compute_merchant_progress(events, funnel)
    return encoder.decode(merge_measures(encoder.encode(measures))).select(
        "user_id", *progress_columns(funnel)
    )


def mondays_between(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return the weekly run dates (Mondays) from `start_date` to `end_date`, inclusive."""
    first_monday = start_date + dt.timedelta(days=-start_date.weekday() % 7)
    return [
        first_monday + dt.timedelta(days=days)
        for days in range(0, (end_date - first_monday).days + 1, 7)
    ]


def next_run_after(timestamp_col: str) -> Column:
    """Return the date of the first run that starts after the timestamp."""
    return F.date_add(week_start_date(F.col(timestamp_col) - RUN_START_OFFSET), 7)


def last_run_in_lookback(timestamp_col: str, weeks: int) -> Column:
    """Return the date of the last run whose lookback window contains the timestamp."""
    return F.date_add(week_start_date(timestamp_col), 7 * weeks)


def compute_progress_by_run(
    events: DataFrame,
    funnel: Funnel,
    run_dates: Sequence[dt.date],
    weeks: int = LOOKBACK_WEEKS,
) -> DataFrame:
    """Compute progress as of each Monday run, from the events received by then and within its lookback window.

    Each event is visible to a contiguous range of runs. Events are aggregated per range and exploded to individual
    runs only after the last shuffle, so many runs need one scan and shuffle little more data than a single run.
    """
    if not run_dates or any(run_date.weekday() for run_date in run_dates):
        raise ValueError("Give at least one run date, and only Mondays")
    first_run = next_run_after("received_ts")
    last_run = last_run_in_lookback("event_ts", weeks)
    visible_events = (
        filter_lookback_window(events, min(run_dates), weeks)
        .withColumn("first_run", F.greatest(first_run, F.lit(min(run_dates))))
        .withColumn("last_run", F.least(last_run, F.lit(max(run_dates))))
        .filter("first_run <= last_run")
    )
    keys = ("user_id", "first_run", "last_run")
    run_measures = (
        merge_measures(extract_event_measures(visible_events, funnel, keys), keys)
        .repartition("user_id")
        .withColumn(
            "days", F.expr("explode(sequence(0, datediff(last_run, first_run), 7))")
        )
        .withColumn("run_date", F.date_add("first_run", "days"))
        .filter(F.col("run_date").isin(list(run_dates)))
    )
    return merge_measures(run_measures, ("user_id", "run_date")).select(
        "run_date", "user_id", *progress_columns(funnel)
    )


def compute_furthest_steps(
    events: DataFrame, funnel: Funnel, event_name_col: str, entity_cols: Sequence[str]
) -> DataFrame:
    """Compute `steps_completed` per entity for any event log. Events with a null entity column are ignored."""
    funnel_events = step_events(
        events.dropna(subset=list(entity_cols)), funnel, event_name_col
    )
    return funnel_events.groupBy(*entity_cols).agg(
        F.max("step_order").alias("steps_completed")
    )
