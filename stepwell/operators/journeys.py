"""Step order and timing in merchant journeys, computed from per-merchant min/max aggregates where possible."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwell.functions.dates import (
    EPOCH,
    hours_between,
    timestamp_ntz_literal,
    week_start_date,
)
from stepwell.functions.rates import percent
from stepwell.funnel import Funnel
from stepwell.operators.ordering import compute_order_statistics
from stepwell.operators.population import counts, with_unit_weight
from stepwell.operators.progress import step_events
from stepwell.operators.sequences import ordered_passes

# An ordered funnel must be completed within this window after signup.
COMPLETION_WINDOW = dt.timedelta(weeks=2)

CURVE_DAYS = 28


def _first_step_timestamps(funnel: Funnel) -> Column:
    """Return an aggregate array of each step's earliest timestamp, in step order, with null for steps without events."""
    timestamps_sql = ", ".join(
        f"min(CASE WHEN step_order = {step} THEN event_ts END)"
        for step in funnel.orders
    )
    return F.expr(f"array({timestamps_sql}) AS first_at")


def _aggregate_merchant_steps(events: DataFrame, funnel: Funnel) -> DataFrame:
    merchants = step_events(events, funnel).groupBy("user_id")
    return merchants.agg(
        F.max("channel").alias("channel"), _first_step_timestamps(funnel)
    ).filter("channel IS NOT NULL")


def find_journey_anomalies(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Return merchants with skipped steps, out-of-order steps or multiple channels."""
    measures = F.expr("max(step_order) AS steps_completed"), F.expr(
        "count(DISTINCT channel) AS n_channels"
    )
    merchants = (
        step_events(events, funnel)
        .groupBy("user_id")
        .agg(_first_step_timestamps(funnel), *measures)
    )
    expected_steps = F.slice(F.lit(funnel.keys), 1, "steps_completed")
    return merchants.select(
        "user_id",
        "steps_completed",
        F.filter(
            expected_steps, lambda _, index: F.isnull(F.get("first_at", index))
        ).alias("missing_steps"),
        F.expr(
            "array_compact(first_at) != sort_array(array_compact(first_at)) AS out_of_order"
        ),
        "n_channels",
    ).filter("n_channels > 1 OR size(missing_steps) > 0 OR out_of_order")


def step_paths(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Count merchants per channel and distinct sequence of steps."""
    paths = (
        _aggregate_merchant_steps(events, funnel)
        .withColumn(
            "visits",
            F.expr(
                "transform(first_at, (ts, index) -> struct(ts, index + 1 AS step_order))"
            ),
        )
        .selectExpr(
            "channel",
            "sort_array(filter(visits, visit -> visit.ts IS NOT NULL)).step_order AS path",
        )
        .groupBy("channel", "path")
        .agg(F.count("*").alias("n"))
    )
    return paths.select(
        "channel",
        F.array_join(F.transform("path", funnel.key_at), ">").alias("step_path"),
        "n",
        percent("n", F.sum("n").over(Window.partitionBy("channel"))).alias("share_pct"),
    )


def compute_step_latencies(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Compute the exact median and 90th percentile of the hours between consecutive steps, per channel."""
    hours = F.transform(
        "first_at", lambda ts, index: hours_between(F.get("first_at", index - 1), ts)
    )
    latencies = _aggregate_merchant_steps(events, funnel).select(
        "channel", F.posexplode(hours).alias("steps_before", "hours")
    )
    positions = {"median_hours": "(n + 1) div 2", "p90_hours": "(9 * n + 9) div 10"}
    quantiles = compute_order_statistics(
        with_unit_weight(latencies.filter("hours >= 0")),
        ["channel", "steps_before"],
        "hours",
        positions,
    )
    return quantiles.select(
        "channel", funnel.key_after("steps_before").alias("step_key"), "n", *positions
    )


def compare_attribution_rules(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Count merchants and launches per channel under greatest-value, first-touch and last-touch attribution."""

    def max_channel_by(sort_key: Column) -> Column:
        return F.max(
            F.when(F.isnotnull("channel"), F.struct(sort_key.alias("rank"), "channel"))
        )["channel"]

    rules = {
        "greatest": F.max("channel"),
        "first_touch": max_channel_by(timestamp_ntz_literal(EPOCH) - F.col("event_ts")),
        "last_touch": max_channel_by(F.col("event_ts")),
    }
    activated = F.expr(f"int(max(step_order) = {funnel.last}) AS activated")
    channel_columns = (rule.alias(name) for name, rule in rules.items())
    merchants = (
        step_events(events, funnel).groupBy("user_id").agg(activated, *channel_columns)
    )
    attributions = merchants.unpivot(
        "activated", list(rules), "attribution", "channel"
    ).filter("channel IS NOT NULL")
    return counts(with_unit_weight(attributions), ["attribution", "channel"])


def build_ordered_funnel(
    events: DataFrame, funnel: Funnel, window: dt.timedelta = COMPLETION_WINDOW
) -> DataFrame:
    """Count merchants per channel and step: those who reached it in order within `window`, and all who reached it."""
    within_window = F.filter(
        "passed_at", lambda ts: ts - F.get("passed_at", 0) <= window
    )
    merchants = ordered_passes(events, funnel).filter("channel IS NOT NULL")
    groups = merchants.groupBy(
        "channel", "steps_completed", F.size(within_window).alias("steps_in_order")
    ).count()
    steps = groups.withColumn("step_order", F.explode(F.lit(list(funnel.orders))))
    return steps.groupBy("channel", "step_order").agg(
        funnel.key_at("step_order").alias("step_key"),
        F.expr("sum(if(steps_in_order >= step_order, count, 0)) AS n_ordered"),
        F.expr("sum(if(steps_completed >= step_order, count, 0)) AS n_furthest"),
    )


def build_activation_curve(
    events: DataFrame, funnel: Funnel, as_of: dt.date, max_age: int = CURVE_DAYS
) -> DataFrame:
    """Compute the cumulative launch rate per signup week and age in days, among merchants that old as of `as_of`.

    Only launches at or after signup count. Only the launch date is needed, so launches are deduplicated to the
    latest one per merchant and day.
    """
    signup_event = funnel.steps[0].event_name
    launch_event = funnel.steps[-1].event_name
    event_name = F.col("event_name")
    event_ts = F.col("event_ts")
    merchants = (
        events.filter(
            event_name.isin(signup_event, launch_event)
            & (event_ts < timestamp_ntz_literal(as_of))
        )
        .groupBy("user_id", event_ts.cast("date"))
        .agg(
            F.min(F.when(event_name == signup_event, event_ts)).alias("signup_ts"),
            F.max(F.when(event_name == launch_event, event_ts)).alias("launch_ts"),
        )
        .groupBy("user_id")
        .agg(
            F.min("signup_ts").alias("signup_ts"),
            F.collect_list("launch_ts").alias("launches"),
        )
        .selectExpr(
            "date(signup_ts) AS signup",
            "date(array_min(filter(launches, ts -> ts >= signup_ts))) AS launch",
        )
    )
    launch_age = F.least(F.datediff("launch", "signup"), F.lit(max_age + 1)).alias(
        "launch_age"
    )
    merchant_counts = (
        merchants.filter("signup IS NOT NULL")
        .groupBy("signup", launch_age)
        .agg(F.count("*").alias("n"))
    )
    max_observed_age = F.least(F.datediff(F.lit(as_of), "signup") - 1, F.lit(max_age))
    ages = merchant_counts.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), max_observed_age))
    )
    curve = ages.groupBy(
        week_start_date("signup").alias("signup_week"), "age_days"
    ).agg(
        F.sum("n").alias("n_observed"),
        F.expr("sum(if(launch_age <= age_days, n, 0)) AS n_launched"),
    )
    return curve.withColumn("launched_pct", percent("n_launched", "n_observed"))
