"""Dashboard alerts for rate spikes, small cohorts, and channels well below the industry benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import map_lookup
from stepwell.functions.rates import rounded_percent
from stepwell.functions.text import format_one_decimal, sentence
from stepwell.operators.population import Scope, rollup_count_columns, cross_join_cases
from stepwell.operators.spikes import is_spike, compute_weekly_rate_changes
from stepwell.settings import MIN_SAMPLE_SIZE, Assumptions

# Percentage points a channel may fall below the industry benchmark without triggering a warning.
INDUSTRY_MARGIN = 5

# Alert type and verb for each spike direction, followed by the message templates.
SPIKE_TYPES = {"drop": "critical", "rise": "info"}
SPIKE_VERBS = {"drop": "dropped", "rise": "rose"}
SPIKE_MESSAGE = "{channel} activation {verb} {points} pts in {week}"
SMALL_COHORT_MESSAGE = (
    "{channel} needs more data before its explanation can be trusted (n={n})"
)
BELOW_INDUSTRY_MESSAGE = "{channel} is {points} pts below the industry benchmark"


def is_below_industry(industry_pct: Column | int) -> Column:
    return F.col("activation_rate") < industry_pct - INDUSTRY_MARGIN


def build_alert_feed(
    spikes: DataFrame,
    findings: DataFrame,
    industry_pct: int = Assumptions.industry_pct,
    scope: Scope = (),
) -> DataFrame:
    """Combine all alerts into one table. Warnings reference the channel's worst step (see `insights.with_findings`)."""
    rate_change = format_one_decimal(F.expr("abs(to_rate - from_rate)"))
    spike_alerts = spikes.select(
        *scope,
        "channel",
        sentence(
            SPIKE_MESSAGE, verb=map_lookup(SPIKE_VERBS, "direction"), points=rate_change
        ).alias("message"),
        map_lookup(SPIKE_TYPES, "direction").alias("alert_type"),
        "week",
    )
    benchmark_gap = format_one_decimal(industry_pct - F.col("activation_rate"))
    messages = F.array(
        F.when(F.col("n") < MIN_SAMPLE_SIZE, sentence(SMALL_COHORT_MESSAGE)),
        F.when(
            is_below_industry(industry_pct),
            sentence(BELOW_INDUSTRY_MESSAGE, points=benchmark_gap),
        ),
    )
    warnings = findings.select(
        *scope,
        "channel",
        F.explode(messages).alias("message"),
        F.expr("'warning' AS alert_type"),
        F.expr("worst_step AS step_key"),
    )
    return spike_alerts.unionByName(
        warnings.filter("message IS NOT NULL"), allowMissingColumns=True
    )


def count_alerts_by_scenario(weekly: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Count the spike and benchmark alerts each scenario would raise. Only aggregates are evaluated per scenario."""
    rate_changes = compute_weekly_rate_changes(weekly).select(
        "channel", "direction", "from_rate", "to_rate"
    )
    channel_totals = weekly.groupBy("channel").agg(*rollup_count_columns())
    rates = channel_totals.select(
        "channel", rounded_percent("n_activated", "n").alias("activation_rate")
    )
    candidates = cross_join_cases(
        rate_changes.unionByName(rates, allowMissingColumns=True), scenarios
    )
    triggered = candidates.filter(
        is_spike(F.col("spike_pct")) | is_below_industry(F.col("industry_pct"))
    )
    return (
        triggered.unionByName(scenarios.select("scenario_id"), allowMissingColumns=True)
        .groupBy("scenario_id")
        .agg(
            F.expr("count_if(direction = 'drop') AS n_drops"),
            F.expr("count_if(direction = 'rise') AS n_rises"),
            F.expr("count(activation_rate) AS n_below_industry"),
            F.expr("count(DISTINCT channel) AS n_channels_alerted"),
        )
    )
