"""Dashboard funnels, insight cards, rankings and root causes, computed over the full merchant export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import week_start_date
from stepwell.jobs.dashboards import build_dashboard_tables
from stepwell.operators import (
    alerts,
    evidence,
    funnels,
    insights,
    opportunity,
    population,
    segments,
    summary,
)
from stepwell.operators.population import OUTCOME_COLUMNS, counts, with_unit_weight
from stepwell.operators.spikes import detect_spikes
from stepwell.operators.trends import compute_weekly_counts
from stepwell.plans.inputs import read_export_population
from stepwell.settings import ATTRIBUTES, Assumptions, Profile
from stepwell.sources.catalogs import read_funnel, read_scenarios
from stepwell.sources.tables import read_table
from stepwell.workspace import materialize


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values for each dashboard filter and the weeks covered by the data."""
    return population.dimension_values(read_export_population(spark, data_dir))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merchants that reach each funnel step, per channel."""
    funnel = read_funnel(spark, data_dir)
    return funnels.build_funnel_table(
        counts(read_export_population(spark, data_dir), ["channel"], funnel), funnel
    )


def step_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's drop-off rate per step and the cross-channel mean, and flag its worst step."""
    funnel = read_funnel(spark, data_dir)
    return funnels.build_step_drop_table(
        counts(read_export_population(spark, data_dir), ["channel"], funnel), funnel
    )


def abandonment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's share of total abandonment, and flag the step that loses the most merchants."""
    funnel = read_funnel(spark, data_dir)
    return funnels.compute_abandonment_shares(
        counts(read_export_population(spark, data_dir), [], funnel), funnel
    )


def activation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank business types and devices by ascending activation rate, including merchants without a channel."""
    return segments.activation_by_segment(
        with_unit_weight(read_table(spark, data_dir, "merchant_export"))
    )


def contributing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down drop-off per channel and step by device and business type, and flag anomalous segments."""
    return segments.find_contributing_segments(
        read_export_population(spark, data_dir), read_funnel(spark, data_dir)
    )


def root_cause_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the segment with the most anomalous drop-off for each channel and step."""
    funnel = read_funnel(spark, data_dir)
    breakdown = segments.find_contributing_segments(
        read_export_population(spark, data_dir), funnel
    )
    return segments.build_root_cause_headlines(breakdown, funnel)


def root_cause_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down into each channel, one attribute at a time, to the segment with the lowest activation rate."""
    return segments.drill_down(
        read_export_population(spark, data_dir, *ATTRIBUTES, "activated")
    )


def evidence_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's volatility and evidence tier under the batch and dashboard profiles to explain mismatches."""
    batch_population = read_export_population(
        spark, data_dir, "week", "activated", profile=Profile.BATCH
    )
    batch_tiers = evidence.with_evidence_tier(
        compute_weekly_counts(batch_population), Profile.BATCH
    )
    dashboard_tiers = evidence.with_evidence_tier(
        compute_weekly_counts(
            batch_population.withColumn("week", week_start_date("week"))
        ),
        Profile.DASHBOARD,
    )
    return (
        batch_tiers.selectExpr("channel", "n", "cv AS cv_batch", "tier AS tier_batch")
        .join(
            dashboard_tiers.selectExpr(
                "channel", "cv AS cv_dashboard", "tier AS tier_dashboard"
            ),
            "channel",
        )
        .select(
            "channel", "n", "cv_batch", "cv_dashboard", "tier_batch", "tier_dashboard"
        )
    )


def cohort_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each channel's insight card: activation, worst step, evidence tier, confidence and time to launch."""
    merchants = read_export_population(spark, data_dir, "week", *OUTCOME_COLUMNS)
    return insights.build_insight_cards(merchants, read_funnel(spark, data_dir)).select(
        *insights.CARD_COLUMNS
    )


def cohort_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each channel's audience: dominant device, dominant business type and share of first-time sellers."""
    return evidence.compute_audience_concentration(
        read_export_population(spark, data_dir)
    )


def evidence_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each channel's five evidence signals against their thresholds."""
    return (
        _load_channel_evidence(spark, data_dir)
        .select("channel", F.inline("signals"), "signal_count")
        .drop("shown")
    )


def evidence_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each channel's passing signals as bullet points for its insight card."""
    return _load_channel_evidence(spark, data_dir).select("channel", "bullets")


def opportunity_priority(
    spark: SparkSession, data_dir: str, *, assumed: Assumptions = Assumptions()
) -> DataFrame:
    """Rank channels by the impact and effort of fixing their worst step, with estimated merchant and revenue gains."""
    funnel = read_funnel(spark, data_dir)
    findings = insights.with_findings(
        counts(read_export_population(spark, data_dir), ["channel"], funnel), funnel
    )
    opportunities = insights.with_priority_and_opportunity(findings, funnel, assumed)
    return opportunity.rank_by_priority(
        opportunities.select("channel", "worst_step", *insights.PRIORITY_COLUMNS)
    )


def benchmark_gaps(
    spark: SparkSession, data_dir: str, *, assumed: Assumptions = Assumptions()
) -> DataFrame:
    """Compare each channel with the company average, target and industry benchmark, and flag the weakest channel."""
    return opportunity.benchmark_gaps(
        materialize(counts(read_export_population(spark, data_dir), ["channel"])),
        assumed,
    )


def weakest_channel_callout(
    spark: SparkSession, data_dir: str, *, assumed: Assumptions = Assumptions()
) -> DataFrame:
    """Build a text summary of the weakest channel's benchmark gap, worst step and audience profile."""
    funnel = read_funnel(spark, data_dir)
    merchants = materialize(
        read_export_population(spark, data_dir, "week", *ATTRIBUTES, *OUTCOME_COLUMNS)
    )
    gaps = opportunity.benchmark_gaps(counts(merchants, ["channel"]), assumed)
    return summary.weakest_channel_callout(
        gaps, insights.build_cards_with_evidence(merchants, funnel, assumed), funnel
    )


def executive_summary(
    spark: SparkSession, data_dir: str, *, assumed: Assumptions = Assumptions()
) -> DataFrame:
    """Summarize the export in one row: activation rate and trend, costliest step, opportunity and one insight."""
    return build_dashboard_tables(
        read_export_population(spark, data_dir), read_funnel(spark, data_dir), assumed
    )["summary"]


def alerts_feed(
    spark: SparkSession, data_dir: str, *, assumed: Assumptions = Assumptions()
) -> DataFrame:
    """Gather all alerts: spikes, cohorts with too little data, and channels well below the industry benchmark."""
    funnel = read_funnel(spark, data_dir)
    weekly_counts = materialize(
        compute_weekly_counts(read_export_population(spark, data_dir), funnel)
    )
    spikes = detect_spikes(weekly_counts, spike_pct=assumed.spike_pct)
    findings = insights.with_findings(
        evidence.with_evidence_tier(weekly_counts, Profile.DASHBOARD, funnel), funnel
    )
    return alerts.build_alert_feed(
        spikes, findings, assumed.industry_pct
    ).withColumnRenamed("week", "week_start")


def what_if_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate the opportunity, per channel and overall, for each saved scenario."""
    channel_counts = counts(read_export_population(spark, data_dir), ["channel"])
    return opportunity.estimate_opportunity_by_scenario(
        channel_counts, read_scenarios(spark, data_dir)
    )


def what_if_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each saved scenario's spike threshold and industry benchmark would trigger."""
    weekly_counts = compute_weekly_counts(read_export_population(spark, data_dir))
    return alerts.count_alerts_by_scenario(
        weekly_counts, read_scenarios(spark, data_dir)
    )


def _load_channel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    funnel = read_funnel(spark, data_dir)
    merchants = read_export_population(
        spark, data_dir, *ATTRIBUTES, "steps_completed", "activated"
    )
    return evidence.build_channel_evidence(
        counts(merchants, ["channel"], funnel),
        evidence.compute_audience_concentration(merchants),
        funnel,
    )
