"""The batch cohort analysis, and the weekly report and KPI page that build on it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import map_lookup
from stepwell.functions.rates import round_to_integer, percent, rounded_percent
from stepwell.functions.text import empty_to_null, format_one_decimal, sentence
from stepwell.funnel import Funnel
from stepwell.operators.funnels import build_funnel_table
from stepwell.operators.insights import ANALYSIS_COLUMNS, analyze_cohorts
from stepwell.operators.population import (
    OUTCOME_COLUMNS,
    count_columns,
    counts,
    preaggregate,
    with_unit_weight,
)
from stepwell.operators.replies import attach_explanations
from stepwell.operators.segments import activation_by_segment
from stepwell.operators.spikes import detect_batch_spikes
from stepwell.operators.summary import merge_summary_parts
from stepwell.settings import ATTRIBUTES, OBSERVED, TIER_LABELS, Profile
from stepwell.sources.batches import publish, publish_all
from stepwell.workspace import materialize, materialize_all


@dataclass(frozen=True)
class Analysis:
    """The output of `insights.analyze_cohorts` and the detected spikes."""

    insights: DataFrame
    spikes: DataFrame


def _aggregate_report_counts(progress: DataFrame) -> DataFrame:
    """Pre-aggregate the counts for all report tables in a single pass over the merchants. Null channels are kept."""
    merchants = with_unit_weight(progress).withColumnRenamed("cohort_week", "week")
    return materialize(preaggregate(merchants, "channel", "week", *OUTCOME_COLUMNS))


def run_cohort_analysis(
    progress: DataFrame, funnel: Funnel, output_dir: str
) -> Analysis:
    """Analyze a progress table and write `insights` and `spikes` as CSV."""
    population = _aggregate_report_counts(progress.filter("channel IS NOT NULL"))
    insights, spikes = materialize_all(
        analyze_cohorts(population, funnel), detect_batch_spikes(population)
    )
    publish_all(
        {"insights": insights.select(*ANALYSIS_COLUMNS), "spikes": spikes},
        output_dir,
        "csv",
    )
    return Analysis(insights, spikes)


def publish_report(
    analysis: Analysis, explanations: DataFrame, output_dir: str
) -> DataFrame:
    """Write `explanations` as JSON, then the `report` with each channel's finding, fix and spike weeks."""
    published = publish(
        explanations.join(analysis.insights, "channel", "left_semi"),
        output_dir,
        "explanations",
        "json",
    )
    spike_weeks = analysis.spikes.groupBy("channel").agg(
        F.sort_array(F.collect_list("cohort_week")).alias("spike_weeks")
    )
    enriched = attach_explanations(analysis.insights, published).join(
        spike_weeks, "channel", "left"
    )
    report = enriched.select(
        "channel",
        map_lookup(TIER_LABELS, "evidence_tier").alias("tier_label"),
        "activation_rate",
        "biggest_drop_step",
        "drop_percentage",
        "fix",
        F.coalesce("spike_weeks", F.array()).alias("spike_weeks"),
    )
    return publish(report, output_dir, "report")


def refresh_kpi_page(
    export: DataFrame, explanations: DataFrame, funnel: Funnel, output_dir: str
) -> DataFrame:
    """Write the page's `cards`, `funnel`, `spikes` and `segments` tables, then the single-row `kpis` table.

    The stored row also includes metrics formatted for display. Empty strings are treated as null throughout, as in
    the CSV analysis.
    """
    export = export.withColumns(
        {name: empty_to_null(name) for name in ("channel", *ATTRIBUTES)}
    )
    population = _aggregate_report_counts(export)
    cohorts = population.filter("channel IS NOT NULL")
    cards = attach_explanations(
        analyze_cohorts(cohorts, funnel).drop("reach"), explanations
    )
    tables = {
        "cards": cards.withColumn(
            "tier_label", map_lookup(TIER_LABELS, "evidence_tier")
        ),
        "funnel": build_funnel_table(counts(cohorts, ["channel"], funnel), funnel).drop(
            "pct"
        ),
        "spikes": detect_batch_spikes(cohorts),
        "segments": activation_by_segment(with_unit_weight(export)),
    }
    published = publish_all(tables, output_dir)
    summary_parts = [
        population.agg(
            *count_columns(),
            F.expr("percentile(days_to_activate, 0.5, cnt) AS median_days"),
        ),
        published["cards"].agg(
            F.expr("min(struct(activation_rate, channel)).channel AS worst_channel"),
            F.count_if(F.col("evidence_tier") != OBSERVED).alias(
                "cohorts_needing_validation"
            ),
            F.count_if("explained").alias("cohorts_explained"),
        ),
        published["spikes"].agg(F.count("*").alias("spikes")),
    ]
    display_cols = {
        "merchants_shown": F.format_number("n", 0),
        "activation_shown": sentence(
            "{rate}%",
            rate=format_one_decimal(rounded_percent("n_activated", "n", Profile.BATCH)),
        ),
        "median_shown": sentence(
            "{days}d", days=round_to_integer(F.col("median_days"), Profile.BATCH)
        ),
    }
    kpis = merge_summary_parts(summary_parts).select(
        F.col("n").alias("total_merchants"),
        percent("n_activated", "n").alias("activation_rate"),
        "median_days",
        "worst_channel",
        "cohorts_needing_validation",
        "cohorts_explained",
        "spikes",
        *(column.alias(name) for name, column in display_cols.items()),
    )
    return publish(kpis, output_dir, "kpis").drop(*display_cols)
