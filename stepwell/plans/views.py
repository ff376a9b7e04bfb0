"""Dashboard tables computed for all saved filters at once."""

from pyspark.sql import DataFrame, SparkSession

from stepwell.functions.rates import percent_or_zero
from stepwell.jobs.dashboards import (
    build_dashboard_tables,
    build_detail_tables,
    with_row_count,
)
from stepwell.jobs.uploads import WorkspaceDatasets
from stepwell.operators import insights, summary
from stepwell.operators.ordering import median_days
from stepwell.operators.population import OUTCOME_COLUMNS, counts, preaggregate
from stepwell.operators.segments import find_contributing_segments
from stepwell.operators.spikes import detect_spikes, format_spikes
from stepwell.operators.trends import compute_weekly_counts
from stepwell.operators.uploads import to_upload_population
from stepwell.operators.views import VIEW_SCOPE, apply_saved_filters, refused_filters
from stepwell.plans.inputs import (
    read_export_population,
    resolve_output_dir,
    read_upload_rules,
)
from stepwell.settings import ATTRIBUTES, SEGMENT_DIMENSIONS, Assumptions
from stepwell.sources.batches import publish, publish_all
from stepwell.sources.catalogs import read_funnel
from stepwell.sources.tables import read_table
from stepwell.workspace import materialize

VIEW_CHANNEL_KEY = (*VIEW_SCOPE, "channel")


def view_channel_activation(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return the activation rate per saved filter and selected channel, and publish the `refused_filters` table."""
    rejected_filters = refused_filters(read_table(spark, data_dir, "saved_filters"))
    publish(
        rejected_filters, resolve_output_dir(spark, out, "views"), "refused_filters"
    )
    channel_counts = counts(
        _load_filtered_population(spark, data_dir, "activated"), VIEW_CHANNEL_KEY
    )
    return channel_counts.withColumn(
        "activation_rate", percent_or_zero("n_activated", "n")
    )


def view_kpis(
    spark: SparkSession, data_dir: str, *, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Compute the headline KPIs for each saved filter."""
    merchants = _load_filtered_population(
        spark, data_dir, "week", "activated", "days_to_activate"
    )
    weekly_counts = compute_weekly_counts(merchants, scope=VIEW_SCOPE)
    return summary.headline(
        weekly_counts, [median_days(merchants, VIEW_SCOPE)], assumptions, VIEW_SCOPE
    ).select(
        "filter_id",
        "n",
        "n_activated",
        "activation_rate",
        "worst_channel",
        "worst_rate",
        "median_days",
        "wow_delta",
        "opportunity_merchants",
        "opportunity_gmv",
    )


def view_exec_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved filter, compare the channel with the worst drop-off to the best channel at that step."""
    funnel = read_funnel(spark, data_dir)
    channel_counts = counts(
        _load_filtered_population(spark, data_dir, "steps_completed", "activated"),
        VIEW_CHANNEL_KEY,
        funnel,
    )
    return summary.find_largest_channel_contrast(
        insights.with_findings(channel_counts, funnel), funnel, VIEW_SCOPE
    )


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes for each saved filter, to catch those that appear in only one subset of merchants."""
    weekly_counts = compute_weekly_counts(
        _load_filtered_population(spark, data_dir, "week", "activated"),
        scope=VIEW_SCOPE,
    )
    return format_spikes(detect_spikes(weekly_counts, scope=VIEW_SCOPE), "week_start")


def view_cohort_insights(
    spark: SparkSession, data_dir: str, *, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Build an insight card, with priority and opportunity, per saved filter and selected channel."""
    merchants = _load_filtered_population(spark, data_dir, "week", *OUTCOME_COLUMNS)
    return insights.build_insight_cards(
        merchants, read_funnel(spark, data_dir), assumptions, VIEW_SCOPE
    )


def view_contributing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down drop-offs by device and business type, per saved filter and selected channel."""
    merchants = _load_filtered_population(
        spark, data_dir, *SEGMENT_DIMENSIONS, "steps_completed", "activated"
    )
    return find_contributing_segments(
        merchants, read_funnel(spark, data_dir), scope=VIEW_SCOPE
    )


def view_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    assumptions: Assumptions = Assumptions(),
    out: str | None = None,
) -> DataFrame:
    """Publish all dashboard tables for each saved filter from a single scan, and return the executive summaries."""
    funnel = read_funnel(spark, data_dir)
    merchants = materialize(
        _load_filtered_population(
            spark, data_dir, "week", *ATTRIBUTES, *OUTCOME_COLUMNS
        )
    )
    tables = {
        **build_dashboard_tables(merchants, funnel, assumptions, VIEW_SCOPE),
        **build_detail_tables(merchants, funnel, assumptions, VIEW_SCOPE),
    }
    return publish_all(tables, resolve_output_dir(spark, out, "view-dashboards"))[
        "summary"
    ]


def workspace_filtered_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    assumptions: Assumptions = Assumptions(),
    out: str | None = None,
) -> DataFrame:
    """Publish a dashboard per saved filter for each workspace's current upload, and return the insight cards."""
    rules = read_upload_rules(spark, data_dir)
    out = resolve_output_dir(spark, out, "workspace-dashboards")
    datasets = WorkspaceDatasets(spark, f"{out}/datasets", rules)
    datasets.apply(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "upload_lines"),
    )
    saved_filters = read_table(spark, data_dir, "saved_filters")

    workspace_key = ("workspace_id", "upload_id")
    columns = ("channel", "week", *ATTRIBUTES, *OUTCOME_COLUMNS)
    scope = (*workspace_key, *VIEW_SCOPE)
    population = preaggregate(
        to_upload_population(datasets.current_rows()), *workspace_key, *columns
    )
    # Materialize before the filters fan out the rows. Co-locating a channel's rows lets partial aggregation combine
    # most of the copies before the shuffle. Unlike a repartition, a rebalance splits a skewed channel.
    merchants = apply_saved_filters(
        materialize(population.hint("rebalance", *workspace_key, "channel")),
        saved_filters,
        workspace_key,
    )
    weekly_counts = materialize(compute_weekly_counts(merchants, rules.funnel, scope))
    tables = {
        **build_dashboard_tables(
            merchants, rules.funnel, assumptions, scope, weekly_counts
        ),
        "insights": insights.build_cards_with_evidence(
            merchants, rules.funnel, assumptions, scope, weekly_counts
        ),
        "refused_filters": refused_filters(saved_filters),
    }
    published = publish_all(tables, out)
    cards = published["insights"].select(
        *scope, *insights.CARD_COLUMNS, "priority", "expected_gmv", "drop_ratio"
    )
    return with_row_count(
        cards.drop("confidence"),
        published["spikes"],
        ["workspace_id", *VIEW_CHANNEL_KEY],
        "n_spikes",
    )


def _load_filtered_population(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the export, apply each saved filter, and pre-aggregate by view, channel and `columns`."""
    merchants = read_export_population(
        spark, data_dir, *dict.fromkeys([*ATTRIBUTES, *columns])
    )
    return preaggregate(
        apply_saved_filters(merchants, read_table(spark, data_dir, "saved_filters")),
        *VIEW_CHANNEL_KEY,
        *columns,
    )
