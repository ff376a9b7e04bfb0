"""Build the interactive dashboard's tables for any number of datasets at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.funnel import Funnel
from stepwell.operators.alerts import build_alert_feed
from stepwell.operators.evidence import with_evidence_tier
from stepwell.operators.funnels import build_funnel_table
from stepwell.operators.insights import (
    CARD_COLUMNS,
    build_cards_with_evidence,
    with_findings,
)
from stepwell.operators.opportunity import benchmark_gaps, rank_by_priority
from stepwell.operators.population import (
    OUTCOME_COLUMNS,
    Scope,
    to_population,
    counts,
    rollup_count_columns,
    preaggregate,
)
from stepwell.operators.segments import (
    find_contributing_segments,
    build_root_cause_headlines,
)
from stepwell.operators.spikes import detect_spikes, format_spikes
from stepwell.operators.summary import build_executive_summary
from stepwell.operators.trends import compute_weekly_counts, compute_weekly_rates
from stepwell.settings import ATTRIBUTES, Assumptions, Profile
from stepwell.sources.batches import publish_all
from stepwell.workspace import materialize, materialize_all


def build_dashboard_tables(
    population: DataFrame,
    funnel: Funnel,
    assumptions: Assumptions = Assumptions(),
    scope: Scope = (),
    weekly_counts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the `funnel`, `weekly_trend`, `spikes`, `alerts` and `summary` tables in one scan of the population.

    The scan runs `compute_weekly_counts` with the funnel. If that result is already materialized, pass it as
    `weekly_counts`.
    """
    if weekly_counts is None:
        weekly_counts = materialize(compute_weekly_counts(population, funnel, scope))
    findings, spikes = materialize_all(
        with_findings(
            with_evidence_tier(weekly_counts, Profile.DASHBOARD, funnel, scope), funnel
        ),
        format_spikes(
            detect_spikes(
                weekly_counts, Profile.DASHBOARD, assumptions.spike_pct, scope
            ),
            "week",
        ),
    )
    return {
        "funnel": build_funnel_table(findings, funnel, [*scope, "channel"]).drop(
            "pct_batch"
        ),
        "weekly_trend": compute_weekly_rates(weekly_counts, scope),
        "spikes": spikes,
        "alerts": build_alert_feed(spikes, findings, assumptions.industry_pct, scope),
        "summary": build_executive_summary(
            weekly_counts, findings, spikes, funnel, assumptions, scope
        ),
    }


def build_detail_tables(
    population: DataFrame,
    funnel: Funnel,
    assumptions: Assumptions = Assumptions(),
    scope: Scope = (),
    weekly_counts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the `insights`, `benchmarks`, `segments` and `root_causes` tables. `population` should be materialized.

    If `weekly_counts` is given (see `build_dashboard_tables`), channel counts are rolled up from it instead of being
    computed from the population.
    """
    keys = [*scope, "channel"]
    channel_counts = (
        counts(population, keys)
        if weekly_counts is None
        else weekly_counts.groupBy(*keys).agg(*rollup_count_columns())
    )
    segments = find_contributing_segments(population, funnel, scope=scope)
    return {
        "insights": build_cards_with_evidence(
            population, funnel, assumptions, scope, weekly_counts
        ),
        "benchmarks": benchmark_gaps(channel_counts, assumptions, scope),
        "segments": segments,
        "root_causes": build_root_cause_headlines(segments, funnel, scope=scope),
    }


def publish_ranked_dashboard(
    progress: DataFrame, funnel: Funnel, assumptions: Assumptions, output_dir: str
) -> DataFrame:
    """Publish the dashboard tables and `insights` for a progress table. Return the ranked cards with alert counts."""
    population = materialize(
        preaggregate(
            to_population(progress), "channel", "week", *ATTRIBUTES, *OUTCOME_COLUMNS
        )
    )
    cards = rank_by_priority(build_cards_with_evidence(population, funnel, assumptions))
    published = publish_all(
        {**build_dashboard_tables(population, funnel, assumptions), "insights": cards},
        output_dir,
    )
    ranked_cards = (
        published["insights"]
        .select(*CARD_COLUMNS, "priority", "expected_gmv", "rank_no")
        .drop("confidence")
    )
    return with_row_count(ranked_cards, published["alerts"], ["channel"], "n_alerts")


def with_row_count(
    cards: DataFrame, df: DataFrame, keys: Scope, count_col: str
) -> DataFrame:
    """Add `count_col` with the number of rows in `df` that match each card on `keys`, or 0 if none match."""
    return cards.join(
        df.groupBy(*keys).agg(F.count("*").alias(count_col)), list(keys), "left"
    ).fillna(0, [count_col])
