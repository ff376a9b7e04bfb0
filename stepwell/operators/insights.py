"""Per-channel findings for the batch report and the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import map_lookup
from stepwell.functions.rates import rounded_percent
from stepwell.funnel import Funnel
from stepwell.operators.evidence import (
    build_channel_evidence,
    compute_audience_concentration,
    with_evidence_tier,
)
from stepwell.operators.funnels import with_biggest_drop, with_drops
from stepwell.operators.opportunity import opportunity_columns, with_priority
from stepwell.operators.ordering import median_days
from stepwell.operators.population import Scope
from stepwell.operators.trends import compute_weekly_counts
from stepwell.settings import TIER_CONFIDENCE, Assumptions, Profile
from stepwell.workspace import materialize

ANALYSIS_COLUMNS = (
    "channel",
    "n",
    "activation_rate",
    "biggest_drop_step",
    "drop_percentage",
    "evidence_tier",
    "median_days_to_activate",
)
CARD_COLUMNS = (
    "channel",
    "n",
    "activation_rate",
    "worst_step",
    "worst_drop",
    "tier",
    "confidence",
    "median_days",
)
PRIORITY_COLUMNS = (
    "impact",
    "effort_tier",
    "priority",
    "potential_lift",
    "expected_merchants",
    "expected_gmv",
)


def analyze_cohorts(
    population: DataFrame, funnel: Funnel, scope: Scope = ()
) -> DataFrame:
    """Run the batch analysis, returning `ANALYSIS_COLUMNS` and the rounded `reach` of every step.

    The activation rate is the reach of the last step, regardless of the `activated` flags.
    """
    keys = [*scope, "channel"]
    return (
        with_biggest_drop(
            _aggregate_channels_with_tier(population, funnel, Profile.BATCH, scope),
            funnel,
        )
        .join(median_days(population, keys, Profile.BATCH), keys, "left")
        .withColumn("activation_rate", F.element_at("reach", -1))
        .withColumnsRenamed(
            {"tier": "evidence_tier", "median_days": "median_days_to_activate"}
        )
        .select(*scope, *ANALYSIS_COLUMNS, "reach")
    )


def diff_insights(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two snapshots of the batch analysis by channel. `change_kind` is new, gone, changed or same."""
    metrics = F.struct(*ANALYSIS_COLUMNS[1:])
    old = previous.select("channel", metrics.alias("old"))
    new = current.select("channel", metrics.alias("new"))
    change_kind = "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone' WHEN old = new THEN 'same' ELSE 'changed' END"
    return new.join(old, "channel", "full").selectExpr(
        "channel",
        "new.*",
        "old.activation_rate AS previous_rate",
        "old.biggest_drop_step AS previous_step",
        "old.evidence_tier AS previous_tier",
        f"{change_kind} AS change_kind",
    )


def with_findings(channels: DataFrame, funnel: Funnel) -> DataFrame:
    """Add the dashboard's rounded `activation_rate`, `worst_step` and `worst_drop` to counts with `reached`."""
    return with_drops(channels).withColumns(
        {
            "activation_rate": F.coalesce(
                rounded_percent("n_activated", "n"), F.lit(0.0)
            ),
            "worst_step": funnel.key_at("worst.step_order"),
            "worst_drop": F.coalesce(
                rounded_percent("worst.dropped", "worst.at_risk"), F.lit(0.0)
            ),
        }
    )


def with_priority_and_opportunity(
    findings: DataFrame, funnel: Funnel, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Add `PRIORITY_COLUMNS` to the result of `with_findings`."""
    return with_priority(findings, funnel).withColumns(
        opportunity_columns(assumptions.target_pct, assumptions.order_value)
    )


def build_insight_cards(
    population: DataFrame,
    funnel: Funnel,
    assumptions: Assumptions = Assumptions(),
    scope: Scope = (),
) -> DataFrame:
    """Build one dashboard card per channel, with `CARD_COLUMNS` and `PRIORITY_COLUMNS`."""
    return _build_cards(
        _aggregate_channels_with_tier(population, funnel, Profile.DASHBOARD, scope),
        population,
        funnel,
        assumptions,
        scope,
    )


def build_cards_with_evidence(
    population: DataFrame,
    funnel: Funnel,
    assumptions: Assumptions = Assumptions(),
    scope: Scope = (),
    weekly_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the same cards as `build_insight_cards`, plus their signals and bullets.

    The population is scanned three times, so pass a materialized one. To skip one scan, pass the output of
    `compute_weekly_counts` for the same population and funnel as `weekly_counts`.
    """
    if weekly_counts is None:
        weekly_counts = compute_weekly_counts(population, funnel, scope)
    channels = materialize(
        with_evidence_tier(weekly_counts, Profile.DASHBOARD, funnel, scope)
    )
    evidence = build_channel_evidence(
        channels, compute_audience_concentration(population, scope), funnel, scope
    )
    return _build_cards(channels, population, funnel, assumptions, scope).join(
        evidence, [*scope, "channel"]
    )


def _aggregate_channels_with_tier(
    population: DataFrame, funnel: Funnel, profile: Profile, scope: Scope
) -> DataFrame:
    return with_evidence_tier(
        compute_weekly_counts(population, funnel, scope), profile, funnel, scope
    )


def _build_cards(
    channels: DataFrame,
    population: DataFrame,
    funnel: Funnel,
    assumptions: Assumptions,
    scope: Scope,
) -> DataFrame:
    keys = [*scope, "channel"]
    return (
        with_priority_and_opportunity(
            with_findings(channels, funnel), funnel, assumptions
        )
        .withColumn("confidence", map_lookup(TIER_CONFIDENCE, "tier"))
        .join(median_days(population, keys), keys, "left")
        .select(*scope, *CARD_COLUMNS, *PRIORITY_COLUMNS)
    )
