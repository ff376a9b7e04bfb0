"""Opportunity sizing, prioritization and benchmark comparisons for channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import map_lookup
from stepwell.functions.rates import (
    round_to_integer,
    percent,
    rounded_percent,
    rounded_ratio,
)
from stepwell.funnel import Funnel
from stepwell.operators.ordering import with_global_row_number
from stepwell.operators.population import (
    Scope,
    rollup_count_columns,
    cross_join_cases,
    with_totals,
)
from stepwell.settings import Assumptions

# Minimum worst-step drop-off, in percent, for a fix to count as high or medium impact.
HIGH_IMPACT_DROP = 25
MEDIUM_IMPACT_DROP = 15

# Labels for effort levels 1 to 3, and the default level for steps that do not specify one.
EFFORT_TIERS = ["Low", "Medium", "High"]
DEFAULT_EFFORT = 2

# Priority by impact, for low, medium and high effort.
PRIORITY_MATRIX = {"High": [5, 4, 3], "Medium": [4, 3, 2], "Low": [2, 1, 1]}


def with_priority(channels: DataFrame, funnel: Funnel) -> DataFrame:
    """Add the `impact`, `effort_tier` and `priority` of fixing the `worst` step (see `funnels.with_drops`)."""
    drop_pct = F.col("worst.drop_pct")
    impact = (
        F.when(drop_pct >= HIGH_IMPACT_DROP, "High")
        .when(drop_pct >= MEDIUM_IMPACT_DROP, "Medium")
        .otherwise("Low")
    )
    effort_index = (
        F.coalesce(funnel.effort_at("worst.step_order"), F.lit(DEFAULT_EFFORT)) - 1
    )
    return channels.withColumns(
        {
            "impact": impact,
            "effort_tier": F.get(F.lit(EFFORT_TIERS), effort_index),
            "priority": F.get(map_lookup(PRIORITY_MATRIX, impact), effort_index),
        }
    )


def rank_by_priority(channels: DataFrame) -> DataFrame:
    return with_global_row_number(channels, [F.desc("priority"), "channel"], "rank_no")


def opportunity_columns(
    target_pct: Column | int, order_value: Column | int
) -> dict[str, Column]:
    """Return the percentage-point lift, merchants and GMV gained if a group with `n` and `n_activated` met the target rate.

    GMV is null on bigint overflow, so that one mistyped scenario does not fail the others.
    """
    shortfall = F.greatest(
        F.col("n") * target_pct - F.col("n_activated") * 100, F.lit(0)
    )
    expected_merchants = round_to_integer(shortfall / 100)
    return {
        "potential_lift": F.coalesce(
            rounded_ratio(shortfall, "n"), F.lit(target_pct).cast("double")
        ),
        "expected_merchants": expected_merchants,
        "expected_gmv": F.try_multiply(expected_merchants, F.lit(order_value)),
    }


def estimate_opportunity_by_scenario(
    channels: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Estimate the opportunity per channel and scenario, along with each scenario's company-wide headline metrics.

    The headline metrics apply the formula once to all merchants, so channels above the target offset those below.
    """
    company_totals = channels.agg(*rollup_count_columns()).toDF(
        "company_n", "company_activated"
    )
    opportunity = opportunity_columns(F.col("target_pct"), F.col("order_value"))
    channel_estimates = cross_join_cases(
        with_totals(channels, company_totals), scenarios
    ).withColumns(opportunity)
    with_company_counts = channel_estimates.withColumns(
        {"n": F.col("company_n"), "n_activated": F.col("company_activated")}
    )
    return with_company_counts.select(
        "scenario_id",
        "channel",
        *opportunity,
        opportunity["expected_merchants"].alias("headline_merchants"),
        opportunity["expected_gmv"].alias("headline_gmv"),
    )


def benchmark_gaps(
    channels: DataFrame, assumptions: Assumptions = Assumptions(), scope: Scope = ()
) -> DataFrame:
    """Compute how far each channel's rounded activation rate falls below the company, target and industry rates."""
    channel_rates = channels.withColumn(
        "activation_rate", F.coalesce(rounded_percent("n_activated", "n"), F.lit(0.0))
    )
    company_totals = channel_rates.groupBy(*scope).agg(
        percent(F.sum("n_activated"), F.sum("n")).alias("company_rate"),
        F.expr("min(struct(activation_rate, channel)).channel AS weakest"),
    )
    benchmarks = {
        "company": F.col("company_rate"),
        "target": assumptions.target_pct,
        "industry": assumptions.industry_pct,
    }
    gaps = [
        F.greatest(benchmark - F.col("activation_rate"), F.lit(0.0)).alias(
            f"gap_to_{name}"
        )
        for name, benchmark in benchmarks.items()
    ]
    return with_totals(channel_rates, company_totals, scope).select(
        *scope,
        "channel",
        "activation_rate",
        "company_rate",
        *gaps,
        F.expr("channel = weakest AS is_weakest"),
    )
