"""Summaries with one row per dataset: headline metrics, the executive summary and its narrative text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.rates import (
    percent,
    percent_or_zero,
    rounded_mean,
    rounded_ratio,
    to_tenths,
)
from stepwell.functions.text import empty_to_null, format_one_decimal, sentence
from stepwell.funnel import Funnel
from stepwell.operators.funnels import compute_abandonment_shares
from stepwell.operators.opportunity import opportunity_columns
from stepwell.operators.population import Scope, rollup_count_columns, with_totals
from stepwell.operators.trends import compute_last_week_change
from stepwell.settings import OBSERVED, Assumptions

# Minimum ratio between two channels' drop-off rates for reporting a contrast, and the template used to report it.
MIN_CONTRAST_RATIO = 1.3
CONTRAST_TEMPLATE = "{worst_channel} merchants abandon {step} {times}x more often than {best_channel} merchants."

# Templates for the weakest-channel callout.
WEAKEST_CHANNEL_TEMPLATE = "{channel} has the lowest activation, {rate}%{gaps}. It loses {drop}% at {step}{fact}."
GAP_TEMPLATES = {
    "gap_to_company": "{points} pts under the company average",
    "gap_to_industry": "{points} pts under the industry benchmark",
}


def merge_summary_parts(parts: list[DataFrame], scope: Scope = ()) -> DataFrame:
    """Merge DataFrames that each have at most one row per dataset. A dataset missing from a part gets nulls."""
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part, allowMissingColumns=True)
    return unioned.groupBy(*scope).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in scope)
    )


def headline(
    weekly: DataFrame,
    extra_parts: list[DataFrame],
    assumptions: Assumptions = Assumptions(),
    scope: Scope = (),
) -> DataFrame:
    """Compute the headline metrics for each dataset that has merchants, merged with the columns of `extra_parts`.

    A channel with no merchants has a rate of 0, so it ranks worst and still counts toward the weekly average.
    """
    channel_counts = weekly.groupBy(*scope, "channel").agg(*rollup_count_columns())
    weakest = F.min(
        F.struct(percent_or_zero("n_activated", "n").alias("rate"), "channel")
    )
    totals = channel_counts.groupBy(*scope).agg(
        *rollup_count_columns(),
        F.count("*").alias("n_channels"),
        weakest["channel"].alias("worst_channel"),
        weakest["rate"].alias("worst_rate"),
    )
    opportunity = opportunity_columns(assumptions.target_pct, assumptions.order_value)
    metrics = {
        "activation_rate": percent("n_activated", "n"),
        "wow_delta": F.expr("try_divide(move_tenths, 10 * n_channels)"),
        "opportunity_merchants": opportunity["expected_merchants"],
        "opportunity_gmv": opportunity["expected_gmv"],
    }
    merged = merge_summary_parts(
        [totals, compute_last_week_change(weekly, scope), *extra_parts], scope
    )
    return merged.filter("n > 0").withColumns(metrics).drop("move_tenths")


def build_executive_summary(
    weekly: DataFrame,
    findings: DataFrame,
    spikes: DataFrame,
    funnel: Funnel,
    assumptions: Assumptions = Assumptions(),
    scope: Scope = (),
) -> DataFrame:
    """Combine the headline metrics, top abandonment step, count of items to investigate and largest channel contrast.

    `findings` is the output of `insights.with_findings` for graded channels.
    """
    uncertain_count = F.count_if(F.col("tier") != OBSERVED).alias("n_unsure")
    totals = findings.groupBy(*scope).agg(
        *rollup_count_columns(funnel), uncertain_count
    )
    top_step = compute_abandonment_shares(totals, funnel, [*scope, "n_unsure"]).filter(
        "is_top"
    )
    extra_parts = [
        top_step.selectExpr(
            *scope,
            "n_unsure",
            "step_key AS top_abandon_step",
            "share_pct AS top_abandon_pct",
        ),
        spikes.groupBy(*scope).agg(F.count("*").alias("n_spikes")),
        find_largest_channel_contrast(findings, funnel, scope).selectExpr(
            *scope, "sentence AS insight"
        ),
    ]
    return headline(weekly, extra_parts, assumptions, scope).selectExpr(
        *scope,
        "n",
        "activation_rate",
        "wow_delta",
        "top_abandon_step",
        "top_abandon_pct",
        "opportunity_merchants",
        "opportunity_gmv",
        "n_unsure + coalesce(n_spikes, 0) AS needs_investigation",
        "insight",
    )


def find_largest_channel_contrast(
    findings: DataFrame, funnel: Funnel, scope: Scope = ()
) -> DataFrame:
    """Compare the channel with the highest drop-off rate to the best other channel at the same step."""
    worst_channel_sql = "min(struct(-worst_drop AS rank, channel, worst.step_order, worst_drop)) AS leader"
    worst_channels = findings.groupBy(*scope).agg(
        F.expr(worst_channel_sql), F.sum("n").alias("n_all")
    )
    pairs = (
        with_totals(findings, worst_channels, scope)
        .filter("n_all > 0")
        .withColumn("step", F.expr("drops[leader.step_order - 1]"))
        .groupBy(*scope, "leader")
        .agg(
            F.expr(
                "min(CASE WHEN channel != leader.channel THEN struct(step.drop_pct, channel, step) END) AS best"
            )
        )
    )
    # Ratio of the rounded worst drop-off rate to the exact best rate, as an integer numerator and denominator.
    fraction = (
        to_tenths("leader.worst_drop") * F.col("best.step.at_risk"),
        F.col("best.step.dropped") * 1000,
    )
    contrasts = pairs.withColumns(
        {
            "worst_channel": F.col("leader.channel"),
            "worst_step": funnel.key_at("leader.step_order"),
            "worst_drop": F.col("leader.worst_drop"),
            "best_channel": F.col("best.channel"),
            "best_drop": F.col("best.drop_pct"),
            "ratio": F.try_divide(*fraction),
        }
    )
    text = sentence(
        CONTRAST_TEMPLATE,
        step=funnel.label_at("leader.step_order"),
        times=format_one_decimal(rounded_ratio(*fraction)),
    )
    return contrasts.withColumn(
        "sentence", F.when(F.col("ratio") >= MIN_CONTRAST_RATIO, text)
    ).drop("leader", "best")


def weakest_channel_callout(
    gaps: DataFrame, cards: DataFrame, funnel: Funnel, scope: Scope = ()
) -> DataFrame:
    """Build the callout for each dataset's weakest channel from `benchmark_gaps` and `build_cards_with_evidence`."""
    keys = [*scope, "channel"]
    weakest = gaps.filter("is_weakest").join(
        cards.select(*keys, "worst_step", "worst_drop", "bullets"), keys
    )
    gap_phrases = [
        F.when(
            F.col(gap_column) > 0,
            sentence(template, points=format_one_decimal(rounded_mean(gap_column))),
        )
        for gap_column, template in GAP_TEMPLATES.items()
    ]
    empty_string = F.lit("")
    callout = sentence(
        WEAKEST_CHANNEL_TEMPLATE,
        rate=format_one_decimal("activation_rate"),
        gaps=F.coalesce(
            sentence(
                " ({listed})", listed=empty_to_null(F.concat_ws(", ", *gap_phrases))
            ),
            empty_string,
        ),
        drop=format_one_decimal("worst_drop"),
        step=funnel.label_at(funnel.order_of_key("worst_step")),
        fact=F.coalesce(
            sentence("; {bullet}", bullet=F.lower(F.get("bullets", 0))), empty_string
        ),
    )
    output_columns = [
        "activation_rate",
        "gap_to_company",
        "gap_to_industry",
        "worst_step",
        "worst_drop",
    ]
    return weakest.select(*keys, *output_columns, callout.alias("callout"))
