"""Evidence tiers that rate the reliability of a cohort's metrics, and the signals that support a finding."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.rates import (
    percent,
    rounded_mean,
    rounded_percent,
    round_float_noise,
    whole_percent,
)
from stepwell.functions.text import NOT_AVAILABLE, format_one_decimal, sentence
from stepwell.funnel import Funnel
from stepwell.operators.funnels import with_drops, with_mean_drops
from stepwell.operators.population import (
    Scope,
    unpivot_dimensions,
    rollup_count_columns,
    preaggregate,
)
from stepwell.settings import (
    ATTRIBUTES,
    HYPOTHESIS,
    MAX_VOLATILITY,
    MIN_SAMPLE_SIZE,
    NEEDS_VALIDATION,
    OBSERVED,
    Profile,
)

# A seller type containing this keyword (case-insensitive) identifies a first-time seller.
NEW_SELLER_KEYWORD = "first"


class Signal(NamedTuple):
    """A threshold check on one metric, with its display template and an optional bullet template used when it passes."""

    label: str
    figure: str
    threshold: float
    shown: str
    bullet: str | None = None


# The five evidence signals, in the order they appear on insight cards.
SIGNALS = (
    Signal("Sample Size", "n", MIN_SAMPLE_SIZE, shown="{merchants}"),
    Signal(
        "Device Concentration",
        "device_pct",
        60,
        shown="{device_pct}%",
        bullet="{device_pct}% of {channel} traffic is {top_device}",
    ),
    Signal(
        "First-time Sellers",
        "first_time_pct",
        55,
        shown="{first_time_pct}%",
        bullet="{first_time_pct}% are first-time sellers",
    ),
    Signal(
        "Business Type Concentration",
        "business_type_pct",
        40,
        shown="{business_type_pct}%",
        bullet="{business_type_pct}% of {channel} merchants are {top_business_type}",
    ),
    Signal(
        "Worst-Step Drop",
        "drop_ratio",
        1.3,
        shown="{ratio}×",
        bullet="{channel}'s drop at {step} is {ratio}x the cross-channel average",
    ),
)


def with_evidence_tier(
    weekly_counts: DataFrame,
    profile: Profile,
    funnel: Funnel | None = None,
    scope: Scope = (),
) -> DataFrame:
    """Roll up weekly counts per channel, adding the weekly rates' coefficient of variation `cv` and the evidence `tier`."""
    if profile is Profile.BATCH:
        rate = percent("n_activated", "n")
        stddev_fn = F.stddev_samp
        default_cv = 0.0
    else:
        rate = rounded_percent("n_activated", "n")
        stddev_fn = F.stddev_pop
        default_cv = 1.0
    rates = weekly_counts.withColumn("rate", F.when(F.isnotnull("week"), rate))
    volatility = F.coalesce(
        F.try_divide(stddev_fn("rate"), F.avg("rate")), F.lit(default_cv)
    )
    channels = rates.groupBy(*scope, "channel").agg(
        *rollup_count_columns(funnel), volatility.alias("cv")
    )
    tier = F.when(F.col("n") < MIN_SAMPLE_SIZE, NEEDS_VALIDATION).when(
        round_float_noise("cv") > MAX_VOLATILITY, HYPOTHESIS
    )
    return channels.withColumn("tier", tier.otherwise(OBSERVED))


def compute_audience_concentration(
    population: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Compute each channel's top device, top business type and first-time seller shares, as whole percentages.

    Merchants with a null attribute stay in the denominator. A metric is null if its attribute is null for all merchants.
    """
    keys = [*scope, "channel"]
    value_counts = preaggregate(
        unpivot_dimensions(population, ATTRIBUTES), *keys, "dimension", "dim_value"
    )

    def mask_to_dimension(dimension: str, metric: Column) -> Column:
        return F.when(
            F.expr(f"dimension = '{dimension}' AND dim_value IS NOT NULL"), metric
        )

    frequency_sort_key = F.expr("struct(-cnt AS rank, dim_value, cnt)")
    new_seller_count = F.when(
        F.lower("dim_value").contains(NEW_SELLER_KEYWORD), F.col("cnt")
    ).otherwise(0)
    channels = value_counts.groupBy(*keys).agg(
        F.expr("sum(if(dimension = 'device', cnt, 0)) AS n"),
        F.min(mask_to_dimension("device", frequency_sort_key)).alias("device"),
        F.min(mask_to_dimension("business_type", frequency_sort_key)).alias(
            "business_type"
        ),
        F.sum(mask_to_dimension("seller_type", new_seller_count)).alias("newcomers"),
    )
    return channels.select(
        *keys,
        "n",
        F.expr("device.dim_value AS top_device"),
        whole_percent("device.cnt", "n").alias("device_pct"),
        F.expr("business_type.dim_value AS top_business_type"),
        whole_percent("business_type.cnt", "n").alias("business_type_pct"),
        whole_percent("newcomers", "n").alias("first_time_pct"),
    )


def build_channel_evidence(
    channels: DataFrame, audiences: DataFrame, funnel: Funnel, scope: Scope = ()
) -> DataFrame:
    """Return each channel's `drop_ratio`, five `signals`, number of passing signals (`signal_count`) and card `bullets`.

    `channels` holds counts with `reached`, and `audiences` is the output of `compute_audience_concentration`.
    Signals only describe a finding; they do not affect its evidence tier.
    """
    keys = [*scope, "channel"]
    drop_ratio = "coalesce(try_divide(worst.drop_pct, mean_drops[worst.step_order - 1]), 1) AS drop_ratio"
    drops = with_drops(with_mean_drops(channels, funnel, scope)).selectExpr(
        *keys, "worst.step_order", drop_ratio
    )
    template_args = {
        "merchants": F.format_number("n", 0),
        "step": funnel.label_at("step_order"),
        "ratio": format_one_decimal(rounded_mean("drop_ratio")),
    }
    signals, bullets = [], []
    for signal_no, signal in enumerate(SIGNALS, start=1):
        actual = F.col(signal.figure).cast("double")
        passed = F.coalesce(round_float_noise(actual) >= signal.threshold, F.lit(False))
        fields = {
            "signal_no": F.lit(signal_no),
            "signal_label": F.lit(signal.label),
            "threshold": F.lit(float(signal.threshold)),
            "actual": actual,
            "passed": passed,
            "shown": F.coalesce(
                sentence(signal.shown, **template_args), F.lit(NOT_AVAILABLE)
            ),
        }
        signals.append(F.struct(*(value.alias(name) for name, value in fields.items())))
        if signal.bullet:
            bullets.append(F.when(passed, sentence(signal.bullet, **template_args)))
    evidence = audiences.join(drops, keys).select(
        *keys,
        "drop_ratio",
        F.array(*signals).alias("signals"),
        F.array_compact(F.array(*bullets)).alias("bullets"),
    )
    return evidence.withColumn(
        "signal_count", F.expr("size(array_remove(signals.passed, false))")
    )
