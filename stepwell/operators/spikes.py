"""Detection and root-cause analysis of week-over-week spikes in activation rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.rates import (
    percent,
    product,
    rounded_percent,
    rate_difference_fraction,
    to_tenths,
)
from stepwell.funnel import Funnel
from stepwell.operators.funnels import argmax_position, step_drops
from stepwell.operators.population import Scope, unpivot_dimensions, counts
from stepwell.operators.trends import join_previous_week, compute_weekly_counts
from stepwell.settings import SEGMENT_DIMENSIONS, Assumptions, Profile

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z_SCORE = 1.96


def compute_weekly_rate_changes(
    weekly: DataFrame, profile: Profile = Profile.DASHBOARD, scope: Scope = ()
) -> DataFrame:
    """Return `trends.join_previous_week` with both weeks' rounded rates and the direction of the change."""
    previous_rate, current_rate = _comparable_rates(profile)
    rates = join_previous_week(weekly, scope).withColumns(
        {
            "from_rate": rounded_percent("before.n_activated", "before.n", profile),
            "to_rate": rounded_percent("after.n_activated", "after.n", profile),
        }
    )
    return rates.withColumn(
        "direction", F.when(current_rate < previous_rate, "drop").otherwise("rise")
    )


def _comparable_rates(profile: Profile) -> tuple[Column, Column]:
    """Return the previous and current rates as integers on a common scale. The dashboard compares rounded rates."""
    if profile is Profile.BATCH:
        return product("before.n_activated", "after.n"), product(
            "after.n_activated", "before.n"
        )
    return to_tenths("from_rate"), to_tenths("to_rate")


def is_spike(spike_pct: Column | int, profile: Profile = Profile.DASHBOARD) -> Column:
    """Return whether the absolute weekly change exceeds `spike_pct` percent of a positive previous rate."""
    previous_rate, current_rate = _comparable_rates(profile)
    return (previous_rate > 0) & (
        F.abs(current_rate - previous_rate) * 100 > previous_rate * spike_pct
    )


def detect_spikes(
    weekly: DataFrame,
    profile: Profile = Profile.DASHBOARD,
    spike_pct: int = Assumptions.spike_pct,
    scope: Scope = (),
) -> DataFrame:
    """Return the weekly rate changes that are spikes, keeping both weeks' counts for root-cause analysis."""
    return compute_weekly_rate_changes(weekly, profile, scope).filter(
        is_spike(spike_pct, profile)
    )


def format_spikes(spikes: DataFrame, week_column: str) -> DataFrame:
    """Drop the count structs and rename the week column for publishing."""
    return spikes.drop("before", "after").withColumnRenamed("week", week_column)


def detect_batch_spikes(population: DataFrame) -> DataFrame:
    """Return the spike list for the batch report."""
    return format_spikes(
        detect_spikes(compute_weekly_counts(population), Profile.BATCH), "cohort_week"
    )


def with_notes(spikes: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add a `notes` array of the analyst annotations for each spike's week, ordered by `annotation_id`."""
    notes = (
        annotations.filter("week_key != '' AND label_text != ''")
        .groupBy("week_key")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(annotation_id, label_text))).label_text AS notes"
            )
        )
    )
    annotated = spikes.join(notes, F.expr("string(week) = week_key"), "left").drop(
        "week_key"
    )
    return annotated.withColumn("notes", F.coalesce("notes", F.array()))


def compute_spike_significance(spikes: DataFrame, scope: Scope = ()) -> DataFrame:
    """Run a pooled two-proportion z-test on each spike."""
    pooled_rate = F.expr(
        "(before.n_activated + after.n_activated) / (before.n + after.n)"
    )
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * F.expr("1 / before.n + 1 / after.n")
    )
    z_score = F.try_divide(
        F.expr("after.n_activated / after.n - before.n_activated / before.n"),
        standard_error,
    )
    sample_sizes = F.expr("before.n AS n_before"), F.expr("after.n AS n_after")
    scored = spikes.select(
        *scope, "channel", "week", *sample_sizes, z_score.alias("z_score")
    )
    return scored.withColumn("significant", F.abs("z_score") >= CRITICAL_Z_SCORE)


def find_spike_driver_steps(
    spikes: DataFrame, funnel: Funnel, scope: Scope = ()
) -> DataFrame:
    """Find the step whose drop-off rate change best explains each spike. The weekly counts must include `reached`."""

    def compute_step_change(before: Column, after: Column) -> Column:
        def drop_fraction(step: Column) -> tuple[Column, Column]:
            return step["dropped"], F.greatest(step["at_risk"], F.lit(1))

        return F.struct(
            funnel.key_at(after["step_order"]).alias("driver_step"),
            before["drop_pct"].alias("drop_before"),
            after["drop_pct"].alias("drop_after"),
            percent(
                *rate_difference_fraction(*drop_fraction(after), *drop_fraction(before))
            ).alias("change_points"),
        )

    changes = F.zip_with(
        step_drops(F.col("before.reached")),
        step_drops(F.col("after.reached")),
        compute_step_change,
    )
    contributions = F.expr(
        "transform(changes.change_points, points -> if(direction = 'drop', points, 0 - points))"
    )
    keys = [*scope, "channel", "week", "direction"]
    driver_step = F.element_at("changes", argmax_position(contributions)).alias(
        "leader"
    )
    return (
        spikes.withColumn("changes", changes)
        .select(*keys, driver_step)
        .select(*keys, "leader.*")
    )


def decompose_mix_and_rate_effects(
    spikes: DataFrame,
    population: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    scope: Scope = (),
) -> DataFrame:
    """Decompose each spike into a mix effect and a rate effect per segment.

    Uses the Kitagawa decomposition: within a dimension, the two effects sum to the change in activation rate.
    A segment missing from one week takes its rate from the other week, so it has only a mix effect.
    """
    spike_keys = [*scope, "channel", "week"]
    segment_keys = ["dimension", "dim_value"]
    compared_weeks = spikes.selectExpr(
        *scope,
        "channel",
        "week AS spike_week",
        "before.n AS all_before",
        "after.n AS all_after",
        "explode(array(before.week, week)) AS week",
    )
    segment_counts = counts(
        unpivot_dimensions(population, dimensions), [*spike_keys, *segment_keys]
    ).join(compared_weeks, spike_keys)
    both_weeks = segment_counts.groupBy(
        *scope, "channel", "spike_week", "all_before", "all_after", *segment_keys
    ).agg(
        F.expr("sum(if(week = spike_week, 0, n)) AS n_before"),
        F.expr("sum(if(week = spike_week, n, 0)) AS n_after"),
        F.min_by(percent("n_activated", "n"), "week").alias("rate_before"),
        F.max_by(percent("n_activated", "n"), "week").alias("rate_after"),
    )
    return both_weeks.selectExpr(
        *scope,
        "channel",
        "spike_week AS week",
        *segment_keys,
        "n_before",
        "n_after",
        "(n_after / all_after - n_before / all_before) * (rate_before + rate_after) / 2 AS mix_points",
        "(rate_after - rate_before) * (n_before / all_before + n_after / all_after) / 2 AS rate_points",
    )
