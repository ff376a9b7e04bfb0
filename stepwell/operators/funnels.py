"""Funnels and step drop-offs.

These operators read the `reached` array produced by `population.counts`. It stores a cohort's entire funnel in
one row, so steps can be compared without a window or a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.rates import (
    percent_or_zero,
    rounded_percent,
    to_tenths,
    whole_percent,
)
from stepwell.funnel import Funnel
from stepwell.operators.population import (
    Scope,
    counts,
    preaggregate,
    with_unit_weight,
    with_totals,
)
from stepwell.operators.progress import compute_furthest_steps
from stepwell.settings import Profile


def build_funnel_table(
    cohorts: DataFrame, funnel: Funnel, keys: Sequence[str] = ("channel",)
) -> DataFrame:
    """Return one row per cohort and step, with the percentage that reached it under dashboard and batch rounding."""
    steps = cohorts.select(
        *keys, "n", F.posexplode("reached").alias("step_order", "reached")
    ).filter("step_order > 0")
    return steps.select(
        *keys,
        "step_order",
        funnel.key_at("step_order").alias("step_key"),
        funnel.label_at("step_order").alias("step_label"),
        "n",
        "reached",
        F.coalesce(rounded_percent("reached", "n"), F.lit(0.0)).alias("pct"),
        F.coalesce(rounded_percent("reached", "n", Profile.BATCH), F.lit(0.0)).alias(
            "pct_batch"
        ),
    )


def step_drops(reached: Column) -> Column:
    """Return one struct per step with the at-risk count (completed the previous step), drop-off count and drop-off rate."""

    def build_drop_struct(completed: Column, index: Column) -> Column:
        at_risk = reached[index]
        dropped = at_risk - completed
        return F.struct(
            (index + 1).alias("step_order"),
            at_risk.alias("at_risk"),
            dropped.alias("dropped"),
            percent_or_zero(dropped, at_risk).alias("drop_pct"),
        )

    return F.transform(_drop_first(reached), build_drop_struct)


def argmax_position(values: Column) -> Column:
    """Return the 1-based position of an array's maximum. Ties resolve to the first occurrence."""
    return F.array_position(values, F.array_max(values)).cast("int")


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def with_drops(cohorts: DataFrame) -> DataFrame:
    """Add `drops` (see `step_drops`) and `worst`, the entry with the highest drop-off rate, excluding the signup step."""
    worst = F.get("drops", argmax_position(_drop_first(F.col("drops.drop_pct"))))
    return cohorts.withColumn("drops", step_drops(F.col("reached"))).withColumn(
        "worst", worst
    )


def with_mean_drops(
    channels: DataFrame, funnel: Funnel, scope: Scope = ()
) -> DataFrame:
    """Add `mean_drops`, each step's unweighted mean drop-off rate across channels with a nonzero at-risk count."""
    means_sql = ", ".join(
        f"coalesce(avg(try_divide(100 * (reached[{step - 1}] - reached[{step}]), reached[{step - 1}])), 0)"
        for step in funnel.orders
    )
    return with_totals(
        channels,
        channels.groupBy(*scope).agg(F.expr(f"array({means_sql}) AS mean_drops")),
        scope,
    )


def build_step_drop_table(
    channels: DataFrame, funnel: Funnel, scope: Scope = ()
) -> DataFrame:
    """Return one row per channel and step, with its drop-off, the cross-channel mean and a worst-step flag."""
    steps = with_drops(with_mean_drops(channels, funnel, scope)).select(
        "*", F.inline("drops")
    )
    return steps.select(
        *scope,
        "channel",
        "step_order",
        funnel.key_at("step_order").alias("step_key"),
        "at_risk",
        "dropped",
        "drop_pct",
        F.expr("mean_drops[step_order - 1] AS mean_drop_pct"),
        F.expr("step_order = worst.step_order AS is_worst"),
    )


def with_biggest_drop(cohorts: DataFrame, funnel: Funnel) -> DataFrame:
    """Add the batch report's funnel metrics: rounded `reach` per step and the largest percentage-point drop.

    This differs from the dashboard's worst step, which measures each drop-off relative to the merchants at risk.
    """
    reach = F.transform(
        _drop_first(F.col("reached")),
        lambda count: rounded_percent(count, "n", Profile.BATCH),
    )
    drops_in_tenths = F.transform(
        _drop_first(F.col("reach")),
        lambda pct, index: to_tenths(F.get("reach", index) - pct),
    )
    return (
        cohorts.withColumn("reach", reach)
        .withColumn("falls", drops_in_tenths)
        .withColumns(
            {
                "biggest_drop_step": funnel.key_after(argmax_position(F.col("falls"))),
                "drop_percentage": F.array_max("falls") / 10,
            }
        )
        .drop("falls")
    )


def compute_abandonment_shares(
    totals: DataFrame, funnel: Funnel, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Break down each row's merchants who started but did not finish by drop-off step, retaining `passthrough_columns`."""
    drops = totals.select(
        *passthrough_columns, _drop_first(step_drops(F.col("reached"))).alias("losses")
    )
    steps = drops.select(
        *passthrough_columns,
        F.expr(
            "aggregate(losses.dropped, 0L, (total, dropped) -> total + dropped) AS all_dropped"
        ),
        (argmax_position(F.col("losses.dropped")) + 1).alias("top_step"),
        F.inline("losses"),
    )
    return steps.select(
        *passthrough_columns,
        "step_order",
        funnel.key_at("step_order").alias("step_key"),
        F.col("dropped").alias("abandoned"),
        F.coalesce(whole_percent("dropped", "all_dropped"), F.lit(0)).alias(
            "share_pct"
        ),
        F.expr("step_order = top_step AS is_top"),
    )


def build_event_funnel(
    events: DataFrame,
    funnel: Funnel,
    *,
    event_name: str,
    entity: Sequence[str],
    cohort: str,
    cohorts: DataFrame | None = None,
) -> DataFrame:
    """Build a per-cohort funnel with any number of steps from an arbitrary event log.

    `cohort` is a column of `events` or, if given, of `cohorts`, a table that shares some of the entity columns.
    That table is joined only after the events are aggregated to at most one row per join key and step.
    """
    if cohorts is None:
        population = with_unit_weight(
            compute_furthest_steps(events, funnel, event_name, [*entity, cohort])
        )
    else:
        join_keys = [name for name in entity if name in cohorts.columns]
        if not join_keys:
            raise ValueError(
                f"The cohort table has none of the entity columns {list(entity)}"
            )
        progress = preaggregate(
            with_unit_weight(
                compute_furthest_steps(events, funnel, event_name, entity)
            ),
            *join_keys,
            "steps_completed",
        )
        population = progress.join(
            cohorts.select(*join_keys, cohort).dropna(), join_keys
        )
    population = population.withColumn(
        "activated", F.expr(f"int(steps_completed = {funnel.last})")
    )
    return build_funnel_table(counts(population, [cohort], funnel), funnel, [cohort])
