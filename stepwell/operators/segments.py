"""Identify the merchant segments that drive a channel's drop-offs and low activation."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.rates import (
    percent,
    product,
    rounded_percent,
    rounded_ratio,
    rate_difference_fraction,
    to_tenths,
)
from stepwell.functions.text import format_one_decimal, sentence
from stepwell.funnel import Funnel
from stepwell.operators.funnels import step_drops
from stepwell.operators.ordering import with_global_row_number
from stepwell.operators.population import (
    Scope,
    unpivot_dimensions,
    count_columns,
    counts,
    rollup_count_columns,
    with_totals,
)
from stepwell.settings import ATTRIBUTES, MIN_SAMPLE_SIZE, SEGMENT_DIMENSIONS, Profile
from stepwell.workspace import materialize

# Inclusive thresholds: a multiple of the overall drop rate (abnormal) and an absolute gap in percentage points (elevated).
ABNORMAL_MULTIPLIER = 1.5
ELEVATED_MARGIN_POINTS = 2

# Headline for the most abnormal segment.
HEADLINE_TEMPLATE = (
    "{dim_value} users are abandoning {step} at {multiple}x the normal rate."
)


def activation_by_segment(
    population: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Rank each dimension's values by ascending activation rate, rounded as in the batch report."""
    unpivoted = unpivot_dimensions(population, dimensions).filter(
        "dim_value IS NOT NULL"
    )
    activation_rate = rounded_percent("n_activated", "n", Profile.BATCH)
    segments = counts(unpivoted, ["dimension", "dim_value"]).withColumn(
        "activation_rate", activation_rate
    )
    numbered = with_global_row_number(
        segments, ["dimension", "activation_rate", "dim_value"], "row_no"
    )
    dimension_offsets = numbered.groupBy("dimension").agg(
        F.min("row_no").alias("first_no")
    )
    ranked = with_totals(numbered, dimension_offsets, ["dimension"])
    return ranked.selectExpr(*segments.columns, "int(row_no - first_no + 1) AS rank_no")


def find_contributing_segments(
    population: DataFrame,
    funnel: Funnel,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    scope: Scope = (),
) -> DataFrame:
    """Compare each segment's drop rate with its channel's overall rate at every step after signup.

    Merchants with a null attribute get no segment row but count toward the overall rate.
    """
    keys = [*scope, "channel"]
    dimension_keys = [*keys, "dimension"]
    segments = materialize(
        counts(
            unpivot_dimensions(population, dimensions),
            [*dimension_keys, "dim_value"],
            funnel,
        )
    )
    totals = segments.groupBy(*dimension_keys).agg(*rollup_count_columns(funnel))
    segment_drops = (
        with_totals(
            segments,
            totals.selectExpr(*dimension_keys, "reached AS all_reached"),
            dimension_keys,
        )
        .select("*", F.inline(step_drops(F.col("reached"))))
        .filter("dim_value IS NOT NULL AND step_order > 1 AND at_risk > 0")
        .withColumn("all_at_risk", F.expr("all_reached[step_order - 1]"))
        .withColumn("all_dropped", F.expr("all_at_risk - all_reached[step_order]"))
    )
    rate_diff = rate_difference_fraction(
        "dropped", "at_risk", "all_dropped", "all_at_risk"
    )
    rate_ratio = F.try_divide(
        product("dropped", "all_at_risk").cast("double"),
        product("all_dropped", "at_risk"),
    )
    tier = F.when(rate_ratio >= ABNORMAL_MULTIPLIER, "abnormal").when(
        F.abs(percent(*rate_diff)) >= ELEVATED_MARGIN_POINTS, "elevated"
    )
    return segment_drops.select(
        *keys,
        funnel.key_at("step_order").alias("step_key"),
        "dimension",
        "dim_value",
        "at_risk",
        "dropped",
        rounded_percent("dropped", "at_risk").alias("drop_rate"),
        rounded_percent("all_dropped", "all_at_risk").alias("overall_rate"),
        rounded_percent(*rate_diff).alias("delta_points"),
        tier.otherwise("normal").alias("tier"),
    )


def build_root_cause_headlines(
    segments: DataFrame,
    funnel: Funnel,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    scope: Scope = (),
) -> DataFrame:
    """Build a headline for the abnormal segment with the highest drop rate per step. Ties follow `dimensions` order."""
    keys = [*scope, "channel", "step_key"]
    output_cols = ["dimension", "dim_value", "drop_rate", "overall_rate"]
    dimension_priority = F.array_position(F.lit(list(dimensions)), F.col("dimension"))
    worst_segment = F.min_by(
        F.struct(*output_cols),
        F.struct(F.negative("drop_rate"), dimension_priority, "dim_value"),
    ).alias("worst")
    root_causes = (
        segments.filter("tier = 'abnormal'")
        .groupBy(*keys)
        .agg(worst_segment)
        .select(*keys, "worst.*")
    )
    step_label = funnel.label_at(funnel.order_of_key("step_key"))
    headline = sentence(
        HEADLINE_TEMPLATE, step=step_label, multiple=format_one_decimal("multiple")
    )
    rate_ratio = rounded_ratio(to_tenths("drop_rate"), to_tenths("overall_rate"))
    return root_causes.withColumn("multiple", rate_ratio).withColumn(
        "headline", headline
    )


def drill_down(
    population: DataFrame,
    dimensions: Sequence[str] = ATTRIBUTES,
    min_rows: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Drill into each channel, one attribute at a time, to the lowest-activation segment of at least `min_rows` rows.

    A single grouping sets aggregation counts every attribute combination. A `segment` is an array of attribute
    values, with null for unconstrained attributes. Each segment is linked to its lowest-activation child, and the
    path follows those edges from the unconstrained root, with one join per level against one row per channel.
    """
    dimension_subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    all_known_sql = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in dimensions
    )
    segments = (
        population.groupingSets(
            [["channel", *subset] for subset in dimension_subsets],
            "channel",
            *dimensions,
        )
        .agg(*count_columns(), F.expr(all_known_sql).alias("all_known"))
        .filter(f"all_known AND n >= {min_rows}")
        .withColumns(
            {
                "segment": F.array(*dimensions),
                "activation_rate": percent("n_activated", "n"),
            }
        )
    )
    # Emit each segment once keyed by itself (slot -1) and once per parent, which has one fewer constrained attribute.
    segments_by_parent = (
        segments.withColumn("slot", F.explode(F.lit(list(range(-1, len(dimensions))))))
        .withColumns(
            {
                "dimension": F.get(F.lit(list(dimensions)), "slot"),
                "dim_value": F.get("segment", "slot"),
            }
        )
        .filter("slot = -1 OR dim_value IS NOT NULL")
        .withColumn(
            "parent",
            F.expr(
                "transform(segment, (value, index) -> if(index = slot, NULL, value))"
            ),
        )
    )
    edges = materialize(
        segments_by_parent.groupBy("channel", "parent")
        .agg(
            F.expr("max(activation_rate) FILTER (WHERE slot = -1) AS parent_rate"),
            F.expr(
                "min(struct(activation_rate, dimension, dim_value, n, segment)) FILTER (WHERE slot >= 0) AS child"
            ),
        )
        .filter("child.activation_rate < parent_rate")
        .withColumn("depth", F.expr("size(array_compact(child.segment))"))
    )
    levels = [edges.filter("depth = 1")]
    for depth in range(2, len(dimensions) + 1):
        parents = levels[-1].selectExpr("channel", "child.segment AS parent")
        levels.append(
            edges.filter(f"depth = {depth}").join(
                parents, ["channel", "parent"], "left_semi"
            )
        )
    path = reduce(DataFrame.unionByName, levels)
    return path.select(
        "channel",
        "depth",
        "child.dimension",
        "child.dim_value",
        "child.n",
        "child.activation_rate",
    )
