"""Activation rates adjusted to the company-wide audience mix by raking (iterative proportional fitting)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.models.per_channel import solve_per_channel
from stepwell.operators.population import unpivot_dimensions, counts
from stepwell.settings import MIN_SAMPLE_SIZE
from stepwell.workspace import materialize, spill

# Each raking iteration adjusts the attributes in this order.
RAKED_ATTRIBUTES = ("device", "business_type", "seller_type")
RAKING_ITERATIONS = 20

MAX_CELLS_PER_TASK = 200_000

ADJUSTED_RATES_SCHEMA = (
    "channel string, n bigint, raw_rate double, adjusted_rate double"
)


def compute_mix_adjusted_rates(
    population: DataFrame,
    dimensions: Sequence[str] = RAKED_ATTRIBUTES,
    sweeps: int = RAKING_ITERATIONS,
    min_rows: int = MIN_SAMPLE_SIZE,
    max_cells: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Return each channel's `raw_rate` and its `adjusted_rate` after raking to the company-wide marginals.

    Merchants with a null attribute are excluded. Merchants with the same attributes always share a weight, so
    raking operates on each channel's contingency table. Each adjustment scales an attribute value's total weight
    to its company-wide count; only the proportions affect the result.
    """
    columns = ["channel", *dimensions]
    cells = materialize(counts(population.dropna(subset=columns), columns))
    totals = materialize(
        unpivot_dimensions(cells, columns)
        .groupBy("dimension", "dim_value")
        .agg(F.sum("n").alias("n"))
    )
    for name in columns:
        marginals = totals.filter(F.col("dimension") == name).selectExpr(
            f"dim_value AS {name}", f"n AS {name}_total"
        )
        cells = cells.join(marginals, name)
    adjustment_order = list(dimensions) * sweeps
    return solve_per_channel(
        cells.filter(F.col("channel_total") >= min_rows),
        too_large=F.count("*") > max_cells,
        in_task=lambda channel_cells: _rake_in_memory(channel_cells, adjustment_order),
        with_joins=lambda large_cells: _rake_with_joins(large_cells, adjustment_order),
        schema=ADJUSTED_RATES_SCHEMA,
    )


def _rake_in_memory(cells: pa.Table, adjustment_order: Sequence[str]) -> pa.Table:
    sizes = cells["n"].to_numpy()
    activated = cells["n_activated"].to_numpy()
    codes = {
        name: cells[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in set(adjustment_order)
    }
    targets = {name: cells[f"{name}_total"].to_numpy() for name in codes}
    weights = sizes.astype(float)
    for name in adjustment_order:
        weights *= targets[name] / np.bincount(codes[name], weights)[codes[name]]
    return pa.table(
        {
            "channel": cells["channel"][:1],
            "n": [sizes.sum()],
            "raw_rate": [100 * activated.sum() / sizes.sum()],
            "adjusted_rate": [100 * np.average(activated / sizes, weights=weights)],
        }
    )


def _rake_with_joins(cells: DataFrame, adjustment_order: Sequence[str]) -> DataFrame:
    cells = cells.withColumn("weight", F.col("n").cast("double"))
    for name in adjustment_order:
        marginals = cells.groupBy("channel", name).agg(F.sum("weight").alias("current"))
        scaled = cells.join(marginals, ["channel", name]).withColumn(
            "weight", F.expr(f"weight * {name}_total / current")
        )
        cells = spill(scaled.drop("current"))
    return cells.groupBy("channel").agg(
        F.sum("n").alias("n"),
        F.expr("100 * sum(n_activated) / sum(n) AS raw_rate"),
        F.expr("100 * sum(weight * n_activated / n) / sum(weight) AS adjusted_rate"),
    )
