"""Run a small numerical model once per channel."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stepwell.workspace import materialize


def solve_per_channel(
    cells: DataFrame,
    *,
    too_large: Column,
    in_task: Callable[[pa.Table], pa.Table],
    with_joins: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Solve each channel's contingency table in one task, or with distributed joins if the `too_large` aggregate is true.

    Contingency tables stay small regardless of the input row count, unless a categorical column contains free text.
    `in_task` and `with_joins` must produce the same result.
    """
    cells = materialize(cells)
    large_channels = (
        cells.groupBy("channel").agg(too_large.alias("too_large")).filter("too_large")
    )
    if large_channels.isEmpty():
        return cells.groupBy("channel").applyInArrow(in_task, schema)
    small_results = (
        cells.join(large_channels, "channel", "left_anti")
        .groupBy("channel")
        .applyInArrow(in_task, schema)
    )
    return small_results.unionByName(
        with_joins(materialize(cells.join(large_channels, "channel", "left_semi")))
    )
