"""Helpers for building columns from column names and small Python values."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def map_lookup(mapping: Mapping[Any, Any], key: ColumnOrName) -> Column:
    """Look up `key` in a small constant mapping. Return null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def literal_struct_array(records: Iterable[Mapping[str, Any]], fields: str) -> Column:
    """Encode job parameters as one literal array of structs, so the query plan does not grow with their number."""
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{fields}>>")


def prevent_inlining(value: Column) -> Column:
    """Return `value` behind an optimizer barrier, for an expensive `withColumn` that is referenced several times.

    Spark inlines a column's expression into every filter and field access that uses it. It cannot inline across a
    generator, so the value is wrapped in one.
    """
    return F.explode(F.array(value))
