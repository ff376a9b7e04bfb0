"""Order-preserving dictionary encoding for string columns.

Spark only uses hash aggregation when the aggregated values are fixed-width. A single `max` over a string makes it fall
back to sorting all input rows by key. The largest code maps to the largest string, so encoded columns avoid that sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DICTIONARY_BYTES = 16 * 2**20

# Per-entry overhead in a broadcast table, excluding the string itself.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class OrderedCodes:
    """Distinct strings (`texts`) per column, sorted by code point. A string's code is its index; nulls stay null."""

    texts: dict[str, list[str]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column_names: Sequence[str],
        max_bytes: int = MAX_DICTIONARY_BYTES,
    ) -> "OrderedCodes | None":
        """Build the dictionaries in one scan. Return None, without collecting any strings, if they exceed `max_bytes`."""
        values = (
            df.select(*column_names)
            .distinct()
            .select(F.posexplode(F.array(*column_names)).alias("place", "text"))
        )
        distinct_values = values.filter("text IS NOT NULL").distinct().persist()
        try:
            if (
                distinct_values.agg(
                    F.sum(F.octet_length("text") + _ENTRY_BYTES)
                ).first()[0]
                or 0
            ) > max_bytes:
                return None
            entries = sorted(distinct_values.collect())
        finally:
            distinct_values.unpersist()
        return cls(
            {
                name: [text for position, text in entries if position == index]
                for index, name in enumerate(column_names)
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace strings with their codes. An unknown string, e.g. from a source that has changed, raises an error."""
        return self._translated(df, "text", "code")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their original strings."""
        return self._translated(df, "code", "text")

    def _translated(self, df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        columns = {name: df[name] for name in df.columns}
        for name, texts in self.texts.items():
            entries = {
                "text": pa.array(texts, pa.string()),
                "code": pa.array(range(len(texts)), pa.int32()),
            }
            lookup_df = df.sparkSession.createDataFrame(pa.table(entries))
            df = df.join(
                F.broadcast(lookup_df), columns[name] == lookup_df[source_col], "left"
            )
            unknown_value_error = F.raise_error(
                f"{name} holds a value that it did not hold when its codes were made"
            )
            columns[name] = F.when(
                columns[name].isNotNull(),
                F.coalesce(lookup_df[target_col], unknown_value_error),
            )
        return df.select(*(value.alias(name) for name, value in columns.items()))
