"""Shared DataFrame helpers for the corpus operators: row keys, result columns, sampling and materialization."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.columns import ColumnOrName, map_lookup
from stepwell.workspace import spill

ROW_KEY_COLUMNS = ["row_id", "row_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_RANGE = 2**40


def text_of(text: ColumnOrName) -> Column:
    """Sanitize text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def to_bytes(text: str) -> Column:
    """Cast a text column to its raw bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key(id_col: str, *content_cols: str) -> list[Column]:
    """Build the `ROW_KEY_COLUMNS`. Unlike an id, the key is never null and is shared only if content also matches."""
    numeric_id = F.coalesce(F.col(id_col).try_cast("bigint"), F.xxhash64(id_col))
    return [
        numeric_id.alias(ROW_KEY_COLUMNS[0]),
        F.xxhash64(id_col, *content_cols).alias(ROW_KEY_COLUMNS[1]),
    ]


def columns_except(df: DataFrame, excluded_cols: Sequence[str]) -> list[Column]:
    """Return the columns of `df` other than `excluded_cols`, quoted so that special characters in names are safe."""
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.drop(*excluded_cols).columns
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns. Using a generator stops downstream filters from re-evaluating it."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct_col)))


def join_by_row_key(
    df: DataFrame, results: DataFrame, id_col: str, *content_cols: str
) -> DataFrame:
    """Left join `results`, which must have at most one row per `row_key`, onto `df`. Unmatched rows get nulls.

    Results are never broadcast: they grow with the corpus, and their arrays are far larger in memory than on disk. The
    join key is computed before the shuffle, so a text column that the caller does not select is never shuffled.
    """
    result_cols = results.drop(*ROW_KEY_COLUMNS).columns
    keyed = df.select(
        *row_key(id_col, *content_cols),
        F.struct(*columns_except(df, result_cols)).alias("given"),
    )
    return keyed.join(results.hint("merge"), ROW_KEY_COLUMNS, "left").select(
        "given.*", *result_cols
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and read it back. Upstream shuffle files are cleaned up immediately."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return spill(df)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. Only the caller that enabled it resets it, so threads cannot leave it on."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def with_sampling_columns(df: DataFrame) -> DataFrame:
    """Add the byte `size` and sampling hash (`lot`) of `text`. Call before a join so sampling avoids shuffling text."""
    return df.withColumns(
        {
            "size": F.octet_length("text"),
            "lot": F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE)),
        }
    )


def sample_per_label(
    examples: DataFrame, bytes_per_label: int, max_labels: int
) -> DataFrame:
    """Sample distinct (label, text) rows by hash, up to `bytes_per_label` bytes per label.

    Requires the columns from `with_sampling_columns`. The text that crosses the limit is included in full. Rows with
    a null label or a null or empty text are excluded.
    """
    examples = examples.filter("label IS NOT NULL AND size > 0")
    label_stats = (
        examples.groupBy("label")
        .agg(F.sum("size"), F.min("lot"))
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_stats) > max_labels:
        raise ValueError(f"There are more than {max_labels} different labels")
    if not label_stats:
        return examples.select("label", "text")
    cutoffs = {
        label: max(
            min_hash,
            min(_SAMPLE_HASH_RANGE, _SAMPLE_HASH_RANGE * bytes_per_label // size),
        )
        for label, size, min_hash in label_stats
    }
    # The first predicate does not depend on the label, so Spark can push it down to where the texts are scanned.
    sampled = examples.filter(
        (F.col("lot") <= max(cutoffs.values()))
        & (F.col("lot") <= map_lookup(cutoffs, "label"))
    )
    preceding_bytes = F.expr(
        "sum(size) OVER (PARTITION BY label ORDER BY lot, text) - size"
    )
    with_offsets = (
        sampled.select("label", "text", "size", "lot")
        .distinct()
        .withColumn("before", preceding_bytes)
    )
    return with_offsets.filter(F.col("before") < bytes_per_label).select(
        "label", "text"
    )
