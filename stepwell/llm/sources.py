"""Readers for the corpus tables in a data directory, and tokenizer path resolution."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stepwell.sources.tables import read_table

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# The typical Parquet row group size (readers cannot split one), and the smallest input that justifies a Python worker.
_ROW_GROUP_BYTES = 2**27
_MIN_TASK_BYTES = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` (the originating site) and `n_chars`."""
    return repartition_if_needed(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has so few input files that at least half of the cores would be idle.

    Processing text costs far more than shuffling it. A table with at least one row group per two cores is returned
    unchanged, so the shuffle size is bounded by the size of the cluster.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if (
        size_bytes >= n_partitions // 2 * _ROW_GROUP_BYTES
        or len(df.inputFiles()) > n_partitions // 2
    ):
        return df
    return df.repartition(n_partitions)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and the `toxic` label (0 or 1) for the annotated documents."""
    return read_table(spark, data_dir, "labels").select("doc_id", "toxic")


def read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `item_id` and `text` for the benchmark items used to check the corpus for contamination."""
    return read_table(spark, data_dir, "benchmark").select("item_id", "text")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding` from the embeddings table."""
    return read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.

    Tokenizer files are read on the driver and shipped to the executors with the tasks.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
