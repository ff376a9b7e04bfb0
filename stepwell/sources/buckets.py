"""Versioned storage for large keyed tables, bucketed so that key lookups never shuffle the table."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.sources.batches import BatchTable
from stepwell.sources.files import Folder

ROWS_PER_BUCKET = 1_000_000

# Spark's limit on the bucket count. Once it is reached, buckets grow larger instead.
MAX_BUCKETS = 100_000

_BUCKET_COUNT_MARKER = "_buckets."


@dataclass(frozen=True, kw_only=True)
class BucketedTable(BatchTable):
    """A versioned table in Spark's bucketed layout. Each version's bucket count scales with its size."""

    key: str
    rows_per_bucket: int = ROWS_PER_BUCKET

    def store(self, batch_id: int, df: DataFrame, estimated_rows: int) -> None:
        """Write a version with one file per bucket, superseding any earlier write with the same batch id."""
        target_buckets = max(
            math.ceil(estimated_rows / self.rows_per_bucket),
            self.spark.sparkContext.defaultParallelism,
        )
        num_buckets = min(target_buckets, MAX_BUCKETS)
        write_id = self._new_write([batch_id])
        folder = Folder(self.spark, f"{self.path}/{write_id}/batch={batch_id}")
        bucketed_df = df.repartition(num_buckets, self.key).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        with _temp_external_table(self.spark) as table_name:
            bucketed_df.write.bucketBy(num_buckets, self.key).sortBy(
                self.key
            ).saveAsTable(table_name, self.fmt, path=folder.location())
        folder.mark(f"{_BUCKET_COUNT_MARKER}{num_buckets}")
        self._mark(write_id, batch_id)

    def matching(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `latest` whose key appears in `batch_df` (a left semi join).

        Buckets with none of the batch's keys are pruned, so the cost of a small batch is independent of table size.
        A large batch reads every bucket, and only its keys are shuffled.
        """
        latest_id = self.last_id(before)
        if latest_id is None:
            return self.read([])
        folder = Folder(self.spark, self.folders([latest_id])[latest_id])
        keys_df = batch_df.select(self.key)
        markers = [
            name for name in folder.names() if name.startswith(_BUCKET_COUNT_MARKER)
        ]
        if not markers:
            return self.read([latest_id]).join(keys_df, self.key, "left_semi")

        num_buckets = int(markers[0].removeprefix(_BUCKET_COUNT_MARKER))
        stored_df = self._read_bucketed(folder, num_buckets)
        bucket_ids = [
            str(row[0])
            for row in keys_df.select(self._bucket(num_buckets)).distinct().collect()
        ]
        if len(bucket_ids) < num_buckets:
            stored_df = stored_df.filter(
                f"bucket IN ({', '.join(bucket_ids) or 'NULL'})"
            )
        return stored_df.drop("bucket").join(keys_df, self.key, "left_semi")

    def _bucket(self, num_buckets: int) -> Column:
        """Compute the bucket id Spark assigns to a key. Storing it with each row enables Parquet data skipping."""
        return F.pmod(F.hash(self.key), F.lit(num_buckets))

    def _read_bucketed(self, folder: Folder, num_buckets: int) -> DataFrame:
        table_ddl = f"({self.schema}, bucket int) USING {self.fmt} CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS"
        with _temp_external_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} {table_ddl} LOCATION :folder",
                {"folder": folder.location()},
            )
            return self.spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires a catalog entry. Drop the table on exit, keeping its files."""
    table_name = f"stepwell_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
