"""A file-skipping index for the event log.

Spark does not push `timestamp_ntz` filters down to Parquet, and a single skewed client clock would make a file's
min/max statistics useless anyway. The time range of each file's *step* events is therefore stored in a table. Spark's
readers take their paths on the driver, so the paths of the files to read are collected, but nothing else is.
"""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import timestamp_ntz_literal
from stepwell.funnel import Funnel
from stepwell.sources.batches import BatchTable
from stepwell.sources.files import empty_dataframe, escape_glob_path, read_files
from stepwell.sources.tables import EVENTS_SCHEMA
from stepwell.workspace import materialize

ENTRY_SCHEMA = (
    "path string, version bigint, n_rows bigint, received_date date, first_step_ts timestamp_ntz, "
    "last_step_ts timestamp_ntz"
)

# The index is committed after roughly this many new files, which limits the work lost to an interruption.
FILES_PER_PASS = 100_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's `path` and a `version` hash of its size and modification time."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS path", "xxhash64(length, modificationTime) AS version"
    )


def read_listed_files(files: DataFrame, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read only the given files, adding the source file's `path` to each row."""
    paths = [escape_glob_path(row.path) for row in files.select("path").collect()]
    if not paths:
        return empty_dataframe(files.sparkSession, f"{schema}, path string")
    return read_files(files.sparkSession, paths, schema, fmt).withColumn(
        "path", F.col("_metadata.file_path")
    )


class EventFileIndex:
    """A persistent index with one entry per Parquet or JSON event log file in `folder`, valid for any run date.

    Each entry holds the file's row count, its earliest received date, and the min and max timestamp of its step events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        funnel: Funnel,
        fmt: str = "parquet",
    ) -> None:
        if fmt not in ("parquet", "json"):
            raise ValueError(
                f"Only a log of Parquet or JSON files can be indexed, not one of the kind {fmt!r}"
            )
        self._spark = spark
        self._folder = folder
        self._funnel = funnel
        self._fmt = fmt
        self._editions = BatchTable(spark, path, ENTRY_SCHEMA)

    def refresh(self, files_per_pass: int = FILES_PER_PASS) -> int:
        """Index new and modified files, drop the entries of deleted files, and return the number of files read.

        Modifying a file invalidates its own entry; changing the funnel's step events invalidates every entry.
        """
        version = F.xxhash64("version", F.lit(sorted(self._funnel.event_names)))
        files = list_files(self._spark, self._folder).withColumns(
            {"version": version, "listed": F.lit(True)}
        )
        diff = materialize(files.join(self.entries(), ["path", "version"], "full"))
        n_new, n_stale = diff.selectExpr(
            "count_if(n_rows IS NULL)", "count_if(listed IS NULL)"
        ).first()
        entries = diff.filter("listed AND n_rows IS NOT NULL").drop("listed")
        n_passes = max(math.ceil(n_new / files_per_pass), int(n_stale > 0))
        for pass_idx in range(n_passes):
            new_files = diff.filter(
                f"n_rows IS NULL AND pmod(xxhash64(path), {n_passes}) = {pass_idx}"
            )
            self._editions.replace(
                entries.unionByName(self._measure(new_files.select("path", "version")))
            )
            entries = self.entries()
        return n_new

    def entries(self) -> DataFrame:
        """Return the index as of the last `refresh`, in `ENTRY_SCHEMA`."""
        return self._editions.latest()

    def step_events(self, since: dt.date) -> DataFrame:
        """Read step events from midnight of `since` on, with their file's `path`. Files that have none are skipped."""
        events = read_listed_files(
            self.entries().filter(
                F.col("last_step_ts") >= timestamp_ntz_literal(since)
            ),
            EVENTS_SCHEMA,
            self._fmt,
        )
        return events.filter(
            F.col("event_name").isin(self._funnel.event_names)
            & (F.col("event_ts") >= timestamp_ntz_literal(since))
        )

    def _measure(self, files: DataFrame) -> DataFrame:
        step_ts = F.when(
            F.col("event_name").isin(self._funnel.event_names), F.col("event_ts")
        )
        file_stats = (
            read_listed_files(files, EVENTS_SCHEMA, self._fmt)
            .groupBy("path")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("received_ts").cast("date").alias("received_date"),
                F.min(step_ts).alias("first_step_ts"),
                F.max(step_ts).alias("last_step_ts"),
            )
        )
        return files.join(file_stats, "path", "left").fillna(0, ["n_rows"])
