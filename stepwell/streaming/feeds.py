"""Incremental loading of stream jobs from the tables in a data directory, which may gain files between runs.

Every run follows the same steps, regardless of file count: find the files that no earlier run has loaded, stage the
columns the job needs as waves in arrival order, and process one wave per micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import timestamp_ntz_literal
from stepwell.session import session_settings
from stepwell.sources.batches import BatchTable, CompactedLog
from stepwell.sources.files import Folder, empty_dataframe, read_files
from stepwell.sources.tables import SCHEMAS, table_path
from stepwell.streaming.base import StreamJob, read_file_stream
from stepwell.streaming.replay import DEFAULT_WAVES, ReplayHistory

# One row per source file: its table, a hash of its size and mtime, and its load's wave range and latest arrival time.
LOAD_SCHEMA = "source string, path string, version bigint, first_wave bigint, end_wave bigint, reached timestamp_ntz"

ROWS_PER_FILE = 250_000

# A staging task keeps one file open per wave, and falls back to sorting its rows by wave only at this limit.
MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class Feed:
    """A source table, its arrival timestamp column (`clock`), and the columns that the job reads.

    Files are read from the data directory unless `location` overrides it.
    """

    table: str
    clock: str
    columns: tuple[str, ...] = ("*",)
    location: str | None = None

    def only(self, *columns: str) -> "Feed":
        return replace(self, columns=(*columns, self.clock))

    def read(self, spark: SparkSession, paths: Sequence[str] = ()) -> DataFrame:
        schema = SCHEMAS[self.table]
        return (
            read_files(spark, list(paths), schema)
            if paths
            else empty_dataframe(spark, schema)
        ).select(*self.columns)


def run_feeds(
    job: StreamJob, data_dir: str, feeds: Sequence[Feed], waves: int = DEFAULT_WAVES
) -> None:
    """Resume any interrupted run, then process the files that are new to the job in `waves` batches.

    Files may be added, and old ones may expire. If an ingested file was modified or an entire table was replaced,
    the job cannot distinguish old rows from new ones, so this raises before anything is stored.
    """
    inbox = _StagingInbox(job, feeds)
    inbox.deliver(inbox.last_load)
    inbox.deliver(inbox.stage_new_files(data_dir, waves))


class _StagingInbox:
    """A job's staged waves and load manifest. Waves are committed only once their load is in the manifest."""

    def __init__(self, job: StreamJob, feeds: Sequence[Feed]) -> None:
        self._job = job
        self._spark = job.spark
        self._path = f"{job.path}/inbox"
        options = {"maxRecordsPerFile": ROWS_PER_FILE}
        self._waves = {
            feed: BatchTable(
                job.spark, f"{self._path}/{feed.table}", write_options=options
            )
            for feed in feeds
        }
        self._loads = CompactedLog(
            job.spark, f"{self._path}/loads", LOAD_SCHEMA, "path"
        )
        first_wave, end_wave = (
            self._loads.read().agg(F.max("first_wave"), F.max("end_wave")).first()
        )
        self.last_load = range(first_wave or 0, end_wave or 0)

    def stage_new_files(self, data_dir: str, count: int) -> range:
        """Stage the next load and return its range of waves, which is empty if there are no new files."""
        waves = range(self.last_load.stop, self.last_load.stop + count)
        new_files = {feed: self._new_files(feed, data_dir) for feed in self._waves}
        paths = {
            feed: [row.path for row in listing.collect()]
            for feed, listing in new_files.items()
        }
        if not any(paths.values()):
            return range(0)
        manifest_entries = []
        for feed, staging_table in self._waves.items():
            history = ReplayHistory(
                self._job.needed(feed.read(self._spark, paths[feed])), feed.clock, count
            )
            self._require_order(feed, history)
            with session_settings(
                self._spark,
                {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES},
            ):
                staging_table.put(
                    waves,
                    history.in_waves()
                    .withColumn("batch_id", F.col("wave") + waves.start)
                    .drop("wave"),
                )
            typed_table = replace(
                staging_table,
                schema=f"{feed.read(self._spark).schema.toDDL()}, batch_id int",
            )
            self._job.stage(waves, typed_table.read(waves))
            max_arrival = (
                timestamp_ntz_literal(history.last)
                if history.last
                else F.lit(None).cast("timestamp_ntz")
            )
            load_columns = {
                "first_wave": F.expr(f"{waves.start}L"),
                "end_wave": F.expr(f"{waves.stop}L"),
                "reached": max_arrival,
            }
            manifest_entries.append(new_files[feed].withColumns(load_columns))
        self._loads.append(reduce(DataFrame.union, manifest_entries))
        return waves

    def deliver(self, waves: range) -> None:
        """Run the job on each unfinished wave. The job's checkpoint tracks which files it has already read."""
        marker_dir = Folder(self._spark, f"{self._path}/delivered/{waves.start}")
        for wave in sorted(set(waves) - set(map(int, marker_dir.names()))):
            streams = [
                read_file_stream(
                    self._spark,
                    staging_table.folders([wave])[wave],
                    feed.read(self._spark).schema.toDDL(),
                )
                for feed, staging_table in self._waves.items()
            ]
            with session_settings(
                self._spark,
                self._tasks_by_rows(wave) if self._job.multiplies_rows else {},
            ):
                self._job.drain_wave(wave, *streams)
            marker_dir.mark(str(wave))

    def _tasks_by_rows(self, wave: int) -> dict[str, str | int]:
        """Return Spark settings for one task per staged file and at least one state partition per `ROWS_PER_FILE` rows.

        Spark fixes the number of state partitions at a job's first batch.
        """
        row_count = sum(
            replace(table, schema="batch_id int").read([wave]).count()
            for table in self._waves.values()
        )
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return {
            "spark.sql.files.openCostInBytes": self._spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            ),
            "spark.sql.shuffle.partitions": max(
                shuffle_partitions, row_count // ROWS_PER_FILE
            ),
        }

    def _covered(self, feed: Feed) -> DataFrame:
        return self._loads.read().filter(F.col("source") == feed.table)

    def _new_files(self, feed: Feed, data_dir: str) -> DataFrame:
        source_dir = feed.location or table_path(data_dir, feed.table)
        listing = self._spark.read.load(
            source_dir, "binaryFile", recursiveFileLookup=True
        )
        version = F.xxhash64("length", "modificationTime").alias("version")
        files = listing.select(F.lit(feed.table).alias("source"), "path", version)
        if not self.last_load:
            return files
        joined = files.join(
            self._covered(feed).selectExpr("path", "version AS covered"), "path", "full"
        )
        any_modified = "count_if(version != covered) > 0"
        all_replaced = "count(version) > 0 AND count(covered) > 0 AND count_if(version = covered) = 0"
        if joined.selectExpr(f"{any_modified} OR {all_replaced}").first()[0]:
            raise ValueError(
                f"{feed.table} was rewritten since the job at {self._job.path} read it; start a new job"
            )
        return joined.filter("covered IS NULL").select(*files.columns)

    def _require_order(self, feed: Feed, history: ReplayHistory) -> None:
        if self._job.max_disorder is None or not self.last_load or not history.first:
            return
        high_water_mark = self._covered(feed).agg(F.max("reached")).first()[0]
        if high_water_mark and not self._job.copes_with(history.first, high_water_mark):
            raise ValueError(
                f"New rows of {feed.table} date from {history.first}, but the job at {self._job.path} has already "
                f"reached {high_water_mark} and needs them in order; start a new job"
            )
