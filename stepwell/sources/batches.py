"""File-backed tables with atomic commits. A write never deletes or modifies an existing data file."""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stepwell.sources.files import Folder, empty_dataframe, read_files, writer
from stepwell.workspace import run_concurrently

# Commit markers are sharded by batch id, so looking up one batch lists only the markers in its shard.
BATCHES_PER_SHELF = 1000

# Text file holding the directory of a published table's current version, relative to the table path.
POINTER_FILE = "CURRENT"

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job starts replacing a table while this job is replacing it."""


@dataclass(frozen=True)
class BatchTable:
    """A table of numbered batches, used as a log (see `read`) or as successive versions (see `latest`).

    Each write goes to a new directory, `<path>/<write_id>/batch=<id>`, and is committed once the empty marker file
    `<path>/_done/<shard>/<write_id>.<id>` exists, so an interrupted write is never read. A log supports only one
    writer at a time. Versions are protected against concurrent writers.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    fmt: str = "parquet"
    write_options: Mapping[str, str | int] = field(default_factory=dict, compare=False)

    def folders(self, batch_ids: Iterable[int] | None = None) -> dict[int, str]:
        """Return the directory of each committed batch in batch order, optionally limited to `batch_ids`."""
        requested_ids = None if batch_ids is None else set(batch_ids)
        shards = (
            self._shelves()
            if requested_ids is None
            else sorted({batch_id // BATCHES_PER_SHELF for batch_id in requested_ids})
        )
        return {
            batch_id: f"{self.path}/{write_id}/batch={batch_id}"
            for shard in shards
            for batch_id, write_id in sorted(self._writes(shard).items())
            if requested_ids is None or batch_id in requested_ids
        }

    def batch_ids(self) -> list[int]:
        return list(self.folders())

    def last_id(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id, considering only ids below `before` if given."""
        for shard in reversed(self._shelves()):
            if candidate_ids := [
                batch_id
                for batch_id in self._writes(shard)
                if before is None or batch_id < before
            ]:
                return max(candidate_ids)
        return None

    def next_id(self) -> int:
        latest_id = self.last_id()
        return 0 if latest_id is None else latest_id + 1

    def has(self, batch_id: int) -> bool:
        return bool(self.folders([batch_id]))

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch idempotently, skipping it if it is already committed."""
        if not self.has(batch_id):
            self.rewrite(batch_id, rows)

    def rewrite(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch, superseding any earlier write with the same batch id."""
        write_id = self._new_write([batch_id])
        self._writer(rows).save(f"{self.path}/{write_id}/batch={batch_id}")
        self._mark(write_id, batch_id)

    def put(self, batch_ids: Iterable[int], rows: DataFrame) -> None:
        """Add or replace several batches in a single write, partitioning the rows by their `batch_id` column."""
        batch_ids = sorted(batch_ids)
        write_id = self._new_write(batch_ids)
        self._writer(rows.withColumn("batch", F.col("batch_id"))).partitionBy(
            "batch"
        ).save(f"{self.path}/{write_id}")
        for batch_id in batch_ids:
            Folder(self.spark, f"{self.path}/{write_id}/batch={batch_id}").create()
            self._mark(write_id, batch_id)

    def replace(self, rows: DataFrame, check: Callable[[], None] | None = None) -> None:
        """Commit a new version. `check` runs after the rows are written and can abort the commit by raising.

        Uses optimistic concurrency control. A writer first creates its directory, whose name sorts after all existing
        ones. If a later one exists after writing, it raises `ConcurrentWriteError` without committing. A slow job
        therefore cannot overwrite a newer job's data, and a crashed job leaves no stale lock.
        """
        write_id = _next_write_id(self._begun_writes())
        Folder(self.spark, f"{self.path}/{write_id}").create()
        version = self.next_id()
        self._writer(rows).save(f"{self.path}/{write_id}/batch={version}")
        if check:
            check()
        if max(self._begun_writes()) != write_id:
            raise ConcurrentWriteError(
                f"Another job has begun to replace {self.path}, so this edition is not published"
            )
        self._mark(write_id, version)

    def point_to_latest(self) -> None:
        """Write the latest batch's directory to `POINTER_FILE`, repeating if a newer batch commits in the meantime."""
        pointer_target = None
        while (latest_id := self.last_id()) is not None and (
            latest_path := self.folders([latest_id])[latest_id]
        ) != pointer_target:
            Folder(self.spark, self.path).replace_text(
                POINTER_FILE, latest_path.removeprefix(f"{self.path}/") + "\n"
            )
            pointer_target = latest_path

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches. Return an empty DataFrame if the table does not exist yet."""
        paths = list(self.folders(batch_ids).values())
        return (
            read_files(self.spark, paths, self.schema, self.fmt)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the batch at `last_id`. With `before`, a replayed batch sees the same version as on its first run."""
        latest_id = self.last_id(before)
        return self.read([] if latest_id is None else [latest_id])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return writer(rows, self.fmt).options(**self.write_options)

    def _shelves(self) -> list[int]:
        return sorted(map(int, Folder(self.spark, f"{self.path}/_done").names()))

    def _writes(self, shard: int) -> dict[int, str]:
        """Map each batch id in a shard to its latest committed write id."""
        markers = Folder(self.spark, f"{self.path}/_done/{shard}").names()
        return {
            int(batch_id): write_id
            for write_id, batch_id in (name.split(".") for name in markers)
        }

    def _mark(self, write_id: str, batch_id: int) -> None:
        Folder(self.spark, f"{self.path}/_done/{batch_id // BATCHES_PER_SHELF}").mark(
            f"{write_id}.{batch_id}"
        )

    def _new_write(self, batch_ids: Iterable[int]) -> str:
        """Generate a unique write id that sorts after all committed writes in these batches' shards."""
        shards = {batch_id // BATCHES_PER_SHELF for batch_id in batch_ids}
        return _next_write_id(
            write_id for shard in shards for write_id in self._writes(shard).values()
        )

    def _begun_writes(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if re.fullmatch(r"\d{8}-[0-9a-f]{8}", name)
        ]


def _next_write_id(write_ids: Iterable[str]) -> str:
    max_sequence = max(
        (int(write_id.partition("-")[0]) for write_id in write_ids), default=0
    )
    return f"{max_sequence + 1:08}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class CompactedLog:
    """A log of streaming batches 0, 1, 2, ..., compacted so that reads open only a few directories as it grows.

    Every `fan_in` batches are merged into a segment, every `fan_in` segments into a larger one, and so on, so each
    row is rewritten once per level. Segments are sorted by `key` to enable data skipping on lookups.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8

    def has(self, batch_id: int) -> bool:
        return self._level(0).has(batch_id)

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch and any segments it completes, skipping those that are already committed."""
        self._level(0).commit(batch_id, rows)
        self._compact(batch_id + 1)

    def append(self, rows: DataFrame) -> None:
        """Append the next batch, after completing any interrupted compaction."""
        count = self._level(0).next_id()
        self._compact(count)
        self.commit(count, rows)

    def batch(self, batch_id: int) -> DataFrame:
        return self._level(0).read([batch_id])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with ids below `before`, using the largest committed segments."""
        count = self._level(0).next_id() if before is None else before
        segment_sizes = [
            segment_size
            for level in range(count.bit_length())
            if (segment_size := self.fan_in**level) <= count
        ]
        paths, batches_covered = [], 0
        for level, segment_size in reversed(list(enumerate(segment_sizes))):
            segments = self._level(level).folders(
                range(batches_covered // segment_size, count // segment_size)
            )
            paths += segments.values()
            batches_covered = (
                (max(segments) + 1) * segment_size if segments else batches_covered
            )
        return (
            read_files(self.spark, paths, self.schema)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def _compact(self, count: int) -> None:
        """Write each segment whose last batch is `count - 1`."""
        level = 0
        while count and count % self.fan_in == 0:
            segment_df = self._level(level).read(range(count - self.fan_in, count))
            level, count = level + 1, count // self.fan_in
            self._level(level).commit(
                count - 1,
                (self.merge(segment_df) if self.merge else segment_df).orderBy(
                    self.key
                ),
            )

    def _level(self, level: int) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/level{level}", self.schema)


def commit_in_parallel(
    batch_id: int, batches: Mapping[BatchTable | CompactedLog, DataFrame]
) -> None:
    """Commit one batch to several tables concurrently. No DataFrame may depend on another of these commits."""
    run_concurrently(
        next(iter(batches)).spark,
        (partial(table.commit, batch_id, rows) for table, rows in batches.items()),
    )


def publish(
    rows: DataFrame,
    out: str,
    name: str,
    fmt: str = "parquet",
    check: Callable[[], None] | None = None,
) -> DataFrame:
    """Replace the table `<out>/<name>` with `rows` using `BatchTable.replace`, and read back the published data.

    The switch is atomic even if the job fails: readers see the previous version until the new one is complete, then
    only the new one. They locate it with `published_path`, or without this library via `<out>/<name>/CURRENT`.
    """
    table = BatchTable(rows.sparkSession, f"{out}/{name}", rows.schema.toDDL(), fmt)
    table.replace(rows, check)
    table.point_to_latest()
    path = published_path(rows.sparkSession, out, name)
    log.info("Published %s at %s", name, path)
    return read_files(table.spark, path, table.schema, fmt)


def publish_all(
    tables: Mapping[str, DataFrame], out: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Publish independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                (
                    partial(publish, rows, out, name, fmt)
                    for name, rows in tables.items()
                ),
            ),
        )
    )


def published_path(spark: SparkSession, out: str, name: str) -> str:
    """Return the directory containing the data files of a published table's current version."""
    table = BatchTable(spark, f"{out}/{name}")
    version = table.last_id()
    if version is None:
        raise FileNotFoundError(f"No table {name} has been published in {out}")
    return table.folders([version])[version]


def resolve_published_path(spark: SparkSession, out: str, name: str) -> str:
    """Resolve a published table's directory from its pointer file, as an external reader would."""
    relative_path = Folder(spark, f"{out}/{name}").read_text(POINTER_FILE)
    if relative_path is None:
        raise FileNotFoundError(f"No table {name} has been published in {out}")
    return f"{out}/{name}/{relative_path.strip()}"
