"""A persisted progress table, updated incrementally in weekly batches instead of being recomputed."""

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwell.functions.dates import EPOCH, week_start_date
from stepwell.funnel import Funnel
from stepwell.operators.lookups import candidates
from stepwell.operators.ordering import with_running_totals
from stepwell.operators.progress import (
    MEASURE_FIELDS,
    MEASURE_AGGREGATES,
    MERCHANT_SCHEMA,
    extract_event_measures,
    merge_measures,
    progress_columns,
    step_events,
)
from stepwell.sources.batches import BatchTable
from stepwell.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from stepwell.sources.file_index import list_files, read_listed_files
from stepwell.sources.files import Folder
from stepwell.sources.tables import EVENTS_SCHEMA
from stepwell.workspace import materialize

CHANGE_SCHEMA = f"{MERCHANT_SCHEMA}, previous struct<{MEASURE_FIELDS}>, change string, batch_id bigint"
CHANGE_TYPES = ("inserted", "updated", "unchanged")

SNAPSHOT_INTERVAL_WEEKS = 13

# Number of backlog weeks merged per scan of the stored table. Also bounds the work lost if the job is interrupted.
WEEKS_PER_WRITE = 8

_ALL_WEEKS = 2**31
_RESUME_AT = "RESUME_AT"


class ProgressTable:
    """Per-merchant measures, stored as a weekly change log plus a snapshot every `snapshot_every` weeks.

    A weekly batch stores only the affected merchants, each with its `previous` and new measures. A single write
    therefore updates both the table and its change log, and scales with the batch rather than the table. The batch
    id is the week's Monday in days since the epoch.

    Only snapshots hold the full table. They are bucketed by `user_id`, so a merge reads just the affected merchants'
    buckets and the few weeks of changes since, and never shuffles snapshot rows of other merchants.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        funnel: Funnel,
        snapshot_every: int = SNAPSHOT_INTERVAL_WEEKS,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self._funnel = funnel
        self._snapshot_every = snapshot_every
        self._changes = BatchTable(spark, f"{path}/changes", CHANGE_SCHEMA)
        self._snapshots = BucketedTable(
            spark,
            f"{path}/snapshots",
            MERCHANT_SCHEMA,
            key="user_id",
            rows_per_bucket=rows_per_bucket,
        )
        self._ledger = BatchTable(
            spark, f"{path}/files", "path string, version bigint, merged_before bigint"
        )
        self._folder = Folder(spark, path)
        self._new_row, self._old_row = (
            F.struct(*progress_columns(funnel, prefix)) for prefix in ("", "previous.")
        )

    def merge_files(
        self,
        input_dir: str,
        received_before: dt.date | None = None,
        weeks_per_write: int = WEEKS_PER_WRITE,
    ) -> None:
        """Merge the event log in `input_dir` like `merge_weeks`, reading only new, changed or partially merged files.

        A manifest tracks each file's high-water mark: the week before which it has been merged. Files may be added
        and may expire.
        """
        end_week = _exclusive_end_week(received_before)
        files = list_files(self._ledger.spark, input_dir).join(
            self._ledger.latest(), ["path", "version"], "left"
        )
        files = materialize(files.fillna(-_ALL_WEEKS, ["merged_before"]))
        pending_files = files.filter(F.col("merged_before") < end_week)
        start_week = pending_files.agg(F.min("merged_before")).first()[0]
        events = read_listed_files(pending_files, EVENTS_SCHEMA).filter(
            _arrival_week() >= F.lit(start_week)
        )
        for high_water_mark in self._merge(events, end_week, weeks_per_write):
            self._ledger.replace(
                files.withColumn(
                    "merged_before", F.greatest("merged_before", F.lit(high_water_mark))
                )
            )

    def merge_weeks(
        self,
        events: DataFrame,
        received_before: dt.date | None = None,
        weeks_per_write: int = WEEKS_PER_WRITE,
    ) -> None:
        """Merge `events` as one batch per arrival week, oldest first.

        Only new events are needed; replaying merged events is idempotent. A stored week that receives events is
        reprocessed against the preceding state, as are all later weeks. If `received_before` is set, only weeks that
        ended by that date are merged.
        """
        for _ in self._merge(
            events, _exclusive_end_week(received_before), weeks_per_write
        ):
            pass

    def read(self) -> DataFrame:
        """Return every merchant's progress as of the last merged week."""
        return merge_measures(self._stored(self._changes.next_id())).select(
            "user_id", *progress_columns(self._funnel)
        )

    def weekly_log(self) -> DataFrame:
        """Return weekly counts of inserted, updated and unchanged merchants, with the table's running totals."""
        last_step = self._funnel.last
        changes = self._changes.read().withColumn(
            "batch_week", F.date_from_unix_date("batch_id")
        )
        weekly_counts = changes.groupBy("batch_week").agg(
            *(
                F.expr(f"count_if(change = '{change}') AS n_{change}")
                for change in CHANGE_TYPES
            ),
            F.expr(
                f"count_if(steps_completed = {last_step}) - count_if(previous.steps_completed = {last_step}) AS launches"
            ),
        )
        totals = {"n_stored": "n_inserted", "n_activated": "launches"}
        return with_running_totals(
            materialize(weekly_counts), "batch_week", totals
        ).drop("launches")

    def _merge(
        self, events: DataFrame, end_week: int, weeks_per_write: int
    ) -> Iterator[int]:
        """Merge events received before `end_week`, yielding the exclusive high-water mark week after each write."""
        arrivals = step_events(events, self._funnel).withColumn(
            "batch_id", _arrival_week()
        )
        keys = ("user_id", "batch_id")
        measures = extract_event_measures(
            arrivals.filter(F.col("batch_id") < end_week), self._funnel, keys
        )
        updates = materialize(merge_measures(measures, keys))
        weeks = self._due_weeks(
            [row.batch_id for row in updates.select("batch_id").distinct().collect()]
        )
        for start in range(0, len(weeks), weeks_per_write):
            chunk = weeks[start : start + weeks_per_write]
            remaining = weeks[start + weeks_per_write :]
            self._folder.replace_text(_RESUME_AT, str(chunk[0]))
            existing = self._changes.read(chunk).select(*updates.columns)
            batches = merge_measures(
                updates.filter(F.col("batch_id").isin(chunk)).union(existing), keys
            )
            self._changes.put(
                chunk, self._merged_with_stored(materialize(batches), chunk[0])
            )
            self._take_snapshots(chunk)
            self._folder.replace_text(
                _RESUME_AT, str(remaining[0]) if remaining else ""
            )
            if remaining:
                yield min(remaining[0], end_week)
        yield end_week

    def _due_weeks(self, incoming_weeks: list[int]) -> list[int]:
        """Return all weeks starting from the earliest that has new events or was left stale by an interrupted merge."""
        resume_at = self._folder.read_text(_RESUME_AT)
        first_week = min([*incoming_weeks, int(resume_at or _ALL_WEEKS)])
        return sorted(
            week
            for week in {*self._changes.batch_ids(), *incoming_weeks}
            if week >= first_week
        )

    def _merged_with_stored(self, batches: DataFrame, first_week: int) -> DataFrame:
        """Build change log rows by merging each row of `batches` (one per merchant and batch) with its prior state."""
        recent_changes = candidates(self._recent(first_week), batches, "user_id")
        prior_state = self._snapshots.matching(batches, first_week).unionByName(
            recent_changes
        )
        user_window = Window.partitionBy("user_id").orderBy(
            F.asc_nulls_first("batch_id")
        )

        def running_measures(frame_end: int) -> list[Column]:
            frame = user_window.rowsBetween(Window.unboundedPreceding, frame_end)
            return [
                agg_fn(name).over(frame).alias(name)
                for name, agg_fn in MEASURE_AGGREGATES.items()
            ]

        change_type = F.when(F.isnull("previous.first_ts"), "inserted").when(
            self._new_row == self._old_row, "unchanged"
        )
        return (
            prior_state.unionByName(batches, allowMissingColumns=True)
            .select(
                "user_id",
                *running_measures(0),
                F.struct(*running_measures(-1)).alias("previous"),
                "batch_id",
            )
            .filter("batch_id IS NOT NULL")
            .withColumn("change", change_type.otherwise("updated"))
        )

    def _take_snapshots(self, merged_weeks: list[int]) -> None:
        """Rebuild the snapshots of reprocessed weeks, and take a new snapshot if one is due."""
        for week in self._snapshots.folders(merged_weeks):
            self._snapshot(week)
        if len(self._since_snapshot(merged_weeks[-1] + 1)) >= self._snapshot_every:
            self._snapshot(merged_weeks[-1])

    def _snapshot(self, week: int) -> None:
        prior_state = self._stored(week)
        versions = prior_state.union(
            self._changes.read([week]).select(*prior_state.columns)
        )
        self._snapshots.store(week, merge_measures(versions), versions.count())

    def _since_snapshot(self, end_week: int) -> list[int]:
        snapshot_id = self._snapshots.last_id(end_week)
        return [
            week
            for week in self._changes.batch_ids()
            if week < end_week and (snapshot_id is None or week > snapshot_id)
        ]

    def _recent(self, end_week: int) -> DataFrame:
        return self._changes.read(self._since_snapshot(end_week)).select(
            "user_id", *MEASURE_AGGREGATES
        )

    def _stored(self, end_week: int) -> DataFrame:
        """Return all row versions from the last snapshot until `end_week`, exclusive. Merge them for the latest state."""
        return self._snapshots.latest(end_week).unionByName(self._recent(end_week))


def _arrival_week() -> Column:
    return F.unix_date(week_start_date("received_ts")).cast("bigint")


def _exclusive_end_week(received_before: dt.date | None) -> int:
    """Return the id of the first week that had not ended by `received_before`."""
    return (
        (received_before - EPOCH).days - received_before.weekday()
        if received_before
        else _ALL_WEEKS
    )
