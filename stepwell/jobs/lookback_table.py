"""Weekly lookback extract, built from an incremental rollup that ingests each event log file once.

Min and max aggregates cannot retract an event, so a single row per merchant cannot support a sliding lookback window.
The window advances in whole weeks, however, so measures are stored as partial aggregates (*slices*), one per merchant,
event week and first run that can see the events. An extract merges the slices visible to its run and reads no raw events.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import week_start_date
from stepwell.funnel import Funnel
from stepwell.operators.population import with_totals
from stepwell.operators.progress import (
    MEASURE_FIELDS,
    extract_event_measures,
    merge_measures,
    next_run_after,
    progress_columns,
)
from stepwell.settings import LOOKBACK_WEEKS
from stepwell.sources.batches import BatchTable
from stepwell.sources.file_index import list_files, read_listed_files
from stepwell.sources.tables import EVENTS_SCHEMA
from stepwell.workspace import materialize

SLICE_KEYS = ("user_id", "event_week", "first_run")
SLICE_SCHEMA = f"user_id string, event_week date, first_run date, {MEASURE_FIELDS}"
MANIFEST_SCHEMA = (
    "path string, version bigint, load bigint, first_run date, last_week date"
)


class LookbackTable:
    """Stores the slices of each load and a manifest of ingested files. Supports only one writer per `path` at a time.

    A load is committed once its files are in the manifest, so an interrupted load is simply rerun. The table can be
    queried for any Monday and any lookback length, even after the source files have expired.
    """

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel) -> None:
        self._spark = spark
        self._path = path
        self._funnel = funnel
        self._slices = BatchTable(spark, f"{path}/slices", SLICE_SCHEMA)
        self._ledger = BatchTable(spark, f"{path}/files", MANIFEST_SCHEMA)

    def take_new_files(self, input_dir: str) -> int:
        """Ingest new Parquet files under `input_dir`, recursively, and return the number of files ingested.

        Events may be out of order or duplicated. A file's contribution cannot be retracted, so this raises before
        writing anything if a previously ingested file or the funnel's steps have changed.
        """
        version = F.xxhash64("version", F.lit(list(self._funnel.event_names)))
        files = list_files(self._spark, input_dir).withColumn("version", version)
        files = materialize(
            files.join(
                self._ledger.read().selectExpr("path", "version AS taken"),
                "path",
                "left",
            )
        )
        n_new, changed_path = files.selectExpr(
            "count_if(taken IS NULL)", "min(if(version != taken, path, NULL))"
        ).first()
        if changed_path:
            raise ValueError(
                f"{changed_path} or the steps have changed since {self._path} took it in; start a new table"
            )
        if n_new:
            self._load(files.filter("taken IS NULL").drop("taken"))
        return n_new

    def progress(self, run_date: dt.date, weeks: int = LOOKBACK_WEEKS) -> DataFrame:
        """Return each merchant's progress as of a Monday run, from events received by then and within the lookback.

        Loads with no data for that run are pruned.
        """
        if run_date.weekday() or weeks < 0:
            raise ValueError("Give a Monday, and a lookback that is not negative")
        window_start = run_date - dt.timedelta(weeks=weeks)
        is_visible = F.col("first_run") <= run_date
        loads = (
            self._ledger.read()
            .filter(is_visible & (F.col("last_week") >= window_start))
            .select("load")
            .distinct()
            .collect()
        )
        slices = self._slices.read(row.load for row in loads).filter(
            is_visible & (F.col("event_week") >= window_start)
        )
        return merge_measures(slices).select("user_id", *progress_columns(self._funnel))

    def _load(self, files: DataFrame) -> None:
        """Aggregate `files` into slices and commit them as one load.

        Client clock skew can keep a load in the lookback for a long time, so slices are sorted by week to let Parquet
        skip the old ones.
        """
        load_id = self._ledger.next_id()
        key_cols = {
            "event_week": week_start_date("event_ts"),
            "first_run": next_run_after("received_ts"),
        }
        measures = extract_event_measures(
            read_listed_files(files, EVENTS_SCHEMA).withColumns(key_cols),
            self._funnel,
            SLICE_KEYS,
        )
        self._slices.rewrite(
            load_id,
            merge_measures(measures, SLICE_KEYS).sortWithinPartitions("event_week"),
        )
        load_stats = (
            f"{load_id}L AS load",
            "min(first_run) AS first_run",
            "max(event_week) AS last_week",
        )
        self._ledger.commit(
            load_id,
            with_totals(files, self._slices.read([load_id]).selectExpr(*load_stats)),
        )
