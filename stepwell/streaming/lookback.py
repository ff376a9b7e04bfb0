"""Streaming version of the weekly extract: a full progress snapshot every Monday, computed over a lookback window.

An event cannot be retracted from a min or max aggregate. However, the runs that include an event are known when it
arrives, so it is merged immediately into the merchant's state row for each of those runs. A run's scheduled time is
the event time of its rows: once the arrival-time watermark passes it, Spark emits them and evicts them from state.
This is all a single JVM aggregation, so partial aggregation reduces hot keys before the shuffle.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import from_utc_ntz
from stepwell.funnel import Funnel
from stepwell.jobs.history import run_id, store_runs
from stepwell.operators.progress import (
    MEASURE_FIELDS,
    PROGRESS_SCHEMA,
    RUN_START_OFFSET,
    last_run_in_lookback,
    measure_columns,
    merge_measures,
    mondays_between,
    next_run_after,
    progress_columns,
)
from stepwell.settings import LOOKBACK_WEEKS
from stepwell.sources.batches import BatchTable
from stepwell.sources.files import Folder, empty_dataframe
from stepwell.streaming.base import StreamJob
from stepwell.workspace import materialize

STATE_KEYS = ("user_id", "run_date", "due")
WATERMARK_POLICY_KEY = "spark.sql.streaming.multipleWatermarkPolicy"


class LookbackProgress(StreamJob):
    """Publishes the progress table for each Monday from `first` through `last`, matching `compute_progress_by_run`.

    The text file `<path>/progress/CURRENT` points to the latest run's directory. The state has one row per merchant
    and *pending* run that includes one of its events: about `weeks` rows if it is active and none if it has expired.

    A run is published once the stream contains a row received `delay` after the run's scheduled time. It is then final:
    earlier rows that arrive afterwards count only toward pending runs. A job's schedule is fixed when it first starts.
    """

    multiplies_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        funnel: Funnel,
        first: dt.date,
        last: dt.date,
        weeks: int = LOOKBACK_WEEKS,
        delay: dt.timedelta = dt.timedelta(),
    ) -> None:
        super().__init__(spark, path)
        self._funnel = funnel
        self._run_dates = mondays_between(first, last)
        self._weeks = weeks
        self.max_disorder = delay
        self._runs = BatchTable(
            spark, f"{path}/progress", f"run_date date, {PROGRESS_SCHEMA}"
        )
        if not self._run_dates or weeks < 0:
            raise ValueError(
                "Give a period with at least one Monday, and a lookback that is not negative"
            )
        if spark.conf.get(WATERMARK_POLICY_KEY) != "min":
            raise ValueError(
                f"Leave {WATERMARK_POLICY_KEY} at min, or runs would be published before their time"
            )
        self.keep_settings(
            f"runs from {self._run_dates[0]} through {self._run_dates[-1]}, {weeks} weeks each"
        )

    def copes_with(self, earliest: dt.datetime, high_water_mark: dt.datetime) -> bool:
        """Return whether out-of-order rows can be accepted, which is true unless they predate a finalized run."""
        run_times = (
            dt.datetime.combine(run_date, dt.time()) + RUN_START_OFFSET
            for run_date in self._run_dates
        )
        return not any(
            earliest < run_time <= high_water_mark - self.max_disorder
            for run_time in run_times
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit each run's measures once it is due. Rows in no run share a null `user_id` and only mark the week."""
        next_run = next_run_after("received_ts")
        first_run = F.greatest(next_run, F.lit(self._run_dates[0]))
        last_run = F.least(
            last_run_in_lookback("event_ts", self._weeks), F.lit(self._run_dates[-1])
        )
        is_included = (
            F.isnotnull("step_order")
            & F.isnotnull("event_ts")
            & (first_run <= last_run)
        )
        events = stream.withColumn(
            "step_order", self._funnel.order_of_event("event_name")
        )
        run_days = F.explode_outer(
            F.when(
                is_included,
                F.sequence(F.unix_date(first_run), F.unix_date(last_run), F.lit(7)),
            )
        )
        measures = events.withColumn("day", run_days).select(
            F.expr("if(day IS NULL, NULL, user_id) AS user_id"),
            F.coalesce(F.date_from_unix_date("day"), next_run).alias("run_date"),
            *measure_columns(self._funnel),
        )
        due_ts = from_utc_ntz(
            F.col("run_date").cast("timestamp_ntz") + RUN_START_OFFSET
        )
        watermarked = measures.withColumn("due", due_ts).withWatermark(
            "due", "0 seconds"
        )

        # Spark uses the minimum of the two watermarks. Rows are due after they arrive, so that is the arrival-time one.
        arrivals = stream.select(from_utc_ntz("received_ts").alias("due"))
        arrivals = arrivals.withWatermark(
            "due", f"{self.max_disorder.total_seconds()} seconds"
        ).filter("due IS NULL")
        return merge_measures(
            watermarked.unionByName(arrivals, allowMissingColumns=True), STATE_KEYS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        due_measures = materialize(batch)
        due_dates = {
            row.run_date for row in due_measures.select("run_date").distinct().collect()
        }
        stored_ids = self._runs.batch_ids()
        elapsed_dates = [
            run_date
            for run_date in self._run_dates
            if due_dates and run_date <= max(due_dates)
        ]
        self._publish(
            due_measures,
            [
                run_date
                for run_date in elapsed_dates
                if run_date in due_dates or run_id(run_date) not in stored_ids
            ],
        )

    def finish(self) -> None:
        """Publish the pending runs from the current state. They are republished if the stream resumes."""
        pending_measures = materialize(self.state())
        stored_ids = self._runs.batch_ids()
        pending_dates = {
            row.run_date
            for row in pending_measures.select("run_date").distinct().collect()
        }
        self._publish(
            pending_measures,
            [
                day
                for day in self._run_dates
                if day in pending_dates or run_id(day) not in stored_ids
            ],
        )

    def state(self) -> DataFrame:
        """Return the contents of the state store: the measures per merchant and pending run."""
        if not Folder(self.spark, f"{self.checkpoint}/commits").names():
            return empty_dataframe(
                self.spark, f"user_id string, run_date date, {MEASURE_FIELDS}"
            )
        raw_state = self.spark.read.load(self.checkpoint, "statestore")
        typed_state = raw_state.withColumn(
            "value", F.col("value").cast(f"struct<{MEASURE_FIELDS}>")
        )
        return typed_state.select("key.user_id", "key.run_date", "value.*")

    def current(self) -> DataFrame:
        """Return the latest published run."""
        return self._runs.latest()

    def runs(self) -> DataFrame:
        """Return all published runs."""
        return self._runs.read()

    def _publish(self, measures: DataFrame, run_dates: Sequence[dt.date]) -> None:
        if run_dates:
            merchants = measures.filter("user_id IS NOT NULL")
            store_runs(
                self._runs,
                run_dates,
                merchants.select(
                    "run_date", "user_id", *progress_columns(self._funnel)
                ),
            )
        self._runs.point_to_latest()
