"""Weekly distinct event counts from a stream that keeps only the last day's ids in its deduplication state."""

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import from_utc_ntz, week_start_date
from stepwell.operators.population import with_totals
from stepwell.operators.quality import LATE_EVENT_THRESHOLD
from stepwell.sources.batches import BatchTable, CompactedLog, commit_in_parallel
from stepwell.streaming.activity import KEY_FIELDS, ACTIVITY_KEYS, WEEK_START_OFFSET
from stepwell.streaming.base import StreamJob
from stepwell.workspace import materialize

# Maximum time by which a client's clock may be ahead of the server's for its timestamps to be accepted.
MAX_CLOCK_SKEW = dt.timedelta(hours=1)

DELIVERY_STATUSES = ("timely", "late", "ahead")
DELIVERY_SCHEMA = (
    f"{KEY_FIELDS}, n_timely bigint, n_late bigint, n_ahead bigint, happened timestamp"
)


class WeeklyDistinctEvents(StreamJob):
    """Appends distinct event counts per event-time week, name and channel, once each week's window closes.

    Only *timely* deliveries count: those received at most `late_after` after their `event_ts` and at most `max_ahead`
    before it. Clock skew therefore cannot close a week early, and an id stays in state only for these two intervals
    plus `delay`, the tolerance for out-of-order batches. Deliveries are deduplicated on id, time, name and channel.
    `WeeklyActivity` also detects duplicates that are weeks apart, but has to retain every id to do so.

    All other deliveries are counted on arrival as late or ahead, without deduplication. A timely delivery that reaches
    the stream after the watermark has passed it counts as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after: dt.timedelta = LATE_EVENT_THRESHOLD,
        max_ahead: dt.timedelta = MAX_CLOCK_SKEW,
        delay: dt.timedelta = dt.timedelta(),
    ) -> None:
        super().__init__(spark, path)
        self._late_after = late_after
        self._max_ahead = max_ahead
        # Add one second because Spark drops rows that fall exactly on the watermark.
        self._horizon = late_after + max_ahead + delay + dt.timedelta(seconds=1)
        self._weeks = CompactedLog(
            spark, f"{path}/weeks", f"{KEY_FIELDS}, n_events bigint", "week_start"
        )
        self._deliveries = BatchTable(spark, f"{path}/deliveries", DELIVERY_SCHEMA)
        self.keep_settings(
            f"late after {late_after}, ahead by {max_ahead}, delay {delay}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the union of closed weekly counts and all deliveries. Only delivery rows have a non-null `kind`."""
        status = F.when(
            F.col("received_ts") > F.col("event_ts") + self._late_after, "late"
        )
        status = status.when(
            F.col("event_ts") > F.col("received_ts") + self._max_ahead, "ahead"
        ).otherwise("timely")
        deliveries = stream.withColumns(
            {"kind": status, "week_start": week_start_date("event_ts")}
        )
        timely = deliveries.filter("kind = 'timely'").select(
            "event_id", "event_ts", "event_name", "channel"
        )
        weekly_counts = (
            timely.mapInArrow(_deduplicate_batches, timely.schema)
            .withColumns(
                {
                    "happened": from_utc_ntz("event_ts"),
                    "content": F.xxhash64("event_ts", "event_name", "channel"),
                }
            )
            .withWatermark("happened", f"{self._horizon.total_seconds()} seconds")
            .dropDuplicatesWithinWatermark(["event_id", "content"])
            .groupBy(
                F.window("happened", "7 days", startTime=WEEK_START_OFFSET),
                "event_name",
                "channel",
            )
            .agg(F.count("*").alias("n_events"))
        )
        closed_weeks = weekly_counts.withColumn(
            "week_start",
            F.expr("date_from_unix_date(unix_seconds(window.start) div 86400)"),
        )
        passthrough = deliveries.select(
            *ACTIVITY_KEYS, "kind", from_utc_ntz("event_ts").alias("happened")
        )
        return closed_weeks.drop("window").unionByName(
            passthrough, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Spark filters late rows using the watermark from the start of the previous batch.
        watermark_micros = (
            self._deliveries.latest(before=batch_id - 1)
            .agg(F.unix_micros(self._watermark()))
            .first()[0]
        )
        is_dropped = (F.col("kind") == "timely") & (
            F.unix_micros("happened") <= F.lit(watermark_micros)
        )
        classified = batch.withColumn(
            "kind", F.when(is_dropped, "late").otherwise(F.col("kind"))
        )
        status_counts = (
            F.count_if(F.col("kind") == status).alias(f"n_{status}")
            for status in DELIVERY_STATUSES
        )
        max_event_time = F.expr("max(if(kind = 'timely', happened, NULL)) AS happened")
        # Streaming state advances only when the batch is evaluated, so force evaluation on a replay too.
        totals = materialize(
            classified.groupBy(*ACTIVITY_KEYS).agg(
                *status_counts, max_event_time, F.sum("n_events").alias("n_events")
            )
        )
        deliveries = self._deliveries.latest(before=batch_id).unionByName(
            totals.drop("n_events")
        )
        outputs = {
            self._weeks: totals.filter("n_events IS NOT NULL").select(
                *ACTIVITY_KEYS, "n_events"
            ),
            self._deliveries: deliveries.groupBy(*ACTIVITY_KEYS).agg(
                *_sums(*DELIVERY_STATUSES), F.max("happened").alias("happened")
            ),
        }
        commit_in_parallel(batch_id, outputs)

    def closed(self) -> DataFrame:
        """Return the published weekly counts, which are immutable."""
        return self._weeks.read()

    def reconciled(self) -> DataFrame:
        """Return each closed week's deliveries so far, counted as distinct events, duplicates, late or ahead."""
        deliveries = self._deliveries.latest()
        combined = deliveries.unionByName(self.closed(), allowMissingColumns=True)
        totals = combined.groupBy(*ACTIVITY_KEYS).agg(
            *_sums("events", *DELIVERY_STATUSES)
        )
        with_watermark = with_totals(
            totals, deliveries.agg(self._watermark().alias("watermark"))
        )
        closed_weeks = with_watermark.filter(
            from_utc_ntz(F.date_add("week_start", 7).cast("timestamp_ntz"))
            <= F.col("watermark")
        )
        return closed_weeks.selectExpr(
            *ACTIVITY_KEYS,
            "n_events",
            "n_timely - n_events AS n_repeats",
            "n_late",
            "n_ahead",
        )

    def _watermark(self) -> Column:
        return F.timestamp_millis(
            F.unix_millis(F.max("happened"))
            - self._horizon // dt.timedelta(milliseconds=1)
        )


def _sums(*names: str) -> list[Column]:
    return [F.expr(f"coalesce(sum(n_{name}), 0) AS n_{name}") for name in names]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew, since Spark shuffles all rows by id before dropping duplicates."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
