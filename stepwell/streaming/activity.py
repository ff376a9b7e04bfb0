"""Streaming weekly event counts."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import (
    EPOCH,
    timestamp_ntz_literal,
    microseconds_between,
    week_start_date,
)
from stepwell.operators.lookups import candidates
from stepwell.operators.population import with_totals
from stepwell.operators.quality import first_deliveries, is_late
from stepwell.sources.batches import BatchTable, CompactedLog, commit_in_parallel
from stepwell.streaming.base import StreamJob
from stepwell.workspace import materialize

ACTIVITY_KEYS = ("week_start", "event_name", "channel")
KEY_FIELDS = "week_start date, event_name string, channel string"
CELL_TYPE = f"struct<{KEY_FIELDS}, late boolean>"
COUNTED_SCHEMA = f"event_id bigint, received_ts timestamp_ntz, cell {CELL_TYPE}, replaces {CELL_TYPE}"
VOLUME_SCHEMA = f"{KEY_FIELDS}, n_deliveries bigint, n_late bigint"

# Windows are aligned to 1970-01-01, a Thursday, so this offset starts them on Monday.
WEEK_START_OFFSET = "4 days"


class WeeklyActivity(StreamJob):
    """Count events by event-time week, name and channel, deduplicated by earliest delivery, with late ones separate.

    A watermark does not work here: an event may be redelivered weeks later, and one client clock set a year ahead
    would close every real week. Streaming state would therefore grow without bound, so counted events are stored in
    a table sorted by ID, from which each batch reads only its own ID range. If an earlier delivery arrives after a
    later one, it replaces the later one in the counts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._counted = CompactedLog(
            spark, f"{path}/counted", COUNTED_SCHEMA, "event_id"
        )
        self._editions = BatchTable(
            spark, f"{path}/activity", f"{KEY_FIELDS}, n_events bigint, n_late bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        cell = F.struct(
            week_start_date("event_ts").alias("week_start"),
            "event_name",
            "channel",
            is_late().alias("late"),
        )
        return stream.select("event_id", "received_ts", cell.alias("cell"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = materialize(first_deliveries(batch).select(*batch.columns))
        counted = candidates(
            self._counted.read(before=batch_id), deduplicated, "event_id"
        ).select(*batch.columns)
        existing = first_deliveries(counted).selectExpr(
            "event_id", "received_ts AS counted_ts", "cell AS replaces"
        )
        upserts = deduplicated.join(existing, "event_id", "left").filter(
            "counted_ts IS NULL OR received_ts < counted_ts"
        )
        self._counted.commit(batch_id, upserts.drop("counted_ts"))

        cell_deltas = self._counted.batch(batch_id).selectExpr(
            "stack(2, cell, 1L, replaces, -1L) AS (cell, cnt)"
        )
        count_deltas = cell_deltas.filter("cell IS NOT NULL").selectExpr(
            *(f"cell.{key}" for key in ACTIVITY_KEYS),
            "if(cell.late, 0, cnt) AS n_events",
            "if(cell.late, cnt, 0) AS n_late",
        )
        combined = self._editions.latest(before=batch_id).unionByName(count_deltas)
        sums = (F.sum(name).alias(name) for name in ("n_events", "n_late"))
        self._editions.commit(
            batch_id,
            combined.groupBy(*ACTIVITY_KEYS).agg(*sums).filter("n_events + n_late > 0"),
        )

    def current(self) -> DataFrame:
        return self._editions.latest()


class WeeklyDeliveryVolume(StreamJob):
    """Count deliveries, including duplicates, by *arrival* week, and append each week once after it closes.

    Server-side arrival time is reliable enough for a watermark, so the only state is the counts of the open weeks.
    Published weeks are immutable. Deliveries that reach the stream after their week closes are counted in `stragglers`.
    """

    def __init__(
        self, spark: SparkSession, path: str, delay: dt.timedelta = dt.timedelta(days=1)
    ) -> None:
        super().__init__(spark, path)
        self._delay = delay
        self._weeks = CompactedLog(spark, f"{path}/weeks", VOLUME_SCHEMA, "week_start")
        self._arrivals = BatchTable(
            spark, f"{path}/arrivals", f"{VOLUME_SCHEMA}, received_ts timestamp_ntz"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the closed weekly windows with the individual deliveries. Only deliveries have a `received_ts`."""
        arrival_ts = F.timestamp_micros(
            microseconds_between(timestamp_ntz_literal(EPOCH), "received_ts")
        )
        volume_cols = {"n_deliveries": F.expr("1L"), "n_late": is_late().cast("bigint")}
        deliveries = stream.withColumns(
            {"week_start": week_start_date("received_ts"), **volume_cols}
        )
        weekly_counts = (
            deliveries.withColumn("arrived", arrival_ts)
            .withWatermark("arrived", f"{self._delay.total_seconds()} seconds")
            .groupBy(
                F.window("arrived", "7 days", startTime=WEEK_START_OFFSET),
                "event_name",
                "channel",
            )
            .agg(*_volume_aggregates())
        )
        week_start = F.expr("date_from_unix_date(unix_seconds(window.start) div 86400)")
        closed_weeks = weekly_counts.withColumn("week_start", week_start).drop("window")
        return closed_weeks.unionByName(
            deliveries.select(*closed_weeks.columns, "received_ts"),
            allowMissingColumns=True,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        max_received_ts = F.max("received_ts").alias("received_ts")
        # Streaming state advances only if the batch is evaluated, so materialize it even on a replay.
        totals = materialize(
            batch.groupBy(*ACTIVITY_KEYS, F.isnull("received_ts").alias("closed")).agg(
                *_volume_aggregates(), max_received_ts
            )
        )
        arrivals = self._arrivals.latest(before=batch_id).unionByName(
            totals.filter("NOT closed").drop("closed")
        )
        batches = {
            self._weeks: totals.filter("closed").drop("closed", "received_ts"),
            self._arrivals: arrivals.groupBy(*ACTIVITY_KEYS).agg(
                *_volume_aggregates(), max_received_ts
            ),
        }
        commit_in_parallel(batch_id, batches)

    def closed(self) -> DataFrame:
        """Return the closed weeks as originally published."""
        return self._weeks.read()

    def corrected(self) -> DataFrame:
        """Return the closed weeks, corrected to include deliveries that the watermark dropped."""
        arrivals = self._arrivals.latest()
        arrivals_with_now = with_totals(
            arrivals, arrivals.agg(F.max("received_ts").alias("now"))
        )
        closing_time = F.date_add("week_start", 7).cast("timestamp_ntz") + self._delay
        return arrivals_with_now.filter(closing_time <= F.col("now")).drop(
            "received_ts", "now"
        )

    def stragglers(self) -> DataFrame:
        """Return the counts of deliveries missing from the published weeks."""
        negated_published = self.closed().selectExpr(
            *ACTIVITY_KEYS, "-n_deliveries AS n_deliveries", "-n_late AS n_late"
        )
        return (
            self.corrected()
            .unionByName(negated_published)
            .groupBy(*ACTIVITY_KEYS)
            .agg(*_volume_aggregates())
            .filter("n_deliveries > 0")
        )


def _volume_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_deliveries", "n_late")]
