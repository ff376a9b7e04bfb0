"""Merchant progress, funnels and spike alerts, updated incrementally from the event stream.

Progress consists of min and max aggregates, so late events always count and no watermark is needed. The aggregates
live in Spark's state store, where a batch updates only its own merchants, regardless of the total state size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import week_start_date
from stepwell.funnel import Funnel
from stepwell.operators.funnels import build_funnel_table
from stepwell.operators.lookups import candidates
from stepwell.operators.population import counts, preaggregate
from stepwell.operators.progress import (
    MERCHANT_SCHEMA,
    extract_event_measures,
    merge_measures,
    progress_columns,
    step_events,
)
from stepwell.operators.spikes import detect_batch_spikes
from stepwell.sources.batches import BatchTable, CompactedLog, commit_in_parallel
from stepwell.sources.files import Folder
from stepwell.streaming.base import StreamJob
from stepwell.workspace import materialize

COUNT_KEYS = ("channel", "week", "steps_completed", "activated")
COUNT_SCHEMA = (
    "channel string, week date, steps_completed int, activated int, cnt bigint"
)
FUNNEL_SCHEMA = "channel string, step_order int, step_key string, n bigint, reached bigint, pct double"
ALERT_SCHEMA = "channel string, cohort_week date, from_rate double, to_rate double, direction string, status string"
COHORT_SCHEMA = "user_id string, channel string, week date"

# Name of the text file that stores the id and timestamp of a job's last batch.
CLOCK = "CLOCK"


class FunnelStream(StreamJob):
    """Base class for jobs that read only a funnel's step events."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel) -> None:
        super().__init__(spark, path)
        self.funnel = funnel

    def needed(self, df: DataFrame) -> DataFrame:
        return step_events(df, self.funnel).drop("step_order")


class ProgressStream(FunnelStream):
    """Maintains a progress table that is readable after every batch. Each batch writes the merchants it updates."""

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel) -> None:
        super().__init__(spark, path, funnel)
        self._merchants = CompactedLog(
            spark, f"{path}/progress", MERCHANT_SCHEMA, "user_id", merge_measures
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return merge_measures(extract_event_measures(stream, self.funnel))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._merchants.has(batch_id):
            _advance_state(batch)
        self._merchants.commit(batch_id, batch)

    def current(self) -> DataFrame:
        return merge_measures(self._merchants.read()).select(
            "user_id", *progress_columns(self.funnel)
        )


class CohortStream(FunnelStream):
    """Maintains merchant counts by channel, week and step.

    When a merchant changes, its old count is decremented and its new one incremented, so outputs derived from the
    counts never rescan the merchants. A streaming aggregation does not expose a merchant's previous values, so every
    event is tagged with its batch timestamp, and the state records when each value was first seen.

    This yields the previous step and the initial cohort (channel and week). Only the few merchants that leave their
    initial cohort are stored in a table, and only those that change cohort in a batch are looked up there.
    """

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel) -> None:
        super().__init__(spark, path, funnel)
        self.counts = BatchTable(spark, f"{path}/counts", COUNT_SCHEMA)
        self._moves = CompactedLog(
            spark, f"{path}/moves", COHORT_SCHEMA, "user_id", _get_latest_cohorts
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        time_columns = {
            "week": week_start_date("event_ts"),
            "stamp": F.unix_millis(F.current_timestamp()),
        }
        steps = range(1, self.funnel.last + 1)
        merchants = (
            step_events(stream, self.funnel)
            .withColumns(time_columns)
            .groupBy("user_id")
            .agg(
                F.expr("max(stamp) AS now"),
                F.expr("max(struct(channel, -stamp AS age)) AS top_channel"),
                F.expr("min(struct(week, stamp)) AS least_week"),
                F.expr("max(struct(-stamp AS age, channel)) AS first_channel"),
                F.expr("min(struct(stamp, week)) AS first_week"),
                *(
                    F.expr(f"min(if(step_order = {step}, stamp, NULL)) AS step{step}")
                    for step in steps
                ),
            )
        )

        def get_highest_step(time_condition: str) -> Column:
            return F.coalesce(
                *(
                    F.when(F.expr(f"step{step} {time_condition}"), step)
                    for step in reversed(steps)
                )
            )

        return merchants.select(
            "user_id",
            "now",
            "top_channel.channel",
            "least_week.week",
            F.struct("first_channel.channel", "first_week.week").alias("first_cohort"),
            F.expr(
                "first_week.stamp < now AND now IN (-top_channel.age, least_week.stamp) AS moves"
            ),
            get_highest_step("<= now").alias("steps"),
            get_highest_step("< now").alias("old_steps"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        batch_time, n_reassigned = updates.agg(
            F.min("now"), F.count_if("moves")
        ).first()
        self._require_later_time(batch_id, batch_time)
        reassigned = updates.filter("moves")
        retractions = updates.filter("NOT moves").select("channel", "week", "old_steps")
        if n_reassigned:
            cohort_history = candidates(
                self._moves.read(before=batch_id), reassigned, "user_id"
            )
            old_cohorts = _get_latest_cohorts(
                reassigned.select("user_id", "first_cohort.*").unionByName(
                    cohort_history
                )
            )
            retractions = retractions.union(
                reassigned.select("user_id", "old_steps")
                .join(old_cohorts, "user_id")
                .select(*retractions.columns)
            )
        deltas = self._entries(updates, "steps", 1).union(
            self._entries(retractions, "old_steps", -1)
        )
        totals = preaggregate(
            self.counts.latest(before=batch_id).unionByName(deltas), *COUNT_KEYS
        ).filter("cnt > 0")
        commit_in_parallel(
            batch_id,
            {
                self.counts: totals,
                self._moves: reassigned.select("user_id", "channel", "week"),
            },
        )

    def _entries(self, merchants: DataFrame, steps_col: str, weight: int) -> DataFrame:
        eligible = merchants.filter(f"channel IS NOT NULL AND {steps_col} IS NOT NULL")
        activated = f"int({steps_col} = {self.funnel.last}) AS activated"
        return eligible.selectExpr(
            "channel",
            "week",
            f"{steps_col} AS steps_completed",
            activated,
            f"{weight}L AS cnt",
        )

    def _require_later_time(self, batch_id: int, batch_time: int | None) -> None:
        """Raise if a new batch's timestamp has not advanced, since old and new events would be confused.

        Replayed batches are exempt because Spark reuses their original timestamp.
        """
        if batch_time is None:
            return
        folder = Folder(self.spark, self.path)
        last_id, last_time = map(int, (folder.read_text(CLOCK) or "-1 0").split())
        if last_id < batch_id and batch_time <= last_time:
            raise ValueError(
                f"The clock was set back since the last batch of the job at {self.path}; start a new job"
            )
        folder.replace_text(CLOCK, f"{batch_id} {batch_time}")


class LiveFunnel(CohortStream):
    """Publishes every channel's funnel after each batch."""

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel) -> None:
        super().__init__(spark, path, funnel)
        self._editions = BatchTable(spark, f"{path}/funnel", FUNNEL_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        channel_counts = counts(self.counts.read([batch_id]), ["channel"], self.funnel)
        self._editions.commit(
            batch_id,
            build_funnel_table(channel_counts, self.funnel).drop(
                "step_label", "pct_batch"
            ),
        )

    def current(self) -> DataFrame:
        return self._editions.latest()


class SpikeAlerts(CohortStream):
    """Publishes the spike alerts after each batch, each with a `status`: raised, updated, unchanged or withdrawn."""

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel) -> None:
        super().__init__(spark, path, funnel)
        self.alerts = BatchTable(spark, f"{path}/alerts", ALERT_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        join_keys = ["channel", "cohort_week"]
        metrics = F.struct("from_rate", "to_rate", "direction")
        detected = detect_batch_spikes(self.counts.read([batch_id])).select(
            *join_keys, metrics.alias("new")
        )
        active = self.standing(before=batch_id).select(*join_keys, metrics.alias("old"))
        status = """CASE WHEN old IS NULL THEN 'raised' WHEN new IS NULL THEN 'withdrawn'
                         WHEN new = old THEN 'unchanged' ELSE 'updated' END AS status"""
        compared = detected.join(active, join_keys, "full").selectExpr(
            *join_keys, "coalesce(new, old) AS figures", status
        )
        self.alerts.commit(batch_id, compared.select(*join_keys, "figures.*", "status"))

    def standing(self, before: int | None = None) -> DataFrame:
        return self.alerts.latest(before).filter("status != 'withdrawn'").drop("status")


def _advance_state(replayed_batch: DataFrame) -> None:
    """Force evaluation of an already committed batch, since streaming state advances only when a batch is evaluated."""
    replayed_batch.write.format("noop").mode("append").save()


def _get_latest_cohorts(cohorts: DataFrame) -> DataFrame:
    """Return each merchant's latest cohort, relying on its channel only increasing and its week only decreasing."""
    return cohorts.groupBy("user_id").agg(
        F.max("channel").alias("channel"), F.min("week").alias("week")
    )
