"""Alerts for merchants that have stalled in the funnel."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.funnel import Funnel
from stepwell.operators.population import with_totals
from stepwell.sources.batches import BatchTable, commit_in_parallel
from stepwell.streaming.base import StreamJob
from stepwell.workspace import materialize

STALL_TIMEOUT = dt.timedelta(days=7)

STALL_STATE_SCHEMA = (
    "user_id string, first_at array<timestamp_ntz>, heard timestamp_ntz"
)
ALERT_SCHEMA = "user_id string, dropped_at_step string, stalled_since timestamp_ntz"


class StallAlerts(StreamJob):
    """Appends an alert when a merchant completes a step and reaches no higher one within `timeout`.

    Batches may be out of `received_ts` order by at most `delay`, and the job's watermark lags by that amount.

    Spark's state holds the first arrival time of each merchant's steps. An inactive merchant never appears in
    another batch, so merchants with a pending deadline are carried forward in the `waiting` table. A batch therefore
    processes only its own merchants and those active within the last `timeout`, not every merchant ever seen.

    Non-step events only advance the watermark. They share the state row whose `user_id` is null.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        funnel: Funnel,
        timeout: dt.timedelta = STALL_TIMEOUT,
        delay: dt.timedelta = dt.timedelta(),
    ) -> None:
        super().__init__(spark, path)
        self._funnel = funnel
        self._patience = timeout
        self._delay = delay
        self.max_disorder = delay
        self._waiting = BatchTable(spark, f"{path}/waiting", STALL_STATE_SCHEMA)
        self._alerts = BatchTable(spark, f"{path}/alerts", ALERT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        first_arrivals = ", ".join(
            f"min(CASE WHEN step_order = {step} THEN received_ts END)"
            for step in self._funnel.orders
        )
        return (
            stream.withColumn("step_order", self._funnel.order_of_event("event_name"))
            .groupBy(
                F.expr("CASE WHEN step_order IS NOT NULL THEN user_id END AS user_id")
            )
            .agg(
                F.expr(f"array({first_arrivals}) AS first_at"),
                F.max("received_ts").alias("heard"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Streaming state advances only when the batch is evaluated, so force evaluation on a replay too.
        updates = materialize(batch)
        pending = self._waiting.latest(before=batch_id)
        inactive = pending.join(
            updates, F.equal_null(pending["user_id"], updates["user_id"]), "left_anti"
        )
        arrivals = pending.withColumn("earlier", F.col("heard")).unionByName(
            updates, allowMissingColumns=True
        )
        watermark = F.max("heard") - self._delay
        previous_watermark = F.max("earlier") - self._delay
        watermarks = arrivals.agg(
            watermark.alias("now"), previous_watermark.alias("last_check")
        )
        merchants = with_totals(inactive.unionByName(updates), watermarks)
        still_pending = merchants.filter(
            F.col("heard") + self._patience >= F.col("now")
        ).select(*updates.columns)
        commit_in_parallel(
            batch_id,
            {
                self._alerts: self._newly_stalled(merchants),
                self._waiting: still_pending,
            },
        )

    def alerts(self) -> DataFrame:
        return self._alerts.read()

    def _newly_stalled(self, merchants: DataFrame) -> DataFrame:
        """Return alerts for steps whose deadline expired during this batch, with no higher step received by then."""
        non_final_steps = F.slice("first_at", 1, self._funnel.last - 1)
        steps = merchants.select(
            "*", F.posexplode(non_final_steps).alias("index", "stalled_since")
        )
        deadline = F.col("stalled_since") + self._patience
        advanced_at = F.expr("array_min(slice(first_at, index + 2, size(first_at)))")
        is_newly_expired = (deadline < F.col("now")) & F.coalesce(
            deadline >= F.col("last_check"), F.lit(True)
        )
        stalled = steps.filter(
            is_newly_expired & F.coalesce(advanced_at > deadline, F.lit(True))
        )
        next_step = self._funnel.key_after(F.col("index") + 1)
        return stalled.select(
            "user_id", next_step.alias("dropped_at_step"), "stalled_since"
        )
