"""Streaming join of explanation requests with model replies."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import timestamp_ntz_literal, seconds_between, time_bucket
from stepwell.operators.lookups import candidates
from stepwell.sources.batches import BatchTable, CompactedLog, commit_in_parallel
from stepwell.streaming.base import StreamJob
from stepwell.workspace import materialize

TIMEOUT = dt.timedelta(seconds=60)

# A message is a reply if it has a reply_id, and a request otherwise.
MESSAGE_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, reply_id bigint, answered boolean"
)
OUTCOME_SCHEMA = "request_id bigint, reply_id bigint, latency_seconds double, outcome string, asked timestamp_ntz"


class ExplanationOutcomes(StreamJob):
    """Writes each request's outcome once. Takes two input streams: requests and replies.

    Each stream may be out of order by at most `delay`. A request is finalized once both have advanced more than
    `timeout` plus `delay` past it. Until then its messages are buffered in the `open` table. A message that arrives
    later than that is ignored if it changes no outcome (a redelivery, for example), and fails the job otherwise.

    Spark's stream-stream outer join is similar, but it emits every reply in range instead of only the first, and
    never emits the last requests when the streams end. Here `close` flushes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout: dt.timedelta = TIMEOUT,
        delay: dt.timedelta = dt.timedelta(),
    ) -> None:
        super().__init__(spark, path)
        self._timeout = timeout
        self._wait = timeout + delay
        self._open = BatchTable(spark, f"{path}/open", MESSAGE_SCHEMA)
        self._decided = CompactedLog(
            spark, f"{path}/outcomes", OUTCOME_SCHEMA, "request_id"
        )
        self._closing = BatchTable(spark, f"{path}/closing_outcomes", OUTCOME_SCHEMA)

    def transform(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        reply_messages = replies.selectExpr(
            "request_id",
            "replied_ts AS ts",
            "reply_id",
            "reply_text IS NOT NULL AS answered",
        )
        return reply_messages.unionByName(
            requests.selectExpr("request_id", "requested_ts AS ts"),
            allowMissingColumns=True,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        buffered = self._open.latest(before=batch_id)
        # Deduplicate messages. Among a request's replies with the same timestamp, only the lowest reply_id can match.
        grouped = buffered.unionByName(batch).groupBy(
            "request_id", "ts", F.isnull("reply_id")
        )
        deduplicated = grouped.agg(
            F.min("reply_id").alias("reply_id"),
            F.min_by("answered", "reply_id").alias("answered"),
        )
        messages = materialize(deduplicated.select(*batch.columns))
        is_late = self._is_past(buffered)
        self._require_no_news(messages.filter(is_late), batch_id)
        messages = messages.filter(~is_late)
        is_expired = self._is_past(messages)
        finalized = self._match(messages.filter(is_expired), messages)
        commit_in_parallel(
            batch_id,
            {self._decided: finalized, self._open: messages.filter(~is_expired)},
        )

    def close(self) -> None:
        """Write outcomes for the requests that are still open. They are reopened if the streams resume."""
        messages = self._open.latest()
        self._closing.commit(self._open.next_id(), self._match(messages, messages))

    def outcomes(self) -> DataFrame:
        next_batch_id = self._open.next_id()
        return (
            self._decided.read(before=next_batch_id)
            .unionByName(self._closing.read([next_batch_id]))
            .drop("asked")
        )

    def _is_past(self, messages: DataFrame) -> Column:
        """Return a predicate for rows behind the watermark of both streams, as derived from `messages`."""
        max_times = [
            max_ts
            for _, max_ts in messages.groupBy(F.isnull("reply_id"))
            .agg(F.max("ts"))
            .collect()
        ]
        return (
            F.col("ts") < timestamp_ntz_literal(min(max_times) - self._wait)
            if len(max_times) == 2
            else F.lit(False)
        )

    def _require_no_news(self, late_messages: DataFrame, batch_id: int) -> None:
        if late_messages.isEmpty():
            return
        finalized = candidates(
            self._decided.read(before=batch_id), late_messages, "request_id"
        )
        prior_outcomes = finalized.selectExpr(
            "request_id", "asked", "struct(latency_seconds, reply_id) AS chosen"
        )
        late_reply = F.struct(
            seconds_between("asked", "ts").alias("latency_seconds"), "reply_id"
        )
        is_better_reply = self._is_in_time() & (
            F.isnull("chosen.reply_id") | (late_reply < F.col("chosen"))
        )
        changes_outcome = F.when(F.isnull("reply_id"), F.isnull("asked")).otherwise(
            is_better_reply
        )
        if (
            conflict := late_messages.join(prior_outcomes, "request_id", "left")
            .filter(changes_outcome)
            .first()
        ):
            raise ValueError(
                f"A message for request {conflict.request_id} from {conflict.ts} came too late for the job at {self.path}, "
                "which needs them in order; start a new job with a longer delay"
            )

    def _is_in_time(self) -> Column:
        return F.col("ts").between(F.col("asked"), F.col("asked") + self._timeout)

    def _match(self, due_messages: DataFrame, messages: DataFrame) -> DataFrame:
        """Return the outcome of each request in `due_messages`. Joining on time bucket too limits skew from retries."""
        bucket = time_bucket("ts", self._timeout)
        requests = due_messages.filter("reply_id IS NULL").select(
            "request_id",
            F.col("ts").alias("asked"),
            F.explode(F.array(bucket, bucket + 1)).alias("slice"),
        )
        replies = messages.filter("reply_id IS NOT NULL").withColumn("slice", bucket)
        reply = F.struct(
            seconds_between("asked", "ts").alias("latency_seconds"),
            "reply_id",
            "answered",
        )
        outcome = "CASE WHEN first IS NULL THEN 'unanswered' WHEN first.answered THEN 'answered' ELSE 'failed' END"
        return (
            requests.join(replies, ["request_id", "slice"], "left")
            .groupBy("request_id")
            .agg(
                F.min(F.when(self._is_in_time(), reply)).alias("first"),
                F.min("asked").alias("asked"),
            )
            .selectExpr(
                "request_id",
                "first.reply_id",
                "first.latency_seconds",
                f"{outcome} AS outcome",
                "asked",
            )
        )
