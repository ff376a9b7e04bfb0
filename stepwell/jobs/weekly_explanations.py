"""Generate cohort explanations for each Monday run, caching replies to avoid paying twice for the same prompt."""

import datetime as dt
import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.funnel import Funnel
from stepwell.jobs.history import RUNS_PER_SCAN, run_analysis, run_id, store_runs
from stepwell.operators.generation import (
    MODEL_CALL_SCHEMA,
    BatchGenerator,
    generate_replies,
)
from stepwell.operators.prompts import build_cohort_prompts
from stepwell.operators.replies import REPLY_SECTIONS, with_reply_sections
from stepwell.sources.batches import BatchTable
from stepwell.workspace import materialize

EXPLANATION_SCHEMA = (
    "run_date date, channel string, n bigint, evidence_tier string, outcome string, reply_id bigint, why string, "
    "fix string, metric string, error_text string"
)

# Approximate number of prompts per commit. Bounds the paid model calls lost if the job is interrupted.
PROMPTS_PER_COMMIT = 100_000


class PromptCache:
    """A cache of one generator's model calls, keyed by the prompt's SHA-256. Only successful calls are reused."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prompts_per_commit: int = PROMPTS_PER_COMMIT,
    ) -> None:
        self._calls = BatchTable(spark, path, MODEL_CALL_SCHEMA)
        self._prompts_per_commit = prompts_per_commit

    def answers(self) -> DataFrame:
        """Return the successful calls, each with the `run_date` of the run that made it."""
        return self._calls.read().filter("reply_text IS NOT NULL").drop("error_text")

    def answer(self, requests: DataFrame, generator: BatchGenerator) -> DataFrame:
        """Add `reply_id`, `reply_text`, `error_text` and `outcome` to rows with a `run_date` and a `prompt`.

        Only cache misses are sent to the generator. The outcome is `generated` for the run that obtained the reply,
        `failed` for a run whose call failed before then, and `cached` otherwise. It is derived from the stored calls,
        so a rerun reports the same outcomes as the original run, except for failed prompts that now succeed.
        """
        requests = materialize(
            requests.withColumn("prompt_hash", F.sha2("prompt", 256))
        )
        cache_misses = materialize(
            requests.join(self.answers(), "prompt_hash", "left_anti")
        )
        n_shards = math.ceil(cache_misses.count() / self._prompts_per_commit)
        for shard_id in range(n_shards):
            shard = cache_misses.filter(
                F.pmod(F.xxhash64("prompt_hash"), F.lit(n_shards)) == shard_id
            )
            self._calls.commit(
                self._calls.next_id(), generate_replies(shard, generator)
            )

        calls = self._calls.read().join(requests, "prompt_hash", "left_semi")
        failures = calls.filter("reply_text IS NULL").groupBy("prompt_hash", "run_date")
        failures = failures.agg(F.max("error_text").alias("error_text"))
        # Deduplicate replies: two jobs sharing the cache may both have called the model for the same prompt.
        earliest_reply = F.expr(
            "min(struct(run_date AS answered_on, reply_id, reply_text)) AS first"
        )
        replies = (
            calls.filter("reply_text IS NOT NULL")
            .groupBy("prompt_hash")
            .agg(earliest_reply)
        )
        replies = replies.select("prompt_hash", "first.*")
        outcome = """CASE WHEN answered_on = run_date THEN 'generated'
                          WHEN answered_on < run_date OR error_text IS NULL THEN 'cached' ELSE 'failed' END"""
        joined = requests.join(replies, "prompt_hash", "left").join(
            failures, ["prompt_hash", "run_date"], "left"
        )
        result_cols = {
            name: F.expr(f"if(outcome = 'failed', NULL, {name})")
            for name in ("reply_id", "reply_text")
        }
        result_cols["error_text"] = F.expr("if(outcome = 'failed', error_text, NULL)")
        return (
            joined.withColumn("outcome", F.expr(outcome))
            .withColumns(result_cols)
            .drop("prompt_hash", "answered_on")
        )


class WeeklyExplanations:
    """Stores each run's explanations as JSON, one object per channel, with the run date (yyyymmdd) as the batch id."""

    def __init__(
        self, spark: SparkSession, path: str, funnel: Funnel, cache: PromptCache
    ) -> None:
        self._funnel, self._cache = funnel, cache
        self._runs = BatchTable(spark, path, EXPLANATION_SCHEMA, "json")

    def run(
        self, events: DataFrame, run_dates: Sequence[dt.date], generator: BatchGenerator
    ) -> None:
        """Generate cohort explanations for the given Mondays, oldest first, using the events known as of each run."""
        for batch_dates in batched(sorted(set(run_dates)), RUNS_PER_SCAN):
            prompts = build_cohort_prompts(
                run_analysis(events, self._funnel, batch_dates), self._funnel
            )
            explanations = with_reply_sections(self._cache.answer(prompts, generator))
            columns = (
                "run_date",
                "channel",
                "n",
                "evidence_tier",
                "outcome",
                "reply_id",
                *REPLY_SECTIONS,
                "error_text",
            )
            store_runs(self._runs, batch_dates, explanations.select(*columns))
            self._runs.point_to_latest()

    def read(self, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Return the explanations for `run_dates`, or for all completed runs by default."""
        return self._runs.read(None if run_dates is None else map(run_id, run_dates))
