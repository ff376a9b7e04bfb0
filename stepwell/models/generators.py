"""Text generators: a hosted model client for `operators.prompts` and batch generators for `operators.generation`."""

import json
import os
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any
from urllib import request
from urllib.error import HTTPError

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwell.operators.generation import ModelResponse, BatchGenerator, ModelRequest
from stepwell.operators.progress import next_run_after
from stepwell.operators.prompts import TextGenerator

MODEL_URL_ENV_VAR = "STEPWELL_MODEL_URL"
MODEL_NAME_ENV_VAR = "STEPWELL_MODEL"
API_KEY_ENV_VAR = "STEPWELL_MODEL_KEY"

HTTP_TOO_MANY_REQUESTS = 429

# `finish_reason` values that indicate an incomplete response.
TRUNCATED_FINISH_REASONS = ("length", "content_filter")


@dataclass(frozen=True)
class ChatModel:
    """Client for a hosted language model with a chat completions endpoint.

    The API key is read from each executor's environment, so it is never serialized with a task or shown in a plan.
    """

    url: str
    name: str
    max_tokens: int = 500
    timeout_seconds: float = 60
    retry_waits: tuple[float, ...] = (1, 4, 16)

    @classmethod
    def from_environment(cls) -> "ChatModel":
        """Create a client from environment variables. Raise if they are unset, so no job publishes placeholder text."""
        if not {MODEL_URL_ENV_VAR, MODEL_NAME_ENV_VAR} <= os.environ.keys():
            raise ValueError(
                f"Set {MODEL_URL_ENV_VAR} and {MODEL_NAME_ENV_VAR} to have explanations generated"
            )
        return cls(os.environ[MODEL_URL_ENV_VAR], os.environ[MODEL_NAME_ENV_VAR])

    def __call__(self, cohort: Mapping[str, Any]) -> str:
        """Request a complete response, retrying with backoff on rate limits, server errors and connection failures."""
        for delay in self.retry_waits:
            try:
                return self._complete(cohort["prompt"])
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != HTTP_TOO_MANY_REQUESTS
                ):
                    raise
                time.sleep(delay)
        return self._complete(cohort["prompt"])

    def _complete(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "max_tokens": self.max_tokens,
            "messages": [{"role": "user", "content": prompt}],
        }
        http_request = request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            choice = json.load(response)["choices"][0]
        if choice.get("finish_reason") in TRUNCATED_FINISH_REASONS:
            raise ValueError(
                f"the reply was cut off ({choice['finish_reason']}): {choice['message']['content']}"
            )
        return choice["message"]["content"]


def make_concurrent_generator(
    generator: TextGenerator, calls_per_task: int = 8
) -> BatchGenerator:
    """Wrap a single-prompt generator, such as `ChatModel`, in a batch generator that uses one thread per call."""

    def generate_batch(requests: list[ModelRequest]) -> list[ModelResponse]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            futures = [pool.submit(generator, req) for req in requests]
        return [future.exception() or future.result() for future in futures]

    return BatchGenerator(lambda: generate_batch, calls_per_task)


def make_replay_generator(replies_df: DataFrame) -> BatchGenerator:
    """Create a batch generator that replays `model_replies`, e.g. for a backfill.

    Each prompt gets the latest reply recorded for its channel before the run time. The request fails if there is no
    such reply or if the recorded call failed.
    """

    def with_recorded_reply(requests: DataFrame) -> DataFrame:
        latest_reply = F.expr(
            "max_by(struct(reply_text, reply_id, error_text), struct(replied_ts, reply_id)) AS recorded"
        )
        replies_by_run = replies_df.filter("channel IS NOT NULL").groupBy(
            "channel", next_run_after("replied_ts").alias("run_date")
        )
        timeline_df = requests.unionByName(
            replies_by_run.agg(latest_reply), allowMissingColumns=True
        )
        forward_filled_reply = F.last("recorded", True).over(
            Window.partitionBy("channel").orderBy("run_date")
        )
        return timeline_df.withColumn("recorded", forward_filled_reply).filter(
            "prompt_hash IS NOT NULL"
        )

    return BatchGenerator(lambda: _replay_requests, 1024, with_recorded_reply)


def _replay_requests(requests: list[ModelRequest]) -> list[ModelResponse]:
    missing_reply = {
        "reply_text": None,
        "error_text": "no reply was recorded before this run",
    }
    replies = (req["recorded"] or missing_reply for req in requests)
    return [
        (
            LookupError(reply["error_text"] or "the recorded call had failed")
            if reply["reply_text"] is None
            else (reply["reply_text"], reply["reply_id"])
        )
        for reply in replies
    ]
