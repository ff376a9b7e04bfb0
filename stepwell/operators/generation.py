"""Batch inference over a table of prompts, loading the text generation model once per task."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepwell.operators.population import repartition_by_channel
from stepwell.operators.prompts import sanitize_unicode

MODEL_CALL_SCHEMA = "prompt_hash string, run_date date, reply_id bigint, reply_text string, error_text string"

ModelRequest = Mapping[str, Any]

# The model's response to one request: the text, a (text, reply ID) tuple, or an exception on failure.
ModelResponse = str | tuple[str, int | None] | Exception
BatchModel = Callable[[list[ModelRequest]], Sequence[ModelResponse]]


@dataclass(frozen=True)
class BatchGenerator:
    """A user-supplied text generator.

    `load` runs on the executors, once per task that has a prompt, and returns the model. The model receives up to
    `batch_size` requests, each a mapping with the `prompt` and its metrics, and returns one response per request. If
    `load` raises, the job fails. `with_context` can add columns to the requests before inference, for models that
    need data too large to serialize with them.
    """

    load: Callable[[], BatchModel]
    batch_size: int = 64
    with_context: Callable[[DataFrame], DataFrame] | None = None


def generate_replies(requests: DataFrame, generator: BatchGenerator) -> DataFrame:
    """Generate one reply per distinct prompt and return a record of every model call, in `MODEL_CALL_SCHEMA`.

    `requests` must have `channel`, `run_date`, `prompt` and `prompt_hash` columns. A prompt is sent for its earliest
    run and retried for each later run until a call succeeds. Prompts are independent, so a backlog of runs takes a
    single job. Every action on the result calls the generator again, so write the result once and read it back.
    """
    requests = generator.with_context(requests) if generator.with_context else requests
    runs = F.collect_list(F.struct("*")).alias("runs")
    prompts = (
        repartition_by_channel(requests).groupBy("channel", "prompt_hash").agg(runs)
    )
    schema = to_arrow_schema(StructType.fromDDL(MODEL_CALL_SCHEMA))
    partition_fn = partial(
        _generate_partition,
        load=generator.load,
        batch_size=generator.batch_size,
        schema=schema,
    )
    return prompts.select("runs").mapInArrow(partition_fn, MODEL_CALL_SCHEMA)


def call_with_failure_isolation(
    model: BatchModel, requests: list[ModelRequest]
) -> list[ModelResponse]:
    """Return one response per request, recursively bisecting a failed batch to isolate the failing requests."""
    try:
        responses = list(model(requests))
        if len(responses) != len(requests):
            raise ValueError(
                f"the generator gave {len(responses)} answers to {len(requests)} prompts"
            )
        return responses
    except Exception as error:
        if len(requests) == 1:
            return [error]
    middle = len(requests) // 2
    return call_with_failure_isolation(
        model, requests[:middle]
    ) + call_with_failure_isolation(model, requests[middle:])


def _generate_partition(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], BatchModel],
    batch_size: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    get_model = cache(load)
    for batch in batches:
        pending = [
            sorted(runs, key=lambda request: request["run_date"])
            for runs in batch["runs"].to_pylist()
        ]
        while pending:
            calls = [
                _build_call_record(request, response)
                for requests in batched((runs[0] for runs in pending), batch_size)
                for request, response in zip(
                    requests, call_with_failure_isolation(get_model(), list(requests))
                )
            ]
            yield pa.RecordBatch.from_pylist(calls, schema)
            pending = [
                runs[1:]
                for runs, call in zip(pending, calls)
                if "error_text" in call and runs[1:]
            ]


def _build_call_record(
    request: ModelRequest, response: ModelResponse
) -> dict[str, Any]:
    match response:
        case str(text) | (str(text), None):
            outcome = {"reply_text": sanitize_unicode(text)}
        case (str(text), int(reply_id)) if -(2**63) <= reply_id < 2**63:
            outcome = {"reply_text": sanitize_unicode(text), "reply_id": int(reply_id)}
        case Exception():
            outcome = {
                "error_text": sanitize_unicode(str(response) or type(response).__name__)
            }
        case _:
            outcome = {
                "error_text": f"the generator returned {type(response).__name__} instead of text"
            }
    return {
        "prompt_hash": request["prompt_hash"],
        "run_date": request["run_date"],
        **outcome,
    }
