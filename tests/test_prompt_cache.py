"""Tests for batch generators and the prompt cache. All prompts and replies are synthetic."""

import json
import uuid
from collections import Counter
from pathlib import Path

import pytest

from stepwell.jobs.weekly_explanations import PromptCache
from stepwell.models.generators import make_concurrent_generator
from stepwell.operators.generation import BatchGenerator, call_with_failure_isolation
from stepwell.plans.explanations import weekly_explanations_cached
from stepwell.sources.batches import resolve_published_path
from tests.faults import stop_before_commit
from tests.tables import SIGNUP, write_data_folder, make_event, hour, week


class RecordingGenerator:
    """Fake generator that writes one log file per model load and one line per call.

    A "poison" prompt fails its whole batch, and a "flaky" prompt times out before week 2.
    """

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        recovery_date = week(2)

        def load_model():
            log_path = folder / uuid.uuid4().hex

            def generate(requests):
                prompts = [request["prompt"] for request in requests]
                with log_path.open("a") as file:
                    print(json.dumps(prompts), file=file)
                if "poison" in prompts:
                    raise ValueError("poisoned")
                timeouts = [
                    request["prompt"] == "flaky" and request["run_date"] < recovery_date
                    for request in requests
                ]
                return [
                    TimeoutError() if timed_out else prompt.upper()
                    for prompt, timed_out in zip(prompts, timeouts)
                ]

            return generate

        self.folder = folder
        self.generator = BatchGenerator(load_model, batch_size=8)

    def calls(self) -> list[list[str]]:
        return [
            json.loads(line)
            for log_path in self.folder.iterdir()
            for line in log_path.read_text().splitlines()
        ]


@pytest.fixture
def witness(tmp_path):
    return RecordingGenerator(tmp_path / "calls")


def asked(spark, rows):
    requests = [("A", week(week_no), prompt) for week_no, prompt in rows]
    return spark.createDataFrame(
        requests, "channel string, run_date date, prompt string"
    ).coalesce(1)


def test_task_loads_model_once_batches_requests_and_isolates_failures(
    spark, out, witness
):
    prompts = [f"prompt {i}" for i in range(31)]
    requests_df = asked(spark, ((0, text) for text in [*prompts, "poison"]))
    result_df = PromptCache(spark, out).answer(requests_df, witness.generator)
    replies = {
        row.prompt: (row.outcome, row.reply_text, row.error_text)
        for row in result_df.collect()
    }
    assert replies.pop("poison") == ("failed", None, "poisoned")
    assert replies == {text: ("generated", text.upper(), None) for text in prompts}
    assert len(list(witness.folder.iterdir())) == 1
    assert Counter(map(len, witness.calls())) == {8: 4, 4: 2, 2: 2, 1: 2}


def test_prompt_is_retried_until_success_and_rerun_makes_no_calls(spark, out, witness):
    requests_df = asked(
        spark,
        [(week_no, prompt) for week_no in range(4) for prompt in ("flaky", "steady")],
    )
    outcomes = [
        "failed",
        "failed",
        "generated",
        "cached",
        "generated",
        "cached",
        "cached",
        "cached",
    ]
    for _ in range(2):
        actual = (
            PromptCache(spark, out)
            .answer(requests_df, witness.generator)
            .orderBy("prompt", "run_date")
            .collect()
        )
        assert [row.outcome for row in actual] == outcomes
        assert [row.reply_text for row in actual] == [
            None,
            None,
            "FLAKY",
            "FLAKY",
            *["STEADY"] * 4,
        ]
        assert Counter(sum(witness.calls(), [])) == {"flaky": 3, "steady": 1}


def test_restart_does_not_resend_cached_prompts(spark, out, witness):
    requests_df = asked(spark, ((0, f"prompt {i}") for i in range(30)))
    cache = PromptCache(spark, out, 10)
    with stop_before_commit("out", after=1):
        cache.answer(requests_df, witness.generator)
    cached_prompts = [row.reply_text.lower() for row in cache.answers().collect()]
    assert (
        cache.answer(requests_df, witness.generator)
        .filter("outcome = 'generated'")
        .count()
        == 30
    )
    call_counts = Counter(sum(witness.calls(), []))
    assert 0 < len(cached_prompts) < 30 and {
        call_counts[prompt] for prompt in cached_prompts
    } == {1}


def test_missing_replies_do_not_misalign_results():
    replies = call_with_failure_isolation(
        lambda requests: [text for text in requests if text != "b"], ["a", "b", "c"]
    )
    assert replies[::2] == ["a", "c"] and isinstance(replies[1], ValueError)


def test_concurrent_generator_adapts_single_prompt_function_to_batches():
    replies = make_concurrent_generator(
        lambda request: request["prompt"].upper()
    ).load()([{"prompt": "a"}, {}, {"prompt": ""}])
    assert replies[::2] == ["A", ""] and isinstance(replies[1], KeyError)


def test_recorded_replies_apply_from_next_run_and_output_is_published_as_json(
    spark, tmp_path, out
):
    replies = [
        dict(
            reply_id=1,
            channel="A",
            replied_ts=hour(1),
            reply_text="WHY: displaced by a failure",
        ),
        dict(reply_id=2, channel="A", replied_ts=hour(1), error_text="overloaded"),
        dict(
            reply_id=3,
            channel="A",
            replied_ts=hour(168 + 8),
            reply_text="FIX: incomplete",
        ),
        dict(
            reply_id=4,
            channel="A",
            replied_ts=hour(400),
            reply_text="WHY: never asked for",
        ),
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        onboarding_events=[make_event(1, "a", SIGNUP, 0)],
        model_replies=replies,
    )
    result_df = weekly_explanations_cached(
        spark, data_dir, first=week(1), last=week(3), out=out
    ).orderBy("run_date")
    expected = [
        ("failed", None, None, None),
        ("generated", 3, None, "incomplete"),
        ("cached", 3, None, "incomplete"),
    ]
    assert result_df.select("outcome", "reply_id", "why", "fix").collect() == expected
    (json_path,) = Path(resolve_published_path(spark, out, "explanations")).glob(
        "*.json"
    )
    record = json.loads(json_path.read_text())
    assert (
        record.items()
        >= {"run_date": str(week(3)), "channel": "A", "fix": "incomplete"}.items()
    )
