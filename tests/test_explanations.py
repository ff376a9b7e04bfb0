"""Test prompts, generators and reply parsing. All replies, URLs and API keys here are synthetic."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pytest

from stepwell.jobs.explanations import ExplanationStore
from stepwell.models import generators
from stepwell.operators.replies import REPLY_SECTIONS, with_reply_sections
from stepwell.plans import batch, explanations
from stepwell.plans.sql import render_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stop_before_commit
from tests.tables import SIGNUP, write_data_folder, make_event, hour, merchants, table


def test_parses_reply_sections():
    expected = {
        "  WHY: a\r\nFIX:\nMETRIC:\xa0c FIX: d\nmore": ("a", "", "c FIX: d", True),
        "WHY: first\nWHY: WHWHY:Y: last": ("WHY: last", None, None, False),
        "Sure!\n FIX: x\n**WHY:** y\nmetric: z\rMETRIC: w": (None, None, None, False),
        None: (None, None, None, False),
    }
    parsed_df = with_reply_sections(
        table("model_replies", (dict(reply_text=text) for text in expected))
    )
    assert {
        row[0]: row[1:]
        for row in parsed_df.select("reply_text", *REPLY_SECTIONS, "complete").collect()
    } == expected


def test_prompts_include_cohort_metrics_and_evidence_tier_tone(spark, data_dir):
    prompts_df = explanations.explanation_prompts(spark, data_dir)
    sql = f"""SELECT a.* EXCLUDE (median_days_to_activate),
                     '{{' || string_agg(printf('"%s":%.1f', step_key, pct_batch) ORDER BY step_order) || '}}'
                         AS funnel_json
              FROM ({render_sql("cohort_analysis_from_csv")}) a JOIN ({render_sql("funnel_by_channel")}) USING (channel)
              GROUP BY ALL"""
    assert_matches_sql(prompts_df.drop("prompt"), sql, data_dir)
    tones = {
        "observed": "confident",
        "hypothesis": "hypothesis to test",
        "needs_validation": "qualitative validation",
    }
    for row in prompts_df.collect():
        assert all(
            str(part) in row.prompt
            for part in [*row, tones[row.evidence_tier], "WHY:", "FIX:", "METRIC:"]
        )


def test_generator_failure_is_isolated_to_its_cohort(spark, tmp_path, out, published):
    def generator(cohort):
        if cohort["channel"] == "raises":
            raise TimeoutError("too slow")
        return {
            "good": f"WHY: {cohort['n']}\nFIX: {cohort['tier']}",
            "half emoji": "WHY: \ud83d",
        }.get(cohort["channel"])

    rows = [
        row
        for channel in ("good", "raises", "silent", "half emoji")
        for row in merchants(2, channel)
    ]
    data_dir = write_data_folder(tmp_path, merchant_export=rows)
    expected = [
        ("good", "2", "needs_validation", None, False),
        ("half emoji", "?", None, None, False),
        ("raises", "⚠ too slow", "—", "—", True),
        ("silent", "⚠ the generator returned NoneType instead of text", "—", "—", True),
    ]
    result_df = explanations.explain_with_scorer(
        spark, data_dir, generator=generator, calls_per_task=3, out=out
    )
    assert_same_rows(result_df.collect(), expected)
    assert spark.read.json(published("explanations")).count() == 4


def test_missing_model_url_raises_and_writes_no_output(
    spark, small_dir, out, monkeypatch
):
    monkeypatch.delenv(generators.MODEL_URL_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=generators.MODEL_URL_ENV_VAR):
        explanations.explanation_generation(spark, small_dir, out=out)
    with pytest.raises(ValueError, match=generators.MODEL_URL_ENV_VAR):
        batch.weekly_report_run(spark, small_dir, generate=True, out=out)
    assert not Path(out).exists()


def test_truncated_reply_is_marked_as_failed(spark, tmp_path, monkeypatch):
    payload = json.dumps(
        {
            "choices": [
                {
                    "finish_reason": "length",
                    "message": {"content": "WHY: a\nFIX: b\nMETRIC: c"},
                }
            ]
        }
    )
    monkeypatch.setenv(generators.MODEL_URL_ENV_VAR, f"data:application/json,{payload}")
    monkeypatch.setenv(generators.MODEL_NAME_ENV_VAR, "small")
    result = explanations.explanation_generation(
        spark, write_data_folder(tmp_path, merchant_export=merchants(1))
    ).first()
    assert result.failed and "cut off" in result.why


def test_configured_model_is_called_from_executors(spark, tmp_path, monkeypatch):
    # A data URL returns its embedded payload for every request, so it acts as a stub server.
    payload = json.dumps(
        {"choices": [{"message": {"content": "WHY: a\nFIX: b\nMETRIC: c"}}]}
    )
    monkeypatch.setenv(generators.MODEL_URL_ENV_VAR, f"data:application/json,{payload}")
    monkeypatch.setenv(generators.MODEL_NAME_ENV_VAR, "small")
    data_dir = write_data_folder(
        tmp_path,
        onboarding_events=[make_event(1, "a", SIGNUP, 0)],
        merchant_export=merchants(1),
    )
    result_df = explanations.explanation_generation(spark, data_dir)
    assert result_df.collect() == [
        ("A", "needs_validation", "a", "b", "c", False, "small")
    ]
    assert batch.weekly_report_run(spark, data_dir, generate=True).first().fix == "b"


@pytest.mark.parametrize(
    ("statuses", "answered"),
    [([429, 503, 200], True), ([401], False), ([500] * 3, False)],
)
def test_chat_model_retries_only_transient_errors(monkeypatch, statuses, answered):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(request)
        if statuses[len(calls) - 1] != 200:
            raise HTTPError(
                request.full_url, statuses[len(calls) - 1], "refused", None, None
            )
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "WHY: x"}}]})
        )

    monkeypatch.setattr(generators.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(generators.API_KEY_ENV_VAR, "made-up")
    model = generators.ChatModel(
        "https://model.invalid/chat", "small", retry_waits=(0, 0)
    )
    if answered:
        assert model({"prompt": "Why?"}) == "WHY: x"
    else:
        with pytest.raises(HTTPError):
            model({"prompt": "Why?"})
    assert (
        len(calls) == len(statuses)
        and calls[0].get_header("Authorization") == "Bearer made-up"
    )
    assert json.loads(calls[0].data)["messages"] == [
        {"role": "user", "content": "Why?"}
    ]


def test_store_keeps_latest_non_null_reply_regardless_of_arrival_order(spark, out):
    def make_reply_df(reply_id, replied_hour, text):
        return table(
            "model_replies",
            [
                dict(
                    reply_id=reply_id,
                    channel="",
                    replied_ts=hour(replied_hour),
                    reply_text=text,
                )
            ],
        )

    store = ExplanationStore(spark, out)
    assert store.read().isEmpty()
    for reply_args in [
        (1, 0, "WHY: old\nFIX: old"),
        (2, 1e-9, "WHY:"),
        (3, 0, "FIX: x"),
        (4, 9, None),
    ]:
        store.merge(make_reply_df(*reply_args))
    with stop_before_commit("out"):
        store.merge(make_reply_df(5, 10, "WHY: never committed"))
    assert store.read().collect() == [("", 2, hour(1e-9), "", None, None)]
