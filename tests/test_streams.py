"""Tests for streaming job output between micro-batches and recovery after a failure.

Every `send` call restarts the job from its checkpoint.
"""

import datetime as dt
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from stepwell import ONBOARDING
from stepwell.jobs.uploads import UploadRules
from stepwell.plans import streams
from stepwell.plans.sql import render_sql
from stepwell.sources import batches
from stepwell.sources.files import Folder, read_files
from stepwell.sources.tables import SCHEMAS
from stepwell.streaming.activity import WeeklyDeliveryVolume, WeeklyActivity
from stepwell.streaming.base import read_file_stream
from stepwell.streaming.feeds import run_feeds
from stepwell.streaming.intake import UploadIntake
from stepwell.streaming.outcomes import ExplanationOutcomes
from stepwell.streaming.progress import CLOCK, LiveFunnel, ProgressStream, SpikeAlerts
from stepwell.streaming.stalls import StallAlerts
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stop_before_commit
from tests.tables import (
    LAUNCH,
    SIGNUP,
    VERIFY,
    make_arrow_table,
    make_event,
    hour,
    table,
    upload,
    week,
)


@pytest.mark.parametrize(
    ("plan", "stopped_table"),
    [
        (streams.stream_progress, "progress"),
        (streams.stream_progress, "onboarding_events"),
        (streams.stream_live_funnel, "funnel"),
        (streams.stream_live_funnel, "moves"),
        (streams.stream_spike_alerts, "counts"),
        (streams.stream_stall_alerts, "waiting"),
        (streams.stream_weekly_activity, "activity"),
        (streams.stream_closed_weeks, "arrivals"),
        (streams.stream_distinct_weeks, "deliveries"),
        (streams.stream_lookback_progress, "progress"),
        (streams.stream_upload_intake, "quarantine"),
        (streams.stream_explanation_outcomes, "outcomes"),
    ],
)
def test_restart_after_mid_batch_failure_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, out, plan, stopped_table
):
    with stop_before_commit(stopped_table, after=1):
        plan(spark, awkward_dir, out=out)
    assert_matches_sql(
        plan(spark, awkward_dir, out=out), render_sql(plan.__name__), awkward_dir
    )


def test_job_rejects_modified_file_and_replaced_table(spark, awkward_dir, out, arrive):
    streams.stream_progress(
        spark, arrive([make_event(1, "a", SIGNUP, 0)], "log"), waves=1, out=out
    )
    for data_dir in (
        arrive([make_event(1, "a", SIGNUP, 0), make_event(2, "b", SIGNUP, 1)], "log"),
        awkward_dir,
    ):
        with pytest.raises(ValueError, match="was rewritten"):
            streams.stream_progress(spark, data_dir, out=out)


def test_stall_alerts_reject_file_older_than_watermark(spark, out, arrive):
    streams.stream_stall_alerts(
        spark, arrive([make_event(1, "a", SIGNUP, 500)]), waves=1, out=out
    )
    with pytest.raises(ValueError, match="needs them in order"):
        streams.stream_stall_alerts(
            spark, arrive([make_event(2, "b", SIGNUP, 0)]), out=out
        )


def test_stall_alerts_accept_out_of_order_file_within_delay(spark, out, arrive):
    for rows in (
        [make_event(1, "a", SIGNUP, 1)],
        [make_event(2, "b", SIGNUP, 0.75), make_event(3, "a", LAUNCH, 169.4)],
    ):
        alerts_df = streams.stream_stall_alerts(
            spark, arrive(rows), delay_minutes=30, waves=1, out=out
        )
    assert alerts_df.collect() == [("b", "verify_email", hour(0.75))]


def test_in_order_deliveries_are_all_published_when_week_closes(
    spark, awkward_dir, out
):
    with stop_before_commit("weeks", after=1):
        streams.stream_closed_weeks(spark, awkward_dir, out=out)
    streams.stream_closed_weeks(spark, awkward_dir, out=out)
    assert_matches_sql(
        WeeklyDeliveryVolume(spark, out).closed(),
        render_sql("stream_closed_weeks"),
        awkward_dir,
    )


def test_deliveries_for_closed_week_are_counted_as_late_arrivals(spark, out, arrive):
    streams.stream_closed_weeks(
        spark,
        arrive([make_event(1, "a", SIGNUP, 0), make_event(2, "b", SIGNUP, 192)]),
        waves=1,
        out=out,
    )
    late_events = [
        make_event(3, "c", SIGNUP, 1, received=30),
        make_event(4, "d", VERIFY, -1),
    ]
    weekly_df = streams.stream_closed_weeks(
        spark, arrive(late_events), waves=1, out=out
    )
    assert_same_rows(
        weekly_df.collect(),
        [(week(0), SIGNUP, "A", 2, 1), (week(-1), VERIFY, "A", 1, 0)],
    )
    job = WeeklyDeliveryVolume(spark, out)
    assert job.closed().collect() == [(week(0), SIGNUP, "A", 1, 0)]
    assert_same_rows(
        job.stragglers().collect(),
        [(week(0), SIGNUP, "A", 1, 1), (week(-1), VERIFY, "A", 1, 0)],
    )


@pytest.mark.parametrize("job_type", [ProgressStream, LiveFunnel, SpikeAlerts])
def test_stored_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_type
):
    def count_rows_read_by_small_batch(history_size: int) -> int:
        job = job_type(spark, f"{tmp_path}/job{history_size}", ONBOARDING)
        input_dir = tmp_path / f"inbox{history_size}"
        input_dir.mkdir()
        for size, step in ((history_size, SIGNUP), (5, VERIFY)):
            rows = (make_event(i, str(i), step, 0) for i in range(size))
            pq.write_table(
                make_arrow_table("onboarding_events", rows),
                input_dir / f"{size}.parquet",
            )
            monkeypatch.setattr(
                batches, "read_files", read_spy := Mock(wraps=read_files)
            )
            job.drain(
                read_file_stream(spark, str(input_dir), SCHEMAS["onboarding_events"])
            )
        return sum(read_files(*call.args).count() for call in read_spy.call_args_list)

    assert count_rows_read_by_small_batch(500) == count_rows_read_by_small_batch(50) < 5


def test_live_funnel_reassigns_merchant_to_new_channel(spark, out, send):
    job = LiveFunnel(spark, out, ONBOARDING)
    send(job, onboarding_events=[make_event(1, "a", VERIFY, 0)])
    assert job.current().filter("reached = 1").groupBy("channel").count().collect() == [
        ("A", 2)
    ]
    send(job, onboarding_events=[make_event(2, "a", SIGNUP, -500, channel="B")])
    assert job.current().groupBy("channel").sum("reached").collect() == [("B", 2)]


def test_merchant_is_counted_once_across_cohort_changes(spark, out, send):
    job = LiveFunnel(spark, out, ONBOARDING)
    micro_batches = [
        ([make_event(1, "a", SIGNUP, 0, channel=None)], []),
        (
            [make_event(2, "a", SIGNUP, 1, channel="B"), make_event(3, "a", SIGNUP, 2)],
            [("B", week(0), 1, 0, 1)],
        ),
        ([make_event(4, "a", VERIFY, -1, channel="B")], [("B", week(-1), 2, 0, 1)]),
        ([make_event(4, "a", VERIFY, -1, channel="B")], [("B", week(-1), 2, 0, 1)]),
        ([make_event(5, "a", LAUNCH, 900, channel="C")], [("C", week(-1), 6, 1, 1)]),
    ]
    for rows, expected_counts in micro_batches:
        send(job, onboarding_events=rows)
        assert job.counts.latest().collect() == expected_counts


def test_live_funnel_raises_when_clock_moves_backwards(spark, out, send):
    Folder(spark, out).replace_text(CLOCK, f"-1 {2**62}")
    with pytest.raises(Exception, match="clock was set back"):
        send(
            LiveFunnel(spark, out, ONBOARDING),
            onboarding_events=[make_event(1, "a", SIGNUP, 0)],
        )


def test_spike_alert_is_raised_updated_and_withdrawn(spark, out, send):
    job = SpikeAlerts(spark, out, ONBOARDING)
    micro_batches = [
        (
            [
                make_event(1, "a", LAUNCH, 0),
                make_event(2, "b", SIGNUP, 168),
                make_event(3, "c", SIGNUP, 168),
            ],
            (0, "raised"),
        ),
        ([make_event(4, "b", LAUNCH, 170)], (50, "updated")),
        ([make_event(5, "c", LAUNCH, 171)], (50, "withdrawn")),
    ]
    for rows, expected_alert in micro_batches:
        send(job, onboarding_events=rows)
        assert job.alerts.latest().select("to_rate", "status").collect() == [
            expected_alert
        ]
    assert job.standing().isEmpty()


def test_inactive_merchant_is_flagged_once_when_any_event_advances_watermark_past_deadline(
    spark, out, send
):
    job = StallAlerts(spark, out, ONBOARDING)
    signups = [
        make_event(1, "silent", SIGNUP, 0),
        make_event(2, "just in time", SIGNUP, 0),
    ]
    send(job, onboarding_events=[*signups, make_event(3, "x", "Page Viewed", 168)])
    assert job.alerts().isEmpty()
    send(
        job,
        onboarding_events=[
            make_event(4, "just in time", LAUNCH, 168),
            make_event(5, "x", "Page Viewed", 168.01),
        ],
    )
    send(
        job,
        onboarding_events=[
            make_event(6, "silent", SIGNUP, 169),
            make_event(7, "silent", LAUNCH, 900),
        ],
    )
    assert job.alerts().collect() == [("silent", "verify_email", hour(0))]


def test_weekly_counts_tolerate_future_timestamp_and_late_redelivery(spark, out, send):
    job = WeeklyActivity(spark, out)
    send(
        job,
        onboarding_events=[
            make_event(1, "a", SIGNUP, 0),
            make_event(2, "b", SIGNUP, 52 * 168, received=1),
        ],
    )
    send(
        job,
        onboarding_events=[
            make_event(1, "a", SIGNUP, 0, received=900),
            make_event(3, "c", SIGNUP, 0, received=900),
        ],
    )
    assert_same_rows(
        job.current().collect(),
        [(week(0), SIGNUP, "A", 1, 1), (week(52), SIGNUP, "A", 1, 0)],
    )


def test_deduplication_keeps_earliest_delivery_when_processed_out_of_order(
    spark, out, send
):
    job = WeeklyActivity(spark, out)
    for received, channel in [(90, "second"), (1, None), (50, "between")]:
        send(
            job,
            onboarding_events=[
                make_event(1, "a", SIGNUP, 0, received, channel=channel)
            ],
        )
    assert job.current().collect() == [(week(0), SIGNUP, None, 1, 0)]


def test_late_step_within_delay_prevents_stall_alert(spark, out, send):
    job = StallAlerts(spark, out, ONBOARDING, delay=dt.timedelta(hours=2))
    send(
        job,
        onboarding_events=[
            make_event(1, "a", SIGNUP, 0),
            make_event(2, "b", SIGNUP, 0),
            make_event(3, "x", "Page Viewed", 169),
        ],
    )
    send(
        job,
        onboarding_events=[
            make_event(4, "a", VERIFY, 167.5),
            make_event(5, "x", "Page Viewed", 171),
        ],
    )
    assert job.alerts().collect() == [("b", "verify_email", hour(0))]


def test_late_reply_within_delay_is_joined_to_request(spark, out, send):
    job = ExplanationOutcomes(spark, out, delay=dt.timedelta(hours=2))
    requests = [dict(request_id=key, requested_ts=hour(key)) for key in (0, 1, 3)]
    replies = [
        dict(reply_id=key, request_id=key, replied_ts=hour(key)) for key in (1, 0, 3)
    ]
    send(job, explain_requests=requests[:2], model_replies=replies[:1])
    send(job, explain_requests=requests[2:], model_replies=replies[1:])
    assert job.outcomes().collect() == [(0, 0, 0.0, "failed")]


def test_redelivered_upload_is_counted_once(spark, out, send):
    lines_df = table(
        "upload_lines",
        upload(1, "channel,launched", "A,yes", ",no")
        + upload(2, "no header to speak of"),
    )
    job = UploadIntake(spark, out, UploadRules(), lambda: lines_df)
    first, second = (
        dict(upload_id=key, workspace_id=9, file_name="f.csv", uploaded_ts=hour(0))
        for key in (1, 2)
    )
    send(job, uploads=[first, first])
    send(job, uploads=[second, first])
    assert job.totals().collect() == [(9, 2, 1, 1, 1)]
    assert (job.accepted.read().count(), job.quarantine.read().count()) == (1, 1)


def test_upload_intake_scans_lines_once_for_all_batches(spark, tmp_path, out):
    lines_df = table(
        "upload_lines",
        [
            line
            for key in (1, 2, 3)
            for line in upload(key, "channel,launched", "A,yes")
        ],
    )
    arrivals = enumerate((3, 1, 2, 3))
    rows = [
        dict(
            upload_id=key,
            workspace_id=9,
            file_name="f.csv",
            uploaded_ts=hour(hour_offset),
        )
        for hour_offset, key in arrivals
    ]
    pq.write_table(make_arrow_table("uploads", rows), tmp_path / "uploads.parquet")
    job = UploadIntake(
        spark, out, UploadRules(), read_lines := Mock(return_value=lines_df)
    )
    run_feeds(job, str(tmp_path), [streams.UPLOADS_FEED], waves=2)
    assert read_lines.call_count == 1
    accepted_ids = [
        sorted(row.upload_id for row in job.accepted.read([batch_id]).collect())
        for batch_id in (0, 1)
    ]
    assert accepted_ids == [[1, 3], [2]]


def test_request_waits_for_lagging_replies_and_keeps_one_outcome_when_redelivered(
    spark, out, send
):
    def make_request(request_id, hour_offset):
        return dict(request_id=request_id, requested_ts=hour(hour_offset))

    def make_reply(request_id, hour_offset):
        # Synthetic model reply.
        return dict(
            reply_id=request_id,
            request_id=request_id,
            replied_ts=hour(hour_offset),
            reply_text="WHY: x",
        )

    job = ExplanationOutcomes(spark, out)
    send(
        job,
        explain_requests=[make_request(1, 0), make_request(2, 1), make_request(3, 9)],
        model_replies=[],
    )
    assert job.outcomes().isEmpty()
    send(
        job,
        explain_requests=[make_request(3, 9)],
        model_replies=[make_reply(1, 1 / 60), make_reply(2, 2)],
    )
    assert_same_rows(
        job.outcomes().collect(),
        [(1, 1, 60.0, "answered"), (2, None, None, "unanswered")],
    )
    job.close()
    assert job.outcomes().filter("request_id = 3").collect() == [
        (3, None, None, "unanswered")
    ]

    send(
        job,
        explain_requests=[make_request(1, 0), make_request(4, 10)],
        model_replies=[make_reply(1, 1 / 60), make_reply(3, 9)],
    )
    job.close()
    expected = [(1, "answered"), (2, "unanswered"), (3, "answered"), (4, "unanswered")]
    assert_same_rows(job.outcomes().select("request_id", "outcome").collect(), expected)
    with pytest.raises(Exception, match="came too late"):
        send(job, explain_requests=[], model_replies=[make_reply(2, 1)])
