"""Tests for the two bounded-state streaming jobs: their output between micro-batches and their state size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stepwell import ONBOARDING
from stepwell.plans import streams
from stepwell.plans.sql import render_sql
from stepwell.streaming import feeds
from stepwell.streaming.distinct_weeks import WeeklyDistinctEvents
from stepwell.streaming.lookback import LookbackProgress
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stop_before_commit
from tests.tables import LAUNCH, SIGNUP, VERIFY, make_event, hour, week

HOURS_PER_WEEK = 168


def make_heartbeat_event(event_hour: float) -> dict:
    return make_event(0, "visitor", "Page Viewed", event_hour)


def read_current_run(output_dir: str) -> list[tuple]:
    rows = pq.read_table(
        Path(
            output_dir,
            "progress",
            Path(output_dir, "progress", "CURRENT").read_text().strip(),
        )
    ).to_pylist()
    return sorted(
        (row["run_date"], row["user_id"], row["steps_completed"]) for row in rows
    )


def test_events_expire_individually_and_evicted_merchant_can_return(spark, out, send):
    job = LookbackProgress(spark, out, ONBOARDING, week(1), week(6), weeks=2)
    send(
        job,
        onboarding_events=[
            make_event(1, "a", LAUNCH, 0, channel="Z"),
            make_event(2, "a", VERIFY, HOURS_PER_WEEK + 7.999),
        ],
    )
    assert job.runs().isEmpty()

    with stop_before_commit("progress", after=1):
        send(
            job,
            onboarding_events=[
                make_event(3, "on the hour", SIGNUP, 0, received=HOURS_PER_WEEK + 8),
                make_heartbeat_event(3 * HOURS_PER_WEEK + 8),
            ],
        )
    send(job, onboarding_events=[])
    assert (
        read_current_run(out) == [(week(3), "a", 2)]
        and job.state().filter("user_id IS NOT NULL").isEmpty()
    )

    send(
        job,
        onboarding_events=[
            make_event(4, "a", SIGNUP, 5 * HOURS_PER_WEEK),
            make_event(5, "too late", SIGNUP, 1),
        ],
    )
    job.finish()
    expected = [
        (week(1), "a", "Z", week(0), 6),
        (week(2), "a", "Z", week(0), 6),
        (week(2), "on the hour", "A", week(0), 1),
        (week(3), "a", "A", week(1), 2),
        (week(5), "a", "A", week(5), 1),
        (week(6), "a", "A", week(5), 1),
    ]
    actual_df = job.runs().select(
        "run_date", "user_id", "channel", "cohort_week", "steps_completed"
    )
    assert_same_rows(actual_df.collect(), expected)
    assert read_current_run(out) == [(week(6), "a", 1)]


def test_lookback_state_stays_bounded_as_history_grows(spark, out, send):
    job = LookbackProgress(spark, out, ONBOARDING, week(1), week(40), weeks=2)
    state_sizes = []
    for weeks in (range(3), range(3, 30)):
        rows = [
            make_event(
                i, f"{week_number}-{i}", SIGNUP, week_number * HOURS_PER_WEEK + 9
            )
            for week_number in weeks
            for i in range(20)
        ]
        send(job, onboarding_events=rows)
        state_sizes.append(job.state().count())
    assert state_sizes == [60, 60] and job.current().count() == 40


@pytest.mark.parametrize("size", [100, 1000])
def test_lookback_rows_per_task_stay_bounded_as_input_grows(
    spark, out, arrive, monkeypatch, size
):
    def count_per_task(batch_df, batch_id):
        rows_per_task.extend(
            row["count"]
            for row in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    session, rows_per_task = spark.newSession(), []
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    job = LookbackProgress(session, out, ONBOARDING, week(1), week(2))
    monkeypatch.setattr(feeds, "ROWS_PER_FILE", 50)
    monkeypatch.setattr(job, "transform", lambda stream: stream)
    monkeypatch.setattr(job, "apply", count_per_task)
    feeds.run_feeds(
        job,
        arrive([make_event(key, str(key), SIGNUP, 9) for key in range(size)]),
        [streams.EVENTS_FEED],
        waves=1,
    )
    assert sum(rows_per_task) == size and max(rows_per_task) == 50


def test_lookback_sizes_state_partitions_from_first_wave_and_restores_session_conf(
    spark, out, arrive, monkeypatch
):
    monkeypatch.setattr(feeds, "ROWS_PER_FILE", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    original_conf = session.conf.getAll
    for hours in (range(200), range(200, 500)):
        data_dir = arrive(
            [
                make_event(
                    offset,
                    str(offset % 70),
                    (SIGNUP, VERIFY, LAUNCH)[offset % 3],
                    offset,
                )
                for offset in hours
            ]
        )
        runs_df = streams.stream_lookback_progress(session, data_dir, waves=1, out=out)
    assert_matches_sql(runs_df, render_sql("stream_lookback_progress"), data_dir)
    assert len(list(Path(out).glob("checkpoint/state/0/[0-9]*"))) == 4
    assert session.conf.getAll == original_conf


def test_lookback_rejects_schedule_change_and_late_data_only_for_finalized_runs(
    spark, out
):
    job = LookbackProgress(spark, out, ONBOARDING, week(1), week(2))
    assert job.copes_with(hour(0), hour(HOURS_PER_WEEK + 7.9)) and job.copes_with(
        hour(HOURS_PER_WEEK + 8), hour(2 * HOURS_PER_WEEK)
    )
    assert not job.copes_with(hour(HOURS_PER_WEEK + 7.9), hour(HOURS_PER_WEEK + 8))
    with pytest.raises(ValueError, match="other settings"):
        LookbackProgress(spark, out, ONBOARDING, week(1), week(3))


def test_closed_week_reconciles_deliveries_as_distinct_duplicate_late_or_future_dated(
    spark, out, send
):
    job = WeeklyDistinctEvents(spark, out)
    clock_skewed_events = [
        make_event(2, "b", SIGNUP, 52 * HOURS_PER_WEEK, received=1),
        make_event(3, "c", SIGNUP, 9, received=1),
    ]
    event_at_skew_limit = make_event(4, "d", SIGNUP, 25, received=24)
    send(
        job,
        onboarding_events=[
            *[make_event(1, "a", SIGNUP, 0)] * 3,
            *clock_skewed_events,
            event_at_skew_limit,
        ],
    )
    assert job.closed().isEmpty() and job.reconciled().isEmpty()

    delayed_events = [
        make_event(1, "a", SIGNUP, 0, received=24),
        make_event(5, "e", SIGNUP, 0, received=24),
    ]
    send(
        job,
        onboarding_events=[
            *delayed_events,
            make_event(1, "a", SIGNUP, 0, received=24.001),
            make_heartbeat_event(HOURS_PER_WEEK + 26),
        ],
    )
    assert job.reconciled().collect() == [(week(0), SIGNUP, "A", 3, 3, 1, 1)]

    send(
        job,
        onboarding_events=[
            make_event(6, "straggler", SIGNUP, 5),
            make_event(7, "just too old", SIGNUP, HOURS_PER_WEEK + 0.5),
        ],
    )
    send(job, onboarding_events=[make_heartbeat_event(2 * HOURS_PER_WEEK + 26)])
    signups_df = (
        job.reconciled()
        .filter(f"event_name = '{SIGNUP}'")
        .drop("event_name", "channel")
    )
    assert sorted(signups_df.collect()) == [
        (week(0), 3, 3, 2, 1),
        (week(1), 0, 0, 1, 0),
    ]
    assert job.closed().filter(f"event_name = '{SIGNUP}'").collect() == [
        (week(0), SIGNUP, "A", 3)
    ]


def test_weekly_distinct_state_stays_bounded_as_history_grows(spark, out, send):
    job = WeeklyDistinctEvents(spark, out)
    state_sizes = []
    for hours in (
        range(2 * HOURS_PER_WEEK),
        range(2 * HOURS_PER_WEEK, 20 * HOURS_PER_WEEK),
    ):
        send(
            job,
            onboarding_events=[
                make_event(offset, str(offset), SIGNUP, offset) for offset in hours
            ],
        )
        state_sizes.append(
            [
                spark.read.load(
                    job.checkpoint, "statestore", operatorId=operator_id
                ).count()
                for operator_id in (0, 1)
            ]
        )
    assert (
        state_sizes[0] == state_sizes[1]
        and 0 < min(state_sizes[0]) <= max(state_sizes[0]) < 60
    )
