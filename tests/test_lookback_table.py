"""Test the sliding lookback rollup against recomputing each run from the raw events."""

import random

import pytest

from stepwell import ONBOARDING, Funnel
from stepwell.jobs.lookback_table import LookbackTable
from stepwell.operators.progress import compute_merchant_progress
from tests.compare import assert_same_rows
from tests.faults import corrupt_file, stop_before_commit
from tests.tables import LAUNCH, SIGNUP, make_event, hour, event_log_path, table, week

HOURS_PER_WEEK = 7 * 24


@pytest.fixture
def rollup(spark, out):
    return LookbackTable(spark, out, ONBOARDING)


def event_log_dir(data_dir: str) -> str:
    return f"{data_dir}/onboarding_events.parquet"


def test_progress_matches_full_recompute_for_any_run_date_and_lookback(rollup, arrive):
    rng = random.Random(3)
    event_names = [*ONBOARDING.event_names, "Page Viewed"]
    boundary_hours = [
        week_index * HOURS_PER_WEEK + offset
        for week_index in range(-2, 5)
        for offset in (-0.001, 0, 7.999, 8)
    ] + [-400_000, 9000]
    events = [
        make_event(
            i,
            f"m{i % 25}",
            rng.choice(event_names),
            *rng.choices(boundary_hours, k=2),
            channel=channel,
        )
        for i, channel in enumerate(rng.choices(["A", "B", "", None], k=300))
    ]
    for event_batch in (events[:200], events[150:]):
        assert rollup.take_new_files(event_log_dir(arrive(event_batch))) == 1
    for run_week, lookback_weeks in [(0, 0), (1, 2), (4, 1), (4, 8)]:
        window_start, cutoff = hour((run_week - lookback_weeks) * HOURS_PER_WEEK), hour(
            run_week * HOURS_PER_WEEK + 8
        )
        window_events = [
            row
            for row in events
            if row["event_ts"] >= window_start and row["received_ts"] < cutoff
        ]
        expected = compute_merchant_progress(
            table("onboarding_events", window_events), ONBOARDING
        ).collect()
        assert expected
        assert_same_rows(
            rollup.progress(week(run_week), lookback_weeks).collect(), expected
        )


def test_ingests_each_file_once_and_prunes_batches_outside_lookback(rollup, arrive):
    assert rollup.progress(week(1)).isEmpty()
    data_dir = arrive(
        [make_event(1, "gone", SIGNUP, 9), make_event(2, "stays", SIGNUP, 9)], "first"
    )
    rollup.take_new_files(event_log_dir(data_dir))
    corrupt_file(event_log_path(data_dir, "first"))
    arrive([make_event(3, "stays", LAUNCH, 2 * HOURS_PER_WEEK + 9)], "second")
    with stop_before_commit("files"):
        rollup.take_new_files(event_log_dir(data_dir))
    assert sorted(
        rollup.progress(week(3)).select("user_id", "activated").collect()
    ) == [("gone", 0), ("stays", 0)]

    event_log_path(data_dir, "first").unlink()
    assert [rollup.take_new_files(event_log_dir(data_dir)) for _ in range(2)] == [1, 0]
    long_lookback_df, short_lookback_df = (
        rollup.progress(week(3), weeks).select("user_id", "days_to_activate")
        for weeks in (3, 2)
    )
    assert sorted(long_lookback_df.collect()) == [
        ("gone", None),
        ("stays", 14),
    ] and short_lookback_df.collect() == [("stays", None)]
    assert all("batch=1" in file for file in short_lookback_df.inputFiles())


def test_rejects_changed_funnel_modified_file_and_non_monday_run_date(
    spark, out, rollup, arrive
):
    log_dir = event_log_dir(arrive([make_event(1, "a", "Page Viewed", 0)], "only"))
    assert rollup.take_new_files(log_dir) == 1 and rollup.progress(week(1)).isEmpty()
    with pytest.raises(ValueError, match="start a new table"):
        LookbackTable(spark, out, Funnel.of_events("Page Viewed")).take_new_files(
            log_dir
        )
    arrive([make_event(1, "a", SIGNUP, 0), make_event(2, "a", LAUNCH, 1)], "only")
    with pytest.raises(ValueError, match="only.parquet or the steps have changed"):
        rollup.take_new_files(log_dir)
    with pytest.raises(ValueError, match="Give a Monday"):
        rollup.progress(hour(24).date())
