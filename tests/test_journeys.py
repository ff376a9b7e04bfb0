"""Test the progress rollup and the operators that depend on event order."""

import datetime as dt

import pytest

from stepwell import ONBOARDING, Funnel
from stepwell.operators import progress, sequences
from stepwell.operators.funnels import build_event_funnel
from stepwell.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import (
    DETAILS,
    LAUNCH,
    PAYMENT,
    PRODUCT,
    SIGNUP,
    VERIFY,
    make_event,
    hour,
    table,
    week,
)

OUTCOME_COLUMNS = (
    "user_id",
    "cohort_week",
    "steps_completed",
    "dropped_at_step",
    "activated",
    "days_to_activate",
)


def test_progress_handles_out_of_order_missing_and_duplicate_events():
    rows = [
        make_event(1, "backwards", LAUNCH, 0),
        make_event(2, "backwards", SIGNUP, 72),
        make_event(3, "midnight", SIGNUP, -0.01),
        make_event(4, "midnight", LAUNCH, 0.01),
        make_event(5, "gap", PAYMENT, 0),
        make_event(6, "gap", "Page Viewed", -500),
        make_event(7, "misspelt", "signup completed", 0),
        make_event(8, "old", SIGNUP, -168.01),
        make_event(9, "old", LAUNCH, 0),
    ]
    recent_df = progress.filter_lookback_window(
        table("onboarding_events", rows + rows), week(7)
    )
    expected = [
        ("backwards", week(0), 6, None, 1, -3),
        ("midnight", week(-1), 6, None, 1, 1),
        ("gap", week(0), 5, "store_launched", 0, None),
        ("old", week(0), 6, None, 1, None),
    ]
    assert_same_rows(
        progress.compute_merchant_progress(recent_df, ONBOARDING)
        .select(*OUTCOME_COLUMNS)
        .collect(),
        expected,
    )


def test_run_includes_only_events_received_before_cutoff_and_within_lookback():
    rows = [
        make_event(1, "a", SIGNUP, 0, received=7.99),
        make_event(2, "a", VERIFY, 0, received=8),
    ]
    runs_df = progress.compute_progress_by_run(
        table("onboarding_events", rows),
        ONBOARDING,
        [week(n) for n in (-1, 0, 1, 8, 9)],
    )
    assert dict(runs_df.select("run_date", "steps_completed").collect()) == {
        week(0): 1,
        week(1): 2,
        week(8): 2,
    }


def test_run_dates_must_be_mondays():
    assert progress.mondays_between(week(0) + dt.timedelta(days=1), week(2)) == [
        week(1),
        week(2),
    ]
    with pytest.raises(ValueError):
        progress.compute_progress_by_run(
            table("onboarding_events", []), ONBOARDING, [week(0) + dt.timedelta(days=1)]
        )


def test_out_of_order_step_counts_only_when_repeated_in_order():
    steps = [
        (VERIFY, -1),
        (SIGNUP, 0),
        (DETAILS, 0.1),
        (VERIFY, 0.2),
        (DETAILS, 5),
        (PRODUCT, 5),
        (LAUNCH, 6),
    ]
    events_df = table(
        "onboarding_events", (make_event(i, "a", *step) for i, step in enumerate(steps))
    )
    assert sequences.ordered_passes(events_df, ONBOARDING).first().passed_at == [
        hour(0),
        hour(0.2),
        hour(5),
        hour(5),
    ]


@pytest.mark.parametrize(
    ("seconds", "max_rows"), [(1, 10_000), (10**10, 10_000), (10**10, 3)]
)
def test_results_are_independent_of_slice_size(spark, awkward_dir, seconds, max_rows):
    events_df = read_table(spark, awkward_dir, "onboarding_events")
    slice_config = sequences.SliceConfig(dt.timedelta(seconds=seconds), max_rows)
    for operator, argument in (
        (sequences.ordered_passes, ONBOARDING),
        (sequences.transitions, LAUNCH),
    ):
        assert_same_rows(
            operator(events_df, argument, slice_config).collect(),
            operator(events_df, argument).collect(),
        )


@pytest.mark.parametrize(
    ("steps", "reached"), [(["a"], [2]), (list("abcdefgh"), [3, 2, 2, 1, 1, 1, 1, 1])]
)
def test_event_funnel_supports_any_step_count_with_event_level_cohort(steps, reached):
    user_events = [("x", "a"), ("y", "a"), ("y", "c"), ("z", "h"), ("z", "other")]
    events_df = table(
        "onboarding_events",
        (make_event(i, *user_event, 0) for i, user_event in enumerate(user_events)),
    )
    funnel_df = build_event_funnel(
        events_df,
        Funnel.of_events(*steps),
        event_name="event_name",
        entity=["user_id"],
        cohort="channel",
    )
    assert [row.reached for row in funnel_df.orderBy("step_order").collect()] == reached
