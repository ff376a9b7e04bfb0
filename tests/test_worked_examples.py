"""Tests that run plans on small inputs and check hand-calculated results for ties and boundary values."""

import json
from itertools import count

import pytest

from stepwell.operators.replies import REQUIRED_FIELDS
from stepwell.plans import get_all_plans
from tests.compare import assert_same_rows
from tests.tables import (
    DETAILS,
    LAUNCH,
    SIGNUP,
    VERIFY,
    cohort,
    write_data_folder,
    make_event,
    hour,
    merchants,
    upload,
    week,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name: str, out: str | None = None, **tables):
        return get_all_plans()[name](
            spark,
            write_data_folder(tmp_path / "data", **tables),
            **({"out": out} if out else {}),
        )

    return run_plan


def journeys(**steps_by_user: list[tuple]) -> list[dict]:
    """Build event rows from each merchant's (event name, hour) or (event name, hour, channel) tuples."""
    event_ids = count()
    return [
        make_event(
            next(event_ids),
            user_id,
            event_name,
            hour_offset,
            channel=(*channel, "A")[0],
        )
        for user_id, steps in steps_by_user.items()
        for event_name, hour_offset, *channel in steps
    ]


def test_export_validation(run):
    def make_row(user_id: str, **columns) -> dict:
        return merchants(1, user_id=user_id, **columns)[0]

    export = [
        make_row("clean", days_to_activate=0),
        make_row("unstarted", steps=0, dropped_at_step="signup"),
        make_row("blank", channel="", cohort_week=None),
        make_row("twice", days_to_activate=-1),
        make_row(
            "twice", steps=5, dropped_at_step="connect_payment", days_to_activate=2
        ),
        make_row("beyond", steps=7, activated=1),
    ]
    expected = [
        *[("blank", "no_channel", 1), ("blank", "no_week", 1)],
        *[
            ("twice", "repeated_user", 2),
            ("twice", "bad_days", 2),
            ("twice", "drop_step_mismatch", 1),
        ],
        *[("beyond", "steps_out_of_range", 1), ("beyond", "flag_mismatch", 1)],
    ]
    assert_same_rows(
        run("export_validation", merchant_export=export).collect(), expected
    )


def test_dimension_values(run):
    sunday = hour(167).date()
    export = merchants(2, device="Phone", cohort_week=sunday) + merchants(
        1, "", device="phone ", cohort_week=None
    )
    result_df = run(
        "dimension_values", merchant_export=export + merchants(4, None, device="Phone")
    )
    expected_devices = [("device", "Phone", 2), ("device", "phone ", 1)]
    assert_same_rows(
        result_df.collect(),
        [
            ("channel", "A", 2),
            ("channel", "", 1),
            *expected_devices,
            ("week", "2026-02-02", 2),
        ],
    )


def test_abandonment_share_rounds_half_up_and_breaks_ties_by_earliest_step(run):
    export = (
        merchants(9, steps=0)
        + merchants(1, steps=1)
        + merchants(3, steps=2)
        + merchants(3, steps=4)
    )
    export += merchants(1, steps=5, activated=1) + merchants(9, None, 3)
    assert sorted(
        run("abandonment_share", merchant_export=export).drop("step_key").collect()
    ) == [
        (2, 1, 13, False),
        (3, 3, 38, True),
        (4, 0, 0, False),
        (5, 3, 38, False),
        (6, 1, 13, False),
    ]


def test_activation_by_segment_rounds_half_to_even_and_breaks_ties_by_name(run):
    export = [
        row for device in ("b", "B") for row in cohort(None, 0, 1, 16, device=device)
    ]
    export += cohort("A", 0, 3, 16, device="a") + merchants(1, business_type="Tea")
    expected_devices = [
        ("device", "B", 16, 1, 6.2, 1),
        ("device", "b", 16, 1, 6.2, 2),
        ("device", "a", 16, 3, 18.8, 3),
    ]
    actual = run("activation_by_segment", merchant_export=export).collect()
    assert_same_rows(
        actual, [*expected_devices, ("business_type", "Tea", 1, 1, 100.0, 1)]
    )


def test_step_drop_rates_average_only_channels_with_at_risk_merchants(run):
    export = (
        merchants(12, steps=0)
        + merchants(2, steps=1)
        + merchants(1, steps=2)
        + merchants(1)
    )
    export += merchants(1, "B", 1)
    result_df = (
        run("step_drop_rates", merchant_export=export)
        .filter("step_order <= 3")
        .drop("step_key")
    )
    assert sorted(result_df.collect()) == [
        ("A", 1, 16, 12, 75.0, 37.5, False),
        ("A", 2, 4, 2, 50.0, 75.0, True),
        ("A", 3, 2, 1, 50.0, 50.0, False),
        ("B", 1, 1, 0, 0.0, 37.5, False),
        ("B", 2, 1, 1, 100.0, 75.0, True),
        ("B", 3, 0, 0, 0.0, 50.0, False),
    ]


def test_drilldown_requires_fifty_rows_and_strictly_lower_activation_rate(run):
    export = cohort(
        "A", 0, 5, 50, device="Phone", business_type="Tea", seller_type="Brand"
    )
    export += cohort("A", 0, 20, 50, device="Laptop", business_type="Tea") + cohort(
        "A", 0, 0, 49, device="Watch"
    )
    export += cohort("A", 0, 20, 50, device="Phone", seller_type="Brand") + cohort(
        "A", 0, 60, 60
    )
    export += cohort("even", 0, 10, 100, device="Phone")
    actual = run("root_cause_drilldown", merchant_export=export).collect()
    assert_same_rows(
        actual,
        [
            ("A", 1, "business_type", "Tea", 100, 25.0),
            ("A", 2, "device", "Phone", 50, 10.0),
        ],
    )


def test_benchmark_gaps_and_weakest_channel_callout(run):
    export = (
        cohort("Radio", 0, 1, 16, device="Phone")
        + cohort("radio", 0, 1, 16)
        + cohort("Mail", 0, 3, 8)
    )
    assert_same_rows(
        run("benchmark_gaps", merchant_export=export).collect(),
        [
            ("Radio", 6.3, 12.5, 6.2, 33.7, 28.7, True),
            ("radio", 6.3, 12.5, 6.2, 33.7, 28.7, False),
            ("Mail", 37.5, 12.5, 0.0, 2.5, 0.0, False),
        ],
    )
    assert run("weakest_channel_callout", merchant_export=export).first().callout == (
        "Radio has the lowest activation, 6.3% (6.2 pts under the company average, 28.7 pts under the industry "
        "benchmark). It loses 93.8% at Verify Email; 100% of radio traffic is phone."
    )


def test_what_if_opportunity_total_is_netted_across_channels(run):
    export = cohort("A", 0, 1, 10) + cohort("B", 0, 3, 5)
    scenarios = [dict(scenario_id=1), dict(scenario_id=2, target_pct=25, order_value=0)]
    scenarios += [dict(scenario_id=3, target_pct=110)]
    assert sorted(
        run(
            "what_if_opportunity", merchant_export=export, assumption_sets=scenarios
        ).collect()
    ) == [
        (1, "A", 30.0, 3, 1050, 2, 700),
        (1, "B", 0.0, 0, 0, 2, 700),
        (2, "A", 15.0, 2, 0, 0, 0),
        (2, "B", 0.0, 0, 0, 0, 0),
        (3, "A", 100.0, 10, 3500, 13, 4550),
        (3, "B", 50.0, 3, 1050, 13, 4550),
    ]


def test_what_if_alerts_are_not_raised_exactly_at_threshold(run):
    export = (
        cohort("A", 0, 4, 10)
        + cohort("A", 1, 2, 10)
        + cohort("B", 0, 5, 10)
        + cohort("B", 1, 9, 10)
    )
    scenarios = [
        dict(scenario_id=1),
        dict(scenario_id=2, spike_pct=50, industry_pct=36),
    ]
    scenarios += [dict(scenario_id=3, spike_pct=80)]
    result_df = run("what_if_alerts", merchant_export=export, assumption_sets=scenarios)
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 0, 2),
        (2, 0, 1, 1, 2),
        (3, 0, 0, 0, 0),
    ]


def test_weekly_trend_and_matrix_leave_missing_cells_null(run):
    export = (
        cohort("Search Ads", 0, 1, 16)
        + cohort("Short Video", 2, 0, 1)
        + merchants(1, "undated", cohort_week=None)
    )
    assert sorted(run("weekly_activation_trend", merchant_export=export).collect()) == [
        (week(0), "Search Ads", 16, 1, 6.3),
        (week(0), "Short Video", 0, 0, None),
        (week(0), "undated", 0, 0, None),
        (week(2), "Search Ads", 0, 0, None),
        (week(2), "Short Video", 1, 0, 0.0),
        (week(2), "undated", 0, 0, None),
    ]
    matrix_df = run(
        "weekly_activation_matrix",
        merchant_export=export + cohort("search ads", 1, 1, 1),
    )
    assert sorted(matrix_df.collect()) == [
        (week(0), 6.3, None, None, None),
        (week(2), None, None, 0.0, None),
    ]


def test_spike_significance(run):
    export = cohort("large", 0, 40, 50) + cohort("large", 1, 10, 50)
    export += cohort("small", 0, 3, 8) + cohort("small", 1, 5, 8)
    expected = [
        ("large", week(1), 50, 50, -6.0, True),
        ("small", week(1), 8, 8, 1.0, False),
    ]
    assert_same_rows(
        run("spike_significance", merchant_export=export).collect(), expected
    )


def test_spike_step_drivers_break_ties_by_earliest_step(run):
    drop_week_rows = [
        row
        for steps in (2, 2, 4, 6)
        for row in merchants(1, "A", steps, cohort_week=week(1))
    ]
    result_df = run(
        "spike_step_drivers",
        merchant_export=cohort("A", 0, 4, 4) + drop_week_rows + cohort("A", 2, 3, 4),
    )
    assert sorted(result_df.collect()) == [
        ("A", week(1), "drop", "add_store_details", 0.0, 50.0, 50.0),
        ("A", week(2), "rise", "add_store_details", 50.0, 0.0, -50.0),
    ]


def test_change_meets_target_at_exactly_fifteen_percent_reduction(run):
    export = (
        cohort("A", -6, 20, 40)
        + cohort("A", 5, 23, 40)
        + cohort("A", -7, 0, 9)
        + cohort("A", 6, 0, 9)
    )
    export += cohort("only after", 0, 1, 4)
    notes = [
        (str(week(0)), "redesign"),
        (str(week(0)), "again"),
        (str(week(1)), ""),
        ("2026-02-03", "a Tuesday"),
    ]
    annotations = [
        dict(annotation_id=key, week_key=day, label_text=text)
        for key, (day, text) in enumerate(notes)
    ]
    actual = run(
        "annotated_change_impact", merchant_export=export, week_annotations=annotations
    ).collect()
    metrics_by_step = {row.step_key: tuple(row)[3:] for row in actual}
    assert [(row.week_start, row.channel) for row in actual] == [(week(0), "A")] * 5
    assert metrics_by_step["verify_email"] == (40, 40, 50.0, 42.5, None, 75.0, True)
    assert metrics_by_step["store_launched"] == (20, 23, 0.0, 0.0, None, 0.0, False)


def test_journey_anomalies(run):
    events = journeys(
        tied=[(SIGNUP, 1), (VERIFY, 1), (SIGNUP, 9, None)],
        skipping=[(DETAILS, 0)],
        backwards=[(SIGNUP, 2), (VERIFY, 1), (VERIFY, 3)],
        torn=[(SIGNUP, 0), (SIGNUP, 1, ""), ("Page Viewed", 2, "B")],
    )
    assert sorted(run("journey_anomalies", onboarding_events=events).collect()) == [
        ("backwards", 2, [], True, 1),
        ("skipping", 3, ["signup", "verify_email"], False, 1),
        ("torn", 1, [], False, 2),
    ]


def test_step_wait_times_use_exact_percentiles_and_exclude_negative_waits(run):
    steps_by_user = {
        f"user{wait}": [(SIGNUP, 0), (VERIFY, wait), (VERIFY, 500)]
        for wait in (-1, 0, 1.5, 7, 30)
    }
    result_df = run(
        "step_wait_times",
        onboarding_events=journeys(**steps_by_user, gap=[(SIGNUP, 0), (DETAILS, 1)]),
    )
    assert result_df.collect() == [("A", "verify_email", 4, 1.5, 30.0)]


def test_step_paths_break_timestamp_ties_by_funnel_order(run):
    events = journeys(
        tied=[(VERIFY, 1), (SIGNUP, 1)],
        plain=[(SIGNUP, 0), (VERIFY, 1), (SIGNUP, 2)],
        backwards=[(VERIFY, 0), (SIGNUP, 1)],
        lone=[(LAUNCH, 0, ""), (LAUNCH, 1)],
        nowhere=[(SIGNUP, 0, None)],
    )
    assert sorted(run("step_paths", onboarding_events=events).collect()) == [
        ("A", "signup>verify_email", 2, 50.0),
        ("A", "store_launched", 1, 25.0),
        ("A", "verify_email>signup", 1, 25.0),
    ]


def test_activation_curve_right_censors_recent_signups(run):
    friday, sunday = 46 * 24, 48 * 24
    events = journeys(
        overnight=[(SIGNUP, friday + 23), (LAUNCH, friday + 25)],
        before=[(SIGNUP, friday + 5), (LAUNCH, friday + 4)],
        young=[(SIGNUP, sunday), (LAUNCH, sunday + 24)],
        unsigned=[(LAUNCH, friday)],
    )
    result_df = run("cohort_activation_curve", onboarding_events=events)
    assert sorted(result_df.collect()) == [
        (week(6), 0, 3, 0, 0.0),
        (week(6), 1, 2, 1, 50.0),
        (week(6), 2, 2, 1, 50.0),
    ]


def test_attribution_rules_break_timestamp_ties_by_greatest_channel(run):
    events = journeys(
        a=[
            (SIGNUP, 0, "A"),
            (SIGNUP, 0, "B"),
            (VERIFY, 1, "Z"),
            (DETAILS, 2, ""),
            (LAUNCH, 3, None),
        ],
        b=[(SIGNUP, 0, "B")],
    )
    assert sorted(
        run("channel_attribution_compare", onboarding_events=events).collect()
    ) == [
        ("first_touch", "B", 2, 1),
        ("greatest", "B", 1, 0),
        ("greatest", "Z", 1, 1),
        ("last_touch", "", 1, 1),
        ("last_touch", "B", 1, 0),
    ]


def test_explanation_service_returns_each_status_code_and_quarantines_incomplete_replies(
    spark, run, out, published
):
    # Synthetic requests and model replies.
    complete_text = "WHY: a\nFIX: b\nMETRIC: c"
    partial_text = "Sure!\nWHY: a"
    valid_body = dict.fromkeys(REQUIRED_FIELDS) | {"tier": "observed"}
    bodies = [
        {key: valid_body[key] for key in valid_body if key not in ("n", "tier")},
        valid_body | {"tier": "other"},
        *[valid_body] * 4,
    ]
    requests = [
        dict(request_id=request_id, requested_ts=hour(0), body_text=json.dumps(body))
        for request_id, body in enumerate(bodies)
    ]
    reply_specs = [
        (0, partial_text),
        (1, complete_text),
        (3, complete_text),
        (3, None),
        (4, partial_text),
        (5, None),
        (5, complete_text),
    ]
    replies = [
        dict(
            reply_id=reply_id,
            request_id=request_id,
            replied_ts=hour(1),
            reply_text=text,
        )
        for reply_id, (request_id, text) in enumerate(reply_specs)
    ]
    responses_df = run(
        "explanation_service_batch",
        out,
        explain_requests=requests * 2,
        model_replies=replies,
    )
    actual = sorted(responses_df.collect())
    assert [row.status_code for row in actual] == [400, 500, 500, 500, 502, 200]
    assert actual[0].error_message == "Missing fields: n, tier" and actual[5] == (
        5,
        200,
        "a",
        "b",
        "c",
        None,
    )
    assert spark.read.parquet(published("incomplete_replies")).collect() == [
        (4, 4, partial_text)
    ]


def test_filtered_dashboard_publishes_all_tabs(spark, run, out, published):
    export = cohort("A", 0, 4, 4, device="Laptop") + cohort(
        "A", 1, 0, 2, device="Phone"
    )
    export += cohort("B", 1, 0, 9, device="Watch")
    saved_filters = [dict(filter_id=7, devices=["Laptop", "Phone"])]
    summary_df = run(
        "view_dashboards", out, merchant_export=export, saved_filters=saved_filters
    )
    assert_same_rows(
        summary_df.collect(),
        [(7, 6, 200 / 3, -50.0, "verify_email", 100, 0, 0, 3, None)],
    )

    def read_tab(name: str, *columns: str, where: str = "true") -> list[tuple]:
        return sorted(
            spark.read.parquet(published(name))
            .filter(where)
            .select("channel", *columns)
            .collect()
        )

    assert read_tab("funnel", "reached", "pct", where="step_order = 2") == [
        ("A", 4, 66.7),
        ("B", 0, 0.0),
    ]
    assert read_tab("weekly_trend", "week", "activation_rate") == [
        ("A", week(0), 100.0),
        ("A", week(1), 0.0),
    ]
    assert read_tab("spikes", "week", "direction") == [("A", week(1), "drop")]
    assert read_tab("alerts", "alert_type") == [
        ("A", "critical"),
        ("A", "warning"),
        ("B", "warning"),
        ("B", "warning"),
    ]
    assert read_tab("insights", "n", "worst_drop", "priority") == [
        ("A", 6, 33.3, 5),
        ("B", 0, 0.0, 2),
    ]
    assert read_tab("benchmarks", "gap_to_target", "is_weakest") == [
        ("A", 0.0, False),
        ("B", 40.0, True),
    ]
    segments = read_tab(
        "segments", "dim_value", "dropped", where="step_key = 'verify_email'"
    )
    assert segments == [("A", "Laptop", 0), ("A", "Phone", 2)]
    assert read_tab("root_causes", "step_key", "dim_value") == [
        ("A", "verify_email", "Phone")
    ]


def test_filters_apply_to_latest_valid_upload_per_workspace(spark, run, out, published):
    header = "channel,device,week,steps_completed"
    lines = (
        upload(1, header, "old,,W1,6")
        + upload(3, header, ",,,")
        + upload(4, header, "other,Phone,W1,6")
    )
    lines += upload(
        2,
        header,
        "A,Phone,W1,6",
        "A,,W2,1",
        "A,Laptop,W2,6",
        "B,Laptop,W1,1",
        "C,Phone,W2,6",
    )
    upload_rows = [
        dict(upload_id=key, workspace_id=key // 4, file_name="f", uploaded_ts=hour(key))
        for key in (1, 2, 3, 4, 8)
    ]
    saved_filters = [
        dict(filter_id=1, devices=["Phone"]),
        dict(filter_id=2, channels=[]),
    ]
    cards_df = run(
        "workspace_filtered_dashboards",
        out,
        uploads=upload_rows,
        upload_lines=lines,
        saved_filters=saved_filters,
    )
    result_df = cards_df.select(
        "workspace_id",
        "filter_id",
        "channel",
        "upload_id",
        "n",
        "worst_drop",
        "drop_ratio",
        "n_spikes",
    )
    assert sorted(result_df.collect()) == [
        (0, 1, "A", 2, 2, 50.0, 2.0, 1),
        (0, 1, "B", 2, 0, 0.0, 0.0, 0),
        (0, 1, "C", 2, 1, 0.0, 0.0, 0),
        (1, 1, "other", 4, 1, 0.0, 1.0, 0),
    ]
    assert spark.read.parquet(published("refused_filters")).first().filter_id == 2
    assert sorted(
        spark.read.parquet(published("summary")).select("workspace_id", "n").collect()
    ) == [(0, 3), (1, 1)]
