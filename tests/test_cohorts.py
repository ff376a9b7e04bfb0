"""Hand-computed test cases for the cohort operators: thresholds, ties, and differences between the two profiles."""

import pytest
from pyspark.sql import functions as F

from stepwell import ONBOARDING, Assumptions, Profile
from stepwell.jobs.dashboards import build_dashboard_tables
from stepwell.operators import (
    evidence,
    insights,
    segments,
    spikes,
    summary,
    trends,
    views,
)
from stepwell.operators.population import to_population, counts
from stepwell.plans.batch import progress_cube
from stepwell.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import cohort, merchants, table, week


def population(rows, profile=Profile.DASHBOARD):
    return to_population(table("merchant_export", rows), profile)


def weekly(rows, profile=Profile.DASHBOARD):
    return trends.compute_weekly_counts(population(rows, profile))


def collect_by_channel(df, *columns):
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in df.select("channel", *columns).collect()
    }


def make_funnel_merchants(channel, step_counts):
    """Build merchant rows such that `step_counts[k]` merchants reach step k + 1."""
    count_pairs = zip(step_counts, [*step_counts[1:], 0])
    return [
        row
        for steps, (reached, advanced) in enumerate(count_pairs, start=1)
        for row in merchants(reached - advanced, channel, steps)
    ]


def test_report_and_dashboard_can_pick_different_drop_off_steps():
    rows = make_funnel_merchants(
        "same", [100, 95, 70, 50, 40, 10]
    ) + make_funnel_merchants("differ", [100, 60, 55, 50, 10, 5])
    report = collect_by_channel(
        insights.analyze_cohorts(population(rows), ONBOARDING),
        "biggest_drop_step",
        "drop_percentage",
    )
    cards = collect_by_channel(
        insights.build_insight_cards(population(rows), ONBOARDING),
        "worst_step",
        "worst_drop",
    )
    assert report == {"same": ("store_launched", 30), "differ": ("verify_email", 40)}
    assert cards == {"same": ("store_launched", 75), "differ": ("connect_payment", 80)}


def test_profiles_differ_in_rounding_mode_and_even_count_median():
    population_df = population(
        {**row, "days_to_activate": days}
        for days, row in enumerate(cohort("A", 0, 1, 16), start=1)
    )
    report_df = insights.analyze_cohorts(population_df, ONBOARDING)
    assert collect_by_channel(
        report_df, "activation_rate", "median_days_to_activate"
    ) == {"A": (6.2, 8.5)}
    assert collect_by_channel(
        insights.build_insight_cards(population_df, ONBOARDING),
        "activation_rate",
        "median_days",
    ) == {"A": (6.3, 9)}


@pytest.mark.parametrize(
    ("profile", "no_signal"),
    [(Profile.BATCH, "observed"), (Profile.DASHBOARD, "hypothesis")],
)
def test_evidence_tiers_at_thresholds(profile, no_signal):
    threshold_rates = [30, 40, 50] if profile is Profile.BATCH else [30, 50]
    rows = [
        *cohort("49", 0, 20, 49),
        *cohort("one week", 0, 20, 50),
        *cohort("all zero", 0, 0, 30),
        *cohort("all zero", 1, 0, 30),
        *merchants(50, "no week", cohort_week=None),
        *(
            row
            for week_number, rate in enumerate(threshold_rates)
            for row in cohort("at limit", week_number, rate, 100)
        ),
        *(
            row
            for week_number, rate in enumerate([29, *threshold_rates[1:]])
            for row in cohort("over", week_number, rate, 100)
        ),
    ]
    assert collect_by_channel(
        evidence.with_evidence_tier(weekly(rows, profile), profile), "tier"
    ) == {
        "49": "needs_validation",
        "one week": "observed",
        "all zero": no_signal,
        "no week": no_signal,
        "at limit": "observed",
        "over": "hypothesis",
    }


@pytest.mark.parametrize("profile", Profile)
@pytest.mark.parametrize("week_type", ["date", "string"])
def test_spikes_require_adjacent_weeks_positive_baseline_and_change_above_threshold(
    profile, week_type
):
    rates = {
        "jump": {0: 10, 1: 20, 3: 21},
        "gap": {0: 50, 3: 100},
        "exact": {0: 40, 1: 54},
        "zero": {0: 0, 1: 50},
    }
    rates["over empty week"] = {1: 40, 3: 25}
    rows = [
        row
        for channel in rates
        for week_number, rate in rates[channel].items()
        for row in cohort(channel, week_number, rate, 100)
    ]
    spikes_df = spikes.detect_spikes(
        weekly(rows, profile).withColumn("week", F.col("week").cast(week_type)), profile
    )
    expected = [("jump", 10, 20, "rise"), ("over empty week", 40, 25, "drop")]
    assert (
        sorted(
            spikes_df.select("channel", "from_rate", "to_rate", "direction").collect()
        )
        == expected
    )


def test_notes_are_ordered_by_annotation_id():
    rows = cohort("A", 0, 1, 10) + cohort("A", 1, 5, 10) + cohort("A", 2, 10, 10)
    labels = {3: "second", 1: "first", 2: "", 4: None, 5: "second"}
    notes = [
        dict(annotation_id=key, week_key=str(week(1)), label_text=text)
        for key, text in labels.items()
    ]
    annotated_df = spikes.with_notes(
        spikes.detect_spikes(weekly(rows)), table("week_annotations", notes)
    )
    assert dict(annotated_df.select("week", "notes").collect()) == {
        week(1): ["first", "second", "second"],
        week(2): [],
    }


def test_mix_and_rate_effects_sum_to_total_change(spark, small_dir):
    population_df = to_population(read_table(spark, small_dir, "merchant_export"))
    spikes_df = spikes.detect_spikes(trends.compute_weekly_counts(population_df))
    change_expr = "100 * (after.n_activated / after.n - before.n_activated / before.n)"
    grouped_effects = spikes.decompose_mix_and_rate_effects(
        spikes_df, population_df, ["device"]
    ).groupBy("channel", "week")
    effect_totals = grouped_effects.agg(
        F.expr("sum(mix_points + rate_points)")
    ).collect()
    assert effect_totals
    assert_same_rows(
        effect_totals, spikes_df.selectExpr("channel", "week", change_expr).collect()
    )


def test_impact_uses_unrounded_drop():
    rows = [
        row
        for lost in (2500, 2499, 1500, 1499)
        for row in cohort(str(lost), 0, 10_000 - lost, 10_000)
    ]
    assert collect_by_channel(
        insights.build_insight_cards(population(rows), ONBOARDING),
        "worst_drop",
        "impact",
        "priority",
    ) == {
        "2500": (25, "High", 5),
        "2499": (25, "Medium", 4),
        "1500": (15, "Medium", 4),
        "1499": (15, "Low", 2),
    }


def test_signal_denominator_includes_unknown_devices():
    rows = merchants(6, device="Phone") + merchants(1, device="Laptop") + merchants(3)
    card = insights.build_cards_with_evidence(population(rows), ONBOARDING).first()
    assert [signal.actual for signal in card.signals] == [10, 60, None, None, 1]
    assert [signal.shown for signal in card.signals] == [
        "10",
        "60%",
        "N/A",
        "N/A",
        "1.0×",
    ]
    assert (card.signal_count, card.bullets) == (1, ["60% of A traffic is Phone"])


def test_segment_tiers_and_headline():
    rows = [
        row
        for lost in (30, 22, 21, 7)
        for row in cohort("A", 0, 100 - lost, 100, device=f"D{lost}")
    ]
    segments_df = segments.find_contributing_segments(population(rows), ONBOARDING)
    tiers = dict(
        segments_df.filter("step_key = 'verify_email'")
        .select("dim_value", "tier")
        .collect()
    )
    assert tiers == {
        "D30": "abnormal",
        "D22": "elevated",
        "D21": "normal",
        "D7": "elevated",
    }
    headlines = collect_by_channel(
        segments.build_root_cause_headlines(segments_df, ONBOARDING), "headline"
    )
    assert headlines == {
        "A": "D30 users are abandoning Verify Email at 1.5x the normal rate."
    }


@pytest.mark.parametrize(
    ("lost", "expected"),
    [
        (390, "A merchants abandon Verify Email 1.3x more often than B merchants."),
        (389, None),
    ],
)
def test_contrast_sentence_ratio_threshold_is_inclusive(lost, expected):
    population_df = population(
        cohort("A", 0, 1000 - lost, 1000) + cohort("B", 0, 7, 10)
    )
    findings_df = insights.with_findings(
        counts(population_df, ["channel"], ONBOARDING), ONBOARDING
    )
    assert (
        summary.find_largest_channel_contrast(findings_df, ONBOARDING).first().sentence
        == expected
    )


def test_drop_signal_ratio_threshold_is_inclusive():
    cards_df = insights.build_cards_with_evidence(
        population(cohort("A", 0, 17, 30) + cohort("B", 0, 23, 30)), ONBOARDING
    )
    bullet = "A's drop at Verify Email is 1.3x the cross-channel average"
    assert collect_by_channel(cards_df, "bullets") == {"A": [bullet], "B": []}


def test_missing_week_counts_as_zero_in_weekly_delta():
    rows = cohort("A", 0, 5, 10) + cohort("A", 1, 6, 10) + cohort("B", 1, 2, 10)
    assert summary.headline(weekly(rows), []).first().wow_delta == 15


def test_assumptions_propagate_to_dashboard_tables():
    population_df = population(cohort("A", 0, 50, 100) + cohort("A", 1, 40, 100))
    assumptions = Assumptions(
        order_value=7, target_pct=60, industry_pct=51, spike_pct=19
    )
    tables = build_dashboard_tables(population_df, ONBOARDING, assumptions)
    metrics_df = tables["summary"].select(
        "opportunity_merchants", "opportunity_gmv", "needs_investigation"
    )
    assert metrics_df.first() == (30, 210, 1)
    assert {row.message for row in tables["alerts"].collect()} == {
        f"A activation dropped 10.0 pts in {week(1)}",
        "A is 6.0 pts below the industry benchmark",
    }


def test_saved_filter_keeps_null_attributes_and_empty_channels():
    rows = merchants(1, device="Phone") + merchants(2) + merchants(4, device="Laptop")
    rows += merchants(8, "B", device="Laptop") + merchants(16, "C")
    filters = [
        dict(filter_id=1, channels=["A", "B", "gone", None], devices=["Phone"]),
        dict(filter_id=2, devices=[]),
    ]
    filtered_df = views.apply_saved_filters(
        population(rows), table("saved_filters", filters)
    )
    assert collect_by_channel(counts(filtered_df, ["channel"]), "n") == {"A": 3, "B": 0}
    assert views.refused_filters(table("saved_filters", filters)).collect() == [
        (2, None, ["devices"])
    ]


def test_applies_large_number_of_saved_filters():
    filters_df = table(
        "saved_filters",
        (dict(filter_id=key, devices=[str(key % 2)]) for key in range(20_001)),
    )
    filtered_df = views.apply_saved_filters(
        population(merchants(1, device="1")), filters_df
    )
    assert filtered_df.agg(F.count_distinct("filter_id"), F.sum("cnt")).first() == (
        20_001,
        10_000,
    )


def test_cards_from_cube_match_cards_from_raw_rows(spark, small_dir):
    population_df = to_population(read_table(spark, small_dir, "merchant_export"))
    cube_df = progress_cube(spark, small_dir).withColumnRenamed("week_start", "week")
    assert_same_rows(
        *(
            insights.build_cards_with_evidence(df, ONBOARDING).collect()
            for df in (cube_df, population_df)
        )
    )
