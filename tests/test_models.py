"""Validate fitted, resampled and predicted values against brute-force references or holdout accuracy."""

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stepwell import ONBOARDING
from stepwell.models import (
    change_points,
    clusters,
    forecast,
    markov,
    predictors,
    raking,
    shrinkage,
)
from stepwell.operators.population import to_population, counts
from stepwell.operators.trends import compute_weekly_counts
from stepwell.plans import models
from stepwell.plans.models import SCORE_FROM
from stepwell.sources.tables import read_table
from tests.compare import assert_same_rows, connect_duckdb
from tests.tables import (
    LAUNCH,
    SIGNUP,
    VERIFY,
    cohort,
    write_data_folder,
    make_event,
    merchants,
    table,
    week,
)


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).df(date_as_object=True)


def export(data_dir: str) -> pd.DataFrame:
    columns = "*, (activated = 1)::INT AS launched, date_trunc('week', cohort_week)::DATE AS week"
    return query(
        data_dir, f"SELECT {columns} FROM merchant_export WHERE channel IS NOT NULL"
    )


def count_by_channel(rows: list[dict]):
    return counts(
        to_population(table("merchant_export", rows)), ["channel"], ONBOARDING
    )


def drop_rates(steps: np.ndarray) -> np.ndarray:
    """Return the drop-off percentages for steps 2 to 6, computed along the last axis."""
    return (
        np.stack(
            [
                (steps == k).sum(-1) / np.maximum((steps >= k).sum(-1), 1)
                for k in range(1, 6)
            ],
            axis=-1,
        )
        * 100
    )


def test_launch_probabilities_match_transition_matrix_power_limit(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        journeys = conn.sql("""
            SELECT max(channel), list(event_name ORDER BY event_ts, event_id)
            FROM (FROM onboarding_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1)
            GROUP BY user_id HAVING max(channel) IS NOT NULL""").fetchall()
    transitions = defaultdict(Counter)
    for channel, names in journeys:
        transitions[channel].update(
            pairwise(
                names[: names.index(LAUNCH) + 1] if LAUNCH in names else [*names, None]
            )
        )
    expected = []
    for channel, pair_counts in transitions.items():
        states = [*{source for source, _ in pair_counts}, None, LAUNCH]
        matrix = np.array(
            [[pair_counts[source, target] for target in states] for source in states],
            dtype=float,
        )
        matrix[-2:, -2:] = np.eye(2)
        totals = matrix.sum(axis=1)
        limit = np.linalg.matrix_power(matrix / totals[:, None], 2**20)[:, -1]
        expected += [
            (channel, name, int(n), float(prob))
            for name, n, prob in zip(states[:-2], totals, limit)
        ]
    assert_same_rows(models.launch_chance_by_event(spark, data_dir).collect(), expected)


def test_launch_probability_is_exactly_zero_when_launch_is_unreachable():
    names = {"a": [SIGNUP, LAUNCH, "After"], "b": [SIGNUP, "Loop", "Loop", "Loop"]}
    rows = [
        make_event(ord(user) * 10 + i, user, name, i)
        for user in names
        for i, name in enumerate(names[user])
    ]
    actual = markov.compute_launch_probabilities(
        table("onboarding_events", rows), ONBOARDING
    ).collect()
    assert sorted(map(tuple, actual)) == [("A", "Loop", 3, 0.0), ("A", SIGNUP, 2, 0.5)]


def test_launch_probabilities_are_unchanged_when_channel_exceeds_max_names():
    paths = (
        [[SIGNUP, VERIFY, LAUNCH]] * 300
        + [[SIGNUP, "Lost"]] * 200
        + [[SIGNUP, VERIFY, VERIFY]]
    )
    rows = [
        make_event(10 * key + i, str(key), name, i)
        for key, path in enumerate(paths)
        for i, name in enumerate(path)
    ]
    events = table(
        "onboarding_events",
        [*rows, make_event(-1, "other", SIGNUP, 0, channel="small")],
    )
    assert_same_rows(
        *(
            markov.compute_launch_probabilities(events, ONBOARDING, max_names).collect()
            for max_names in (2, 100)
        )
    )


def test_long_journey_matches_direct_solver_in_few_elimination_rounds(
    spark, monkeypatch
):
    """One account moves randomly among 600 pages, with occasional one-off pages. Thirty other accounts launch."""
    events = spark.range(100_060).selectExpr(
        "id AS event_id",
        "if(id < 60, string(id div 2), 'bot') AS user_id",
        f"CASE WHEN id < 60 AND id % 2 = 1 THEN '{LAUNCH}' WHEN id % 200 < 3 THEN 'rare ' || id "
        "ELSE 'page ' || pmod(hash(id), 600) END AS event_name",
        "TIMESTAMP_NTZ '2026-02-02' + id * INTERVAL 1 SECOND AS event_ts",
        "event_ts AS received_ts",
        "'A' AS channel",
    )
    expected = markov.compute_launch_probabilities(events, ONBOARDING).collect()
    monkeypatch.setattr(
        markov, "_eliminate", eliminate_spy := Mock(wraps=markov._eliminate)
    )
    assert_same_rows(
        markov.compute_launch_probabilities(events, ONBOARDING, max_names=50).collect(),
        expected,
    )
    assert 1 <= eliminate_spy.call_count <= 4


def test_full_state_elimination_matches_direct_solver():
    paths = ["abcabL", "acbbca", "bL", "cdd"]
    paths = [[name.replace("L", LAUNCH) for name in path] for path in paths]
    rows = [
        make_event(10 * key + i, str(key), name, i)
        for key, path in enumerate(paths)
        for i, name in enumerate(path)
    ]
    events = table("onboarding_events", rows)
    assert_same_rows(
        *(
            markov.compute_launch_probabilities(
                events, ONBOARDING, limit, limit
            ).collect()
            for limit in (0, 100)
        )
    )


def test_forecast_scales_to_100k_weeks(spark):
    weekly_df = spark.range(100_000).selectExpr(
        "string(id % 1000) AS channel",
        "date_add(DATE '1600-01-03', int(7 * id)) AS week",
        "2L AS n",
        "id % 3 AS n_activated",
    )
    last_row = (
        forecast.forecast_weekly_rates(weekly_df, dt.date(1600, 1, 3))
        .orderBy("week")
        .tail(1)[0]
    )
    launches = np.arange(99_999) % 3
    assert last_row.forecast_rate == pytest.approx(
        100 * (launches[999::1000].sum() + 10 * launches.mean()) / (198 + 20)
    )


def test_prior_maximizes_likelihood(spark, data_dir):
    rates = models.shrunken_activation_rates(spark, data_dir).toPandas()
    observed = export(data_dir).groupby("channel").launched.agg(["size", "sum"])
    assert_same_rows(
        rates[["channel", "n", "n_activated"]].values.tolist(),
        observed.reset_index().values.tolist(),
    )

    def log_likelihood(mean, strength):
        def log_rising_factorial(shape, count):
            return np.log(shape + np.arange(count)).sum()

        a, b = mean * strength, (1 - mean) * strength
        return sum(
            log_rising_factorial(a, k)
            + log_rising_factorial(b, n - k)
            - log_rising_factorial(strength, n)
            for n, k in observed.values
        )

    (mean,), (strength,) = set(rates.prior_mean), set(rates.prior_strength)
    grid = [
        (m, s) for m in np.linspace(0.05, 0.95, 19) for s in np.geomspace(1, 10_000, 17)
    ]
    grid += [
        (mean * m, min(strength * s, 10_000))
        for m in (0.9999, 1, 1.0001)
        for s in (0.999, 1, 1.001)
    ]
    assert (
        log_likelihood(mean, strength)
        >= max(log_likelihood(*params) for params in grid) - 1e-10
    )
    assert np.allclose(
        rates.shrunken_rate,
        100 * (rates.n_activated + mean * strength) / (rates.n + strength),
    )


@pytest.mark.parametrize(
    ("launched_of", "prior"),
    [
        ([(1, 1), (0, 1), (0, 1), (0, 1)], (0.25, 1)),
        ([(0, 9), (0, 30)], (0.001, 1)),
        ([(9, 9), (30, 30)], (0.999, 1)),
        ([(50, 100), (50, 100)], (0.5, 10_000)),
    ],
)
def test_prior_at_parameter_bounds(launched_of, prior):
    rows = [
        row
        for channel, (launched, size) in enumerate(launched_of)
        for row in cohort(str(channel), 0, launched, size)
    ]
    assert shrinkage.fit_prior(count_by_channel(rows)) == pytest.approx(prior)


def test_change_points_match_recursive_binary_segmentation(spark, data_dir):
    def score_split(left, right):
        (n0, k0), (n1, k1) = (
            [sum(row[index] for row in segment) for index in (1, 2)]
            for segment in (left, right)
        )
        p = Fraction(k0 + k1, n0 + n1)
        if min(n0, n1) < 50 or p in (0, 1):
            return 0
        return (Fraction(k1, n1) - Fraction(k0, n0)) ** 2 / (
            p * (1 - p) * (Fraction(1, n0) + Fraction(1, n1))
        )

    def split_periods(weeks):
        best_score, neg_index = max(
            ((score_split(weeks[:i], weeks[i:]), -i) for i in range(1, len(weeks))),
            default=(0, 0),
        )
        return (
            split_periods(weeks[:-neg_index]) + split_periods(weeks[-neg_index:])
            if best_score > 9
            else [weeks]
        )

    expected = []
    for channel, rows in export(data_dir).dropna(subset="week").groupby("channel"):
        for period in split_periods(
            rows.groupby("week")
            .launched.agg(["size", "sum"])
            .reset_index()
            .values.tolist()
        ):
            n, k = (sum(row[index] for row in period) for index in (1, 2))
            expected.append((channel, period[0][0], period[-1][0], n, 100 * k / n))
    assert_same_rows(
        models.activation_change_points(spark, data_dir).collect(), expected
    )


def test_two_week_dip_produces_three_periods():
    rows = [
        row
        for week_no, rate in enumerate([50, 50, 10, 10, 50, 50])
        for row in cohort("A", week_no, rate, 100)
    ]
    result_df = change_points.detect_change_points(
        compute_weekly_counts(to_population(table("merchant_export", rows)))
    )
    expected = [
        ("A", week(start), week(start + 1), 200, rate)
        for start, rate in [(0, 50.0), (2, 10.0), (4, 50.0)]
    ]
    assert_same_rows(result_df.collect(), expected)


def test_mix_adjustment_matches_row_level_raking(spark, data_dir):
    dimensions = ["device", "business_type", "seller_type"]
    rows = export(data_dir).dropna(subset=dimensions).assign(weight=1.0)
    for name in dimensions * 20:
        target_share = rows[name].map(rows[name].value_counts(normalize=True))
        level_weight, channel_weight = (
            rows.groupby(keys).weight.transform("sum")
            for keys in (["channel", name], "channel")
        )
        rows["weight"] *= target_share / (level_weight / channel_weight)
    expected = [
        (
            channel,
            len(group),
            100 * group.launched.mean(),
            100 * np.average(group.launched, weights=group.weight),
        )
        for channel, group in rows.groupby("channel")
        if len(group) >= 50
    ]
    assert_same_rows(
        models.mix_adjusted_activation(spark, data_dir).collect(), expected
    )


def test_raking_is_unchanged_when_channel_exceeds_max_cells(spark, medium_dir):
    df = to_population(read_table(spark, medium_dir, "merchant_export"))
    assert_same_rows(
        *(
            raking.compute_mix_adjusted_rates(df, sweeps=2, max_cells=limit).collect()
            for limit in (80, 10_000)
        )
    )


def test_worst_step_probabilities_match_row_level_bootstrap(spark, data_dir):
    actual = models.worst_step_stability(spark, data_dir).collect()
    assert_same_rows(actual, models.worst_step_stability(spark, data_dir).collect())
    by_step = {(row.channel, row.step_key): row for row in actual}
    rng = np.random.default_rng(1)
    for channel, rows in export(data_dir).groupby("channel").steps_completed:
        if len(rows) >= 50:
            step_rows = [by_step.pop((channel, key)) for key in ONBOARDING.keys[1:]]
            worst = drop_rates(
                rng.choice(rows.to_numpy(np.int8), (4000, len(rows)))
            ).argmax(axis=1)
            assert [row.worst_chance for row in step_rows] == pytest.approx(
                np.bincount(worst, minlength=5) / 4000, abs=0.05
            )
            assert sum(row.worst_chance for row in step_rows) == pytest.approx(1)
            assert np.flatnonzero([row.is_worst for row in step_rows]).tolist() == [
                drop_rates(rows.to_numpy()).argmax()
            ]
            assert step_rows[0].n == len(rows)
    assert not by_step


def test_clusters_are_converged_and_compact(spark, data_dir):
    actual = (
        models.channel_funnel_clusters(spark, data_dir)
        .toPandas()
        .set_index("channel")
        .sort_index()
    )
    steps = export(data_dir).groupby("channel").steps_completed
    expected = {
        channel: drop_rates(rows.to_numpy())
        for channel, rows in steps
        if len(rows) >= 50
    }
    vectors = np.stack(actual.drops)
    assert list(actual.index) == sorted(expected) and np.allclose(
        vectors, [expected[name] for name in actual.index]
    )
    assert list(actual.cluster_no.unique()) == [1, 2, 3, 4, 5]
    centroids = np.stack(
        [
            vectors[actual.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(1, 6)
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster_no - 1]
    )
    assert np.mean(actual.distance <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (actual.distance**2).sum() <= 0.6 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [1, 3, 6])
def test_cluster_count_is_capped_by_distinct_funnels(shapes):
    rows = [
        row
        for shape in range(shapes)
        for suffix in "ab"
        for row in cohort(f"{shape}{suffix}", 0, 2**shape, 50)
    ]
    labels = dict(
        clusters.cluster_channel_funnels(count_by_channel(rows), ONBOARDING)
        .select("channel", "cluster_no")
        .collect()
    )
    assert len(set(labels.values())) == min(shapes, 5)
    assert all(labels[f"{shape}a"] == labels[f"{shape}b"] for shape in range(shapes))


def test_forecast_includes_actual_and_previous_rates(spark, data_dir):
    weeks = (
        export(data_dir)
        .groupby(["channel", "week"])
        .launched.agg(n="size", rate="mean")
        .reset_index()
    )
    weeks["rate"] *= 100
    weeks["previous"] = weeks.groupby("channel").rate.shift()
    expected = weeks[weeks.week >= SCORE_FROM].dropna().values.tolist()
    assert_same_rows(
        models.weekly_activation_forecast(spark, data_dir)
        .drop("forecast_rate")
        .collect(),
        expected,
    )


def test_forecast_beats_previous_week_baseline(spark, medium_dir):
    rows = models.weekly_activation_forecast(spark, medium_dir).toPandas()
    model_sse, baseline_sse = (
        rows.n @ (rows.actual_rate - pred) ** 2
        for pred in (rows.forecast_rate, rows.previous_rate)
    )
    assert rows.forecast_rate.between(0, 100).all() and model_sse <= 0.75 * baseline_sse


def test_forecast_ignores_current_and_future_weeks():
    def run_forecast(launched):
        rows = (
            cohort("A", 0, 3, 10)
            + cohort("A", 1, launched, 10)
            + cohort("B", 1, launched, 10)
        )
        weekly_df = compute_weekly_counts(
            to_population(table("merchant_export", rows + cohort("C", 2, launched, 10)))
        )
        return forecast.forecast_weekly_rates(weekly_df, week(1)).first().forecast_rate

    assert run_forecast(0) == run_forecast(10) == pytest.approx(30)


def test_propensity_beats_base_rate_without_label_leakage(spark, medium_dir):
    rows = query(medium_dir, "FROM merchant_export WHERE cohort_week IS NOT NULL")
    scored = models.activation_propensity(spark, medium_dir).toPandas()
    columns = ["user_id", "cohort_week", "activated"]
    assert_same_rows(
        scored[columns].values.tolist(),
        rows[rows.cohort_week >= SCORE_FROM][columns].values.tolist(),
    )

    def log_loss(prob):
        return -np.log(np.where(scored.activated == 1, prob, 1 - prob)).mean()

    assert log_loss(scored.propensity) <= 0.97 * log_loss(
        rows[rows.cohort_week < SCORE_FROM].activated.mean()
    )
    masked_label = F.when(
        F.col("cohort_week") < SCORE_FROM, F.col("activated")
    ).otherwise(0)
    masked_df = read_table(spark, medium_dir, "merchant_export").withColumn(
        "activated", masked_label
    )
    rescored = predictors.predict_activation_propensity(
        masked_df, SCORE_FROM
    ).toPandas()
    assert np.allclose(sorted(rescored.propensity), sorted(scored.propensity))


def test_predicted_days_beat_median_baseline(spark, medium_dir):
    predicate = "activated = 1 AND days_to_activate >= 0 AND cohort_week IS NOT NULL"
    rows = query(
        medium_dir,
        f"SELECT user_id, cohort_week, days_to_activate FROM merchant_export WHERE {predicate}",
    )
    scored = models.time_to_launch_model(spark, medium_dir).toPandas()
    assert_same_rows(
        scored[rows.columns].values.tolist(),
        rows[rows.cohort_week >= SCORE_FROM].values.tolist(),
    )
    median = rows[rows.cohort_week < SCORE_FROM].days_to_activate.median()
    model_mae, baseline_mae = (
        (scored.days_to_activate - pred).abs().mean()
        for pred in (scored.predicted_days, median)
    )
    assert (scored.predicted_days >= 0).all() and model_mae <= 0.9 * baseline_mae


@pytest.mark.parametrize(
    "earlier", [[], cohort("A", 0, 5, 5), cohort("A", 0, 2, 5) + cohort("B", 0, 1, 3)]
)
def test_predictors_handle_unseen_categories_with_little_or_no_training_data(earlier):
    recent = merchants(1, None, cohort_week=week(5)) + merchants(
        1, "new", cohort_week=week(5), device="Watch"
    )
    df = table(
        "merchant_export",
        (
            {**row, "days_to_activate": days}
            for days, row in enumerate(earlier + recent)
        ),
    )
    propensities = [
        row.propensity
        for row in predictors.predict_activation_propensity(df, week(5)).collect()
    ]
    days = [
        row.predicted_days for row in predictors.days_to_launch(df, week(5)).collect()
    ]
    assert len(propensities) == len(days) == 2
    assert all(0 < prob < 1 for prob in propensities) and all(
        0 <= duration < math.inf for duration in days
    )


def test_early_scores_cover_eligible_merchants_and_meet_auc_threshold(
    spark, data_dir, medium_dir
):
    expected = query(
        data_dir,
        f"""SELECT user_id, coalesce(launch <= t + INTERVAL 336 HOUR, false) AS launched
            FROM (SELECT user_id, min(event_ts) FILTER (event_name = '{SIGNUP}') AS t,
                         min(event_ts) FILTER (event_name = '{LAUNCH}') AS launch FROM onboarding_events GROUP BY ALL)
            WHERE t >= '2026-02-23' AND t < '2026-03-09' AND coalesce(launch >= t + INTERVAL 24 HOUR, true)""",
    )
    scored = models.early_launch_score(spark, data_dir).toPandas()
    assert_same_rows(
        scored[["user_id", "launched"]].values.tolist(), expected.values.tolist()
    )
    assert scored.launch_score.between(0, 1).all()
    if data_dir == medium_dir:
        ranks = scored.launch_score.rank()[scored.launched]
        area_under_roc = (ranks.mean() - (len(ranks) + 1) / 2) / (
            len(scored) - len(ranks)
        )
        assert area_under_roc >= 0.78


@pytest.mark.parametrize(
    "plan", [models.early_launch_score, models.activation_propensity]
)
def test_scores_are_unchanged_after_session_observes_metrics(spark, tmp_path, plan):
    signups = [
        make_event(1, "a", SIGNUP, 0),
        make_event(2, "b", SIGNUP, 0, channel="B"),
        make_event(3, "recent", SIGNUP, 850),
    ]
    export_rows = cohort("A", 0, 4, 5) + cohort("B", 0, 1, 3) + cohort("A", 5, 0, 1)
    folder = write_data_folder(
        tmp_path,
        onboarding_events=[*signups, make_event(4, "a", LAUNCH, 48)],
        merchant_export=export_rows,
    )
    session = spark.newSession()
    observation = Observation()
    before = plan(session, folder, score_from=week(5)).collect()

    session.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}
    assert plan(session, folder, score_from=week(5)).collect() == before
    assert len(before) == 1 and 0.5 < before[0][-1] < 1


def test_first_day_features_exclude_late_arriving_events():
    rows = [
        make_event(1, "a", SIGNUP, 0, device="Phone"),
        make_event(2, "a", "Help Opened", 2),
        make_event(2, "a", "Help Opened", 2, received=3),
        make_event(3, "a", VERIFY, 1, received=24),
        make_event(4, "a", LAUNCH, 336),
        make_event(5, "quick", SIGNUP, 0),
        make_event(6, "quick", LAUNCH, 23.9),
        make_event(7, "unheard", SIGNUP, 0, received=30),
    ]
    features_df = predictors.build_first_day_features(
        table("onboarding_events", rows), ONBOARDING
    ).select("user_id", "launched", "tokens")
    tokens = ["Help Opened", SIGNUP, "channel=A", "device=Phone"]
    assert_same_rows(
        features_df.collect(), [("a", True, tokens), ("unheard", False, [])]
    )
