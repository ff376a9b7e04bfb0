"""Test that sketches and samples stay within their error bounds relative to exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwell import ONBOARDING
from stepwell.operators.sampling import sample_dropped_merchants
from stepwell.operators.sketches import find_heavy_hitters
from stepwell.plans import journeys, models
from stepwell.sources.tables import read_table
from tests.compare import assert_same_rows, connect_duckdb

STEP_EVENTS_SQL = "onboarding_events JOIN funnel_steps USING (event_name)"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    """Use the larger datasets, since sketches are exact on small groups."""
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str) -> dict:
    """Run the query in DuckDB and return each row's last column, keyed by the preceding columns."""
    with connect_duckdb(data_dir) as conn:
        return {row[:-1]: row[-1] for row in conn.sql(sql).fetchall()}


def assert_counts_close(estimates_df, expected: dict) -> None:
    actual = {tuple(row[:-1]): row[-1] for row in estimates_df.collect()}
    assert actual.keys() == expected.keys() and min(actual.values()) >= 1
    exact_counts, abs_errors = np.array(
        [(count, abs(actual[key] - count)) for key, count in expected.items()]
    ).T
    assert np.mean(abs_errors <= np.maximum(0.05 * exact_counts, 2)) >= 0.95
    assert np.all(abs_errors <= np.maximum(0.15 * exact_counts, 5))


def test_approx_step_reach(spark, data_dir):
    sql = f"""SELECT date_trunc('week', event_ts)::DATE, channel, step_key, count(*), count(DISTINCT user_id)
              FROM {STEP_EVENTS_SQL} GROUP BY ALL"""
    assert_counts_close(
        journeys.approx_step_reach(spark, data_dir), exact(data_dir, sql)
    )


def test_approx_rolling_merchants(spark, data_dir):
    sql = """WITH active AS (SELECT channel, date_trunc('week', event_ts)::DATE AS week, user_id FROM onboarding_events)
             SELECT w.channel, w.week, count(DISTINCT a.week), count(DISTINCT user_id)
             FROM (SELECT DISTINCT channel, week FROM active) w
             JOIN active a ON a.channel = w.channel AND w.week - a.week BETWEEN 0 AND 49 GROUP BY ALL"""
    assert_counts_close(
        journeys.approx_rolling_merchants(spark, data_dir), exact(data_dir, sql)
    )


def test_approx_launch_time_quantiles(spark, data_dir):
    sql = f"""SELECT channel, count(*), list(micros / 3.6e9 ORDER BY micros)
              FROM (SELECT max(channel) AS channel, epoch_us(max(event_ts) FILTER (step_order = 6))
                                                    - epoch_us(min(event_ts) FILTER (step_order = 1)) AS micros
                    FROM {STEP_EVENTS_SQL} GROUP BY user_id)
              WHERE channel IS NOT NULL AND micros IS NOT NULL GROUP BY channel"""
    launch_times = exact(data_dir, sql)
    for channel, n, *estimates in journeys.approx_launch_time_quantiles(
        spark, data_dir
    ).collect():
        hours = launch_times.pop((channel, n))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n + 1), n)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]
    assert not launch_times


def test_approx_heavy_merchants(spark, data_dir):
    sql = """SELECT date_trunc('week', received_ts)::DATE AS week, user_id, sum(count(*)) OVER (PARTITION BY week),
                    count(*) FROM onboarding_events GROUP BY week, user_id"""
    expected = exact(data_dir, sql)
    actual = {
        tuple(row[:-1]): row[-1]
        for row in journeys.approx_heavy_merchants(spark, data_dir).collect()
    }
    assert {
        key for key, count in expected.items() if count >= 0.005 * key[2]
    } <= actual.keys()
    assert all(
        abs(count - expected[key]) <= 0.0025 * key[2] <= expected[key]
        for key, count in actual.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 200 = 0 THEN 'at the limit' WHEN id % 401 = 0 THEN 'under half' ELSE string(id) END"
    events_df = spark.range(400_000).selectExpr(
        f"{user_id_expr} AS user_id", "TIMESTAMP_NTZ '2026-02-02' AS received_ts"
    )
    (heavy_hitter,) = find_heavy_hitters(events_df).collect()
    assert (
        heavy_hitter.user_id == "at the limit"
        and heavy_hitter.estimated_rows == pytest.approx(2000, abs=500)
    )


def test_dropped_merchant_sample_is_stratified_unbiased_and_deterministic(
    spark, data_dir
):
    sql = """SELECT channel, step_key, list(user_id ORDER BY user_id)
             FROM (SELECT channel, user_id, max(steps_completed) AS steps FROM merchant_export GROUP BY ALL)
             JOIN funnel_steps ON step_order = steps + 1 WHERE channel IS NOT NULL AND steps > 0 GROUP BY ALL"""
    ids_by_stratum = exact(data_dir, sql)
    sample_by_stratum = defaultdict(list)
    percentiles = []
    sample = models.exit_survey_sample(spark, data_dir).collect()
    for row in sample:
        sample_by_stratum[row.channel, row.dropped_at_step].append(row)
    assert sample_by_stratum.keys() == ids_by_stratum.keys()
    for stratum, rows in sample_by_stratum.items():
        ids = ids_by_stratum[stratum]
        assert sorted(row.sample_no for row in rows) == list(
            range(1, min(20, len(ids)) + 1)
        )
        assert len({row.user_id for row in rows}) == len(rows)
        assert {(row.population, row.sample_weight) for row in rows} == {
            (len(ids), len(ids) / len(rows))
        }
        percentiles += [(ids.index(row.user_id) + 0.5) / len(ids) for row in rows]
    assert 0.45 <= np.mean(percentiles) <= 0.55
    export_df = read_table(spark, data_dir, "merchant_export")
    assert_same_rows(
        sample_dropped_merchants(
            export_df.union(export_df).orderBy(F.rand(1)), ONBOARDING
        ).collect(),
        sample,
    )
