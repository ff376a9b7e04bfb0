"""Check physical plans for scalability: scan pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell import ONBOARDING
from stepwell.models.predictors import build_first_day_features
from stepwell.operators import journeys, progress, quality, sampling, sequences, uploads
from stepwell.operators.lookups import candidates
from stepwell.operators.population import cross_join_cases
from stepwell.plans import get_all_plans
from stepwell.sources.batches import CompactedLog
from stepwell.sources.buckets import BucketedTable
from stepwell.sources.tables import read_table
from tests.compare import assert_same_rows, explained
from tests.plan_shapes import collect_executed_nodes, largest_partition_share
from tests.tables import LAUNCH

ROWS = 240_000
SMALL_SLICES = sequences.SliceConfig(max_rows=ROWS // 100)


def test_rollup_uses_pruned_scan_and_single_shuffle(spark, small_dir):
    rollup_df = progress.compute_merchant_progress(
        read_table(spark, small_dir, "onboarding_events"), ONBOARDING
    )
    plan = explained(rollup_df, "formatted")
    assert "PushedFilters: [In(event_name" in plan and "partial_max" in plan
    assert len(re.findall(r"\d\) Exchange", plan)) == 1
    assert not re.search("received_ts|event_id|Window|Join", plan)


@pytest.mark.parametrize(
    "name",
    [
        "annotated_spikes",
        "cohort_insights",
        "evidence_bullets",
        "evidence_signals",
        "evidence_tiers",
        "exit_survey_sample",
        "spike_significance",
        "step_drop_rates",
        "view_exec_insight",
        "view_kpis",
        "view_spikes",
        "weekly_activation_forecast",
        "weekly_activation_trend",
        "weekly_spikes",
        "what_if_alerts",
        "what_if_opportunity",
    ],
)
def test_branching_report_scans_export_once_without_cross_joins_or_python_udfs(
    spark, small_dir, name
):
    nodes = collect_executed_nodes(get_all_plans()[name](spark, small_dir))
    scans = [
        node
        for node in nodes
        if node.nodeName().startswith("Scan") and "channel " in node.schema().toDDL()
    ]
    assert len(scans) == 1
    assert not any(
        re.search("Cartesian|NestedLoop|Python", node.nodeName()) for node in nodes
    )
    assert not any(
        node.partitionSpec().isEmpty() for node in nodes if node.nodeName() == "Window"
    )


def test_inlined_cases_avoid_shuffle_and_match_cross_join(spark, awkward_dir):
    cases_df = read_table(spark, awkward_dir, "saved_filters")
    inlined_df, joined_df = (
        cross_join_cases(spark.range(3), cases_df, max_inlined)
        for max_inlined in (100, 1)
    )
    assert "Exchange" not in explained(
        inlined_df, "simple"
    ) and "Exchange" in explained(joined_df, "simple")
    assert_same_rows(inlined_df.collect(), joined_df.collect())


def test_recent_id_lookup_scan_size_does_not_grow_with_log(spark, out):
    log = CompactedLog(spark, out, "id bigint", "id")
    rows_scanned = {}
    for batch_id in range(20):
        log.commit(
            batch_id,
            spark.range(1000 * batch_id, 1000 * (batch_id + 1), numPartitions=1),
        )
    for count in (2, 20):
        nodes = collect_executed_nodes(
            candidates(
                log.read(count), spark.range(1000 * count - 5, 1000 * count + 5), "id"
            )
        )
        scans = (node for node in nodes if node.nodeName().startswith("Scan"))
        rows_scanned[count] = sum(
            scan.metrics().apply("numOutputRows").value() for scan in scans
        )
    assert rows_scanned == {2: 1000, 20: 1000}


def make_bucketed_table(spark, path: str, size: int) -> BucketedTable:
    table = BucketedTable(
        spark, path, "id bigint, stored bigint", key="id", rows_per_bucket=1000
    )
    table.store(0, spark.range(size).selectExpr("id", "-id AS stored"), size)
    return table


@pytest.mark.parametrize("size", [12_000, 120_000])
def test_small_batch_reads_at_most_one_bucket_per_key_regardless_of_table_size(
    spark, out, size
):
    matched_df = make_bucketed_table(spark, out, size).matching(spark.range(12))
    scans = [
        node
        for node in collect_executed_nodes(matched_df)
        if node.nodeName().startswith("Scan")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 12 * 1100
    )
    assert sorted(matched_df.collect()) == [(key, -key) for key in range(12)]


def test_sort_merge_join_shuffles_batch_but_not_bucketed_table(spark, out):
    matched_df = make_bucketed_table(spark, f"{out}/it's 100% odd", 12_000).matching(
        spark.range(6000, 18_000).hint("merge")
    )
    shuffle_schemas = [
        node.schema().toDDL()
        for node in collect_executed_nodes(matched_df)
        if node.nodeName() == "Exchange"
    ]
    assert (
        len(shuffle_schemas) == 1
        and "stored" not in shuffle_schemas[0]
        and matched_df.count() == 6000
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_lookup_handles_empty_keys_no_prior_version_and_unbucketed_version(spark, out):
    table = make_bucketed_table(spark, out, 10)
    table.replace(spark.range(3).selectExpr("id", "7L AS stored"))
    assert (
        table.matching(spark.range(0), before=1).isEmpty()
        and table.matching(spark.range(5), before=0).isEmpty()
    )
    assert table.matching(spark.range(2, 5)).collect() == [(2, 7)]


def make_skewed_events(spark) -> DataFrame:
    """Generate ten days of events, a third of them from a single account."""
    event_names_sql = ", ".join(f"'{name}'" for name in ONBOARDING.event_names)
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id AS event_id",
        "if(id % 3 = 0, 'flood', string(id div 12)) AS user_id",
        f"elt(1 + pmod(hash(id), 6), {event_names_sql}) AS event_name",
        "TIMESTAMP_NTZ '2026-02-02' + id * INTERVAL 3.6 SECOND AS event_ts",
        "event_ts AS received_ts",
        *(
            f"'same' AS {name}"
            for name in ("channel", "device", "business_type", "seller_type")
        ),
    )


def make_same_timestamp_events(spark) -> DataFrame:
    """Generate skewed events in which all of the hot account's events share one timestamp."""
    event_ts = F.expr("if(user_id = 'flood', TIMESTAMP_NTZ '1970-01-01', event_ts)")
    return make_skewed_events(spark).withColumn("event_ts", event_ts)


def make_skewed_upload_lines(spark) -> DataFrame:
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, 1 + id div 300) AS upload_id",
        "id AS line_no",
        "'channel,' || md5(string(id)) AS line_text",
    )


HOT_KEY_CASES = {
    "rollup": lambda spark: progress.compute_merchant_progress(
        make_skewed_events(spark), ONBOARDING
    ),
    "ordered funnel": lambda spark: journeys.build_ordered_funnel(
        make_skewed_events(spark), ONBOARDING
    ),
    "transitions": lambda spark: sequences.transitions(
        make_skewed_events(spark), LAUNCH
    ),
    "ordered funnel, stuck clock": lambda spark: journeys.build_ordered_funnel(
        make_same_timestamp_events(spark), ONBOARDING
    ),
    "transitions, stuck clock": lambda spark: sequences.transitions(
        make_same_timestamp_events(spark), LAUNCH, SMALL_SLICES
    ),
    "wait quantiles": lambda spark: journeys.compute_step_latencies(
        make_skewed_events(spark), ONBOARDING
    ),
    "first days": lambda spark: build_first_day_features(
        make_skewed_events(spark), ONBOARDING
    ),
    "copies of one event": lambda spark: quality.first_deliveries(
        make_skewed_events(spark).selectExpr("user_id AS event_id", "received_ts")
    ),
    "sample": lambda spark: sampling.sample_dropped_merchants(
        make_skewed_events(spark).selectExpr(
            "channel", "string(event_id) AS user_id", "2 AS steps_completed"
        ),
        ONBOARDING,
    ),
    "upload": lambda spark: uploads.parse_fields(make_skewed_upload_lines(spark)),
}


@pytest.mark.parametrize("case", HOT_KEY_CASES)
def test_hot_key_does_not_cause_partition_skew(spark, case):
    assert largest_partition_share(HOT_KEY_CASES[case](spark), ROWS) < 0.25


def test_largest_partition_share_detects_hot_key(spark):
    assert (
        largest_partition_share(make_skewed_events(spark).repartition("user_id"), ROWS)
        > 0.25
    )
