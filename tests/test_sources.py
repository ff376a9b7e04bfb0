"""Tests for event source selection, file round trips, catalogs and the shared folder."""

import re
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stepwell import ONBOARDING, workspace
from stepwell.operators.uploads import DEFAULT_ALIASES
from stepwell.plans import batch
from stepwell.settings import ATTRIBUTES
from stepwell.sources import catalogs, events, files
from stepwell.sources.csv_files import SOURCE_FILE, read_csv
from stepwell.sources.tables import EXPORT_SCHEMA
from tests.compare import assert_same_rows, explained
from tests.tables import (
    LAUNCH,
    SIGNUP,
    write_data_folder,
    make_event,
    hour,
    merchants,
    table,
    week,
)

EDGE_CASE_TEXTS = [
    " padded ",
    'a,"b"',
    "back\\slash\\",
    "two\r\nlines",
    "#hash",
    "市集😀",
    None,
]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_event_file_round_trip_preserves_values(spark, out, fmt):
    events_df = table(
        "onboarding_events",
        (make_event(1, "a", SIGNUP, 1e-9, channel=text) for text in EDGE_CASE_TEXTS),
    )
    files.writer(events_df, fmt).save(out)
    result_df = events.EventSource(fmt, out).read(spark)
    assert_same_rows(
        result_df.collect(), events_df.select(*result_df.columns).collect()
    )


def test_missing_required_csv_columns_raise_before_writing_output(spark, tmp_path, out):
    (tmp_path / "export.csv").write_text("channel,user_id,activated,days_to_activate\n")
    with pytest.raises(
        ValueError, match="export.csv lacks cohort_week, steps_completed"
    ):
        batch.export_folder_load(spark, str(tmp_path), out=out)
    assert not Path(out).exists()


def test_each_export_file_is_parsed_with_its_own_header(spark, tmp_path):
    exports = {
        "export [1] 50%+.csv": "\ufeffactivated,note,steps_completed,channel,cohort_week,days_to_activate\r\n"
        '1,x,6, A ,2026-02-02,3\r\n\r\n0,"y, ""z""",2,"",,\r\n',
        "extract.csv": '\nchannel,"two\nlines",cohort_week,steps_completed,activated,days_to_activate,channel,user_id\n'
        'first,,2026-02-09,1,0,,"B\r\nC",u1\nfirst,,,0,0,-1,"D\rE",u1',
        "empty.csv": "",
    }
    for name, text in exports.items():
        (tmp_path / name).write_text(text, newline="")
    loaded_df = batch.export_folder_load(spark, str(tmp_path)).drop(
        *ATTRIBUTES, "last_completed_step", "dropped_at_step"
    )
    expected = [
        ("export", None, week(0), " A ", 6, 1, 3),
        ("export", None, None, None, 2, 0, None),
        ("extract", "u1", week(1), "B\r\nC", 1, 0, None),
        ("extract", "u1", None, "D\rE", 0, 0, -1),
    ]
    assert_same_rows(loaded_df.collect(), expected)


def test_cohort_analysis_from_progress_csv_matches_source_events(spark, tmp_path, out):
    event_rows = [
        make_event(1, "a", SIGNUP, 0),
        make_event(2, "a", LAUNCH, 50),
        make_event(3, "b", SIGNUP, 1),
        make_event(4, "c", SIGNUP, -200),
    ]
    data_dir = write_data_folder(tmp_path, onboarding_events=event_rows)
    files.writer(batch.progress_extract(spark, data_dir), "csv").save(out)
    analysis_df = batch.cohort_analysis_from_csv(spark, data_dir, csv=out)
    assert analysis_df.collect() == [
        ("A", 2, 50.0, "verify_email", 50.0, "needs_validation", 2.0)
    ]


def test_event_csv_in_any_column_order_produces_ranked_dashboard(
    spark, tmp_path, out, published
):
    (tmp_path / "log.csv").write_text(
        "event_ts,seller_type,business_type,device,channel,event_name,user_id\n"
        f"2026-02-02 09:00:00,,,,A,{SIGNUP},a\n2026-02-05T00:00:00.5,,,,,{LAUNCH},a\n"
        f"2026-02-03 10:00:00,,,,B,{SIGNUP},b\n2026-01-25 23:59:59,,,,B,{LAUNCH},b\n"
    )
    cards_df = batch.event_csv_to_dashboard(
        spark, write_data_folder(tmp_path / "data"), csv=f"{tmp_path}/log.csv", out=out
    )
    assert sorted(cards_df.collect()) == [
        ("A", 1, 100.0, "verify_email", 0.0, "needs_validation", 3, 2, 0, 2, 1),
        ("B", 1, 0.0, "verify_email", 100.0, "needs_validation", None, 5, 0, 1, 2),
    ]
    expected_counts = {
        "funnel": 12,
        "weekly_trend": 2,
        "spikes": 0,
        "insights": 2,
        "alerts": 3,
    }
    assert {
        name: spark.read.parquet(published(name)).count() for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize("channel", ['a,"b"', "two\nlines"])
def test_large_csv_is_split_into_partitions_even_with_multiline_fields(
    spark, out, channel
):
    export_df = table("merchant_export", merchants(300, channel))
    files.writer(export_df.coalesce(1), "csv").save(out)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = read_csv(session, out, EXPORT_SCHEMA).drop(SOURCE_FILE)
    assert_same_rows(result_df.collect(), export_df.collect())
    assert result_df.select(F.spark_partition_id()).distinct().count() > 2


def test_lookback_prunes_older_date_partitions(spark, out):
    events_df = table(
        "onboarding_events",
        [make_event(1, "old", SIGNUP, -1), make_event(2, "new", SIGNUP, 0)],
    )
    events_df.withColumn("event_date", F.col("event_ts").cast("date")).write.parquet(
        out, partitionBy="event_date"
    )
    # Deliberately corrupt file: the read fails unless this partition is pruned.
    Path(out, f"event_date={hour(-1).date()}", "unreadable.parquet").write_text(
        "not Parquet"
    )
    recent_df = events.EventSource("parquet", out).read(spark, since=week(0))
    assert [row.user_id for row in recent_df.collect()] == ["new"]


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    tz_aware_ts = F.expr("TIMESTAMP '2026-02-02 01:00:00+01:00'")
    events_df = table("onboarding_events", [make_event(1, "a", SIGNUP, 9)])
    events_df.withColumn("event_ts", tz_aware_ts).createOrReplaceTempView("zoned")
    assert events.EventSource("table", "zoned").read(spark).first().event_ts == hour(0)


def test_lookback_filter_is_pushed_down_for_timezone_aware_timestamps(spark, out):
    events_df = table(
        "onboarding_events",
        [make_event(-1, "old", SIGNUP, 0), make_event(0, "new", SIGNUP, 0)],
    )
    tz_aware_ts = F.expr(
        "TIMESTAMP '2026-02-02 00:00:00Z' + event_id * INTERVAL 1 SECOND"
    )
    events_df.withColumn("event_ts", tz_aware_ts).write.parquet(out)
    recent_df = events.EventSource("parquet", out).read(spark, since=week(0))
    assert recent_df.select("user_id", "event_ts").collect() == [("new", hour(0))]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts",
        explained(recent_df, "formatted"),
    )


def test_source_precedence_is_argument_then_env_var_then_data_folder(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(
        tmp_path, onboarding_events=[make_event(1, "folder", SIGNUP, 0)]
    )
    for name in ("environment", "argument"):
        table(
            "onboarding_events", [make_event(1, name, SIGNUP, 0)]
        ).createOrReplaceTempView(name)
    assert batch.progress_extract(spark, data_dir).first().user_id == "folder"
    monkeypatch.setenv(events.SOURCE_KIND_ENV_VAR, "table")
    monkeypatch.setenv(events.SOURCE_LOCATION_ENV_VAR, "environment")
    assert batch.progress_extract(spark, data_dir).first().user_id == "environment"
    assert (
        batch.progress_extract(spark, data_dir, location="argument").first().user_id
        == "argument"
    )


def test_unknown_source_raises_before_writing_output(spark, small_dir, out):
    with pytest.raises(ValueError, match="Unknown event source 'pigeon'"):
        batch.cohort_analysis_from_events(spark, small_dir, source="pigeon", out=out)
    assert not Path(out).exists()


@pytest.mark.parametrize("column", ["event_id", "event_ts"])
def test_jdbc_read_is_range_partitioned_and_repr_hides_password(column):
    session = MagicMock()
    session.read.load.return_value.columns = ["USER_ID", column.upper()]
    session.read.load.return_value.first.return_value = (5, 900)
    # Dummy connection details.
    source = events.EventSource(
        "postgres",
        "log",
        {"url": "jdbc:postgresql://db.invalid/x", "password": "made-up"},
    )
    source.read(session)
    expected_options = dict(
        format="jdbc",
        dbtable="log",
        partitionColumn=column,
        lowerBound="5",
        upperBound="900",
    )
    assert expected_options.items() <= session.read.load.call_args.kwargs.items()
    assert "made-up" not in repr(source)


def test_stored_catalogs_match_defaults(spark, small_dir):
    assert catalogs.read_funnel(spark, small_dir) == ONBOARDING
    assert catalogs.read_aliases(spark, small_dir) == DEFAULT_ALIASES


def test_oversized_catalog_raises_instead_of_truncating(spark):
    assert len(catalogs.collect_catalog_rows(spark.range(3), max_rows=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        catalogs.collect_catalog_rows(spark.range(4), max_rows=3)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_uses_shared_folder_without_local_fallback(master):
    session = MagicMock(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    session.sparkContext.master, session.sparkContext.getCheckpointDir.return_value = (
        master,
        None,
    )
    assert workspace.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)


def test_release_deletes_only_superseded_spills_in_its_context(spark):
    outer_df = workspace.spill(spark.range(1))
    with workspace.releasable_spills(spark) as release:
        superseded_df = workspace.spill(spark.range(2))
        latest_df = workspace.spill(spark.range(3))
        release()
    assert (outer_df.count(), latest_df.count()) == (1, 3)
    assert not any(
        Path(urlparse(file).path).exists() for file in superseded_df.inputFiles()
    )
