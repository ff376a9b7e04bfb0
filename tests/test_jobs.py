"""Test batch job outputs, idempotency and recovery from interrupted runs."""

import csv
import gzip
import json
from contextlib import nullcontext
from pathlib import Path
from unittest.mock import Mock

import pytest

from stepwell import ONBOARDING
from stepwell.jobs.history import RunHistory
from stepwell.jobs.progress_table import ProgressTable
from stepwell.operators.lookups import candidates, split_by_bloom_filter
from stepwell.operators.progress import compute_merchant_progress
from stepwell.operators.quality import first_deliveries
from stepwell.plans import batch, views
from stepwell.plans.sql import render_sql
from stepwell.sources import batches
from stepwell.sources.files import writer
from stepwell.sources.tables import read_table
from stepwell.streaming.archive import EventArchive
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stop_before_commit
from tests.tables import (
    LAUNCH,
    SIGNUP,
    cohort,
    write_data_folder,
    make_event,
    hour,
    merchants,
    table,
    week,
)


def read_csv_rows(directory: str) -> list[dict]:
    return [
        row
        for part in Path(directory).glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]


def read_json_rows(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for part in Path(directory).glob("*.json")
        for line in part.read_text().splitlines()
    ]


def test_weekly_report_rerun_replaces_previous_outputs(spark, tmp_path, out, published):
    channel = ' Fair, "Winter" '
    events = [
        make_event(1, "a", LAUNCH, 0, channel=channel),
        make_event(2, "b", SIGNUP, 168, channel=channel),
    ]
    # Synthetic model reply.
    replies = [
        dict(
            reply_id=1,
            channel=channel,
            replied_ts=hour(0),
            reply_text="FIX: shorten it",
        )
    ]
    batch.weekly_report_run(
        spark,
        write_data_folder(
            tmp_path / "old", onboarding_events=[make_event(1, "z", SIGNUP, 0)]
        ),
        out=out,
    )
    Path(out, "insights", "notes.txt").write_text("not the job's")
    data_dir = write_data_folder(
        tmp_path / "new", onboarding_events=events, model_replies=replies
    )
    batch.weekly_report_run(spark, data_dir, out=out)
    assert [
        (row["channel"], row["activation_rate"])
        for row in read_csv_rows(published("insights"))
    ] == [(channel, "50.0")]
    assert [
        (row["cohort_week"], row["direction"])
        for row in read_csv_rows(published("spikes"))
    ] == [(str(week(1)), "drop")]
    assert [
        (row["channel"], row["fix"])
        for row in read_json_rows(published("explanations"))
    ] == [(channel, "shorten it")]
    assert spark.read.parquet(published("report")).select(
        "fix", "spike_weeks"
    ).collect() == [("shorten it", [week(1)])]
    assert Path(out, "insights", "notes.txt").exists()


def test_external_reader_resolves_current_insights_via_pointer_file(
    spark, tmp_path, out
):
    unchanged_event = make_event(1, "a", SIGNUP, 100, channel="")
    expiring_event = make_event(2, "b", SIGNUP, -300, channel="old")
    active_events = [
        make_event(3, "c", SIGNUP, 100),
        make_event(4, "c", LAUNCH, 1100),
        make_event(5, "d", SIGNUP, 1100, channel="fresh"),
    ]
    data_dir = write_data_folder(
        tmp_path, onboarding_events=[unchanged_event, expiring_event, *active_events]
    )
    changes_df = batch.insights_republish(spark, data_dir, out=out)
    expected = [
        ("", 0, 0, "same"),
        ("old", None, 0, "gone"),
        ("A", 100, 0, "changed"),
        ("fresh", 0, None, "new"),
    ]
    assert set(
        changes_df.select(
            "channel", "activation_rate", "previous_rate", "change_kind"
        ).collect()
    ) == set(expected)
    current_dir = Path(
        out, "insights", Path(out, "insights", "CURRENT").read_text().strip()
    )
    assert sorted(row["channel"] for row in read_csv_rows(current_dir)) == [
        "",
        "A",
        "fresh",
    ]


def test_kpi_page_shows_missing_explanations_as_not_available(
    spark, tmp_path, out, published
):
    unattributed_rows = merchants(1196, None, days_to_activate=3)
    data_dir = write_data_folder(
        tmp_path, merchant_export=cohort("A", 0, 1, 4, device="x") + unattributed_rows
    )
    kpis_df = batch.kpi_page_refresh(spark, data_dir, out=out)
    assert kpis_df.collect() == [(1200, 99.75, 3.0, "A", 1, 0, 0)]
    assert spark.read.parquet(published("kpis")).first()[-3:] == (
        "1,200",
        "99.8%",
        "3d",
    )
    cards_df = spark.read.parquet(published("cards"))
    assert cards_df.select("tier_label", "why").collect() == [
        ("🔴 Needs validation", "N/A")
    ]
    assert [
        spark.read.parquet(published(name)).count()
        for name in ("funnel", "spikes", "segments")
    ] == [6, 0, 1]


def test_kpi_page_returns_one_row_for_empty_input(spark, tmp_path):
    assert batch.kpi_page_refresh(spark, write_data_folder(tmp_path)).collect() == [
        (0, None, None, None, 0, 0, 0)
    ]


def test_rejected_filters_are_reported(spark, tmp_path, out, published):
    saved_filters = [
        dict(filter_id=1),
        dict(filter_id=2, filter_name="none", channels=[], devices=[]),
    ]
    views.view_channel_activation(
        spark, write_data_folder(tmp_path, saved_filters=saved_filters), out=out
    )
    assert spark.read.parquet(published("refused_filters")).collect() == [
        (2, "none", ["channels", "devices"])
    ]


def test_run_history_resumes_backfill_and_rerun_overwrites_only_its_run_date(
    spark, out
):
    history = RunHistory(spark, out, ONBOARDING)
    one_event_df, two_events_df = (
        table(
            "onboarding_events",
            (make_event(n, str(n), SIGNUP, 0) for n in range(count)),
        )
        for count in (1, 2)
    )
    assert history.read().isEmpty()
    with stop_before_commit("runs", after=1):
        history.catch_up(one_event_df, week(1), week(3))
    assert dict(history.read().select("run_date", "n").collect()) == {week(1): 1}
    assert history.catch_up(two_events_df, week(1), week(3)) == [week(2), week(3)]
    assert history.catch_up(two_events_df, week(1), week(3)) == []
    history.run(two_events_df.limit(0), [week(2)])
    assert sorted(history.read().select("run_date", "n").collect()) == [
        (week(1), 1),
        (week(3), 2),
    ]


def test_weekly_upserts_recover_from_interruption_and_match_full_rollup(
    spark, awkward_dir, out
):
    events_df = read_table(spark, awkward_dir, "onboarding_events")
    progress_table = ProgressTable(spark, out, ONBOARDING, snapshot_every=4)
    with stop_before_commit("changes", after=2):
        progress_table.merge_weeks(events_df)
    assert progress_table.weekly_log().count() == 2
    progress_table.merge_weeks(events_df, received_before=week(2), weeks_per_write=1)
    before_cutoff_df = events_df.filter(f"received_ts < TIMESTAMP_NTZ '{week(2)}'")
    assert_same_rows(
        progress_table.read().collect(),
        compute_merchant_progress(before_cutoff_df, ONBOARDING).collect(),
    )
    for _ in range(2):
        progress_table.merge_weeks(events_df)
        assert_matches_sql(
            progress_table.read(), render_sql("stream_progress"), awkward_dir
        )
        assert_matches_sql(
            progress_table.weekly_log(),
            render_sql("progress_weekly_upsert"),
            awkward_dir,
        )


@pytest.mark.parametrize(
    ("filter_words", "most"), [(100_000, 1000), (100, 1900), (1, 10_000)]
)
def test_candidates_include_all_matching_rows_for_any_filter_size(
    spark, filter_words, most
):
    candidate_rows = candidates(
        spark.range(20_000), spark.range(0, 10_000, 10), "id", filter_words
    ).collect()
    assert {row.id for row in candidate_rows} >= set(range(0, 10_000, 10)) and len(
        candidate_rows
    ) <= most


def test_late_events_are_upserted_into_previously_merged_weeks(spark, awkward_dir, out):
    events_df = read_table(spark, awkward_dir, "onboarding_events")
    progress_table = ProgressTable(spark, out, ONBOARDING, snapshot_every=4)
    progress_table.merge_weeks(events_df.filter("event_id % 3 = 0"))
    with stop_before_commit("snapshots"):
        progress_table.merge_weeks(events_df)
    progress_table.merge_weeks(events_df)
    progress_table.merge_weeks(
        events_df.filter(f"received_ts >= TIMESTAMP_NTZ '{hour(200)}'")
    )
    assert_matches_sql(
        progress_table.read(), render_sql("stream_progress"), awkward_dir
    )
    assert_matches_sql(
        progress_table.weekly_log(), render_sql("progress_weekly_upsert"), awkward_dir
    )


def test_compacted_log_scans_few_directories_after_interrupted_compaction(
    spark, out, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SHELF", 4)
    log = batches.CompactedLog(spark, out, "id bigint", "id", fan_in=3)

    def log_matches(num_rows: int, num_dirs: int, before: int | None = None) -> bool:
        log_df = log.read(before)
        scanned_dirs = {Path(file).parent for file in log_df.inputFiles()}
        return (
            sorted(row.id for row in log_df.collect()) == list(range(num_rows))
            and len(scanned_dirs) == num_dirs
        )

    for batch_id in range(13):
        with stop_before_commit("level2") if batch_id == 8 else nullcontext():
            log.append(spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert batch_id != 8 or log_matches(9, num_dirs=3)
    assert (
        log_matches(13, num_dirs=3)
        and log_matches(8, num_dirs=4, before=8)
        and log_matches(0, num_dirs=0, before=0)
    )


FIRST_LOAD = [
    make_event(1, "a", SIGNUP, 1 / 3, channel=""),
    make_event(2, "a", "Page Viewed", 2, received=9),
    make_event(3, "b", SIGNUP, 24, received=99),
]
SECOND_LOAD = [
    make_event(1, "a", SIGNUP, 1 / 3, received=50, channel="redelivered"),
    make_event(2, "a", "Page Viewed", 2, received=3, channel=None),
    make_event(3, "b", SIGNUP, 48, received=98),
    make_event(4, "late", SIGNUP, 5, received=500),
    make_event(4, "late", SIGNUP, 5, received=500),
]


def assert_contains_both_loads(archive: EventArchive) -> None:
    expected_df = table("onboarding_events", [FIRST_LOAD[0], *SECOND_LOAD[1:4]])
    assert_same_rows(archive.read().drop("event_date").collect(), expected_df.collect())
    expected_quality = [
        (hour(0).date(), 3, 2, 1, 1, 3),
        (hour(48).date(), 1, 1, 0, 1, 1),
    ]
    assert_same_rows(archive.quality(ONBOARDING).collect(), expected_quality)


@pytest.mark.parametrize(
    "loads", [[FIRST_LOAD, SECOND_LOAD], [SECOND_LOAD, FIRST_LOAD]]
)
def test_archive_keeps_earliest_delivery_regardless_of_load_order(
    spark, tmp_path, out, loads
):
    archive = EventArchive(spark, out)
    for i, rows in enumerate(loads):
        writer(table("onboarding_events", rows), "json").save(f"{tmp_path}/inbox/{i}")
        archive.load(f"{tmp_path}/inbox")
    files = sorted(Path(out).glob("events/event_date=*/*"))
    archive.load(f"{tmp_path}/inbox")
    assert files and files == sorted(Path(out).glob("events/event_date=*/*"))
    assert_contains_both_loads(archive)


def test_archive_is_idempotent_for_replayed_batches(spark, out):
    archive = EventArchive(spark, out)
    for batch_id, rows in [
        (0, FIRST_LOAD),
        (0, FIRST_LOAD),
        (1, SECOND_LOAD),
        (1, SECOND_LOAD),
    ]:
        archive.apply(archive.transform(table("onboarding_events", rows)), batch_id)
    assert_contains_both_loads(archive)


def test_archive_quarantines_malformed_lines_and_loads_valid_ones(spark, tmp_path, out):
    valid_line = json.dumps(make_event(1, "a", SIGNUP, 0), default=str)
    # Deliberately corrupted for the test.
    malformed_lines = [
        valid_line[:40],
        valid_line.replace("2026-02-02", "soon", 1),
        '{"event_id":1}',
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/load.json").write_text(
        "\n".join([*malformed_lines, valid_line, malformed_lines[0]])
    )
    archive = EventArchive(spark, out)
    archive.load(f"{tmp_path}/inbox")
    assert dict(archive.quarantine.read().collect()) == dict(
        zip(malformed_lines, [2, 1, 1])
    )
    assert archive.quality(ONBOARDING).collect() == [(hour(0).date(), 1, 1, 0, 0, 0)]


def test_archive_writes_deliveries_as_gzipped_json_lines(spark, tmp_path, out):
    rows = [make_event(i, str(i), SIGNUP, i / 100) for i in range(2000)]
    quality_df = batch.event_archive_load(
        spark, write_data_folder(tmp_path / "data", onboarding_events=rows), out=out
    )
    assert quality_df.collect() == [(hour(0).date(), 2000, 2000, 0, 0, 0)]
    compressed = b"".join(
        file.read_bytes() for file in Path(out).glob("deliveries/*/batch=0/part-*")
    )
    decompressed = gzip.decompress(compressed)
    assert sorted(
        json.loads(line)["event_id"] for line in decompressed.splitlines()
    ) == list(range(2000))
    assert len(compressed) < len(decompressed) / 5


def test_archive_deduplicates_only_rows_with_repeated_event_ids(
    spark, out, monkeypatch
):
    monkeypatch.setattr(
        "stepwell.streaming.archive.first_deliveries",
        dedup_spy := Mock(wraps=first_deliveries),
    )
    rows = [make_event(i, "a", SIGNUP, 0, received=5) for i in range(500)] + [
        make_event(7, "b", SIGNUP, -1)
    ]
    archive = EventArchive(spark, out)
    archive.apply(archive.transform(table("onboarding_events", rows)), 0)
    assert dedup_spy.call_args.args[0].count() == 2
    expected_quality = [
        (hour(-1).date(), 1, 1, 0, 0, 1),
        (hour(0).date(), 499, 1, 0, 0, 0),
    ]
    assert_same_rows(archive.quality(ONBOARDING).collect(), expected_quality)


@pytest.mark.parametrize("filter_words", [1, 50, 10_000])
def test_bloom_filter_split_neither_drops_nor_duplicates_rows_at_any_saturation(
    spark, filter_words
):
    split_dfs = split_by_bloom_filter(
        spark.range(5000), spark.range(0, 5000, 10), "id", filter_words
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000)) and all(
        key % 10 for key in unmatched_ids
    )
