"""Tests for upload ingestion. All files, including the deliberately malformed ones, are synthetic."""

import datetime as dt
import os
from itertools import accumulate
from random import Random

import pytest

from stepwell.jobs.uploads import UploadRules, WorkspaceDatasets, ingest_uploads
from stepwell.operators import uploads
from stepwell.plans.uploads import dashboard_from_files
from stepwell.sources.upload_files import read_upload_files
from tests.compare import assert_same_rows
from tests.faults import stop_before_commit
from tests.tables import hour, table, upload

MESSY_UPLOAD = upload(
    1,
    "",
    "\ufeff Channel ,utm_source,drop_step,steps_completed,launched,date,signup_date,days_to_launch",
    "A,x,,3,,,2026-05-10",
    ",B,Connect  Payment,,,05/04/2026",
    "A,,,,yes,ignored,W1,5",
    "A,,none,,no",
    ",,,2",
    "A,,,9,,,,NaN",
    "A,,,-1",
    "A,,,2,Y",
    "A,,signup,abc,yes",
    ' ,"only blanks came first",,2',
    'A,,,2,"cut off',
)


def test_well_formed_file_is_accepted_unchanged():
    header = "channel,business_type,seller_type,device,cohort_week,steps_completed,activated,days_to_activate"
    lines = upload(
        1,
        header,
        "Radio,Tea,First shop,Phone,2026-05-04,4,0,",
        "Mail,Books,Brand,Laptop,2026-05-11,6,1,3",
    )
    assert sorted(
        uploads.get_accepted_rows(
            UploadRules().classify(table("upload_lines", lines))
        ).collect()
    ) == [
        (
            1,
            2,
            "Radio",
            "Tea",
            "First shop",
            "Phone",
            "2026-05-04",
            4,
            "connect_payment",
            False,
            None,
        ),
        (1, 3, "Mail", "Books", "Brand", "Laptop", "2026-05-11", 6, None, True, 3.0),
    ]


def test_messy_file_is_split_into_accepted_and_quarantined_rows(spark, out, published):
    accepted_df = ingest_uploads(
        table("upload_lines", MESSY_UPLOAD), UploadRules(), out
    )
    expected = [
        (3, "A", "2026-05-04", 3, "add_first_product", False, None),
        (4, "B", "2026-05-04", 4, "connect_payment", False, None),
        (5, "A", "W1", 6, None, True, 5.0),
        (8, "A", None, 6, None, True, None),
        (9, "A", None, 0, None, False, None),
        (10, "A", None, 2, "add_store_details", True, None),
    ]
    assert_same_rows(
        accepted_df.drop(
            "upload_id", "business_type", "seller_type", "device"
        ).collect(),
        expected,
    )
    reasons = {
        6: "no_progress",
        7: "no_channel",
        11: "bad_steps",
        12: "no_channel",
        13: "no_channel",
    }
    expected_rejects = [
        (1, line_no, reason, MESSY_UPLOAD[line_no - 1]["line_text"])
        for line_no, reason in reasons.items()
    ]
    assert_same_rows(
        spark.read.parquet(published("quarantine")).collect(), expected_rejects
    )
    assert spark.read.parquet(published("line_counts")).first() == (
        1,
        11,
        6,
        5,
        ["signup_date", "date"],
    )


def test_every_block_of_long_file_is_parsed_with_that_files_header():
    row_count = 3 * uploads.BLOCK_LINES
    lines = upload(1, "channel,device", *["A,Phone"] * row_count) + upload(
        2, "device,channel,CHANNEL", "Laptop,x,B,y"
    )
    fields_df = uploads.drop_header_lines(
        uploads.parse_fields(table("upload_lines", lines).repartition(5))
    )
    assert_same_rows(
        fields_df.groupBy("channel", "device").count().collect(),
        [("A", "Phone", row_count), ("B", "Laptop", 1)],
    )


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_joins_lines_to_uploads_with_or_without_broadcast(max_broadcast):
    lines_df = table(
        "upload_lines", upload(1, *["x"] * 2500) + upload(2, "y") + upload(3, "z")
    )
    uploads_df = table(
        "uploads", (dict(upload_id=key, workspace_id=-key) for key in (1, 2, 4))
    )
    joined_df = uploads.join_uploads(
        lines_df, uploads_df.select("upload_id", "workspace_id"), max_broadcast
    )
    assert sorted(joined_df.drop("line_no").collect()) == [(1, "x", -1)] * 2500 + [
        (2, "y", -2)
    ]


def make_upload_tables(*entries):
    """Build the uploads and upload_lines DataFrames from (upload ID, workspace ID, hour, data line) tuples."""
    upload_rows, lines = [], []
    for upload_id, workspace_id, hour_offset, data_line in entries:
        upload_rows.append(
            dict(
                upload_id=upload_id,
                workspace_id=workspace_id,
                file_name="f.csv",
                uploaded_ts=hour(hour_offset),
            )
        )
        lines += upload(upload_id, "channel,steps_completed", data_line)
    return table("uploads", upload_rows), table("upload_lines", lines)


def shown(datasets):
    return sorted(datasets.current_rows().select("workspace_id", "channel").collect())


def test_only_newer_valid_upload_replaces_dataset(spark, out):
    datasets = WorkspaceDatasets(spark, out, UploadRules())
    datasets.apply(
        *make_upload_tables(
            (1, 10, 5, "first,1"), (2, 20, 5, "kept,1"), (3, 30, 5, "untouched,1")
        )
    )
    second_batch = make_upload_tables(
        (4, 10, 6, "second,6"), (5, 20, 6, ",unusable"), (6, 20, 4, "older,1")
    )
    for _ in range(2):
        datasets.apply(*second_batch)
        assert shown(datasets) == [(10, "second"), (20, "kept"), (30, "untouched")]
        assert datasets.errors().drop("error").collect() == [(20, 5)]
    assert datasets.status().filter("workspace_id = 20").first() == (
        20,
        2,
        "f.csv",
        1,
        0,
        1,
        1,
        True,
    )


def test_failure_during_replacement_preserves_previous_dataset(spark, out):
    datasets = WorkspaceDatasets(spark, out, UploadRules())
    datasets.apply(*make_upload_tables((1, 10, 0, "first,1")))
    with stop_before_commit("ledger"):
        datasets.apply(*make_upload_tables((2, 10, 1, "second,1")))
    assert shown(datasets) == [(10, "first")]
    datasets.apply(*make_upload_tables((2, 10, 1, "second,1")))
    assert shown(datasets) == [(10, "second")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_arbitrary_file_splits(
    spark, tmp_path, line_end
):
    sample_records = [
        "a,b",
        "",
        '"x, y",z',
        'a,"two\nlines"',
        '"three\n""quoted""\nlines",b',
        'a,"\n",b',
        '"a\nb","c\nd"',
    ]
    sample_records += [
        'stray"quote,b',
        '5" pipe,"a\r\n\nb"',
        '"closed"then"stray,"x\n",y',
        '"' + "long\n" * 900 + '"',
    ]
    random_records = Random(0).choices(sample_records, [100] * 10 + [2], k=2000)
    records_by_file = {
        "big one+.csv": random_records,
        "cut.csv": ["a,b", 'c,"cut\nd,e\n""f'],
    }
    (tmp_path / "empty.csv").touch()
    for name, records in records_by_file.items():
        (tmp_path / name).write_text(
            "".join(record + line_end for record in records), newline=""
        )
        os.utime(tmp_path / name, (86_400, 86_400))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    uploads_df, lines_df = read_upload_files(session, str(tmp_path), workspace_id=7)
    expected = [
        (7, name, dt.datetime(1970, 1, 2), line_no, record)
        for name, records in records_by_file.items()
        for line_no, record in zip(
            accumulate((record.count("\n") + 1 for record in records), initial=1),
            records,
        )
    ]
    assert_same_rows(
        uploads_df.join(lines_df, "upload_id").drop("upload_id").collect(), expected
    )
    assert sorted(row.file_name for row in uploads_df.collect()) == [
        *records_by_file,
        "empty.csv",
    ]


def test_steps_completed_is_floored_without_precision_loss():
    numbers = [
        f"5.{'9' * 20}",
        f"5.{'9' * 60}",
        f"0.5{'9' * 20}e1",
        f"-0.{'0' * 50}1",
        f"6.{'0' * 40}",
    ]
    lines_df = table(
        "upload_lines",
        upload(1, "channel,steps_completed", *(f"A,{number}" for number in numbers)),
    )
    result_df = uploads.get_accepted_rows(UploadRules().classify(lines_df)).orderBy(
        "line_no"
    )
    expected = [*[(5, "store_launched")] * 3, (0, None), (6, None)]
    assert result_df.select("steps_completed", "dropped_at_step").collect() == expected


def test_each_file_in_folder_produces_dashboard_or_error(
    spark, tmp_path, out, published
):
    file_contents = {
        "good.csv": "\ufeff\r\nsource,steps_completed\r\nA,6\r\nA,2\n,1",
        "bad.csv": "x\ny\n",
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text, newline="")
    summaries_df = dashboard_from_files(spark, f"{tmp_path}/in", out=out)
    result_df = summaries_df.select(
        "file_name", "n", "lines_skipped", "activation_rate", "top_abandon_step"
    )
    assert sorted(result_df.collect()) == [
        ("bad.csv", 0, 1, None, None),
        ("empty.csv", 0, 0, None, None),
        ("good.csv", 2, 1, 50.0, "add_store_details"),
    ]
    rejected_df = spark.read.parquet(published("uploads")).filter("error IS NOT NULL")
    assert sorted(row.file_name for row in rejected_df.collect()) == [
        "bad.csv",
        "empty.csv",
    ]
    assert [
        spark.read.parquet(published(name)).count()
        for name in ("funnel", "insights", "quarantine")
    ] == [6, 1, 2]


def test_dashboard_tabs_reuse_weekly_counts(
    spark, tmp_path, out, published, stored_plans
):
    # Synthetic merchants, including a duplicate row and rows with no week.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "channel,week,steps_completed\nA,W1,6\nA,W1,6\nA,W2,1\nA,,1\nB,,2\n"
    )
    dashboard_from_files(spark, f"{tmp_path}/in", out=out)
    plans_reading_accepted = [
        df
        for df in stored_plans
        if any("/accepted/" in file for file in df.inputFiles())
    ]
    assert len(plans_reading_accepted) == 3
    benchmarks_df = spark.read.parquet(published("benchmarks")).select(
        "channel", "activation_rate", "company_rate"
    )
    assert sorted(benchmarks_df.collect()) == [("A", 50.0, 40.0), ("B", 0.0, 40.0)]
