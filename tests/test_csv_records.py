"""Tests for record and column parsing of split CSV files against a sequential parser. All files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from stepwell.sources import csv_files
from stepwell.sources import csv_records as splitting
from stepwell.sources.csv_files import PARSE_ERRORS, CsvFiles, read_csv
from stepwell.workspace import spill
from tests.compare import assert_same_rows
from tests.plan_shapes import (
    collect_executed_nodes,
    largest_partition_share,
    count_scanned_rows,
)
from tests.tables import write_text_files


def reference_records(text: str) -> list[tuple[int, str, bool]]:
    """Return each record's starting line number, its text, and whether it is the first non-blank record."""
    records, state, start = [], "cell start", 0
    for position, char in enumerate(text):
        if state == "quoted":
            state = "after quote" if char == '"' else "quoted"
        elif char == '"' and state != "bare":
            state = "quoted"
        else:
            state = "cell start" if char in ",\n" else "bare"
        if position == len(text) - 1 or (char == "\n" and state != "quoted"):
            record = (
                text[start:position].removesuffix("\r")
                if char == "\n"
                else text[start:]
            )
            records.append((text.count("\n", 0, start) + 1, record))
            start = position + 1
    header_line_no = next(
        (line_no for line_no, record in records if record.strip(" \t\r")), None
    )
    return [(line_no, record, line_no == header_line_no) for line_no, record in records]


@pytest.mark.parametrize(("block_lines", "max_broadcast_bytes"), [(3, 0), (50, 10**6)])
def test_records_are_independent_of_partition_block_and_batch_boundaries(
    spark, tmp_path, monkeypatch, block_lines, max_broadcast_bytes
):
    rng = random.Random(block_lines)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "a", "é", " "]
    files = {
        f"{size}.csv": "".join(rng.choices(tokens, k=size))
        for size in range(1, 400, 13)
    }
    files["late_header.csv"] = "\r\n \n" * 60 + '"a\nb",c\n1,2'
    monkeypatch.setattr(csv_files, "BLOCK_LINES", block_lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lines_df = CsvFiles(session, write_text_files(tmp_path, files)).lines()
    records_df = splitting.parse_csv_records(
        lines_df, max_broadcast_bytes=max_broadcast_bytes
    )
    actual = records_df.select(
        csv_files.file_name("path"), "line_no", "text", "is_first"
    ).collect()
    assert_same_rows(
        actual,
        [
            (name, *record)
            for name, text in files.items()
            for record in reference_records(text)
        ],
    )
    leading_rows = (
        records_df.filter("is_leading")
        .select(csv_files.file_name("path"), "line_no")
        .collect()
    )
    header_line_nos = {
        name: next(
            (line_no for line_no, _, is_first in reference_records(text) if is_first),
            None,
        )
        for name, text in files.items()
    }
    assert_same_rows(
        leading_rows,
        [
            row[:2]
            for row in actual
            if not header_line_nos[row[0]] or row.line_no <= header_line_nos[row[0]]
        ],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_reads_files_with_different_column_layouts(
    spark, tmp_path, max_broadcast_bytes
):
    rng, files, expected = random.Random(1), {}, []
    values = ["", " padded ", 'say "hi"', "a,b", "two\nlines", "cr\rlf\r\n", '"', "é"]
    for index in range(40):
        header = [
            *rng.choices(["b", "c", "other", "odd\nname"], k=rng.randint(1, 5)),
            "a",
        ]
        rng.shuffle(header)
        rows, buffer = [
            rng.choices(values, k=len(header)) for _ in range(index % 5)
        ], io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows([header, *rows])
        files[f"{index}.csv"] = "\n" * (index % 3) + buffer.getvalue()
        expected += [
            (
                *(dict(zip(header, row)).get(name) or None for name in "abc"),
                f"{index}.csv",
            )
            for row in rows
        ]
    schema = "a string, b string, c string"
    actual_df = read_csv(
        spark,
        write_text_files(tmp_path, files),
        schema,
        ["a"],
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_files_are_scanned_once_and_only_multiline_records_are_shuffled(
    spark, tmp_path, monkeypatch
):
    text = "n,note\n" + "".join(
        f'{n},"one\nmore"\n' if n % 500 == 0 else f'{n},"{n**3}"\n'
        for n in range(30_000)
    )
    spilled_dfs = []
    for module in (csv_files, splitting):
        monkeypatch.setattr(
            module, "spill", lambda df: spilled_dfs.append(df) or spill(df)
        )
    result_df = read_csv(
        spark, write_text_files(tmp_path, {"large.csv": text}), "n int, note string"
    )
    assert result_df.agg(F.count("note"), F.sum("n")).first() == (
        30_000,
        sum(range(30_000)),
    )
    operators = [
        node.nodeName().strip()
        for df in [*spilled_dfs, result_df]
        for node in collect_executed_nodes(df)
    ]
    assert operators.count("Scan text") == 1
    assert (
        max(largest_partition_share(df, 30_000) for df in [*spilled_dfs, result_df])
        < 0.01
    )


def test_splitting_scans_spilled_lines_twice_and_header_lookup_avoids_full_scan(
    spark, tmp_path, monkeypatch
):
    text = "\nn,note\n" + '0,"one\nmore"\n' + "1,plain\n" * 5000
    spilled_dfs = []
    monkeypatch.setattr(
        splitting, "spill", lambda df: spilled_dfs.append(df) or spill(df)
    )
    records_df = CsvFiles(
        spark, write_text_files(tmp_path, {"large.csv": text})
    ).records
    assert count_scanned_rows(*spilled_dfs[1:]) < 2.1 * 5000
    assert count_scanned_rows(records_df.filter("is_leading")) < 10


def test_lists_file_names_without_scanning(spark, tmp_path):
    listing_df = CsvFiles(
        spark, write_text_files(tmp_path, {"a.csv": "h\n", "empty.csv": ""})
    ).listing()
    assert count_scanned_rows(listing_df.select("upload_id", "file_name")) == 0
    assert sorted(
        listing_df.select("file_name", F.isnull("uploaded_ts")).collect()
    ) == [("a.csv", 0), ("empty.csv", 1)]


def test_stray_quotes_are_literal_and_unclosed_quote_is_malformed(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path, {"disks.csv": 'text,width\n5" disk,"a"b\nx,y,"cut\noff'}
    )
    actual_df = read_csv(
        spark, input_dir, "text string, width string", keep_misfits=True
    ).select("text", "width", PARSE_ERRORS)
    assert sorted(actual_df.collect()) == [
        ('5" disk', '"a"b', []),
        ("x", "y", [("cell_count", None, 'x,y,"cut\noff')]),
    ]
    with pytest.raises(Exception, match="disks.csv holds 'x,y"):
        read_csv(spark, input_dir, "text string").count()
