"""Tests for atomically replacing a published table: concurrent reads, crash recovery and concurrent writers."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stepwell.jobs.uploads import UploadRules, publish_if_usable
from stepwell.plans.uploads import upload_checked_publish
from stepwell.sources.batches import (
    ConcurrentWriteError,
    resolve_published_path,
    publish,
)
from stepwell.sources.files import Folder
from tests.tables import write_data_folder, table, upload


def read_published_column(out: str, name: str = "numbers", column: str = "id") -> list:
    version = Path(out, name, "CURRENT").read_text()
    assert version.endswith("\n")
    return sorted(pq.read_table(Path(out, name, version.strip()))[column].to_pylist())


def test_concurrent_reader_always_sees_complete_version(spark, out):
    publish(spark.range(10), out, "numbers")
    finished = threading.Event()

    def poll() -> list[list[int]]:
        snapshots = []
        while not finished.wait(0.002):
            snapshots.append(read_published_column(out))
        return [*snapshots, read_published_column(out)]

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll)
        try:
            for start in range(10, 50, 10):
                publish(spark.range(start, start + 10, numPartitions=3), out, "numbers")
        finally:
            finished.set()
    snapshots = future.result()
    assert (
        all(ids == list(range(ids[0], ids[0] + 10)) for ids in snapshots)
        and snapshots == sorted(snapshots)
        and snapshots[-1][0] == 40
    )


def test_failed_pointer_swap_keeps_previous_version_and_leaves_no_lock(
    spark, out, monkeypatch
):
    def fail_rename(*_) -> None:
        raise RuntimeError("stopped for the test")

    publish(spark.range(2), out, "numbers")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(Folder, "_rename_over", fail_rename)
        publish(spark.range(3), out, "numbers")
    assert read_published_column(out) == [0, 1]
    publish(spark.range(4), out, "numbers")
    assert read_published_column(out) == [0, 1, 2, 3]


def test_pointer_swap_works_on_non_local_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.reports.link./mounted", tmp_path.as_uri())
    for text in ("first", "second"):
        Folder(session, "viewfs://reports/mounted/table").replace_text("CURRENT", text)
        assert (
            Folder(session, "viewfs://reports/mounted/table").read_text("CURRENT")
            == text
        )
    assert not list(tmp_path.rglob(".CURRENT-*"))


def test_stale_writer_cannot_overwrite_newer_version(spark, out, published):
    with pytest.raises(ConcurrentWriteError):
        publish(
            spark.range(1),
            out,
            "numbers",
            check=lambda: publish(spark.range(2), out, "numbers"),
        )
    assert read_published_column(out) == [0, 1] and resolve_published_path(
        spark, out, "numbers"
    ) == published("numbers")


def test_concurrent_publish_just_before_pointer_swap_keeps_newer_version(
    spark, out, monkeypatch
):
    def publish_then_replace_text(folder: Folder, name: str, text: str) -> None:
        monkeypatch.undo()
        publish(spark.range(2), out, "numbers")
        folder.replace_text(name, text)

    monkeypatch.setattr(Folder, "replace_text", publish_then_replace_text)
    publish(spark.range(1), out, "numbers")
    assert read_published_column(out) == [0, 1]


def test_checked_publish_reports_row_counts_and_rejects_unusable_files(
    spark, tmp_path, out
):
    def publish_csv(text: str, **options: int) -> tuple:
        (tmp_path / "upload.csv").write_text(text)
        return upload_checked_publish(
            spark, data_dir, csv=f"{tmp_path}/upload.csv", out=out, **options
        ).first()

    data_dir = write_data_folder(tmp_path / "data")
    assert publish_csv("source,steps_completed\nA,6\nB,2\n,1\nC,three\nD,\n") == (
        5,
        2,
        3,
        1,
        1,
        1,
        None,
    )
    assert publish_csv("nothing,usable\n1,2\n").error.startswith(
        "Only 0 of 1 data lines"
    )
    assert publish_csv(
        "source,steps_completed\nE,6\n,1\n", min_used_pct=51
    ).error.startswith("Only 1 of 2 data lines")
    assert read_published_column(out, "dataset", "channel") == ["A", "B"]


def test_publish_if_usable_does_not_materialize_input_and_handles_empty_input(
    out, monkeypatch
):
    lines_df = table("upload_lines", upload(1, "channel,launched", "A,yes", ",no"))
    # Other sessions may also write to the shared folder, so patch its entry points instead of checking its files.
    monkeypatch.setattr(
        "stepwell.workspace.shared_folder", lambda _: pytest.fail("A copy was stored")
    )
    monkeypatch.setattr(
        type(lines_df), "checkpoint", lambda _: pytest.fail("A copy was stored")
    )
    assert publish_if_usable(lines_df.filter(F.lit(False)), UploadRules(), out).first()[
        :3
    ] == (0, 0, 0)
    assert not Path(out, "dataset", "CURRENT").exists()
    assert publish_if_usable(lines_df, UploadRules(), out, min_used_pct=50).first() == (
        2,
        1,
        1,
        1,
        0,
        0,
        None,
    )
