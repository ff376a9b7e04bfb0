"""Streaming ingestion of uploads, driven by upload notifications."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.jobs.uploads import UploadRules
from stepwell.operators.lookups import candidates
from stepwell.operators.uploads import (
    ACCEPTED_SCHEMA,
    REJECTED_SCHEMA,
    get_accepted_rows,
    build_ingestion_report,
    join_uploads,
    get_rejected_lines,
)
from stepwell.sources.batches import BatchTable, CompactedLog, commit_in_parallel
from stepwell.sources.tables import UPLOAD_LINES_SCHEMA, UPLOADS_SCHEMA
from stepwell.streaming.base import StreamJob
from stepwell.workspace import materialize

LEDGER_SCHEMA = (
    f"{UPLOADS_SCHEMA}, lines_total bigint, lines_used bigint, lines_skipped bigint, usable boolean, "
    "week_column string, other_week_columns array<string>"
)


class UploadIntake(StreamJob):
    """Appends each upload's valid rows to `accepted` and its rejected lines to `quarantine`, once per `upload_id`.

    The stream has one row per completed upload, and the lines are looked up in the table that `read_lines`
    returns. A batch boundary therefore never separates a file from its header, however large the file is.

    Upload ids are unordered, so every lookup scans that table. When the job runs from a feed, the table is scanned
    once for all waves of a load, and each batch then reads only the lines staged for its own wave.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: UploadRules,
        read_lines: Callable[[], DataFrame],
    ) -> None:
        super().__init__(spark, path)
        self._rules, self._read_lines = rules, read_lines
        self.accepted = BatchTable(spark, f"{path}/accepted", ACCEPTED_SCHEMA)
        self.quarantine = BatchTable(spark, f"{path}/quarantine", REJECTED_SCHEMA)
        self._ledger = CompactedLog(spark, f"{path}/ledger", LEDGER_SCHEMA, "upload_id")
        self._staged_lines = BatchTable(spark, f"{path}/lines", UPLOAD_LINES_SCHEMA)
        self._wave: int | None = None

    def stage(self, waves: range, df: DataFrame) -> None:
        first_waves = materialize(
            df.groupBy("upload_id").agg(F.min("batch_id").alias("batch_id"))
        )
        self._staged_lines.put(waves, join_uploads(self._read_lines(), first_waves))

    def drain_wave(self, wave: int, *streams: DataFrame) -> None:
        self._wave = wave if self._staged_lines.has(wave) else None
        try:
            self.drain(*streams)
        finally:
            self._wave = None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        uploads = materialize(batch.dropDuplicates(["upload_id"]))
        already_ingested = candidates(
            self._ledger.read(before=batch_id), uploads, "upload_id"
        )
        new_uploads = materialize(
            uploads.join(already_ingested, "upload_id", "left_anti")
        )
        lines = (
            self._read_lines()
            if self._wave is None
            else self._staged_lines.read([self._wave])
        )
        classified = self._rules.classify(
            join_uploads(lines, new_uploads.select("upload_id"))
        )
        outputs = {
            self.accepted: get_accepted_rows(classified),
            self.quarantine: get_rejected_lines(classified),
            self._ledger: build_ingestion_report(new_uploads, classified),
        }
        commit_in_parallel(batch_id, outputs)

    def totals(self) -> DataFrame:
        """Return the number of uploads and lines ingested so far, per workspace."""
        uploads = self._ledger.read()
        return uploads.groupBy("workspace_id").agg(
            F.count("*").alias("n_uploads"),
            F.count_if("usable").alias("n_usable"),
            F.sum("lines_used").alias("lines_used"),
            F.sum("lines_skipped").alias("lines_skipped"),
        )
