"""Ingest uploads and maintain each workspace's current dataset."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.text import sentence
from stepwell.funnel import ONBOARDING, Funnel
from stepwell.operators.uploads import (
    ACCEPTED_SCHEMA,
    DEFAULT_ALIASES,
    REJECT_REASONS,
    ColumnAliases,
    get_accepted_rows,
    classify_lines,
    drop_header_lines,
    build_ingestion_report,
    join_uploads,
    line_counts,
    parse_fields,
    get_rejected_lines,
)
from stepwell.sources.batches import BatchTable, publish, publish_all
from stepwell.sources.tables import UPLOADS_SCHEMA
from stepwell.workspace import materialize, spill

REJECTION_MESSAGE = "{file_name} was refused: none of its {lines_total} data lines gives a channel and a merchant's progress."


class _UploadRejectedError(Exception):
    """Raised to abort a publish after an upload's rows are written but before they are committed."""


@dataclass(frozen=True)
class UploadRules:
    """The funnel steps and header aliases used to parse uploads."""

    funnel: Funnel = ONBOARDING
    aliases: ColumnAliases = field(default_factory=DEFAULT_ALIASES.copy)

    def classify(self, lines: DataFrame) -> DataFrame:
        """Parse and classify all lines once. The result is spilled to Parquet so readers benefit from column pruning."""
        return spill(classify_lines(parse_fields(lines, self.aliases), self.funnel))


def ingest_uploads(lines: DataFrame, rules: UploadRules, output_dir: str) -> DataFrame:
    """Write the `accepted`, `quarantine` and per-upload `line_counts` tables, and return the accepted rows."""
    classified = rules.classify(lines)
    tables = {
        "accepted": get_accepted_rows(classified),
        "quarantine": get_rejected_lines(classified),
        "line_counts": line_counts(classified),
    }
    return publish_all(tables, output_dir)["accepted"]


def publish_if_usable(
    lines: DataFrame, rules: UploadRules, output_dir: str, min_used_pct: int = 0
) -> DataFrame:
    """Replace `dataset` with the accepted rows, unless there are none or they are under `min_used_pct` of the data lines.

    Line counts are observed during the write, so lines are parsed once and need no intermediate storage. Task retries
    are not double-counted. The single-row `report` is always published and returned. It holds the total, used and
    skipped line counts, the skipped counts by reason, and the `error` if the upload was rejected.
    """
    conditions = {
        "lines_total": "true",
        "lines_used": "reason IS NULL",
        "lines_skipped": "reason IS NOT NULL",
    }
    conditions |= {f"n_{reason}": f"reason = '{reason}'" for reason in REJECT_REASONS}
    observation = Observation()
    counts = dict.fromkeys(conditions, 0)
    error = None
    classified = drop_header_lines(
        classify_lines(parse_fields(lines, rules.aliases), rules.funnel)
    )
    observed = classified.observe(
        observation,
        *(F.expr(f"count_if({c}) AS {name}") for name, c in conditions.items()),
    )

    def require_usable() -> None:
        counts.update(observation.get)
        used = counts["lines_used"]
        total = counts["lines_total"]
        if not used or 100 * used < min_used_pct * total:
            raise _UploadRejectedError(
                f"Only {used} of {total} data lines give a channel and a merchant's progress."
            )

    try:
        publish(
            get_accepted_rows(observed), output_dir, "dataset", check=require_usable
        )
    except _UploadRejectedError as exc:
        error = str(exc)
    count_cols = (
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    )
    report = lines.sparkSession.range(1).select(
        *count_cols, F.lit(error).cast("string").alias("error")
    )
    return publish(report, output_dir, "report")


def with_rejection_errors(report: DataFrame) -> DataFrame:
    """Add a user-facing `error` to each upload in the output of `build_ingestion_report` that has no usable lines."""
    return report.withColumn(
        "error", F.when(~F.col("usable"), sentence(REJECTION_MESSAGE))
    )


class WorkspaceDatasets:
    """Each workspace's current dataset: the rows of its latest usable upload.

    Rows are written before the upload manifest, and readers resolve rows only through the manifest.
    Replacing a dataset is therefore atomic and does not rewrite other workspaces' data.
    """

    def __init__(self, spark: SparkSession, path: str, rules: UploadRules) -> None:
        self._rules = rules
        self._rows = BatchTable(
            spark, f"{path}/rows", f"workspace_id bigint, {ACCEPTED_SCHEMA}"
        )
        self._ledger = BatchTable(
            spark, f"{path}/ledger", f"{UPLOADS_SCHEMA}, usable boolean, error string"
        )

    def apply(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Ingest the uploads that are not yet in the manifest."""
        new_uploads = materialize(
            uploads.join(self._ledger.read(), "upload_id", "left_anti")
        )
        if new_uploads.isEmpty():
            return
        batch_id = self._rows.next_id()
        classified = self._rules.classify(
            join_uploads(lines, new_uploads.select("upload_id"))
        )
        entries = materialize(
            with_rejection_errors(
                build_ingestion_report(new_uploads, classified)
            ).select(*new_uploads.columns, "usable", "error")
        )
        latest_uploads = _get_latest_usable_uploads(
            self._ledger.read().unionByName(entries)
        )
        self._rows.commit(
            batch_id, join_uploads(get_accepted_rows(classified), latest_uploads)
        )
        self._ledger.commit(batch_id, entries)

    def errors(self) -> DataFrame:
        """Return the error message for each rejected upload."""
        return (
            self._ledger.read()
            .filter("NOT usable")
            .select("workspace_id", "upload_id", "error")
        )

    def current_rows(self) -> DataFrame:
        batch_ids = self._ledger.batch_ids()
        return join_uploads(
            self._rows.read(batch_ids),
            _get_latest_usable_uploads(self._ledger.read(batch_ids)).select(
                "upload_id"
            ),
        )

    def status(self) -> DataFrame:
        """Return each workspace's current upload, dataset size and rejected upload statistics."""
        uploads = self._ledger.read()
        rows = self.current_rows()
        upload_stats = uploads.groupBy("workspace_id").agg(
            F.expr(
                "max(CASE WHEN usable THEN struct(uploaded_ts, upload_id, file_name) END) AS current"
            ),
            F.expr("count_if(NOT usable) AS uploads_refused"),
            F.expr(
                "NOT max(struct(uploaded_ts, upload_id, usable)).usable AS last_refused"
            ),
        )
        dataset_stats = rows.groupBy("workspace_id").agg(
            F.count("*").alias("n"),
            F.count_if("activated").alias("n_activated"),
            F.count_distinct("channel").alias("n_channels"),
        )
        return upload_stats.join(dataset_stats, "workspace_id", "left").selectExpr(
            "workspace_id",
            "current.upload_id AS current_upload_id",
            "current.file_name",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("n", "n_activated", "n_channels")
            ),
            "uploads_refused",
            "last_refused",
        )


def _get_latest_usable_uploads(manifest: DataFrame) -> DataFrame:
    latest_upload_id = F.expr(
        "max(struct(uploaded_ts, upload_id)).upload_id AS upload_id"
    )
    return manifest.filter("usable").groupBy("workspace_id").agg(latest_upload_id)
