"""Plans that transform analysts' raw CSV uploads into clean rows, rejection reports and per-file dashboards."""

from pyspark.sql import DataFrame, SparkSession

from stepwell.jobs.dashboards import build_dashboard_tables, build_detail_tables
from stepwell.jobs.inferred_load import InferredLoad
from stepwell.jobs.uploads import (
    UploadRules,
    WorkspaceDatasets,
    ingest_uploads,
    publish_if_usable,
    with_rejection_errors,
)
from stepwell.operators import uploads
from stepwell.operators.column_types import (
    MIN_TYPE_MATCH_SHARE,
    parse_data_records,
    parse_file_headers,
    infer_column_types,
)
from stepwell.operators.insights import CARD_COLUMNS, build_cards_with_evidence
from stepwell.operators.schemas import infer_common_schema, detect_schema_drift
from stepwell.operators.trends import compute_weekly_counts
from stepwell.operators.uploads import UPLOAD_SCOPE
from stepwell.plans.inputs import resolve_output_dir, read_upload_rules
from stepwell.settings import Assumptions
from stepwell.sources.batches import publish, publish_all
from stepwell.sources.catalogs import read_aliases, read_funnel
from stepwell.sources.csv_files import CsvFiles
from stepwell.sources.tables import read_table
from stepwell.sources.upload_files import (
    build_upload_tables,
    read_overflow_pieces,
    read_upload_files,
)
from stepwell.workspace import materialize, spill


def upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each upload's columns to the nine canonical fields, regardless of header layout."""
    return uploads.drop_header_lines(_load_upload_fields(spark, data_dir)).select(
        "upload_id", "line_no", *uploads.UPLOAD_FIELDS
    )


def upload_week_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw date string or label in the uploads to its week bucket."""
    week_aliases = {"week_text": read_aliases(spark, data_dir).get("week_text", [])}
    return uploads.build_week_mapping(
        uploads.parse_fields(read_table(spark, data_dir, "upload_lines"), week_aliases)
    )


def upload_ingest(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Normalize all uploads into one progress table, quarantine invalid lines, and return both line counts per upload."""
    lines = read_table(spark, data_dir, "upload_lines")
    return ingest_uploads(
        lines,
        read_upload_rules(spark, data_dir),
        resolve_output_dir(spark, out, "uploads"),
    )


def upload_rejects(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine each invalid line with its rejection reason and raw text, so that the uploader can fix the file."""
    rejected_lines = uploads.get_rejected_lines(_load_classified_lines(spark, data_dir))
    return publish(
        rejected_lines, resolve_output_dir(spark, out, "uploads"), "quarantine"
    )


def upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's accepted and skipped line counts, and the source column for its weekly trend."""
    files = read_table(spark, data_dir, "uploads").select("upload_id", "file_name")
    return uploads.build_ingestion_report(
        files, _load_classified_lines(spark, data_dir)
    )


def upload_replace_dataset(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Overwrite each workspace's dataset on every valid upload, reject invalid uploads, and return the status."""
    datasets = WorkspaceDatasets(
        spark,
        resolve_output_dir(spark, out, "workspaces"),
        read_upload_rules(spark, data_dir),
    )
    datasets.apply(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "upload_lines"),
    )
    return datasets.status()


def upload_to_insights(
    spark: SparkSession,
    data_dir: str,
    *,
    assumed: Assumptions = Assumptions(),
    out: str | None = None,
) -> DataFrame:
    """Write each upload's insight cards, including signals and bullets, and return their key metrics."""
    rules = read_upload_rules(spark, data_dir)
    cards = build_cards_with_evidence(
        _load_upload_population(spark, data_dir, rules),
        rules.funnel,
        assumed,
        UPLOAD_SCOPE,
    )
    published_cards = publish(
        cards, resolve_output_dir(spark, out, "upload-insights"), "insights"
    )
    return published_cards.select(
        "upload_id", *CARD_COLUMNS, "priority", "expected_gmv"
    ).drop("confidence")


def upload_to_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    assumed: Assumptions = Assumptions(),
    out: str | None = None,
) -> DataFrame:
    """Write each upload's funnel, trend, spike, alert and summary tables, and return the summary metrics.

    `assumed` specifies the order value, target, industry benchmark and spike threshold.
    """
    rules = read_upload_rules(spark, data_dir)
    tables = build_dashboard_tables(
        _load_upload_population(spark, data_dir, rules),
        rules.funnel,
        assumed,
        UPLOAD_SCOPE,
    )
    return publish_all(tables, resolve_output_dir(spark, out, "upload-dashboards"))[
        "summary"
    ].drop("insight")


def dashboard_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog_dir: str | None = None,
    assumed: Assumptions = Assumptions(),
    out: str | None = None,
) -> DataFrame:
    """Ingest a directory of raw CSV files, write all dashboard tables for each file, and return the summaries.

    `data_dir` contains the CSV files. They are parsed with the default funnel steps and header aliases, or those in
    `catalog_dir` if given. The `uploads` output table has each file's line counts, and an `error` if it was rejected.
    """
    rules = read_upload_rules(spark, catalog_dir) if catalog_dir else UploadRules()
    csv_files = CsvFiles(spark, data_dir)
    files, lines = build_upload_tables(csv_files)
    classified_lines = rules.classify(lines)
    out = resolve_output_dir(spark, out, "file-dashboards")
    ingestion_tables = {
        "accepted": uploads.get_accepted_rows(classified_lines),
        "quarantine": uploads.get_rejected_lines(classified_lines),
        "quarantine_overflow": read_overflow_pieces(csv_files),
        "uploads": with_rejection_errors(
            uploads.build_ingestion_report(files, classified_lines)
        ),
    }
    ingestion_tables = publish_all(ingestion_tables, out)
    merchants = uploads.to_upload_population(ingestion_tables["accepted"])
    weekly_counts = materialize(
        compute_weekly_counts(merchants, rules.funnel, UPLOAD_SCOPE)
    )
    dashboard_tables = {
        **build_dashboard_tables(
            merchants, rules.funnel, assumed, UPLOAD_SCOPE, weekly_counts
        ),
        **build_detail_tables(
            merchants, rules.funnel, assumed, UPLOAD_SCOPE, weekly_counts
        ),
    }
    summaries = (
        publish_all(dashboard_tables, out)["summary"]
        .drop("n")
        .withColumnRenamed("insight", "sentence")
    )
    line_counts = ingestion_tables["uploads"].selectExpr(
        "upload_id", "file_name", "lines_used AS n", "lines_skipped"
    )
    return line_counts.join(summaries, "upload_id", "left")


def csv_inferred_load(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = MIN_TYPE_MATCH_SHARE,
    out: str | None = None,
) -> DataFrame:
    """Load CSV files with schema inference, quarantine type mismatches, and return a per-column report.

    `data_dir` contains the CSV files. A column is assigned a type if at least `min_share` of its non-empty values match.
    Pass `out` to `cohort_analysis_from_csv` as `loaded` to analyze wide exports that were loaded this way.
    """
    return (
        InferredLoad(spark, resolve_output_dir(spark, out, "inferred"))
        .load(data_dir, min_share)
        .drop("upload_id")
    )


def upload_common_schema(
    spark: SparkSession, data_dir: str, *, min_share: float = MIN_TYPE_MATCH_SHARE
) -> DataFrame:
    """Merge the inferred schemas of each workspace's uploads into a common schema, and report type conflicts."""
    upload_workspaces = read_table(spark, data_dir, "uploads").select(
        "upload_id", "workspace_id"
    )
    return infer_common_schema(
        _load_inferred_columns(spark, data_dir, min_share).join(
            upload_workspaces, "upload_id"
        ),
        "workspace_id",
    )


def upload_schema_drift(
    spark: SparkSession, data_dir: str, *, min_share: float = MIN_TYPE_MATCH_SHARE
) -> DataFrame:
    """List each upload's added columns, removed columns and type changes relative to the workspace's previous upload."""
    inferred_columns = spill(_load_inferred_columns(spark, data_dir, min_share))
    return detect_schema_drift(
        inferred_columns,
        read_table(spark, data_dir, "uploads"),
        read_aliases(spark, data_dir),
    )


def upload_checked_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    min_used_pct: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Overwrite a dataset with uploaded rows, counting them in the same pass, unless too few rows are valid.

    Reads the file or directory `csv` if given, otherwise all `upload_lines`. A rejected upload is reported in `error`
    and leaves the previous `dataset` unchanged.
    """
    lines = (
        read_upload_files(spark, csv)[1]
        if csv
        else read_table(spark, data_dir, "upload_lines")
    )
    return publish_if_usable(
        lines,
        read_upload_rules(spark, data_dir),
        resolve_output_dir(spark, out, "dataset"),
        min_used_pct,
    )


def _load_upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_fields(
        read_table(spark, data_dir, "upload_lines"), read_aliases(spark, data_dir)
    )


def _load_inferred_columns(
    spark: SparkSession, data_dir: str, min_share: float
) -> DataFrame:
    lines = read_table(spark, data_dir, "upload_lines")
    headers = materialize(parse_file_headers(lines))
    return infer_column_types(parse_data_records(lines, headers), headers, min_share)


def _load_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.classify_lines(
        _load_upload_fields(spark, data_dir), read_funnel(spark, data_dir)
    )


def _load_upload_population(
    spark: SparkSession, data_dir: str, rules: UploadRules
) -> DataFrame:
    classified_lines = rules.classify(read_table(spark, data_dir, "upload_lines"))
    return uploads.to_upload_population(uploads.get_accepted_rows(classified_lines))
