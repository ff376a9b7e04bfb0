"""Weekly batch plans that build progress, insights, the report and the KPI page from the event log or a CSV export.

The `index` parameter is a directory that stores the time range of each event log file. Plans use it to skip files
that do not overlap the lookback window.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.jobs.dashboards import publish_ranked_dashboard
from stepwell.jobs.explanations import ExplanationStore
from stepwell.jobs.exports import load_exports
from stepwell.jobs.history import RunHistory, publish_run
from stepwell.jobs.indexed_extract import extract_by_index
from stepwell.jobs.inferred_load import InferredLoad
from stepwell.jobs.lookback_table import LookbackTable
from stepwell.jobs.progress_table import ProgressTable
from stepwell.jobs.reports import publish_report, refresh_kpi_page, run_cohort_analysis
from stepwell.models.generators import ChatModel
from stepwell.operators.insights import ANALYSIS_COLUMNS, diff_insights
from stepwell.operators.population import OUTCOME_COLUMNS, with_unit_weight
from stepwell.operators.progress import (
    compute_merchant_progress,
    compute_merchant_progress_encoded,
    mondays_between,
    compute_progress_by_run,
)
from stepwell.operators.prompts import build_cohort_prompts, explain
from stepwell.operators.quality import find_export_check_failures
from stepwell.operators.replies import get_channel_explanations
from stepwell.operators.trends import compute_restatements
from stepwell.plans.inputs import (
    FIRST_RUN_DATE,
    RUN_DATE,
    read_events_and_funnel,
    read_export_population,
    resolve_output_dir,
)
from stepwell.settings import LOOKBACK_WEEKS, Assumptions
from stepwell.sources.batches import BatchTable, publish, published_path
from stepwell.sources.catalogs import read_funnel
from stepwell.sources.csv_files import SOURCE_FILE, read_csv
from stepwell.sources.events import EventSource
from stepwell.sources.file_index import EventFileIndex
from stepwell.sources.tables import (
    EVENTS_SCHEMA,
    EXPORT_SCHEMA,
    EXPORT_REQUIRED_COLUMNS,
    read_table,
    table_path,
)
from stepwell.streaming.archive import EventArchive

# Compress JSON because it repeats field names on every line. Gzip is not splittable, so keep the files small.
DELIVERY_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}


def progress_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    location: str | None = None,
    index: str | None = None,
    run_date: dt.date = RUN_DATE,
    weeks: int = LOOKBACK_WEEKS,
    out: str | None = None,
) -> DataFrame:
    """Aggregate the events in the lookback window to one row per merchant and publish the progress table."""
    events = _read_recent_events(
        spark, data_dir, source, location, index, run_date, weeks
    )
    progress = compute_merchant_progress(events, read_funnel(spark, data_dir))
    return publish(progress, resolve_output_dir(spark, out, "extract"), "progress")


def progress_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    location: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Rebuild the progress table from the full event history without sorting the events."""
    events = EventSource.choose(
        table_path(data_dir, "onboarding_events"), source, location
    ).read(spark)
    progress = compute_merchant_progress_encoded(events, read_funnel(spark, data_dir))
    return publish(progress, resolve_output_dir(spark, out, "rebuild"), "progress")


def event_log_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run_date: dt.date = RUN_DATE,
    weeks: int = LOOKBACK_WEEKS,
    out: str | None = None,
) -> DataFrame:
    """Index each event log file's time range, extract progress from the required files, and return a file report.

    `location` is a directory of Parquet files and defaults to the event log in `data_dir`. Subsequent runs with the
    same `out` index only new and modified files, regardless of run date.
    """
    funnel = read_funnel(spark, data_dir)
    out = resolve_output_dir(spark, out, "indexed-extract")
    index = EventFileIndex(
        spark,
        f"{out}/file_index",
        location or table_path(data_dir, "onboarding_events"),
        funnel,
    )
    index.refresh()
    return extract_by_index(index, funnel, run_date - dt.timedelta(weeks=weeks), out)


def cohort_analysis_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    loaded: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Analyse a wide CSV export by channel, and write the insights and the spike list.

    Reads the file or directory `csv`, writing unparseable cells to `quarantine`, or the output of `csv_inferred_load`
    in `loaded`. If neither is given, the merchant export in `data_dir` is written as CSV and that copy is analysed.
    """
    out = resolve_output_dir(spark, out, "csv-analysis")
    if csv:
        progress = load_exports(spark, csv, out)
    elif loaded:
        progress = InferredLoad(spark, loaded).select(
            EXPORT_SCHEMA, EXPORT_REQUIRED_COLUMNS
        )
    else:
        progress = publish(
            read_table(spark, data_dir, "merchant_export"),
            out,
            "merchant_export",
            "csv",
        )
    return run_cohort_analysis(
        progress, read_funnel(spark, data_dir), out
    ).insights.select(*ANALYSIS_COLUMNS)


def cohort_analysis_from_events(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    location: str | None = None,
    index: str | None = None,
    run_date: dt.date = RUN_DATE,
    weeks: int = LOOKBACK_WEEKS,
    out: str | None = None,
) -> DataFrame:
    """Analyse the events in the lookback window by channel, and write the insights and the spike list."""
    events = _read_recent_events(
        spark, data_dir, source, location, index, run_date, weeks
    )
    funnel = read_funnel(spark, data_dir)
    analysis = run_cohort_analysis(
        compute_merchant_progress(events, funnel),
        funnel,
        resolve_output_dir(spark, out, "analysis"),
    )
    return analysis.insights.select(*ANALYSIS_COLUMNS)


def weekly_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    location: str | None = None,
    index: str | None = None,
    run_date: dt.date = RUN_DATE,
    weeks: int = LOOKBACK_WEEKS,
    csv: str | None = None,
    generate: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Run the weekly pipeline end to end: load, analyse, attach explanations and write the report rows.

    `csv` is the path of a wide export to use instead of the event log. Explanations come from the recorded model
    replies unless `generate` is set, in which case the configured model generates new ones.
    """
    model = ChatModel.from_environment() if generate else None
    funnel = read_funnel(spark, data_dir)
    out = resolve_output_dir(spark, out, "weekly-report")
    if csv:
        progress = load_exports(spark, csv, out)
    else:
        events = _read_recent_events(
            spark, data_dir, source, location, index, run_date, weeks
        )
        progress = compute_merchant_progress(events, funnel)
    analysis = run_cohort_analysis(progress, funnel, out)
    if model:
        explanations = explain(build_cohort_prompts(analysis.insights, funnel), model)
    else:
        explanations = get_channel_explanations(
            read_table(spark, data_dir, "model_replies")
        )
    return publish_report(analysis, explanations, out)


def scheduled_weekly_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first: dt.date = FIRST_RUN_DATE,
    last: dt.date = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Backfill incomplete Monday runs in a date range, using events known as of each run, and return the history."""
    history = RunHistory(
        spark,
        resolve_output_dir(spark, out, "run-history"),
        read_funnel(spark, data_dir),
    )
    history.catch_up(read_table(spark, data_dir, "onboarding_events"), first, last)
    return history.read().filter(F.col("run_date").between(first, last))


def insights_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Publish the previous Monday's insights, replace them with this Monday's, and return the diff.

    Readers locate the current CSV files through the pointer file `<out>/insights/CURRENT`. A weekly schedule only needs
    `insights_publish`.
    """
    out = resolve_output_dir(spark, out, "insights")
    previous = insights_publish(
        spark, data_dir, run_date=run_date - dt.timedelta(weeks=1), out=out
    )
    return diff_insights(
        previous, insights_publish(spark, data_dir, run_date=run_date, out=out)
    )


def insights_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Replace the published insights with those of one Monday run, and read back the published result."""
    return publish_run(
        *read_events_and_funnel(spark, data_dir),
        run_date,
        resolve_output_dir(spark, out, "insights"),
    )


def event_csv_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str,
    run_date: dt.date = RUN_DATE,
    weeks: int = LOOKBACK_WEEKS,
    assumed: Assumptions = Assumptions(),
    out: str | None = None,
) -> DataFrame:
    """Convert the seven-column event log in directory `csv` to a progress CSV and build the ranked dashboard from it."""
    funnel = read_funnel(spark, data_dir)
    out = resolve_output_dir(spark, out, "event-dashboard")
    events = EventSource("csv", csv).read(
        spark, since=run_date - dt.timedelta(weeks=weeks)
    )
    publish(compute_merchant_progress(events, funnel), out, "progress", "csv")
    progress = read_csv(
        spark,
        published_path(spark, out, "progress"),
        EXPORT_SCHEMA,
        EXPORT_REQUIRED_COLUMNS,
    )
    return publish_ranked_dashboard(progress, funnel, assumed, out)


def export_folder_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load wide CSV exports with any column order or count into a single typed progress table.

    `data_dir` contains the CSV files directly. `source_name` is the prefix of each row's file name: "export",
    "extract", or otherwise its first word. Unparseable cells are set to null and recorded in `quarantine`.
    """
    out = resolve_output_dir(spark, out, "exports")
    exports = load_exports(spark, data_dir, out)
    source_name = F.regexp_extract(SOURCE_FILE, r"\A(export|extract|\p{L}*)", 1).alias(
        "source_name"
    )
    return publish(exports.select(source_name, "*").drop(SOURCE_FILE), out, "progress")


def cohort_restatements(
    spark: SparkSession,
    data_dir: str,
    *,
    first: dt.date = FIRST_RUN_DATE,
    last: dt.date = RUN_DATE,
) -> DataFrame:
    """Report how late-arriving events and the sliding lookback window change cohort counts between Monday runs."""
    return compute_restatements(
        with_unit_weight(
            compute_progress_by_run(
                *read_events_and_funnel(spark, data_dir), mondays_between(first, last)
            )
        )
    )


def kpi_page_refresh(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Refresh the stored explanations and all KPI page tables, and return the headline metrics."""
    out = resolve_output_dir(spark, out, "kpi-page")
    store = ExplanationStore(spark, f"{out}/explanation_store")
    store.merge(read_table(spark, data_dir, "model_replies"))
    export = read_table(spark, data_dir, "merchant_export")
    return refresh_kpi_page(export, store.read(), read_funnel(spark, data_dir), out)


def progress_weekly_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    received_before: dt.date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Upsert the events received each week into the progress table, and return the change log.

    Subsequent runs read only new files and reprocess the weeks they affect, so old files can safely expire.
    If `received_before` is set, weeks that had not ended by that date are deferred to a later run.
    """
    table = ProgressTable(
        spark,
        resolve_output_dir(spark, out, "progress-table"),
        read_funnel(spark, data_dir),
    )
    table.merge_files(table_path(data_dir, "onboarding_events"), received_before)
    return table.weekly_log()


def progress_lookback_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run_date: dt.date = RUN_DATE,
    weeks: int = LOOKBACK_WEEKS,
    out: str | None = None,
) -> DataFrame:
    """Aggregate new event log files into weekly slices, and use them to publish progress as of a Monday run.

    `location` is a directory of Parquet files and defaults to the event log in `data_dir`. Subsequent runs with the
    same `out` never reread an event, regardless of run date or lookback window.
    """
    out = resolve_output_dir(spark, out, "lookback-table")
    table = LookbackTable(spark, out, read_funnel(spark, data_dir))
    table.take_new_files(location or table_path(data_dir, "onboarding_events"))
    return publish(table.progress(run_date, weeks), out, "progress")


def event_archive_load(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Deduplicate and load JSON Lines deliveries into the event archive, and return daily data quality metrics.

    If `inbox` is not set, the event log in `data_dir` is written as gzipped JSON Lines, once per archive, and loaded.
    """
    out = resolve_output_dir(spark, out, "archive")
    archive = EventArchive(spark, out)
    if not inbox:
        deliveries = BatchTable(
            spark, f"{out}/deliveries", EVENTS_SCHEMA, "json", DELIVERY_WRITE_OPTIONS
        )
        deliveries.commit(0, read_table(spark, data_dir, "onboarding_events"))
        inbox = deliveries.folders()[0]
    archive.load(inbox)
    return archive.quality(read_funnel(spark, data_dir))


def progress_cube(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write merchant counts grouped by all attributes, so dashboard metrics can be computed without the raw rows.

    With `week_start` renamed to `week`, the table is a valid population for any cohort operator.
    """
    cube = read_export_population(
        spark,
        data_dir,
        "week",
        "device",
        "business_type",
        "seller_type",
        *OUTCOME_COLUMNS,
    )
    return publish(
        cube.withColumnRenamed("week", "week_start"),
        resolve_output_dir(spark, out, "cube"),
        "progress_cube",
    )


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the merchants whose export rows are incomplete, duplicated or inconsistent."""
    return find_export_check_failures(
        read_table(spark, data_dir, "merchant_export"), read_funnel(spark, data_dir)
    )


def _read_recent_events(
    spark: SparkSession,
    data_dir: str,
    source: str | None,
    location: str | None,
    index: str | None,
    run_date: dt.date,
    weeks: int,
) -> DataFrame:
    event_source = EventSource.choose(
        table_path(data_dir, "onboarding_events"), source, location
    )
    since = run_date - dt.timedelta(weeks=weeks)
    if not index:
        return event_source.read(spark, since)
    file_index = EventFileIndex(
        spark,
        index,
        event_source.location,
        read_funnel(spark, data_dir),
        event_source.kind,
    )
    file_index.refresh()
    return file_index.step_events(since)
