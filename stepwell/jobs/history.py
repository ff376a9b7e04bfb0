"""History of the weekly Monday runs. Call `catch_up` from any scheduler to process all pending runs."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stepwell.functions.columns import map_lookup
from stepwell.funnel import Funnel
from stepwell.operators.insights import ANALYSIS_COLUMNS, analyze_cohorts
from stepwell.operators.population import OUTCOME_COLUMNS, to_population, preaggregate
from stepwell.operators.progress import mondays_between, compute_progress_by_run
from stepwell.settings import LOOKBACK_WEEKS, Profile
from stepwell.sources.batches import BatchTable, resolve_published_path, publish
from stepwell.sources.files import read_files
from stepwell.workspace import materialize

INSIGHT_SCHEMA = (
    "channel string, n bigint, activation_rate double, biggest_drop_step string, drop_percentage double, "
    "evidence_tier string, median_days_to_activate double"
)

# A backfill scans the event log once per quarter of runs, which also caps the work lost to an interruption.
RUNS_PER_SCAN = 13


class RunHistory:
    """Stores each run's insights as one batch, using the run date (yyyymmdd) as the batch id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        funnel: Funnel,
        weeks: int = LOOKBACK_WEEKS,
    ) -> None:
        self._funnel, self._weeks = funnel, weeks
        self._runs = BatchTable(
            spark, f"{path}/runs", f"run_date date, {INSIGHT_SCHEMA}"
        )

    def catch_up(
        self, events: DataFrame, start_date: dt.date, end_date: dt.date
    ) -> list[dt.date]:
        """Backfill the pending runs from `start_date` through `end_date`, and return their dates."""
        completed_ids = self._runs.batch_ids()
        pending_dates = [
            run_date
            for run_date in mondays_between(start_date, end_date)
            if run_id(run_date) not in completed_ids
        ]
        for offset in range(0, len(pending_dates), RUNS_PER_SCAN):
            self.run(events, pending_dates[offset : offset + RUNS_PER_SCAN])
        return pending_dates

    def run(self, events: DataFrame, run_dates: Sequence[dt.date]) -> None:
        """Execute the given runs, overwriting any previous results for those dates. Other runs are unaffected."""
        analysis = run_analysis(events, self._funnel, run_dates, self._weeks)
        store_runs(
            self._runs, run_dates, analysis.select("run_date", *ANALYSIS_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the insights from all completed runs."""
        return self._runs.read()


def run_analysis(
    events: DataFrame,
    funnel: Funnel,
    run_dates: Sequence[dt.date],
    weeks: int = LOOKBACK_WEEKS,
) -> DataFrame:
    """Compute the cohort analysis for each Monday run, using only the events available as of that run."""
    population = to_population(
        compute_progress_by_run(events, funnel, run_dates, weeks), Profile.BATCH
    )
    cube = materialize(
        preaggregate(population, "run_date", "channel", "week", *OUTCOME_COLUMNS)
    )
    return analyze_cohorts(cube, funnel, ["run_date"])


def publish_run(
    events: DataFrame, funnel: Funnel, run_date: dt.date, output_dir: str
) -> DataFrame:
    """Publish one run's `insights` as CSV, and read them back through the table's pointer file."""
    spark = events.sparkSession
    publish(
        run_analysis(events, funnel, [run_date]).select(*ANALYSIS_COLUMNS),
        output_dir,
        "insights",
        "csv",
    )
    # The channel is never null, so a null read back from CSV was originally an empty string.
    return read_files(
        spark,
        resolve_published_path(spark, output_dir, "insights"),
        INSIGHT_SCHEMA,
        "csv",
    ).fillna("", ["channel"])


def store_runs(table: BatchTable, run_dates: Sequence[dt.date], df: DataFrame) -> None:
    """Write one batch per `run_date`, overwriting any existing batch for that date. A run may have no rows."""
    batch_ids = {run_date: run_id(run_date) for run_date in run_dates}
    table.put(
        batch_ids.values(), df.withColumn("batch_id", map_lookup(batch_ids, "run_date"))
    )


def run_id(run_date: dt.date) -> int:
    return int(f"{run_date:%Y%m%d}")
