"""Shared plan helpers: input readers, output directory resolution and the default reporting period."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from stepwell.funnel import Funnel
from stepwell.jobs.uploads import UploadRules
from stepwell.operators.population import to_population, preaggregate
from stepwell.settings import Profile
from stepwell.sources.catalogs import read_aliases, read_funnel
from stepwell.sources.tables import read_table
from stepwell.workspace import new_scratch_path

# Default report date (a Monday), and the first run date of the quarter of weekly runs ending on that date.
RUN_DATE = dt.date(2026, 3, 23)
FIRST_RUN_DATE = RUN_DATE - dt.timedelta(weeks=12)

log = logging.getLogger(__name__)


def read_export_population(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    profile: Profile = Profile.DASHBOARD
) -> DataFrame:
    """Read the merchant export as a population DataFrame.

    Pass `columns` if the plan uses the result more than once. It is then pre-aggregated by channel and those columns,
    so the plan's branches reuse a single scan and shuffle.
    """
    population = to_population(read_table(spark, data_dir, "merchant_export"), profile)
    return preaggregate(population, "channel", *columns) if columns else population


def read_events_and_funnel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Funnel]:
    return read_table(spark, data_dir, "onboarding_events"), read_funnel(
        spark, data_dir
    )


def read_upload_rules(spark: SparkSession, data_dir: str) -> UploadRules:
    return UploadRules(read_funnel(spark, data_dir), read_aliases(spark, data_dir))


def resolve_output_dir(spark: SparkSession, out: str | None, label: str) -> str:
    output_dir = out or new_scratch_path(spark, label)
    log.info("Writing %s to %s", label, output_dir)
    return output_dir
