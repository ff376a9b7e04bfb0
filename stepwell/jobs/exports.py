"""Ingest wide-format merchant exports produced by other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.sources.batches import publish
from stepwell.sources.csv_files import PARSE_ERRORS, SOURCE_FILE, read_csv
from stepwell.sources.tables import EXPORT_SCHEMA, EXPORT_REQUIRED_COLUMNS
from stepwell.workspace import spill


def load_exports(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Load all records from the CSV exports at `source`, with their `SOURCE_FILE`. Invalid values never drop a row.

    A cell that cannot be parsed as its column's type becomes null and is published to `quarantine` with its raw text.
    Records with too few or too many cells are also published there.
    """
    exports_df = spill(
        read_csv(
            spark, source, EXPORT_SCHEMA, EXPORT_REQUIRED_COLUMNS, keep_misfits=True
        )
    )
    publish(
        exports_df.select(SOURCE_FILE, "user_id", F.inline(PARSE_ERRORS)),
        output_dir,
        "quarantine",
    )
    return exports_df.drop(PARSE_ERRORS)
