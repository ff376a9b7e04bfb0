"""Read raw CSV files into the `uploads` and `upload_lines` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.sources.csv_files import CsvFiles, file_id


def read_upload_files(
    spark: SparkSession, path: str, workspace_id: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run `build_upload_tables` on the CSV files at `path`, which may be a file, directory or glob."""
    return build_upload_tables(CsvFiles(spark, path), workspace_id)


def build_upload_tables(
    files: CsvFiles, workspace_id: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Build the `uploads` and `upload_lines` tables from the files.

    `line_no` is the physical line on which a record starts, as shown in an editor. An unclosed quote turns the rest of
    its file into one malformed record; if it is long, `read_overflow_pieces` returns the remaining text. An empty file
    yields an upload with no lines and no timestamp.
    """
    workspace_col = F.lit(workspace_id).cast("bigint").alias("workspace_id")
    uploads = files.listing().select(
        "upload_id", workspace_col, "file_name", "uploaded_ts"
    )
    return uploads, _select_record_pieces(files.records).filter("piece = 0").drop(
        "piece"
    )


def read_leading_lines(files: CsvFiles) -> DataFrame:
    """Return each file's `upload_lines` up to and including the first non-blank one. The header is among them."""
    return (
        _select_record_pieces(files.records.filter("is_leading"))
        .filter("piece = 0")
        .drop("piece")
    )


def read_overflow_pieces(files: CsvFiles) -> DataFrame:
    """Return the remaining text of records with an unclosed quote, to be read in `piece` order."""
    return _select_record_pieces(files.records).filter("piece > 0")


def _select_record_pieces(records: DataFrame) -> DataFrame:
    return records.select(
        file_id("path"), "line_no", "piece", F.col("text").alias("line_text")
    )
