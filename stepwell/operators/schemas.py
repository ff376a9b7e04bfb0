"""Merge the inferred schemas of many files and detect schema drift between uploads.

`columns` is the output of `infer_column_types`. Columns are matched by lowercased name, regardless of position. If a
file has duplicate column names the last one is used, and unnamed columns are ignored. A column with no values is
untyped: it neither widens the common type nor counts as retyped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwell.functions.columns import map_lookup
from stepwell.operators.column_types import TYPE_PARSERS

# At or above this magnitude, a double cannot distinguish consecutive integers.
DOUBLE_PRECISION_LIMIT = 2**53

CELL_COUNT_COLUMNS = ("n_values", "n_null", "n_misfits")


def infer_common_schema(columns: DataFrame, *scope: str) -> DataFrame:
    """Infer the narrowest `column_type` that fits all files, per `scope` and column name, with file counts by type.

    A mix of integers and decimals widens to decimal, unless that would lose precision. Any other mix becomes text.
    """
    common_type_sql = """CASE WHEN text_files > 0 OR (date_files > 0) = (integer_files + decimal_files > 0) THEN 'text'
                   WHEN date_files > 0 THEN 'date'
                   WHEN decimal_files = 0 THEN 'integer'
                   WHEN inexact_files > 0 THEN 'text'
                   ELSE 'decimal' END"""
    loses_precision_sql = f"column_type = 'integer' AND greatest(-min_number, max_number) >= {DOUBLE_PRECISION_LIMIT}"
    grouped = _deduplicate_column_names(columns, *scope).groupBy(*scope, "column_name")
    type_counts = grouped.agg(
        F.min("column_no").alias("first_column_no"),
        F.count("*").alias("n_files"),
        *(
            F.count_if(F.col("column_type") == name).alias(f"{name}_files")
            for name in TYPE_PARSERS
        ),
        F.count_if(F.expr(loses_precision_sql)).alias("inexact_files"),
        *(F.sum(name).alias(name) for name in CELL_COUNT_COLUMNS),
    )
    return type_counts.withColumn("column_type", F.expr(common_type_sql)).drop(
        "inexact_files"
    )


def detect_schema_drift(
    columns: DataFrame, uploads: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the columns each upload `added`, `removed` or `retyped` relative to its workspace's previous upload.

    Uploads are ordered by time and then ID, and those without a usable header are skipped. A change is `breaking`
    for readers of the previous schema if the column was removed or the old type cannot represent the new one.
    `field_name` is the dashboard field that `aliases` maps the column to, if any.
    """
    upload_pairs = _with_previous_upload(
        uploads.join(columns, "upload_id", "semi")
    ).filter("previous_id IS NOT NULL")
    unique_columns = _deduplicate_column_names(columns)
    old_columns = unique_columns.selectExpr(
        "upload_id AS previous_id",
        "column_name",
        "column_type AS old_type",
        "true AS was_there",
    )
    new_columns = unique_columns.selectExpr(
        "upload_id", "column_name", "column_type AS new_type", "true AS is_there"
    )
    join_keys = [*upload_pairs.columns, "column_name"]
    change_sql = """CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed'
                     WHEN old_type != new_type THEN 'retyped' END"""
    is_compatible_sql = (
        "old_type = 'text' OR (old_type = 'decimal' AND new_type = 'integer')"
    )
    field_by_alias = {name: field for field, names in aliases.items() for name in names}
    return (
        upload_pairs.join(old_columns, "previous_id")
        .join(upload_pairs.join(new_columns, "upload_id"), join_keys, "full")
        .withColumns(
            {
                "change": F.expr(change_sql),
                "field_name": map_lookup(field_by_alias, "column_name"),
            }
        )
        .filter("change IS NOT NULL")
        .withColumn(
            "breaking",
            F.expr(
                f"change = 'removed' OR (change = 'retyped' AND NOT ({is_compatible_sql}))"
            ),
        )
        .select(*join_keys, "field_name", "change", "old_type", "new_type", "breaking")
    )


def _deduplicate_column_names(columns: DataFrame, *scope: str) -> DataFrame:
    observed_type = F.expr("if(n_values > 0, column_type, NULL) AS column_type")
    column_stats = F.struct(
        "column_no", observed_type, *CELL_COUNT_COLUMNS, "min_number", "max_number"
    )
    grouped = columns.filter("column_name != ''").groupBy(
        *scope, "upload_id", F.lower("column_name").alias("column_name")
    )
    return grouped.agg(F.max(column_stats).alias("last")).select(
        *scope, "upload_id", "column_name", "last.*"
    )


def _with_previous_upload(uploads: DataFrame) -> DataFrame:
    """Find each upload's `previous_id`. Windowing by day limits skew: the workspace-wide window gets one row per day."""
    day_keys = ["workspace_id", "day"]
    order_cols = ["uploaded_ts", "upload_id"]
    uploads_with_day = uploads.withColumn("day", F.col("uploaded_ts").cast("date"))
    daily_last_ids = uploads_with_day.groupBy(*day_keys).agg(
        F.max(F.struct(*order_cols))["upload_id"].alias("last_id")
    )
    lagged_last_ids = daily_last_ids.withColumn(
        "last_id",
        F.lag("last_id").over(Window.partitionBy("workspace_id").orderBy("day")),
    )
    previous_id = F.coalesce(
        F.lag("upload_id").over(Window.partitionBy(*day_keys).orderBy(*order_cols)),
        "last_id",
    )
    return uploads_with_day.join(lagged_last_ids, day_keys).select(
        "workspace_id", "upload_id", previous_id.alias("previous_id")
    )
