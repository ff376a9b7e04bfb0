"""Load CSV files with schema inference and read them back as typed tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from stepwell.operators.column_types import (
    MIN_TYPE_MATCH_SHARE,
    TYPE_PARSERS,
    SPARK_TYPES,
    parse_data_records,
    parse_file_headers,
    infer_column_types,
    cast_records,
)
from stepwell.operators.schemas import infer_common_schema
from stepwell.operators.uploads import join_uploads
from stepwell.sources.batches import publish, publish_all, published_path
from stepwell.sources.catalogs import collect_catalog_rows
from stepwell.sources.csv_files import CsvFiles, try_cast_cell
from stepwell.sources.upload_files import (
    build_upload_tables,
    read_leading_lines,
    read_overflow_pieces,
)
from stepwell.workspace import materialize


class InferredLoad:
    """Manages the tables from the latest load under `path`. Each table identifies files by `upload_id`.

    - `files`: each file's name, with an `error` if it has no valid header.
    - `columns`: the output of `infer_column_types`.
    - `records`: the output of `cast_records`.
    - `quarantine`: malformed records and cells that failed to cast, with `line_no`, `reason` and `raw_text`. Cells also
      have a `column_no`. A very long record with an unclosed quote is split across several rows, ordered by `piece`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def load(self, source: str, min_share: float = MIN_TYPE_MATCH_SHARE) -> DataFrame:
        """Overwrite the tables from `source` (a file, directory or glob). Return `columns` with the file names."""
        csv_files = CsvFiles(self._spark, source)
        uploads, lines = build_upload_tables(csv_files)
        file_names = uploads.select("upload_id", "file_name")
        headers = materialize(parse_file_headers(read_leading_lines(csv_files)))
        records = parse_data_records(lines, headers)
        columns = materialize(infer_column_types(records, headers, min_share))
        typed_records = publish(cast_records(records, columns), self._path, "records")

        invalid_cells = typed_records.select(
            "upload_id", "line_no", F.inline("misfits")
        )
        overflow = read_overflow_pieces(csv_files).withColumn(
            "reason", F.lit("broken_quoting")
        )
        overflow = join_uploads(
            overflow, headers.filter("names IS NOT NULL").select("upload_id")
        )
        bad_records = (
            records.filter("reason IS NOT NULL")
            .drop("cells")
            .withColumn("piece", F.expr("0L"))
            .unionByName(overflow)
        )
        error_expr = """CASE WHEN header_no IS NULL THEN 'The file has no header.'
                        WHEN names IS NULL THEN 'The quoting of the header is broken.' END AS error"""
        tables = {
            "files": file_names.join(headers, "upload_id", "left").selectExpr(
                "upload_id", "file_name", error_expr
            ),
            "columns": file_names.join(columns, "upload_id"),
            "quarantine": invalid_cells.unionByName(
                bad_records.withColumnRenamed("line_text", "raw_text"),
                allowMissingColumns=True,
            ),
        }
        return publish_all(tables, self._path)["columns"]

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(published_path(self._spark, self._path, name))

    def file(self, file_name: str) -> DataFrame:
        """Return one file's loaded records, using its header names and inferred types."""
        columns = collect_catalog_rows(
            self.table("columns")
            .filter(F.col("file_name") == file_name)
            .orderBy("column_no")
        )
        if len({column.upload_id for column in columns}) != 1:
            raise ValueError(
                f"The load at {self._path} has not exactly one usable file named {file_name}"
            )
        select_exprs = (
            F.col("cells")[index][row.column_type].alias(row.column_name)
            for index, row in enumerate(columns)
        )
        return (
            self.table("records")
            .filter(F.col("upload_id") == columns[0].upload_id)
            .select(*select_exprs)
        )

    def select(self, schema: str, required: Collection[str] | None = None) -> DataFrame:
        """Return the loaded records from all files as one table, matching columns to `schema` by name.

        For duplicate column names, the last one is used. Values that cannot be cast losslessly become null. A column
        missing from a file is also null, unless it is `required` (all are by default), which raises a ValueError.
        """
        target_schema = StructType.fromDDL(schema)
        return self._by_name(
            self.table("columns"),
            target_schema,
            target_schema.names if required is None else required,
        )

    def merged(self) -> DataFrame:
        """Return the loaded records from all files as one table, with the schema from `infer_common_schema`.

        Column names are lowercased, and columns missing from a file are null. In columns widened to string, numbers use
        Spark's formatting. Raises an error if there are more than `MAX_CATALOG_ROWS` distinct column names.
        """
        columns = self.table("columns").withColumn(
            "column_name", F.lower("column_name")
        )
        schema_rows = collect_catalog_rows(
            infer_common_schema(columns).orderBy("first_column_no", "column_name")
        )
        target_schema = StructType(
            [
                StructField(row.column_name, SPARK_TYPES[row.column_type])
                for row in schema_rows
            ]
        )
        return self._by_name(columns, target_schema, required=())

    def _by_name(
        self, columns: DataFrame, target_schema: StructType, required: Collection[str]
    ) -> DataFrame:
        positions = (
            F.max(F.when(F.col("column_name") == name, F.col("column_no") - 1))
            for name in target_schema.names
        )
        layouts = columns.groupBy("upload_id", "file_name")
        required_names = F.lit(list(required)).cast("array<string>")
        missing_names = F.array_except(
            required_names, F.collect_set("column_name")
        ).alias("missing")
        layouts = materialize(
            layouts.agg(F.array(*positions).alias("places"), missing_names)
        )
        if (
            invalid_file := layouts.filter("size(missing) > 0")
            .orderBy("file_name")
            .first()
        ):
            raise ValueError(
                f"The header of {invalid_file.file_name} lacks {', '.join(invalid_file.missing)}"
            )
        records = join_uploads(
            self.table("records"), layouts.select("upload_id", "places")
        )
        cells = (
            (F.get("cells", F.col("places")[index]), field)
            for index, field in enumerate(target_schema)
        )
        return records.select(
            *(
                _cast_cell(cell, field.dataType).alias(field.name)
                for cell, field in cells
            )
        )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type` via string, since a column's inferred type can differ between files."""
    return try_cast_cell(
        F.coalesce(*(cell[name].cast("string") for name in TYPE_PARSERS)), data_type
    )
