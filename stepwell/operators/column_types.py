"""Infer a separate schema for each of many CSV files at once, using every record.

Spark's built-in inference gives all files one schema, falls back to string on a single malformed cell, and treats 4.0
as a decimal. This module instead counts the cells that parse as each type. It only aggregates counts, minimums and
maximums, so a task shuffles one row per column regardless of file size. `lines` arguments are `upload_lines` rows.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from stepwell.functions.columns import prevent_inlining
from stepwell.functions.dates import iso_date
from stepwell.functions.records import split_csv_record, unescape_cell
from stepwell.functions.text import empty_to_null, strip, to_integer, to_number
from stepwell.operators.uploads import BYTE_ORDER_MARK, join_uploads

MIN_TYPE_MATCH_SHARE = 0.9

# Parser for each type. It takes a trimmed cell and returns null if the cell does not match the type.
TYPE_PARSERS = {
    "integer": to_integer,
    "decimal": to_number,
    "date": iso_date,
    "text": empty_to_null,
}
SPARK_TYPES = {
    "integer": LongType(),
    "decimal": DoubleType(),
    "date": DateType(),
    "text": StringType(),
}

# Column types are broadcast if they fit this limit, estimated at one byte per column plus a per-file overhead.
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FILE = 64


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first non-empty record into `header_no` and trimmed `names` (null if quoting is malformed)."""
    first_lines = lines.filter("line_text != ''").groupBy("upload_id")
    first_lines = first_lines.agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("text"),
    )
    names = F.transform(
        split_csv_record(F.regexp_replace("text", rf"\A{BYTE_ORDER_MARK}", "")),
        _clean_cell,
    )
    return first_lines.select("upload_id", "header_no", names.alias("names"))


def parse_data_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the non-empty records after a valid header into raw `cells`, or set `reason` if a record is malformed."""
    widths = headers.filter("names IS NOT NULL").selectExpr(
        "upload_id", "header_no", "size(names) AS width"
    )
    records = join_uploads(lines, widths).filter(
        "line_no > header_no AND line_text != ''"
    )
    reason_expr = "CASE WHEN cells IS NULL THEN 'broken_quoting' WHEN size(cells) > width THEN 'surplus_cells' END"
    parsed = records.withColumn(
        "cells", prevent_inlining(split_csv_record("line_text"))
    ).withColumn("reason", F.expr(reason_expr))
    return parsed.selectExpr(
        "upload_id",
        "line_no",
        "line_text",
        "reason",
        "if(reason IS NULL, cells, NULL) AS cells",
    )


def infer_column_types(
    records: DataFrame, headers: DataFrame, min_share: float = MIN_TYPE_MATCH_SHARE
) -> DataFrame:
    """Return one row per file and 1-based `column_no`, with its name, inferred type, cell counts and min/max values.

    A column is numeric if at least `min_share` of its non-empty cells are finite decimal numbers. A numeric column is
    integer if all those numbers are whole and fit in 64 bits, and decimal otherwise. A non-numeric column is a date
    if the same share are yyyy-MM-dd dates. All other columns, including entirely empty ones, are text.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            "The share of cells that must fit has to be above 0 and at most 1"
        )
    numerator, denominator = (
        Fraction(min_share).limit_denominator(10**6).as_integer_ratio()
    )
    type_expr = f"""CASE WHEN n_text = 0 THEN 'text'
                    WHEN {denominator} * n_decimal >= {numerator} * n_text THEN if(n_integer = n_decimal, 'integer', 'decimal')
                    WHEN {denominator} * n_date >= {numerator} * n_text THEN 'date'
                    ELSE 'text' END"""
    match_count_cases = " ".join(
        f"WHEN '{name}' THEN n_{name}" for name in TYPE_PARSERS
    )

    # Every valid record has a cell at position 0, while malformed records have a null position.
    file_window = Window.partitionBy("upload_id")
    count_conditions = {"n_records": "place = 0", "bad_records": "place IS NULL"}
    header_columns = headers.select(
        "upload_id", F.posexplode("names").alias("place", "column_name")
    )
    columns = (
        header_columns.join(
            _count_type_matches(records), ["upload_id", "place"], "full"
        )
        .withColumns(
            {
                name: F.max(F.expr(f"if({condition}, n_cells, 0)")).over(file_window)
                for name, condition in count_conditions.items()
            }
        )
        .filter("place IS NOT NULL")
        .fillna(0, [*count_conditions, *(f"n_{name}" for name in TYPE_PARSERS)])
        .withColumn("column_type", F.expr(type_expr))
        .withColumn("n_values", F.expr(f"CASE column_type {match_count_cases} END"))
    )
    return columns.selectExpr(
        "upload_id",
        "place + 1 AS column_no",
        "column_name",
        "column_type",
        "n_values",
        "n_records - n_text AS n_null",
        "n_text - n_values AS n_misfits",
        "bad_records",
        *(
            f"if(column_type IN ('integer', 'decimal'), {stat}, NULL) AS {stat}"
            for stat in ("min_number", "max_number")
        ),
        *(
            f"if(column_type = 'date', {stat}, NULL) AS {stat}"
            for stat in ("min_date", "max_date")
        ),
    )


def cast_records(
    records: DataFrame,
    columns: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Cast valid records to typed `cells`, one per column, and keep the raw text of failed casts in `misfits`.

    Each cell is a struct with one field per type, and only the field for its column's type can be set. All fields are
    null if the cell is empty, missing or fails to cast. This lets files with different schemas share one typed table.
    """
    type_names = F.lit(list(TYPE_PARSERS))
    encoded = columns.withColumn(
        "code", (F.array_position(type_names, F.col("column_type")) - 1).cast("tinyint")
    )
    file_types = encoded.groupBy("upload_id").agg(
        F.expr("sort_array(collect_list(struct(column_no, code))).code AS codes")
    )
    max_columns = columns.agg(F.max("column_no")).first()[0] or 0
    valid_df = join_uploads(
        records.filter("reason IS NULL"),
        file_types,
        max_broadcast_bytes // (max_columns + BYTES_PER_FILE),
    )

    def cast_cell(code: Column, text: Column) -> Column:
        parsers = enumerate(TYPE_PARSERS.items())
        return F.struct(
            *(
                F.when(code == type_code, parse(text)).alias(name)
                for type_code, (name, parse) in parsers
            )
        )

    def get_cast_error(text: Column, position: Column) -> Column:
        code = F.get("codes", position)
        cell = F.get("typed", position)
        all_null = (
            F.isnull(cell["text"])
            & F.isnull(cell["integer"])
            & F.isnull(cell["decimal"])
            & F.isnull(cell["date"])
        )
        reason = F.concat(F.lit("not_"), F.get(type_names, code)).alias("reason")
        raw_text = unescape_cell(F.get("cells", position)).alias("raw_text")
        return F.when(
            all_null & (text != ""),
            F.struct((position + 1).alias("column_no"), reason, raw_text),
        )

    valid_df = valid_df.withColumn(
        "texts", prevent_inlining(F.transform("cells", _clean_cell))
    )
    valid_df = valid_df.withColumn(
        "typed", prevent_inlining(F.zip_with("codes", "texts", cast_cell))
    )
    cast_errors = F.array_compact(F.transform("texts", get_cast_error)).alias("misfits")
    return valid_df.select(
        "upload_id", "line_no", "typed", cast_errors
    ).withColumnRenamed("typed", "cells")


def _count_type_matches(records: DataFrame) -> DataFrame:
    """Compute cell counts, type matches and min/max per file and position (`place`, null for malformed records)."""
    cells = records.select(
        "upload_id", F.posexplode_outer("cells").alias("place", "cell")
    )
    cells = cells.withColumn("cell", prevent_inlining(strip("cell")))
    # Numbers and dates start with a sign, a decimal point or a digit, all of which sort between "+" and ":".
    has_numeric_prefix = F.col("cell").between("+", ":")
    parsed_values = (
        F.when(has_numeric_prefix | F.lit(name == "text"), parse("cell")).alias(name)
        for name, parse in TYPE_PARSERS.items()
    )
    return (
        cells.withColumn("read", prevent_inlining(F.struct(*parsed_values)))
        .groupBy("upload_id", "place")
        .agg(
            F.count("*").alias("n_cells"),
            *(F.count(f"read.{name}").alias(f"n_{name}") for name in TYPE_PARSERS),
            *(
                F.expr(f"{stat}(read.decimal) AS {stat}_number")
                for stat in ("min", "max")
            ),
            *(F.expr(f"{stat}(read.date) AS {stat}_date") for stat in ("min", "max")),
        )
    )


def _clean_cell(cell: Column) -> Column:
    return strip(unescape_cell(cell))
