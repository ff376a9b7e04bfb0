"""Normalize uploaded CSV files with differing headers into a fixed schema.

`lines` DataFrames hold one CSV record per row: `upload_id`, `line_no`, `line_text`. All files are processed in a
single pass using column expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import prevent_inlining, literal_struct_array
from stepwell.functions.dates import parse_date, week_key
from stepwell.functions.records import split_csv_record, unescape_cell
from stepwell.functions.text import (
    strip,
    to_flag,
    to_snake_case,
    to_number,
    to_whole_number,
)
from stepwell.funnel import Funnel
from stepwell.operators.population import with_unit_weight
from stepwell.settings import ATTRIBUTES

ColumnAliases = Mapping[str, Sequence[str]]

# Accepted header names for each of the nine target fields, in priority order.
DEFAULT_ALIASES = {
    "channel": ["channel", "acquisition_channel", "source", "utm_source"],
    "business_type": ["business_type", "businesstype", "category", "vertical"],
    "seller_type": ["seller_type", "sellertype", "merchant_type", "merchant_size"],
    "device": ["device", "platform", "device_type"],
    "week_text": ["week", "cohort_week", "signup_week", "signup_date", "date"],
    "steps_text": ["steps_completed", "stepscompleted", "funnel_step_count"],
    "dropped_text": [
        "dropped_at_step",
        "droppedatstep",
        "drop_step",
        "last_step_before_drop",
    ],
    "activated_text": ["activated", "is_activated", "launched", "store_launched"],
    "days_text": [
        "days_to_activate",
        "daystoactivate",
        "time_to_activate",
        "days_to_launch",
    ],
}
UPLOAD_FIELDS = tuple(DEFAULT_ALIASES)

UPLOAD_SCOPE = ("upload_id",)
ACCEPTED_SCHEMA = (
    "upload_id bigint, line_no bigint, channel string, business_type string, seller_type string, device string, "
    "week_key string, steps_completed int, dropped_at_step string, activated boolean, days_to_activate double"
)
REJECT_REASONS = ("no_channel", "bad_steps", "no_progress")
REJECTED_SCHEMA = "upload_id bigint, line_no bigint, reason string, line_text string"

# Parse files in blocks of lines and replicate the header to each block, so a large file is spread across many tasks.
BLOCK_LINES = 1000
MAX_BLOCKS = 16384

MAX_BROADCAST_UPLOADS = 1_000_000

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _with_block_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "block", F.expr(f"pmod(line_no div {BLOCK_LINES}, {MAX_BLOCKS})")
    )


def _non_empty_lines_with_block_id(lines: DataFrame) -> DataFrame:
    return _with_block_id(lines.filter("line_text != ''"))


def join_uploads(
    lines: DataFrame,
    uploads: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_UPLOADS,
) -> DataFrame:
    """Inner-join lines with a narrow table keyed by `upload_id`, avoiding skew from large files.

    The table is broadcast if it has at most `max_broadcast_rows` rows. Otherwise the join is salted by block ID.
    """
    row_count, min_id, max_id = uploads.agg(
        F.count("*"), F.min("upload_id"), F.max("upload_id")
    ).first()
    lines = lines.filter(F.col("upload_id").between(min_id, max_id))
    if row_count <= max_broadcast_rows:
        return lines.join(F.broadcast(uploads), "upload_id")
    salted_uploads = (
        _with_block_id(lines)
        .select("upload_id", "block")
        .distinct()
        .join(uploads, "upload_id")
    )
    return (
        _with_block_id(lines).join(salted_uploads, ["upload_id", "block"]).drop("block")
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first non-empty line into trimmed, lowercase `names`, along with `header_no` and `blocks`."""
    headers = (
        _non_empty_lines_with_block_id(lines)
        .groupBy("upload_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header_text"),
            F.collect_set("block").alias("blocks"),
        )
    )
    cells = split_csv_record(
        F.regexp_replace("header_text", rf"\A{BYTE_ORDER_MARK}", "")
    )
    names = F.transform(cells, lambda cell: F.lower(strip(unescape_cell(cell))))
    return headers.select("upload_id", "header_no", "blocks", names.alias("names"))


def parse_fields(
    lines: DataFrame, aliases: ColumnAliases = DEFAULT_ALIASES
) -> DataFrame:
    """Parse each non-empty line into `UPLOAD_FIELDS`, along with `line_text`, `is_header` and `week_columns`.

    Each field takes the line's first non-empty cell among its aliases. For duplicate column names, the last is used.
    """
    field_columns = {
        field: unescape_cell(_first_non_empty_cell(f"positions[{index}]"))
        for index, field in enumerate(UPLOAD_FIELDS)
    }
    return (
        _non_empty_lines_with_block_id(lines)
        .join(
            _resolve_column_positions(lines, aliases).hint("shuffle_hash"),
            ["upload_id", "block"],
        )
        .withColumn("cells", split_csv_record("line_text"))
        .withColumns(field_columns)
        .withColumn(
            "values",
            prevent_inlining(
                F.struct(*(strip(field).alias(field) for field in UPLOAD_FIELDS))
            ),
        )
        .selectExpr(
            "upload_id",
            "line_no",
            *(f"nullif(values.{field}, '') AS {field}" for field in UPLOAD_FIELDS),
            "line_text",
            "line_no = header_no AS is_header",
            "week_columns",
        )
    )


def _resolve_column_positions(lines: DataFrame, aliases: ColumnAliases) -> DataFrame:
    """Return one row per file and block with the `positions` of each field's source columns, in priority order."""
    field_aliases = literal_struct_array(
        ({"names": list(aliases.get(field, ()))} for field in UPLOAD_FIELDS),
        "names array<string>",
    )
    last_position_sql = (
        "name -> size(names) - int(array_position(reverse(names), name))"
    )
    return (
        parse_headers(lines)
        .withColumn(
            "present",
            F.transform(
                field_aliases, lambda field: F.array_intersect(field["names"], "names")
            ),
        )
        .withColumn(
            "positions",
            F.expr(
                f"transform(present, field -> transform(field, {last_position_sql}))"
            ),
        )
        .selectExpr(
            "upload_id",
            "header_no",
            "positions",
            f"present[{UPLOAD_FIELDS.index('week_text')}] AS week_columns",
            "explode(blocks) AS block",
        )
    )


def _first_non_empty_cell(positions: str) -> Column:
    """Return the first non-empty cell at `positions`.

    Higher-order functions are interpreted, so they are used only for the rare field with multiple source columns.
    """
    multi_column_sql = f"get(filter(transform({positions}, index -> get(cells, index)), cell -> cell != ''), 0)"
    return F.expr(
        f"if(size({positions}) > 1, {multi_column_sql}, get(cells, get({positions}, 0)))"
    )


def drop_header_lines(fields: DataFrame) -> DataFrame:
    return fields.filter("NOT is_header")


def build_week_mapping(fields: DataFrame) -> DataFrame:
    """Map each distinct `week_text` value to its normalized week key, parsing each value only once."""
    distinct_weeks = (
        drop_header_lines(fields)
        .groupBy("week_text")
        .agg(F.count("week_text").alias("n"))
        .filter("n > 0")
    )
    is_date = F.isnotnull(parse_date("week_text"))
    return distinct_weeks.select(
        "week_text",
        week_key("week_text").alias("week_key"),
        is_date.alias("is_date"),
        "n",
    )


def classify_lines(fields: DataFrame, funnel: Funnel) -> DataFrame:
    """Cast each line's fields to their target types and add a rejection `reason` for invalid lines.

    Progress comes from the explicit step count, falling back to the drop-off step and then the activation flag.
    A non-numeric step count rejects the line, since falling back would hide a malformed column.
    Materialize the result before deriving multiple outputs from it with the functions below.
    """
    activated_flag = to_flag("activated_text")
    inferred_steps = F.coalesce(
        funnel.order_of_key(to_snake_case("dropped_text")) - 1,
        F.when(F.col("flag"), funnel.last),
    )
    raw_steps = F.when(F.isnull("steps_text"), inferred_steps).otherwise(
        to_whole_number("steps_text")
    )
    reason = """CASE WHEN channel IS NULL THEN 'no_channel'
                     WHEN raw_steps IS NOT NULL THEN NULL
                     WHEN steps_text IS NOT NULL THEN 'bad_steps'
                     ELSE 'no_progress' END"""
    # least and greatest skip nulls, so without the null check unknown progress would count as a completed funnel.
    clamped_steps = F.expr(
        f"CASE WHEN raw_steps IS NOT NULL THEN int(greatest(least(raw_steps, {funnel.last}), 0)) END"
    )
    return (
        fields.withColumn("flag", activated_flag)
        .withColumn("raw_steps", prevent_inlining(raw_steps))
        .withColumns({"reason": F.expr(reason), "steps_completed": clamped_steps})
        .select(
            "upload_id",
            "line_no",
            "channel",
            *ATTRIBUTES,
            week_key("week_text").alias("week_key"),
            "steps_completed",
            F.when(F.col("raw_steps") >= 0, funnel.key_after("steps_completed")).alias(
                "dropped_at_step"
            ),
            F.expr(f"coalesce(flag, steps_completed = {funnel.last}) AS activated"),
            to_number("days_text").alias("days_to_activate"),
            "reason",
            F.expr("CASE WHEN reason IS NOT NULL THEN line_text END AS line_text"),
            "is_header",
            F.expr("CASE WHEN is_header THEN week_columns END AS week_columns"),
        )
    )


def get_accepted_rows(classified: DataFrame) -> DataFrame:
    """Return the valid rows, in `ACCEPTED_SCHEMA`."""
    return (
        drop_header_lines(classified)
        .filter("reason IS NULL")
        .drop("reason", "line_text", "is_header", "week_columns")
    )


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, in `REJECTED_SCHEMA`."""
    return (
        drop_header_lines(classified)
        .filter("reason IS NOT NULL")
        .select("upload_id", "line_no", "reason", "line_text")
    )


def line_counts(classified: DataFrame) -> DataFrame:
    """Return each non-empty file's total, used and skipped line counts, and the week columns in its header."""
    return classified.groupBy("upload_id").agg(
        F.expr("count_if(NOT is_header) AS lines_total"),
        F.expr("count_if(NOT is_header AND reason IS NULL) AS lines_used"),
        F.expr("count_if(NOT is_header AND reason IS NOT NULL) AS lines_skipped"),
        F.max("week_columns").alias("week_columns"),
    )


def build_ingestion_report(uploads: DataFrame, classified: DataFrame) -> DataFrame:
    """Report the line counts and the column used for the weekly trend for every upload, including empty ones."""
    return (
        uploads.join(line_counts(classified), "upload_id", "left")
        .fillna(0, ["lines_total", "lines_used", "lines_skipped"])
        .withColumns(
            {
                "usable": F.expr("lines_used > 0"),
                "week_column": F.expr("get(week_columns, 0)"),
                "other_week_columns": F.expr(
                    "coalesce(slice(week_columns, 2, size(week_columns)), array())"
                ),
            }
        )
        .drop("week_columns")
    )


def to_upload_population(accepted: DataFrame) -> DataFrame:
    """Convert accepted rows to a population for analysis with `UPLOAD_SCOPE`."""
    return with_unit_weight(accepted).withColumns(
        {"week": F.col("week_key"), "activated": F.expr("int(activated)")}
    )
