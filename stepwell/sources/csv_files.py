"""Reader for externally produced CSV files, each of which may be very large.

Spark's CSV reader applies one header to all files, and reads each file in a single task in multiline mode. Instead,
the files are read as plain text, which is splittable, and each record is joined with its file's header layout.
"""

import uuid
from collections.abc import Collection, Sequence
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from stepwell.functions.columns import prevent_inlining, map_lookup
from stepwell.functions.dates import to_utc_ntz
from stepwell.functions.records import (
    ends_in_quotes,
    is_blank,
    split_csv_record_lenient,
    unquote_cell,
)
from stepwell.functions.text import empty_to_null, to_integer
from stepwell.sources.csv_records import MAX_BROADCAST_BYTES, parse_csv_records
from stepwell.sources.files import Folder
from stepwell.workspace import new_scratch_path, spill

SOURCE_FILE = "source_file"
PARSE_ERRORS = "misfits"
PARSE_ERROR_TYPE = "struct<reason string, column_name string, raw_text string>"

# Non-data files left by tools (markers, checksums, partial copies), and data files that Spark skips as hidden.
NON_DATA_FILE_PATTERN = (
    r"_SUCCESS|_(started|committed)_\d+|\.DS_Store|\._.*|.*\.crc|.*\._COPYING_"
)
HIDDEN_DATA_FILE_PATTERN = (
    rf"(?!({NON_DATA_FILE_PATTERN})\Z|_metadata|_common_metadata)(\..*|_[^=]*)"
)

BLOCK_LINES = 10_000
BYTES_PER_LAYOUT = 64


class CsvFiles:
    """The CSV files matched by a file path, directory or glob, including those with hidden file names.

    Spark cannot read a hidden file such as `_2.csv`, so it is read from a copy in the shared scratch directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._originals = {
            uuid.uuid4().hex: url
            for url in Folder(spark, path).files_named(HIDDEN_DATA_FILE_PATTERN)
        }
        staging_dir = Folder(spark, new_scratch_path(spark, "renamed"))
        self._readable = [
            path,
            *(f"{staging_dir.path}/{name}" for name in self._originals),
        ]
        for name, url in self._originals.items():
            staging_dir.copy_in(url, name)

    def url(self) -> Column:
        """Return each row's source file URL as `path`, mapping staged copies back to their originals."""
        original_url = (
            map_lookup(self._originals, "_metadata.file_name")
            if self._originals
            else F.lit(None)
        )
        return F.coalesce(original_url, "_metadata.file_path").alias("path")

    def listing(self) -> DataFrame:
        """List each file's `upload_id`, `file_name` and modification time as `uploaded_ts` (null for an empty file)."""
        files_df = self.spark.read.load(self._readable, "binaryFile")
        urls = [
            self._originals.get(url.rpartition("/")[2], url)
            for url in files_df.inputFiles()
        ]
        paths_df = self.spark.createDataFrame(
            pa.table({"path": pa.array(urls, pa.string())})
        )
        # Aggregating to one row per id lets Spark eliminate the join and its scan when only the names are selected.
        timestamps_df = files_df.groupBy(file_id(self.url())).agg(
            F.max(to_utc_ntz("modificationTime")).alias("uploaded_ts")
        )
        return paths_df.select(
            file_id("path"), file_name("path").alias("file_name")
        ).join(timestamps_df, "upload_id", "left")

    def lines(self) -> DataFrame:
        """Read lines, each tagged with its contiguous `block` and its file's `size`. Carriage returns are preserved."""
        lines = self.spark.read.text(self._readable, lineSep="\n")
        lines = lines.withColumn("row", F.monotonically_increasing_id())
        block = F.expr(
            f"struct(_metadata.file_block_start AS start, row div {BLOCK_LINES} AS part) AS block"
        )
        return lines.select(
            self.url(),
            block,
            "row",
            F.expr("_metadata.file_size AS size"),
            F.expr("value AS text"),
        )

    @cached_property
    def records(self) -> DataFrame:
        """The records of all files, as returned by `parse_csv_records`."""
        return parse_csv_records(self.lines())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Collection[str] | None = None,
    keep_misfits: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Read the columns of `schema` by name, using each file's own header, and add a `SOURCE_FILE` column.

    A missing column is null unless it is `required` (by default all are), in which case this raises before any row is
    returned. Unknown columns are ignored, and the last of any duplicate columns is used. Empty strings become null,
    integers may be written as 4.0, and blank lines are skipped.

    A cell that cannot be cast to its column's type, or a record with the wrong number of cells, fails the job. With
    `keep_misfits` the row is kept instead, with nulls for unparseable values and the raw text in `PARSE_ERRORS`.

    The files are read once, and a single plan handles any number of header layouts. The layouts are broadcast if their
    estimated size is at most `max_broadcast_bytes`, and otherwise replicated to each block of their files.
    """
    target_schema = StructType.fromDDL(schema)
    records = parse_csv_records(
        CsvFiles(spark, path).lines(), max_broadcast_bytes=max_broadcast_bytes
    )
    layouts = spill(
        _resolve_header_layouts(
            records,
            target_schema.names,
            target_schema.names if required is None else required,
        )
    )
    unclosed_quote_errors = records.filter("piece > 0").select(
        "path", F.lit("has a quote that is never closed").alias("fault")
    )
    layout_bytes, first_error = (
        layouts.unionByName(unclosed_quote_errors, allowMissingColumns=True)
        .selectExpr(
            f"coalesce(sum(2 * octet_length(path) + {BYTES_PER_LAYOUT + 4 * len(target_schema)}), 0)",
            "min(if(fault IS NULL, NULL, struct(path, fault)))",
        )
        .first()
    )
    if first_error:
        raise ValueError(f"{unquote(first_error.path)} {first_error.fault}")
    data_records = records.filter(~F.col("is_first") & ~is_blank("text"))
    records_with_layout = _join_header_layouts(
        data_records, layouts.drop("fault"), layout_bytes <= max_broadcast_bytes
    )
    return _cast_cells(
        _extract_named_cells(records_with_layout, target_schema.names),
        target_schema,
        keep_misfits,
    )


def try_cast_cell(cell: Column, kind: DataType) -> Column:
    """Cast a cell's text to the given data type, or return null on failure. Integers may be written as 4.0."""
    return (to_integer(cell) if isinstance(kind, IntegralType) else cell).try_cast(kind)


def file_id(path: Column | str) -> Column:
    """Derive a file's `upload_id` by hashing its URL, with repeated slashes (such as after the scheme) collapsed."""
    return F.xxhash64(F.regexp_replace(path, "/+", "/")).alias("upload_id")


def file_name(path: str) -> Column:
    """Extract the decoded file name from a path, which Spark reports as a URL."""
    return F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _resolve_header_layouts(
    records: DataFrame, columns: Sequence[str], required: Collection[str]
) -> DataFrame:
    """Return each file's column count (`width`), the indexes of `columns` (`places`) and any header error (`fault`)."""
    header_names = prevent_inlining(
        F.transform(split_csv_record_lenient("text"), unquote_cell)
    )
    positions_from_end = (
        F.nullif(F.array_position(F.reverse("names"), name).cast("int"), F.lit(0))
        for name in columns
    )
    missing_columns = F.array_except(
        F.lit(list(required)).cast("array<string>"), "names"
    )
    header_error = F.when(ends_in_quotes("text"), "has a quote that is never closed")
    header_error = header_error.when(
        F.size(missing_columns) > 0,
        F.format_string("lacks %s in its header", F.array_join(missing_columns, ", ")),
    )
    return (
        records.filter("is_first")
        .withColumn("names", header_names)
        .withColumn("width", F.size("names"))
        .withColumns(
            {
                "places": F.array(
                    *(F.col("width") - position for position in positions_from_end)
                ),
                "fault": header_error,
            }
        )
        .select(
            "path", file_name("path").alias(SOURCE_FILE), "width", "places", "fault"
        )
    )


def _join_header_layouts(
    records: DataFrame, layouts: DataFrame, broadcast: bool
) -> DataFrame:
    if broadcast:
        return records.join(F.broadcast(layouts), "path")
    records = records.withColumn("block", F.expr(f"line_no div {BLOCK_LINES}"))
    replicated_layouts = (
        records.select("path", "block").distinct().join(layouts, "path")
    )
    return records.join(replicated_layouts.hint("merge"), ["path", "block"])


def _extract_named_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract `columns` as strings, along with `SOURCE_FILE` and the raw text of any `malformed` record."""
    raw_cells = (
        F.get("cells", F.col("places")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    unquoted_cells = (
        empty_to_null(unquote_cell(F.col("picked")[name])).alias(name)
        for name in columns
    )
    malformed_text = F.when(
        (F.size("cells") != F.col("width")) | ends_in_quotes("text"), F.col("text")
    )
    return (
        records.withColumn("cells", prevent_inlining(split_csv_record_lenient("text")))
        .withColumn("picked", F.struct(*raw_cells))
        .withColumn("texts", prevent_inlining(F.struct(*unquoted_cells)))
        .select("texts.*", SOURCE_FILE, malformed_text.alias("malformed"))
    )


def _cast_cells(
    cells: DataFrame, target_schema: StructType, keep_misfits: bool
) -> DataFrame:
    cast_values = {
        field.name: try_cast_cell(F.col(field.name), field.dataType)
        for field in target_schema
    }
    if not keep_misfits:
        error_template = "%s holds '%s', which does not fit the column {}"
        cast_errors = {
            name: F.raise_error(
                F.format_string(error_template.format(name), SOURCE_FILE, name)
            )
            for name in cast_values
        }
        validated_columns = (
            F.when(
                F.isnotnull(name), F.coalesce(cast_values[name], cast_errors[name])
            ).alias(name)
            for name in cast_values
        )
        malformed_message = F.format_string(
            "%s holds '%.200s', which does not fit its header", SOURCE_FILE, "malformed"
        )
        return cells.filter(
            F.isnull("malformed") | F.raise_error(malformed_message).cast("boolean")
        ).select(*validated_columns, SOURCE_FILE)
    error_exprs = [
        "if(malformed IS NOT NULL, ('cell_count', NULL, malformed), NULL)",
        *(
            f"if({name} IS NOT NULL AND typed.{name} IS NULL, ('type', '{name}', {name}), NULL)"
            for name in cast_values
        ),
    ]
    typed_struct = prevent_inlining(
        F.struct(*(value.alias(name) for name, value in cast_values.items()))
    )
    parse_errors = F.array_compact(
        F.array(
            *(F.expr(error_expr).cast(PARSE_ERROR_TYPE) for error_expr in error_exprs)
        )
    )
    return cells.withColumn("typed", typed_struct).select(
        "typed.*", SOURCE_FILE, parse_errors.alias(PARSE_ERRORS)
    )
