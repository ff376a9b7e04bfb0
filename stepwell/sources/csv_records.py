"""Reassemble CSV records, whose quoted fields may contain newlines, from the lines of arbitrarily split files.

Whether a line starts inside quotes depends on all preceding lines. However, a line can only preserve, toggle or set
the quote state, and the same holds for a whole block of lines. Each task therefore computes its block's states for
both possible entry states. A window partitioned by file, over one row per block, then resolves the actual entry state.
Only lines of multiline records and each file's leading lines are shuffled; every other line is already a full record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwell.functions.records import ends_in_quotes, is_blank
from stepwell.workspace import spill

PIECE_BYTES = 2**20

# Block metadata is broadcast if its estimated size (path length plus BYTES_PER_BLOCK per block) is within the limit.
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_BLOCK = 96

# `states` is a bitmask. The low two bits say whether the line starts and ends in quotes if its block is entered outside
# quotes; the next two say the same for a block entered inside quotes. `origin` is set only on a block's first line.
_STARTS_OPEN, _ENDS_OPEN = 1, 2
_SCANNED_SCHEMA = """block_id bigint, row bigint, states tinyint, text string,
              origin struct<path string, block struct<start bigint, part bigint>, size bigint>"""


def parse_csv_records(
    lines: DataFrame,
    piece_bytes: int = PIECE_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Parse `CsvFiles.lines` into records, each with its file's `path`, its starting `line_no` and its `text`.

    `is_first` flags each file's first non-blank record; `is_leading` flags that record and the blank ones before it.
    The files are read once. If there are multiline records, the leading records are split off in the same pass that
    merges them, so filtering on either flag needs no additional scan of all lines.

    An unclosed quote turns the rest of its file into one record, which may be too large for a row. Such a record is
    split into pieces of about `piece_bytes`, to be concatenated with newlines in `piece` order. Every record has a
    piece 0.
    """
    scanned = spill(_scan_lines(lines))
    block_meta = spill(_entries(scanned))
    meta_bytes, has_open_quotes = block_meta.selectExpr(
        f"sum(octet_length(path) + {BYTES_PER_BLOCK})", "any(has_open)"
    ).first()
    block_meta = (
        F.broadcast(block_meta)
        if (meta_bytes or 0) <= max_broadcast_bytes
        else block_meta.hint("merge")
    )
    resolved = scanned.join(block_meta, "block_id").withColumn(
        "states", F.expr("shiftright(states, 2 * int(entered_open))")
    )
    resolved = resolved.selectExpr(
        *(
            "path",
            "block",
            "row",
            "row <=> first_row AS is_first",
            "row <= leading_rows AS is_leading",
        ),
        f"if(states & {_STARTS_OPEN} = 0, lines_before + row, NULL) AS line_no",
        f"states & {_ENDS_OPEN} != 0 AS open",
        # One trailing CR is stripped from every record below. A CR with no LF after it is data, so pad to preserve it.
        r"if(row = unended_row, text || '\r', text) AS text",
    )
    is_complete = F.expr("line_no IS NOT NULL AND NOT open")
    if not has_open_quotes:
        return _finalize_records(resolved.filter(is_complete))

    needs_shuffle = ~is_complete | F.col("is_leading")
    records = _finalize_records(
        resolved.filter(~needs_shuffle).withColumns(
            {"is_first": F.lit(False), "is_leading": F.lit(False)}
        )
    )
    block_window = Window.partitionBy("path", "block").orderBy("row")
    numbered_lines = resolved.filter(needs_shuffle).withColumn(
        "line_no", F.max("line_no").over(block_window)
    )
    parts = spill(
        _concat_record_parts(numbered_lines, ["path", "block"], "row", "open")
    )
    cross_block_records = _finalize_records(
        _merge_cross_block_records(parts.filter(~is_complete), piece_bytes),
        "piece",
        "goes_on",
    )
    return records.union(_finalize_records(parts.filter(is_complete))).union(
        spill(cross_block_records)
    )


def _scan_lines(lines: DataFrame) -> DataFrame:
    """Return the lines in `_SCANNED_SCHEMA`, plus per-line stats so that `_entries` need not read their text."""
    transitions = lines.select(
        *("path", "block", "size", "row", "text"),
        ends_in_quotes("text").alias("from_outside"),
        (
            ~F.col("text").contains('"') | ends_in_quotes(F.concat(F.lit('"'), "text"))
        ).alias("from_inside"),
    )
    line_stats = {"n_bytes": F.octet_length("text") + 1, "blank": is_blank("text")}
    return transitions.mapInArrow(_scan_blocks, _SCANNED_SCHEMA).withColumns(line_stats)


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each line a block ID and quote states. A block's ID is its first `row`, and a block may span batches."""
    last_origin = None
    block_id = 0
    carry_states = [False, True]
    for batch in filter(len, batches):
        origins = batch.select(["path", "block", "size"]).to_struct_array()
        is_block_start = np.zeros(len(batch), bool)
        is_block_start[0] = origins[0].as_py() != last_origin
        for key in (batch["path"], *batch["block"].flatten()):
            is_block_start[1:] |= np.asarray(pc.not_equal(key[1:], key[:-1]))
        rows = batch["row"].to_numpy()
        states = np.zeros(len(batch), np.int8)
        block_ids = np.maximum.accumulate(np.where(is_block_start, rows, block_id))
        for entry_state in (0, 1):
            starts_open, ends_open = _compute_quote_states(
                batch, is_block_start, bool(entry_state), carry_states[entry_state]
            )
            states |= (
                starts_open * _STARTS_OPEN | ends_open * _ENDS_OPEN
            ) << 2 * entry_state
            carry_states[entry_state] = ends_open[-1]
        last_origin = origins[-1].as_py()
        block_id = block_ids[-1]
        first_origins = origins.take(
            pa.array(np.arange(len(batch)), mask=~is_block_start)
        )
        columns = [
            block_ids,
            rows - block_ids + 1,
            states,
            batch["text"],
            first_origins,
        ]
        yield pa.record_batch(columns, ["block_id", "row", "states", "text", "origin"])


def _compute_quote_states(
    lines: pa.RecordBatch,
    is_block_start: np.ndarray,
    entry_state: bool,
    carry_state: bool,
) -> tuple[np.ndarray, ...]:
    """Return whether each line starts and ends in quotes: the state at the last reset, XOR the toggles since then."""
    from_outside = np.asarray(lines["from_outside"])
    from_inside = np.asarray(lines["from_inside"])
    initial_state = np.where(is_block_start, entry_state, carry_state)
    last_reset_idx = np.maximum.accumulate(
        np.where(
            is_block_start | (from_outside == from_inside), np.arange(len(lines)), 0
        )
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    ends_open = (np.where(initial_state, from_inside, from_outside) ^ toggle_parity)[
        last_reset_idx
    ] ^ toggle_parity
    return (
        np.where(is_block_start, entry_state, np.append(carry_state, ends_open[:-1])),
        ends_open,
    )


def _entries(scanned: DataFrame) -> DataFrame:
    """Compute the block metadata that depends on the rest of the file, mainly whether a block starts inside quotes."""
    blocks = _aggregate_block_stats(scanned)
    file_window = Window.partitionBy("path").orderBy("block")
    from_outside, from_inside = (
        F.expr(f"last_states & {_ENDS_OPEN << shift} != 0") for shift in (0, 2)
    )
    blocks = blocks.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(file_window) % 2 == 1
    )
    last_reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("flipped")), True
    ).over(file_window)
    blocks = blocks.withColumn(
        "left_open", F.coalesce(last_reset_state, F.lit(False)) != F.col("flipped")
    )
    blocks = blocks.withColumn(
        "entered_open", F.lag("left_open", default=False).over(file_window)
    )

    # Counting one LF per line overcounts by 1 if the file has no trailing newline. A 3-byte BOM is not part of any line.
    excess_bytes = F.sum("n_bytes").over(file_window) - F.col("size")
    missing_final_newline = F.lead("block").over(
        file_window
    ).isNull() & excess_bytes.isin(1, 1 - 3)
    has_prior_text = (
        F.count("filled_row").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    return blocks.select(
        *("block_id", "path", "block", "entered_open"),
        F.expr(
            f"shiftright(all_states, 2 * int(entered_open)) & {_ENDS_OPEN} != 0 AS has_open"
        ),
        (F.sum("n_lines").over(file_window) - F.col("n_lines")).alias("lines_before"),
        F.when(F.count("filled_row").over(file_window) == 1, F.col("filled_row")).alias(
            "first_row"
        ),
        F.when(has_prior_text, 0)
        .otherwise(F.coalesce("filled_row", "n_lines"))
        .alias("leading_rows"),
        F.when(missing_final_newline, F.col("n_lines")).alias("unended_row"),
    )


def _aggregate_block_stats(scanned: DataFrame) -> DataFrame:
    """Aggregate each block's origin and stats in a single scan.

    Aggregating `origin`, which contains a path, would force a sort of all lines. As a grouping key, it only separates
    a block's first line from the rest.
    """
    partial_stats = scanned.groupBy("block_id", "origin").agg(
        F.max_by("states", "row").alias("last_states"),
        F.bit_or("states").alias("all_states"),
        F.count("*").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.expr("min(if(blank, NULL, row)) AS filled_row"),
    )
    blocks = partial_stats.groupBy("block_id").agg(
        F.max("origin").alias("origin"),
        F.max_by("last_states", F.isnull("origin")).alias("last_states"),
        F.bit_or("all_states").alias("all_states"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("filled_row").alias("filled_row"),
    )
    return blocks.select("*", "origin.*").drop("origin")


def _merge_cross_block_records(parts: DataFrame, piece_bytes: int) -> DataFrame:
    """Merge the parts of records that span blocks. Only their sizes, not their text, go through the per-file window."""
    keys = ["path", "block", "starts"]
    parts = parts.withColumn("starts", F.isnotnull("line_no"))
    file_window = Window.partitionBy("path").orderBy("block", "starts")
    record_window = Window.partitionBy("path", "line_no").orderBy("block")
    sizes = parts.select(
        *keys, "open", "line_no", F.octet_length("text").alias("n_bytes")
    )
    sizes = sizes.withColumn("line_no", F.max("line_no").over(file_window))
    is_unclosed = F.last("open").over(
        record_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    piece = F.floor(
        (F.sum("n_bytes").over(record_window) - F.col("n_bytes")) / piece_bytes
    )
    has_next = F.lead("block").over(record_window).isNotNull().alias("goes_on")
    piece_assignments = sizes.select(
        *keys,
        "line_no",
        F.when(is_unclosed, piece).otherwise(0).alias("piece"),
        has_next,
    )
    return _concat_record_parts(
        parts.drop("line_no").join(piece_assignments, keys),
        ["path", "piece"],
        "block",
        "goes_on",
    )


def _concat_record_parts(
    parts: DataFrame, keys: list[str], order_col: str, end_flag_col: str
) -> DataFrame:
    """Concatenate the parts that share `keys` and `line_no` into one row, taking `end_flag_col` from the last part."""
    text = F.expr(
        rf"array_join(sort_array(collect_list(struct({order_col}, text))).text, '\n') AS text"
    )
    flags = (F.max(name).alias(name) for name in ("is_first", "is_leading"))
    return parts.groupBy(*keys, "line_no").agg(
        text, F.max_by(end_flag_col, order_col).alias(end_flag_col), *flags
    )


def _finalize_records(
    records: DataFrame, piece: str = "0L", has_next: str = "false"
) -> DataFrame:
    """Select the output columns and strip the carriage return of each record's line terminator."""
    text = rf"if(endswith(text, '\r') AND NOT {has_next}, left(text, len(text) - 1), text) AS text"
    return records.selectExpr(
        "path", "line_no", f"{piece} AS piece", text, "is_first", "is_leading"
    )
