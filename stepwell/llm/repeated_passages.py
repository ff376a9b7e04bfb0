"""Exact substring deduplication of long passages, using a run-length index sharded across the cluster.

Each window of `min_bytes` bytes is assigned an anchor (a minimizer): its short substring with the smallest hash.
Equal windows get equal anchors regardless of position. Adjacent windows with equal anchors form a fragment, so all
occurrences of a window lie in fragments that share an anchor, and indexing only those fragments finds them all.

1. Split texts into fragments, shuffling only their positions and hashes. Anchors that occur once in the corpus need
   no index, which filters out most of the text.
2. Deduplicate the remaining fragments, fetch the bytes of each once, and partition them by anchor.
3. Build a `RunIndex` per shard and stream its matching statistics, marking matches of at least `min_bytes`.
4. Join the matches back to every occurrence of the fragment, merge the spans per document and remove them.

Skewed anchors with too many distinct fragments, such as those inside a common line, are not indexed directly. Their
fragments are processed recursively with longer anchors, up to the full window, where each anchor has one fragment.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stepwell.llm.arrays import bounds_of, buffers, split_by_size
from stepwell.llm.frames import (
    ROW_KEY_COLUMNS,
    to_bytes,
    row_key,
    stored,
    with_struct_fields,
    join_by_row_key,
)
from stepwell.llm.run_index import RunIndex

# Both sizes keep a task's working arrays small enough for good CPU cache locality.
_SCAN_BYTES = 2**16
_SHARD_BYTES = 2**18

# In periodic text, such as a line of dashes, one anchor repeats indefinitely. Cap its fragments near this many windows.
_PERIODIC_WINDOWS = 256

_FRAGMENT_KEYS = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = "row_id bigint, row_hash bigint, copies int, start int, length int, n_anchors int, anchor bigint, digest bigint"
_TEXT_SCHEMA = "row_id bigint, row_hash bigint, copies int, data binary"
_SPAN_SCHEMA = "row_id bigint, row_hash bigint, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    max_fragments: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones. Matches are computed on the input and never cross document
    boundaries. Adds `spans` (maximal removed byte ranges as (start, end)), `n_bytes` (input size) and `kept_bytes`
    (remaining bytes). The text is replaced with the remaining bytes, dropping any partially removed characters.

    Null and empty texts are unchanged, with zero bytes and no spans. Duplicate rows count as repeated occurrences. A
    fully removed text becomes an empty string. `max_fragments` limits the work per anchor and does not affect the
    result. Fragments are identified by 128 bits of hash.

    Texts are never truncated. Every input row produces one output row, including duplicates and rows with nulls in
    other columns, so empty input gives empty output. Existing columns with the output names are overwritten.
    """
    if min_bytes < 1 or max_fragments < 1:
        raise ValueError("min_bytes and max_fragments must be positive")
    texts_df = docs.select(
        *row_key(id_col, text_col),
        F.lit(1).alias("copies"),
        to_bytes(text_col).alias("data"),
    )
    min_anchor_length = min(min_bytes, 32)
    anchor_lengths = sorted(
        {min_anchor_length, (min_anchor_length + 3 * min_bytes) // 4, min_bytes}
    )
    spans = stored(
        _merged(
            _find_repeated_spans(texts_df, min_bytes, anchor_lengths, max_fragments)
        )
    )

    joined_df = join_by_row_key(docs, spans, id_col, text_col).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    result_col = F.arrow_udf(
        _remove_spans_in_batches, "n_bytes bigint, kept_bytes binary, rest string"
    )(F.col(text_col).cast("binary"), "spans")
    return with_struct_fields(
        joined_df,
        result_col.cast(
            f"struct<n_bytes bigint, kept_bytes binary, `{text_col}` string>"
        ),
    )


def _find_repeated_spans(
    texts_df: DataFrame,
    min_bytes: int,
    anchor_lengths: Sequence[int],
    max_fragments: int,
) -> DataFrame:
    """Return the possibly overlapping spans (`_SPAN_SCHEMA`) of all repeated windows in `texts_df` (`_TEXT_SCHEMA`)."""
    extract_fragments = partial(
        _extract_fragment_batches, window=min_bytes, anchor_length=anchor_lengths[0]
    )
    occurrences_df = stored(texts_df.mapInArrow(extract_fragments, _OCCURRENCE_SCHEMA))
    repeated_anchors_df = stored(
        occurrences_df.groupBy("anchor")
        .agg(F.expr("sum(copies * n_anchors) AS copies"))
        .filter("copies > 1")
    )
    occurrences_df = stored(
        occurrences_df.join(repeated_anchors_df, "anchor", "left_semi")
    )

    # From here on, each fragment is treated as a separate text, with its anchor as row_id and its digest as row_hash.
    fragments_df = stored(_deduplicate_fragments(texts_df, occurrences_df))
    skewed_anchors_df = stored(
        fragments_df.groupBy("row_id").count().filter(F.col("count") > max_fragments)
    )
    if len(anchor_lengths) == 1 or skewed_anchors_df.isEmpty():
        matches_df = _find_long_matches(fragments_df, min_bytes)
    else:
        skewed_df, non_skewed_df = (
            fragments_df.join(skewed_anchors_df, "row_id", how)
            for how in ("left_semi", "left_anti")
        )
        skewed_matches_df = _find_repeated_spans(
            stored(skewed_df), min_bytes, anchor_lengths[1:], max_fragments
        )
        matches_df = _find_long_matches(non_skewed_df, min_bytes).union(
            skewed_matches_df
        )
    matches_df = stored(matches_df).toDF(*_FRAGMENT_KEYS, "first", "last")
    return occurrences_df.join(matches_df, _FRAGMENT_KEYS).selectExpr(
        *ROW_KEY_COLUMNS, "start + first AS start", "start + last AS end"
    )


def _deduplicate_fragments(texts_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return each distinct fragment's bytes, read from its first occurrence. `copies` is capped at 2."""
    copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
    first_occurrences_df = occurrences_df.groupBy(*_FRAGMENT_KEYS).agg(
        copies, F.min(F.struct(*ROW_KEY_COLUMNS, "start", "length")).alias("first")
    )
    requests_col = F.collect_list(
        F.struct(*_FRAGMENT_KEYS, "copies", "first.start", "first.length")
    ).alias("wanted")
    requests_df = first_occurrences_df.groupBy(
        *(f"first.{name}" for name in ROW_KEY_COLUMNS)
    ).agg(requests_col)
    return (
        texts_df.dropDuplicates(ROW_KEY_COLUMNS)
        .join(requests_df, ROW_KEY_COLUMNS)
        .select("data", "wanted")
        .mapInArrow(_fetch_fragment_bytes, _TEXT_SCHEMA)
    )


def _find_long_matches(fragments_df: DataFrame, min_bytes: int) -> DataFrame:
    shards_df = (
        fragments_df.repartition("row_id")
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("*")).alias("fragments"))
    )
    return shards_df.mapInArrow(
        partial(_mark_matches, min_bytes=min_bytes), _SPAN_SCHEMA
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans. A new span begins when a start exceeds all previous ends."""
    window_spec = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.distinct().withColumn(
        "opens",
        F.when(
            F.col("start") > F.coalesce(max_previous_end, F.lit(-1)), F.col("start")
        ),
    )
    spans = spans.withColumn(
        "start",
        F.max("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged_df = spans.groupBy(*ROW_KEY_COLUMNS, "start").agg(F.max("end").alias("end"))
    return merged_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _extract_fragment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_by_size(np.diff(buffers(batch["data"])[1]), 2**22):
            data, offsets = buffers(batch["data"][row_slice])
            text_indices, starts, ends, anchors = _compute_fragment_bounds(
                data, offsets, window, anchor_length
            )
            raw_bytes = data.tobytes()
            anchors = _hash_spans(raw_bytes, anchors, anchors + anchor_length)
            first, last = _find_periodic_runs(text_indices, starts, anchors)
            text_indices, starts, ends, anchors = (
                text_indices[first],
                starts[first],
                ends[last],
                anchors[first],
            )
            position_columns = {
                "start": starts - offsets[text_indices],
                "length": ends - starts,
                "n_anchors": last - first + 1,
            }
            yield pa.record_batch(
                {
                    name: batch[name][row_slice].take(text_indices)
                    for name in (*ROW_KEY_COLUMNS, "copies")
                }
                | {
                    name: values.astype(np.int32)
                    for name, values in position_columns.items()
                }
                | {"anchor": anchors, "digest": _hash_spans(raw_bytes, starts, ends)}
            )


def _compute_fragment_bounds(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor position of each fragment in a buffer of concatenated texts."""
    anchors = np.empty(max(len(data) - window + 1, 0), np.int32)
    for chunk_start in range(0, len(anchors), _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
        anchors[chunk_start : chunk_start + _SCAN_BYTES] = (
            chunk_start + _find_anchor_positions(chunk, window, anchor_length)
        )
    # Windows starting at or after `start_limits` would cross into the next text.
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    split_points = np.sort(
        np.concatenate(
            [
                np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                offsets[:-1],
                start_limits,
            ]
        )
    )
    starts = split_points[:-1]
    stops = split_points[1:]
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < stops) & (starts < start_limits[text_indices])
    return (
        text_indices[is_valid],
        starts[is_valid],
        stops[is_valid] + window - 1,
        anchors[starts[is_valid]],
    )


def _find_periodic_runs(
    text_indices: np.ndarray, starts: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of adjacent fragments to merge because their anchors are equal."""
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    buckets = (
        starts - np.maximum.accumulate(starts * is_run_start)
    ) // _PERIODIC_WINDOWS
    is_run_start[1:] |= buckets[1:] != buckets[:-1]
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Return each window's anchor position, leftmost on ties. Hashes and sliding minima are computed by doubling."""
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(anchor_length):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 15) * np.uint32(
            0x9E3779B1
        ) + hashes[step:]
    packed_keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(window - anchor_length + 1):
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
    return packed_keys.astype(np.int32)


def _doubling_steps(length: int) -> Iterator[int]:
    width = 1
    while width < length:
        yield (step := min(width, length - width))
        width += step


def _hash_spans(raw_bytes: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(raw_bytes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _fetch_fragment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_by_size(
            batch["wanted"].value_lengths().to_numpy(), 2**13
        ):
            data, offsets = buffers(batch["data"][row_slice])
            requests = batch["wanted"][row_slice]
            anchors, digests, copies, starts, lengths = requests.flatten().flatten()
            starts = (
                np.repeat(offsets[:-1], requests.value_lengths()) + starts.to_numpy()
            )
            fragments = [
                data[start : start + size].tobytes()
                for start, size in zip(starts.tolist(), lengths.to_pylist())
            ]
            yield pa.record_batch(
                [anchors, digests, copies, pa.array(fragments, pa.binary())],
                [*ROW_KEY_COLUMNS, "copies", "data"],
            )


def _mark_matches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["fragments"]
        _, batch_offsets = buffers(groups.flatten().field("data"))
        for row_slice in split_by_size(
            np.diff(batch_offsets[bounds_of(groups.value_lengths().to_numpy())]),
            _SHARD_BYTES,
        ):
            shard = groups[row_slice].flatten()
            data, offsets = buffers(shard.field("data"))
            match_lengths = RunIndex(
                data, offsets, shard.field("copies").to_numpy()
            ).matching_statistics()
            starts = np.flatnonzero(match_lengths >= min_bytes)
            fragment_indices = np.searchsorted(offsets, starts, "right") - 1
            # Merge matches at consecutive positions within a fragment into one span.
            is_span_start = np.diff(starts + fragment_indices, prepend=-2) != 1
            fragment_indices, first, last = (
                fragment_indices[is_span_start],
                starts[is_span_start],
                starts[np.roll(is_span_start, -1)],
            )
            span_columns = {
                "start": first - offsets[fragment_indices],
                "end": last + min_bytes - offsets[fragment_indices],
            }
            yield pa.record_batch(
                {
                    name: shard.field(name).take(fragment_indices)
                    for name in ROW_KEY_COLUMNS
                }
                | {
                    name: values.astype(np.int32)
                    for name, values in span_columns.items()
                }
            )


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    arrow_type = pa.struct(
        {"n_bytes": pa.int64(), "kept_bytes": pa.binary(), "rest": pa.string()}
    )
    for texts, spans in batches:
        for row_slice in split_by_size(np.diff(buffers(texts)[1]), 2**21):
            yield pa.array(
                map(
                    _remove_spans,
                    texts[row_slice].to_pylist(),
                    spans[row_slice].to_pylist(),
                ),
                arrow_type,
            )


def _remove_spans(
    text: bytes | None, spans: list[dict]
) -> tuple[int, bytes, str | None]:
    if text is None:
        return 0, b"", None
    boundaries = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(text),
    ]
    segments = [
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return (
        len(text),
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )
