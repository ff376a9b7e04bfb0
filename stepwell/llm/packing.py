"""Packing tokenized documents into training sequences with little padding.

`cut_documents` tokenizes, `place_pieces` gives each piece its sequence, and `assemble_sequences` builds them. A
document is cut only where it is longer than a sequence. The patterns of lengths that share a sequence come from a
linear program over the histogram of lengths, which is all that leaves the executors.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stepwell.llm.arrays import (
    BATCH_BYTES,
    Words,
    bounds_of,
    buffers,
    from_buffers,
    split_by_size,
    spread,
)
from stepwell.llm.bpe import ID_BYTES, require_separable_words
from stepwell.llm.cutting_stock import plan_bins, bucket_item_sizes
from stepwell.llm.frames import stored, text_of
from stepwell.operators.ordering import with_global_row_number

_CHUNK_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts, append `end_id`, and cut them into full pieces of `capacity` tokens and a rest.

    Returns per piece the id, `start` (the document's tokens before it), `length`, `doc_tokens` and its `ids`, as
    little-endian 32-bit numbers. No other column is kept. A null or empty text is `end_id` alone. Each row is a
    document, whether or not its id is null or repeated, and an empty table has no pieces.

    `tokenizer_file` is a byte-level tokenizer of the `tokenizers` library that keeps every byte of a text. Special
    tokens written in a text get their ids.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.normalizer or type(tokenizer.decoder).__name__ != "ByteLevel":
        raise ValueError(
            f"{tokenizer_file} is not a byte-level tokenizer that keeps every byte"
        )
    require_separable_words(tokenizer)
    texts = docs.select(id_col, text_of(text_col))
    cut = partial(
        _chunk_batches, definition=tokenizer.to_str(), end_id=end_id, capacity=capacity
    )
    return texts.mapInArrow(
        cut, StructType([texts.schema[0], *StructType.fromDDL(_CHUNK_SCHEMA)])
    )


def pack_chunks(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    exact_up_to: int = 128,
    step: int = 8,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add each piece's `sequence_id`, from 0 without gaps, and its `offset` there, from 0 without gaps.

    The linear program takes lengths up to `exact_up_to` tokens as they are, and longer ones in classes at most `step`
    wide. The pieces of a length are ranked by id and start, and take that length's places in the plan in turn. Ranks
    come from a range sort, which spreads even the commonest length over all tasks. Equal rows each get a place.
    A length that is null or outside 1 to `capacity` is an error. An empty table stays empty. Columns named
    `sequence_id` or `offset` are replaced, and all others kept.
    """
    given = pieces.drop("sequence_id", "offset")
    numbered = stored(
        given.select(
            F.monotonically_increasing_id().alias("piece"), F.struct("*").alias("row")
        )
    )
    length = F.when(
        F.col("row.length").between(1, capacity), F.col("row.length")
    ).alias("length")
    sizes = numbered.select(
        "piece", length, "row.start", F.col("row")[id_col].alias("id")
    )

    histogram = dict(sizes.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    demand = np.array([histogram.get(tokens, 0) for tokens in range(capacity + 1)])
    patterns, uses = plan_bins(bucket_item_sizes(demand, exact_up_to, step))

    ranked = with_global_row_number(sizes, ["length", "id", "start", "piece"], "rank")
    placed = ranked.withColumn(
        "sequence_id", _sequence_id_for_rank(F.col("rank") - 1, patterns, uses)
    )
    filled = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    places = stored(
        placed.select(
            "piece", "sequence_id", (filled - F.col("length")).alias("offset")
        )
    )
    return numbered.join(places, "piece").select("row.*", "sequence_id", "offset")


def assemble_sequences(
    placed: DataFrame, *, pad_id: int, capacity: int = 2048, id_col: str = "doc_id"
) -> DataFrame:
    """One row per `sequence_id`: its `ids` padded to `capacity`, `n_tokens` before padding, and its `pieces`.

    `pieces` lists the offset, length, id and start of each piece in order, from which attention masks follow. Equal
    pieces each keep their place, and an id may be null. No other column is kept, and an empty table has no sequences.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", id_col, "start", "ids"))
    ).alias("parts")
    sequences = placed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    tokens = F.aggregate(
        "parts", F.lit(b""), lambda earlier, part: F.concat(earlier, part["ids"])
    )
    padding = F.repeat(
        F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()),
        (capacity - F.col("n_tokens")).cast("int"),
    )
    layout = F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(tokens, F.unhex(padding)).alias("ids"),
        layout,
    )


def _sequence_id_for_rank(
    rank: Column, patterns: np.ndarray, uses: np.ndarray
) -> Column:
    """The sequence of the piece with this rank. Each size's ranks run through the patterns that contain the size."""
    sizes, holders = np.nonzero(patterns.T)
    per_sequence = patterns[holders, sizes]
    first_ranks = bounds_of(per_sequence * uses[holders])
    first_sequences = bounds_of(uses)[holders]

    def sequence_ids(ranks: pa.Array) -> pa.Array:
        values = ranks.to_numpy()
        at = np.searchsorted(first_ranks, values, "right") - 1
        return pa.array(
            first_sequences[at] + (values - first_ranks[at]) // per_sequence[at]
        )

    return F.arrow_udf(sequence_ids, "bigint")(rank)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encode_words = _WordEncoder(Tokenizer.from_str(definition))
    for batch in batches:
        doc_ids, texts = batch.columns
        done = 0
        for part in split_by_size(np.diff(buffers(texts)[1]), BATCH_BYTES):
            for encoded in Words.of(texts[part]).translated(encode_words):
                data, bounds = buffers(encoded)
                ids = np.insert(data.view("<u4"), bounds[1:] // ID_BYTES, end_id)
                totals = np.diff(bounds).astype(np.int64) // ID_BYTES + 1
                counts = -(-totals // capacity)
                owners = np.repeat(np.arange(len(totals)), counts)
                starts = spread(np.zeros_like(counts), counts) * capacity
                lengths = np.minimum(totals[owners] - starts, capacity)
                piece_ids = from_buffers(
                    ids, bounds_of(lengths) * ID_BYTES, pa.binary()
                )
                columns = [
                    doc_ids.take(done + owners),
                    starts,
                    lengths,
                    totals[owners],
                    piece_ids,
                ]
                yield pa.record_batch(
                    columns,
                    [batch.column_names[0], "start", "length", "doc_tokens", "ids"],
                )
                done += len(totals)


class _WordEncoder:
    """The ids of each of many words. They are encoded as a few long texts, and told apart again by their bytes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # A task has one core. Left alone, the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            number: len(added.content.encode())
            for number, added in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def __call__(self, words: list[str]) -> pa.Array:
        # Only a word that starts with white space and ends without any can stand next to others unchanged.
        sociable = np.array(
            [
                word[0] in " \n" and word[-1].isprintable() and word[-1] != " "
                for word in words
            ],
            bool,
        )
        order = np.argsort(sociable, kind="stable")
        ordered = [words[number] for number in order.tolist()]
        alone = np.count_nonzero(~sociable)
        texts = [*ordered[:alone], *map("".join, batched(ordered[alone:], 128))]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        bounds = np.searchsorted(
            bounds_of(self._token_bytes[ids]),
            buffers(pa.array(ordered, pa.string()))[1],
        )
        return from_buffers(ids, bounds * ID_BYTES, pa.binary()).take(np.argsort(order))
