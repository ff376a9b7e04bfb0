"""Batch lexical search: retrieve the top documents for many queries using integer-arithmetic BM25.

Each document is reduced to a *bag* of words: its term frequencies over the query vocabulary. Documents with the same
bag and length factor score identically for every query, so each such equivalence *class* is scored once and then
expanded to its members. No posting lists are built, so a term that occurs in every document does not become a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stepwell.llm.arrays import bounds_of, buffers, from_buffers, split_by_size, spread
from stepwell.llm.frames import to_bytes, stored

# Maps each byte to its normalized form, or to 0 for a delimiter (any ASCII character other than a letter or digit).
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_TERM_COUNT_DTYPE = np.dtype([("term", "<u4"), ("count", "<u4")])
_TEXT_BYTES_PER_BATCH = 2**21
_CELLS_PER_BATCH = 2**18

# Approximate cost of one sparse (query, class) pair in dense matrix product cells, and the cap on the matrix size.
_CELLS_PER_PAIR = 200
_MAX_MATRIX_CELLS = 2**22

# Doubles add integers exactly up to 53 bits, and a saturation value needs at most 20.
_EXACT_BITS, _SATURATION_BITS = 53, 20


@dataclass(frozen=True)
class BM25:
    """BM25 parameters, with k1 in tenths and b in percent. Scores are exact integers, scaled by 10^9 / (k1 + 1)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, num_docs: int, doc_freq: int) -> int:
        """Return the scaled IDF weight of a term that occurs in `doc_freq` of `num_docs` documents."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_factor(self, n_terms: str, num_docs: int, total_terms: int) -> str:
        """Return a SQL expression for the length normalization 1 - b + b * length / mean length, in percent."""
        scaled = f"CAST({n_terms} * {self.b_percent} AS decimal(18,0)) * {num_docs}"
        return f"{100 - self.b_percent} + ({scaled}) div {max(total_terms, 1)}"

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    top: int = 10,
    scoring: BM25 = BM25(),
    block_bytes: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """Return each query's `top` documents with a positive score: query id, 1-based `rank`, document id and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts may be any length.
    Repeated query terms count once per occurrence. Ties are broken by ascending document id, with nulls last.

    A null or empty text has no terms: such documents are excluded from the corpus statistics, and such queries return
    no results. Every row is a separate document or query, including duplicates and rows with a null id. If either
    input is empty, the result is empty. Other columns are ignored, regardless of their names.

    Queries are sent to the executors in blocks of about `block_bytes`, and the documents are scanned once per block.
    """
    doc_texts = docs.select(F.col(id_col).alias("id"), to_bytes(text_col))
    query_texts = queries.select(
        F.col(query_id_col).alias("query_id"), to_bytes(query_text_col).alias("text")
    )
    id_type = query_texts.schema[0].dataType.simpleString()
    rankings = [
        _rank_documents(doc_texts, block, id_type, top, scoring)
        for block in _iter_query_blocks(query_texts, block_bytes)
    ]
    return reduce(DataFrame.union, rankings).toDF(query_id_col, "rank", id_col, "score")


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts` and return all terms in order, along with the index of each term's source text."""
    data, offsets = buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_term_byte = normalized != 0
    follows_boundary = np.concatenate([[True], ~is_term_byte])
    follows_boundary[offsets] = True
    is_term_start = is_term_byte & follows_boundary[:-1]
    term_bytes = normalized[is_term_byte]
    terms = from_buffers(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
        pa.binary(),
    )
    return terms, np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets)),
    )


def group_identical_bags(bags: DataFrame, top: int) -> DataFrame:
    """Return one row per distinct `bag` and `length_factor`, with its `top` smallest ids as `members`.

    No other member can reach the top results. Rows are partitioned by a hash and by the bag itself, so collisions do
    not merge classes. Spark applies the limit on both sides of the shuffle, so a task sends at most `top` rows for even
    the largest group of duplicates.
    """
    class_window = Window.partitionBy("digest", "length_factor", "bag").orderBy(
        F.asc_nulls_last("id")
    )
    hashed = bags.withColumn("digest", F.xxhash64("bag", "length_factor"))
    top_members = hashed.withColumn("place", F.row_number().over(class_window)).where(
        F.col("place") <= top
    )
    unbounded_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    classes = top_members.withColumn(
        "members", F.collect_list(F.struct("id")).over(unbounded_window)
    )
    return classes.where("place = 1").select("bag", "length_factor", "members")


class QueryBlock:
    """A block of queries encoded as bags of words over a shared vocabulary. Queries with no terms are dropped."""

    def __init__(self, ids: pa.Array, texts: pa.Array) -> None:
        terms, text_indices = extract_terms(texts)
        self.vocabulary = terms.unique()
        self.entries, offsets = self.bags(terms, text_indices, len(texts))
        sizes = np.diff(offsets)
        self.ids = ids.filter(sizes > 0)
        self.owners = np.repeat(np.arange(len(self.ids)), sizes[sizes > 0])

    def bags(
        self, terms: pa.Array, text_indices: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (term, count) entries of all bags, sorted by term within each bag, and the bag offsets."""
        term_ids = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
        packed_keys, counts = np.unique(
            (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        entries = np.empty(len(packed_keys), _TERM_COUNT_DTYPE)
        entries["term"], entries["count"] = packed_keys & 0xFFFFFFFF, counts
        return entries, np.searchsorted(packed_keys, np.arange(num_texts + 1) << 32)


class ClassScorer:
    """Computes exact class scores for a query block, given each term's weight and relative document frequency.

    The few terms that are common in both queries and documents are scored with one dense matrix product. The rest are
    scored sparsely, visiting only the (query, class) pairs that share the term. Both paths give identical scores.
    """

    def __init__(
        self,
        block: QueryBlock,
        weights: np.ndarray,
        doc_fractions: np.ndarray,
        scoring: BM25,
    ) -> None:
        self.ids, self._scoring = block.ids, scoring
        term_order = np.argsort(block.entries["term"], kind="stable")
        terms = block.entries["term"][term_order]
        queries = block.owners[term_order]
        values = (weights[terms] * block.entries["count"][term_order]).astype(float)
        self._bits_at_once = (
            _EXACT_BITS - int(np.bincount(queries, values).max(initial=0)).bit_length()
        )

        query_freqs = np.bincount(terms, minlength=len(weights))
        common_terms = np.argsort(-query_freqs * doc_fractions)[
            : _MAX_MATRIX_CELLS // max(len(self.ids), 1)
        ]
        common_terms = common_terms[
            (query_freqs * doc_fractions)[common_terms] * _CELLS_PER_PAIR
            > len(self.ids)
        ]
        self._rows = np.full(len(weights), -1)
        self._rows[common_terms], query_freqs[common_terms] = (
            np.arange(len(common_terms)),
            0,
        )
        is_rare = self._rows[terms] < 0
        self._common = self._rows[terms[~is_rare]], queries[~is_rare], values[~is_rare]
        self._askers = query_freqs
        self._starts = bounds_of(query_freqs)
        self._queries = queries[is_rare]
        self._values = values[is_rare]

    def scores(
        self, classes: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Split `classes` into chunks of bounded cost and yield each with its class-by-query score matrix."""
        data, offsets = buffers(classes["bag"])
        entries = data.view(_TERM_COUNT_DTYPE)
        offsets = offsets // _TERM_COUNT_DTYPE.itemsize
        costs = np.diff(bounds_of(self._askers[entries["term"]] + 1)[offsets]) + sum(
            self._matrix.shape
        )
        for chunk_slice in split_by_size(costs, _CELLS_PER_BATCH):
            chunk = classes[chunk_slice]
            chunk_entries = entries[
                offsets[chunk_slice.start] : offsets[chunk_slice.stop]
            ]
            class_indices = np.repeat(
                np.arange(len(chunk)),
                np.diff(offsets[chunk_slice.start : chunk_slice.stop + 1]),
            )
            length_factors = chunk["length_factor"].to_numpy()[class_indices]
            saturations = self._scoring.saturation(
                chunk_entries["count"].astype(np.int64), length_factors
            )
            scores = np.zeros((len(chunk), len(self.ids)), np.int64)
            # Only a query with several hundred thousand terms needs more than one pass.
            for shift in range(0, _SATURATION_BITS, self._bits_at_once):
                digits = saturations >> shift & (1 << self._bits_at_once) - 1
                scores += (
                    self._products(
                        len(chunk), class_indices, chunk_entries["term"], digits
                    ).astype(np.int64)
                    << shift
                )
            yield chunk, scores

    @cached_property
    def _matrix(self) -> np.ndarray:
        """Term-by-query weights for the common terms. The matrix is mostly zeros, so it is built lazily in the task."""
        rows, queries, values = self._common
        matrix = np.zeros((rows.max(initial=-1) + 1, len(self.ids)))
        matrix[rows, queries] = values
        return matrix

    def _products(
        self,
        num_classes: int,
        class_indices: np.ndarray,
        terms: np.ndarray,
        saturations: np.ndarray,
    ) -> np.ndarray:
        # Rare terms map to an extra last column, which is excluded from the dense product.
        bags = np.zeros((num_classes, len(self._matrix) + 1))
        bags[class_indices, self._rows[terms]] = saturations
        dense_scores = bags[:, :-1] @ self._matrix
        query_freqs = self._askers[terms]
        pair_indices = spread(self._starts[terms], query_freqs)
        flat_indices = (
            np.repeat(class_indices * len(self.ids), query_freqs)
            + self._queries[pair_indices]
        )
        sparse_scores = np.bincount(
            flat_indices,
            np.repeat(saturations, query_freqs) * self._values[pair_indices],
            dense_scores.size,
        )
        return dense_scores + sparse_scores.reshape(dense_scores.shape)


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[QueryBlock]:
    """Yield at least one query block. Excluding its last query, each block has less than `block_bytes` of text."""
    queries = queries.where("length(text) > 0")
    num_partitions = (
        queries.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_bytes + 1
    id_type = to_arrow_type(queries.schema[0].dataType)
    ids, texts, size = [], [], 0
    for query_id, text in queries.repartition(num_partitions).toLocalIterator():
        if size >= block_bytes:
            yield QueryBlock(pa.array(ids, id_type), pa.array(texts, pa.binary()))
            ids, texts, size = [], [], 0
        ids.append(query_id)
        texts.append(bytes(text))
        size += len(text)
    yield QueryBlock(pa.array(ids, id_type), pa.array(texts, pa.binary()))


def _rank_documents(
    texts: DataFrame, block: QueryBlock, query_id_type: str, top: int, scoring: BM25
) -> DataFrame:
    id_type = texts.schema[0].dataType.simpleString()
    bags = stored(
        texts.mapInArrow(
            partial(_to_bags, block=block), f"id {id_type}, n_terms bigint, bag binary"
        )
    )
    num_docs, total_terms = bags.selectExpr(
        "count_if(n_terms > 0)", "coalesce(sum(n_terms), 0)"
    ).first()
    partial_doc_freqs = bags.select("bag").mapInArrow(
        partial(_count_document_frequencies, block=block), "term bigint, holders bigint"
    )
    weights = np.zeros(len(block.vocabulary), np.int64)
    doc_fractions = np.zeros(len(block.vocabulary))
    for term, doc_freq in partial_doc_freqs.groupBy("term").sum("holders").collect():
        weights[term], doc_fractions[term] = (
            scoring.weight(num_docs, doc_freq),
            doc_freq / num_docs,
        )

    length_factor = F.expr(scoring.length_factor("n_terms", num_docs, total_terms))
    classes = group_identical_bags(
        bags.where("length(bag) > 0").withColumn("length_factor", length_factor), top
    )
    scored = classes.mapInArrow(
        partial(
            _score_top_classes,
            scorer=ClassScorer(block, weights, doc_fractions, scoring),
            top=top,
        ),
        f"query bigint, query_id {query_id_type}, score bigint, members array<struct<id {id_type}>>",
    )
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("id")
    )
    hits = scored.select("query", "query_id", "score", F.inline("members"))
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= top
    )
    return stored(ranked.select("query_id", "rank", "id", "score"))


def _to_bags(
    batches: Iterator[pa.RecordBatch], block: QueryBlock
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in split_by_size(
            np.diff(buffers(batch[1])[1]), _TEXT_BYTES_PER_BATCH
        ):
            ids, texts = batch[chunk_slice].columns
            terms, text_indices = extract_terms(texts)
            entries, offsets = block.bags(terms, text_indices, len(texts))
            bags = from_buffers(
                entries.view(np.uint8),
                offsets * _TERM_COUNT_DTYPE.itemsize,
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "id": ids,
                    "n_terms": np.bincount(text_indices, minlength=len(texts)),
                    "bag": bags,
                }
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], block: QueryBlock
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(block.vocabulary), np.int64)
    for batch in batches:
        doc_freqs += np.bincount(
            buffers(batch["bag"])[0].view(_TERM_COUNT_DTYPE)["term"],
            minlength=len(doc_freqs),
        )
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _score_top_classes(
    batches: Iterator[pa.RecordBatch], scorer: ClassScorer, top: int
) -> Iterator[pa.RecordBatch]:
    """Score every class against every query, emitting positive scores within this task's running `top` (with ties)."""
    top_scores = np.ones((len(scorer.ids), top), np.int64)
    for classes, scores in (
        chunk for batch in batches for chunk in scorer.scores(batch)
    ):
        active_queries = np.flatnonzero((scores >= top_scores[:, 0]).any(axis=0))
        scores = scores[:, active_queries].T
        top_scores[active_queries] = np.partition(
            np.hstack([top_scores[active_queries], scores]), -top
        )[:, -top:]
        query_indices, class_indices = np.nonzero(
            scores >= top_scores[active_queries, :1]
        )
        query_columns = {
            "query": active_queries[query_indices],
            "query_id": scorer.ids.take(active_queries[query_indices]),
        }
        yield pa.record_batch(
            query_columns
            | {
                "score": scores[query_indices, class_indices],
                "members": classes["members"].take(class_indices),
            }
        )
