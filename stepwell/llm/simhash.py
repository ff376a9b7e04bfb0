"""Near-duplicate document detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

The bits of a fingerprint are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of j consecutive segments differs in at most j * d / m bits. The first segments
of such a chain have a budget below one bit, so they must match exactly and serve as the bucket key for candidate pairs.
The longer chains then prune those candidates before the full Hamming distance is computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, islice, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from stepwell.llm.arrays import bounds_of, scalar_text_udf, split_by_size
from stepwell.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from stepwell.llm.frames import (
    ROW_KEY_COLUMNS,
    to_bytes,
    row_key,
    stored,
    join_by_row_key,
)

SEED = 42

# `ring` masks the bits that are split into segments, `start` is the first segment of the chain, `unchecked` masks the
# bits in which members of a bucket may still differ, and `bucket` holds the values of all other bits.
_BUCKET_KEYS = ["ring", "start", "unchecked", "bucket"]
_BUCKET_ENTRY_SCHEMA = ", ".join(
    f"{name} bigint" for name in [*_BUCKET_KEYS, "fingerprint"]
)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each text's 64-bit `fingerprint` and its `component_id`, the smallest id in its connected component.

    Texts are linked if their fingerprints differ in at most `max_distance` bits. A-Z are lowercased, words are split on
    ASCII whitespace, and a text with fewer than `shingle_words` words is a single shingle. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so a tie gives 0. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. `component_id` is null only if every id in the group is null.

    The search is exact: a bucket of more than `max_bucket` fingerprints is not truncated, but split again using a
    ring over its remaining bits. Identical fingerprints are deduplicated before the search.

    Texts are never truncated. Every row gets a result, including duplicates and rows with nulls in other columns.
    Empty input gives empty output. Existing columns with the same name as an output column are overwritten.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    clusters = _cluster_fingerprints(
        fingerprints, PigeonringSearch(max_distance), max_bucket
    )
    components = stored(clusters.selectExpr("fingerprint", "leader.id AS component_id"))
    labels = fingerprints.drop("id").distinct().join(components, "fingerprint")
    return join_by_row_key(docs, stored(labels), id_col, text_col)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row from each group found by `near_duplicate_groups`: the one with the smallest id.

    Null ids sort last. Ties are broken by the smaller text hash, then the smaller row hash, so duplicate rows are kept
    once. Null, empty and blank texts form one group. Columns are unchanged, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    representatives = _cluster_fingerprints(
        fingerprints, PigeonringSearch(max_distance), max_bucket
    ).filter("leader.fingerprint = fingerprint")
    keyed_rows = docs.select(*row_key(id_col, text_col), F.struct("*").alias("row"))
    deduplicated = keyed_rows.groupBy(*ROW_KEY_COLUMNS).agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(
        representatives.select(*(f"leader.{name}" for name in ROW_KEY_COLUMNS)),
        ROW_KEY_COLUMNS,
        "left_semi",
    ).select("row.*")


@dataclass(frozen=True)
class PigeonringSearch:
    """Finds all pairs of fingerprints within a Hamming distance of `max_distance`."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32:
            raise ValueError("max_distance must be between 0 and 31")

    @property
    def budgets(self) -> list[int]:
        """The maximum number of differing bits for chains of 1, 2, ... segments, up to the whole ring."""
        n_segments = 2 * self.max_distance + 1
        return [
            length * self.max_distance // n_segments
            for length in range(1, n_segments + 1)
        ]

    def links(self, fingerprints: DataFrame, max_bucket: int) -> DataFrame:
        """Return `EDGE_SCHEMA` edges that connect distinct fingerprints exactly when a path of close pairs does."""
        pending = fingerprints.selectExpr("-1L AS ring", "fingerprint")
        edge_dfs = []
        while True:
            entries = pending.mapInArrow(self._seats, _BUCKET_ENTRY_SCHEMA)
            is_splittable = F.bit_count("unchecked") >= len(self.budgets)
            oversized = stored(
                entries.groupBy(*_BUCKET_KEYS)
                .count()
                .filter((F.col("count") > max_bucket) & is_splittable)
            )
            members = F.collect_list("fingerprint").alias("members")
            buckets = (
                entries.join(oversized, _BUCKET_KEYS, "left_anti")
                .groupBy(*_BUCKET_KEYS)
                .agg(members)
            )
            edge_dfs.append(
                buckets.filter("size(members) > 1").mapInArrow(
                    self._close_pairs, EDGE_SCHEMA
                )
            )
            if oversized.isEmpty():
                return reduce(DataFrame.union, edge_dfs)
            to_split = entries.join(oversized, _BUCKET_KEYS, "left_semi").selectExpr(
                "unchecked AS ring", "fingerprint"
            )
            pending = stored(to_split.distinct())

    def _chains(self, ring: int, start: int) -> np.ndarray:
        """Return the bitmasks for chains of 1, 2, ... segments of `ring`, beginning at segment `start`."""
        bits = [1 << position for position in range(64) if ring >> position & 1]
        n_segments = len(self.budgets)
        segments = [
            sum(bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments])
            for i in range(n_segments)
        ]
        return np.array(
            list(accumulate(segments[start:] + segments[:start], or_)), np.uint64
        ).view(np.int64)

    def _seats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = batch["ring"].to_numpy()
            for ring in np.unique(rings).tolist():
                fingerprints = batch["fingerprint"].to_numpy()[rings == ring]
                for start in range(len(self.budgets)):
                    unchecked = (
                        ring & ~self._chains(ring, start)[self.budgets.count(0) - 1]
                    )
                    constants = [
                        np.full(len(fingerprints), value)
                        for value in (ring, start, unchecked)
                    ]
                    yield pa.record_batch(
                        [*constants, fingerprints & ~unchecked, fingerprints],
                        [*_BUCKET_KEYS, "fingerprint"],
                    )

    def _close_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = batch["ring"].to_numpy()
            starts = batch["start"].to_numpy()
            for ring, start in sorted(set(zip(rings.tolist(), starts.tolist()))):
                buckets = batch["members"].filter((rings == ring) & (starts == start))
                for chunk in split_by_size(buckets.value_lengths().to_numpy(), 2**16):
                    yield self._link_members(buckets[chunk], self._chains(ring, start))

    def _link_members(
        self, buckets: pa.ListArray, chain_masks: np.ndarray
    ) -> pa.RecordBatch:
        fingerprints = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        bucket_ends = np.repeat(bounds_of(sizes)[1:], sizes)
        active_idx = np.arange(len(fingerprints))
        # The last chain covers the whole ring, so its filter is the full Hamming distance check.
        filters = list(zip(chain_masks, self.budgets))[self.budgets.count(0) :]
        pairs = []
        for offset in range(1, sizes.max()):
            active_idx = active_idx[active_idx + offset < bucket_ends[active_idx]]
            left = fingerprints[active_idx]
            right = fingerprints[active_idx + offset]
            for mask, budget in filters:
                within_budget = (
                    np.bitwise_count(((left ^ right) & mask).view(np.uint64)) <= budget
                )
                left = left[within_budget]
                right = right[within_budget]
            pairs.append((left, right))
        return build_star_edges(*map(np.concatenate, zip(*pairs)))


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    simhash_udf = scalar_text_udf(
        "fingerprint bigint", partial(_simhash, shingle_words=shingle_words)
    )
    fingerprint = simhash_udf(to_bytes(text_col))["fingerprint"].alias("fingerprint")
    return stored(
        docs.select(*row_key(id_col, text_col), F.col(id_col).alias("id"), fingerprint)
    )


def _simhash(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    votes = np.zeros(64, np.int64)
    for digests in batched(
        map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)), 2**13
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int16) - len(digests)
    return (int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True),)


def _cluster_fingerprints(
    fingerprints: DataFrame, search: PigeonringSearch, max_bucket: int
) -> DataFrame:
    """Map each distinct `fingerprint` to its cluster's representative (`leader`): the first row by id, nulls last."""
    first_row = F.min(
        F.struct(
            F.isnull("id").alias("nameless"), "id", *ROW_KEY_COLUMNS, "fingerprint"
        )
    ).alias("leader")
    distinct = stored(fingerprints.groupBy("fingerprint").agg(first_row))
    roots = connected_components(search.links(distinct, max_bucket)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = stored(
        with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    return (
        with_roots.drop("leader")
        .join(representatives, "root")
        .select("fingerprint", "leader")
    )
