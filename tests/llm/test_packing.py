"""Tests that sequence packing places each token exactly once and that the solver matches exhaustive search."""

import zlib
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stepwell.llm import plans
from stepwell.llm.cutting_stock import (
    find_best_patterns,
    plan_bins,
    solve_lp_relaxation,
    bucket_item_sizes,
)
from stepwell.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from stepwell.llm.sources import (
    TRAINING_TOKENIZER,
    read_documents,
    resolve_tokenizer_path,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TRAINING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def enumerate_patterns(sizes: np.ndarray, capacity: int) -> np.ndarray:
    counts = np.array(list(product(*(range(capacity // size + 1) for size in sizes))))
    return counts[counts @ sizes <= capacity]


def sequence_lengths(chunks: list[Row]) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(8))
def test_pricing_and_lp_relaxation_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(5, 14), 3, replace=False))
    prices = rng.uniform(-0.2, 1, 3)
    patterns = enumerate_patterns(sizes, 23)
    best_values = [
        (patterns[patterns[:, item] > 0] @ prices).max() for item in range(3)
    ]
    assert find_best_patterns(sizes, prices, 23) @ prices == pytest.approx(best_values)

    demand = np.bincount(sizes, rng.integers(1, 900, 3), 24).astype(np.int64)
    bases = [
        np.array(basis).T
        for basis in combinations(patterns, 3)
        if np.linalg.matrix_rank(basis) == 3
    ]
    min_bins = min(
        bin_counts.sum()
        for basis in bases
        if (bin_counts := np.linalg.solve(basis, demand[sizes])).min() > -1e-9
    )
    assert solve_lp_relaxation(demand, gap=0)[1].sum() == pytest.approx(
        min_bins, rel=1e-6
    )


def test_column_generation_beats_first_fit_decreasing():
    demand = np.bincount([51, 27, 26, 23], [6000, 6000, 6000, 12000], 101).astype(
        np.int64
    )
    # First-fit decreasing needs 11,000 bins.
    assert plan_bins(demand)[1].sum() == 9000


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=40)
)
@settings(deadline=None, database=None)
def test_bin_plan_assigns_every_item_exactly_once(counts):
    demand = np.array([0, *counts])
    patterns, bin_counts = plan_bins(demand)
    assert (bin_counts @ patterns == demand).all() and (
        patterns @ np.arange(len(demand)) <= len(counts)
    ).all()


@pytest.mark.parametrize(
    ("shortest", "longest"), [(2, 30), (20, 100), (100, 600), (1, 2048), (682, 682)]
)
def test_padding_is_under_one_percent_across_chunk_lengths(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 100_000)
    demand = np.bincount(lengths, minlength=2049)
    bucketed_demand = bucket_item_sizes(demand, exact_up_to=128, step=8)
    assert (np.repeat(np.arange(2049), bucketed_demand) >= np.sort(lengths)).all() and (
        bucketed_demand[:129] == demand[:129]
    ).all()
    assert lengths.sum() > 0.99 * 2048 * plan_bins(bucketed_demand)[1].sum()


def test_short_chunks_pack_into_minimum_number_of_sequences(spark):
    chunks_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0L AS start", "2 + id % 29 AS length"
    )
    lengths = sequence_lengths(pack_chunks(chunks_df).collect())
    assert max(lengths) == 2048 and len(lengths) == -(-sum(lengths) // 2048)


def test_edge_case_rows_round_trip_through_packing(tokens):
    rows = with_edge_case_rows(
        [generate_text(seed, 7 * seed) for seed in range(30)]
        + [" a" * 63, " a" * 64, generate_text(1, 40_000)]
    )
    chunks_df = chunk_documents(
        make_corpus(rows),
        resolve_tokenizer_path(TRAINING_TOKENIZER),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_chunks(chunks_df, capacity=64, step=1)
    actual = []
    for sequence in assemble_sequences(packed_df, pad_id=258, capacity=64).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [258] * (64 - sequence.n_tokens)
        actual += [
            (chunk.doc_id, chunk.start, ids[chunk.offset : chunk.offset + chunk.length])
            for chunk in sequence.pieces
        ]
    documents = [(doc_id, tokens(text)) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, start, ids[start : start + 64])
            for doc_id, ids in documents
            for start in range(0, len(ids), 64)
        ],
    )
    lengths = sequence_lengths(packed_df.collect())
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 + 2


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    column_names = ["piece", "row", "size", "rank", "id", "Offset", "sequence_id"]
    chunks_df = spark.range(300).selectExpr(
        "7L AS doc_id", "0L AS start", "600L AS length"
    )
    packed_rows = pack_chunks(
        chunks_df.withColumns(dict.fromkeys(column_names, F.lit("mine")))
    ).collect()
    assert sequence_lengths(packed_rows) == [1800] * 100 and {
        row[name] for row in packed_rows for name in column_names[:5]
    } == {"mine"}


def test_empty_input_produces_no_sequences():
    docs_df = make_corpus([]).withColumns(
        dict.fromkeys(["start", "length", "ids"], F.lit("mine"))
    )
    chunks_df = chunk_documents(
        docs_df, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=1
    )
    assert assemble_sequences(pack_chunks(chunks_df), pad_id=0).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 2048"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id bigint, start bigint, length bigint"
            )
        )


def test_packed_sequences_plan_matches_reference_on_full_corpus(
    spark, medium_dir, tokens
):
    chunks = plans.packed_sequences(spark, medium_dir).collect()
    documents = {
        row.doc_id: np.array(tokens(row.text), "<u4")
        for row in read_documents(spark, medium_dir).collect()
    }
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in documents.items()
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
