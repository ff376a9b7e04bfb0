"""Test BM25 search against a brute-force reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepwell.llm import plans
from stepwell.llm.lexical_search import (
    BM25,
    ClassScorer,
    QueryBlock,
    group_identical_bags,
    search,
    extract_terms,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_edge_case_rows,
)
from tests.plan_shapes import largest_partition_share


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(
    docs: list[tuple], queries: list[tuple], top: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    bags = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    doc_freq = Counter(term for _, bag in bags for term in bag)
    total_terms = sum(bag.total() for _, bag in bags)

    def score(bag: Counter, query_terms: list[bytes]) -> int:
        length_factor = 100 - b + b * bag.total() * len(bags) // total_terms
        idf_weights = (
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1)))
            for term in query_terms
        )
        return sum(
            idf * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_factor))
            for idf, term in zip(idf_weights, query_terms)
        )

    results = []
    for query_id, text in queries:
        query_terms = tokenize_terms(text)
        hits = sorted(
            (-score(bag, query_terms), doc_id is None, doc_id or 0)
            for doc_id, bag in bags
        )[:top]
        for rank, (neg_score, is_null_id, doc_id) in enumerate(hits, start=1):
            results += [
                (query_id, rank, None if is_null_id else doc_id, -neg_score)
            ] * (neg_score < 0)
    return results


def items(queries: list[tuple]):
    return make_corpus(queries).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_ranking_matches_reference_for_edge_cases_ties_and_duplicates(block_bytes):
    docs = with_edge_case_rows(
        [
            *(generate_text(seed, 3 * seed) for seed in range(40)),
            f"{generate_text(1, 200_000)} needle",
        ]
    )
    docs += [(1000 - number, "Tie, tie; TA") for number in range(25)] + [
        (990, "ta tie tie"),
        (None, "ta tie tie"),
    ]
    docs += [(2000 + number, f"shared own{number}") for number in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        "tie",
        "needle NEEDLE ta",
        "shared",
        "own3 own29 own17",
        "absent",
        generate_text(5, 30),
    ]
    queries = [*enumerate(texts), (4, "a"), (4, "tie"), (None, "ta")]
    result_df = search(make_corpus(docs), items(queries), block_bytes=block_bytes)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), reference_search(docs, queries))


def test_supports_custom_parameters_column_names_and_conflicting_columns(spark):
    docs = [(f"/{seed}", generate_text(seed, 5 + seed)) for seed in range(30)]
    queries = [("q", "ta ri ri mo")]
    conflicting_columns = dict.fromkeys(
        ["id", "bag", "score", "rank", "query", "text", "members"], F.lit("mine")
    )
    pages_df = spark.createDataFrame(docs, ["url", "body"])
    queries_df = spark.createDataFrame(queries, ["name", "words"])
    column_args = dict(
        id_col="url", text_col="body", query_id_col="name", query_text_col="words"
    )
    result_df = search(
        pages_df.withColumns(conflicting_columns),
        queries_df.withColumns(conflicting_columns),
        top=3,
        scoring=BM25(12, 40),
        **column_args,
    )
    assert_same_rows(
        result_df.collect(), reference_search(docs, queries, top=3, k1=12, b=40)
    )


@pytest.mark.parametrize(
    ("docs", "queries"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "?")])]
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(docs, queries):
    assert search(make_corpus(docs), items(queries)).isEmpty()


@pytest.mark.parametrize("largest_weight", [40_000, 2**34])
@pytest.mark.parametrize("shares", [[0.0], [1.0], [0.0, 1.0]])
def test_scores_are_exact_for_common_and_rare_terms_beyond_double_precision(
    shares, largest_weight
):
    queries, docs = (
        [generate_text(base_seed + size, size).encode() for size in range(1, 200, 9)]
        for base_seed in (0, 500)
    )
    block = QueryBlock(pa.array(range(len(queries))), pa.array(queries))
    weights = np.random.default_rng(0).integers(
        0, largest_weight, len(block.vocabulary)
    )
    entries, bounds = block.bags(*extract_terms(pa.array(docs)), len(docs))
    bags = [bag.tobytes() for bag in np.split(entries, bounds[1:-1])]
    scorer = ClassScorer(block, weights, np.resize(shares, len(weights)), BM25())
    [(_, score_matrix)] = scorer.scores(
        pa.record_batch({"bag": bags, "length_factor": [77] * len(docs)})
    )

    weight_by_term = dict(zip(block.vocabulary.to_pylist(), weights.tolist()))
    for scores, bag in zip(
        score_matrix.tolist(), (Counter(doc.split()) for doc in docs), strict=True
    ):
        term_scores = {
            term: weight_by_term[term]
            * (10**9 * bag[term] // (1000 * bag[term] + 8 * 77))
            for term in weight_by_term
        }
        assert scores == [sum(map(term_scores.get, query.split())) for query in queries]


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    rows = [(3, b"a", 1), (1, b"a", 1), (2, b"a", 1), (4, b"b", 1), (5, b"a", 2)]
    groups_df = group_identical_bags(
        spark.createDataFrame(rows, "id int, bag binary, length_factor int"), top=2
    )
    assert sorted(row[0] for row in groups_df.select("members.id").collect()) == [
        [1, 2],
        [4],
        [5],
    ]


def test_large_duplicate_group_is_reduced_before_shuffle(spark):
    bags_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id", "binary('same') AS bag", "100 AS length_factor"
    )
    assert (
        largest_partition_share(group_identical_bags(bags_df, top=10), 60_000)
        <= 40 / 60_000
    )


def test_plan_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        plans.benchmark_search(spark, medium_dir),
        plans.BENCHMARK_SEARCH_SQL,
        medium_dir,
    )
