"""Tests for prefix hashes against direct string comparison."""

from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepwell.llm import plans
from stepwell.llm.prefix_hashes import (
    PrefixHasher,
    longest_common_extensions,
    compare_versions,
    likeness,
    spans_equal,
    with_fingerprints,
)
from stepwell.llm.sources import read_documents
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows

TEXTS = st.text("ab\x00😀", max_size=30)
POSITIONS = st.integers(0, 30)


@given(TEXTS, TEXTS, POSITIONS, POSITIONS, st.integers(0, 4))
@settings(deadline=None, database=None, max_examples=500)
def test_span_equality_and_extensions_match_string_comparison(
    left, right, left_start, right_start, length
):
    hasher = PrefixHasher()
    left_hashes = hasher(left)
    right_hashes = hasher(right)
    in_bounds = left_start + length <= len(left) and right_start + length <= len(right)
    is_equal = (
        left[left_start : left_start + length]
        == right[right_start : right_start + length]
    )
    assert left_hashes.equal(right_hashes, left_start, right_start, length) == (
        in_bounds and is_equal
    )
    assert left_hashes.extension(right_hashes, left_start, right_start) == len(
        commonprefix([left[left_start:], right[right_start:]])
    )
    assert left_hashes.common_suffix(right_hashes) == len(
        commonprefix([left[::-1], right[::-1]])
    )


def test_fingerprints_are_equal_iff_texts_are_equal():
    # These two Thue-Morse strings collide under any polynomial hash modulo a power of two.
    thue_morse_texts = [
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    ]
    rows = with_edge_case_rows(
        [generate_text(1, 300_000), *thue_morse_texts, "\x00", "\x00\x00"]
    )
    actual = with_fingerprints(make_corpus(rows)).collect()
    pairs = {(row.text or "", row.fingerprint) for row in actual}
    assert len(actual) == len(rows) and len(pairs) == len(dict(pairs)) == len(
        set(dict(pairs).values())
    )


def test_compare_versions_returns_fingerprint_similarity_and_exact_prefix_and_suffix(
    spark,
):
    text = generate_text(1, 400)[:1000]
    versions = [
        text,
        text[:500] + "#" * 500,
        text[:999] + "#",
        "#" + text[1:],
        text[:512],
        None,
    ]
    rows = [(text, versions), (None, ["", "a"]), ("a", None)]
    schema = "text string, versions array<string>"
    first, second, third = compare_versions(
        spark.createDataFrame(rows, schema)
    ).collect()
    expected = [
        (1, 1000, 1000),
        (0.448, 500, 0),
        (0.896, 999, 0),
        (0.896, 0, 999),
        (0.512, 512, 0),
        (0, 0, 0),
    ]
    assert [tuple(comparison)[1:] for comparison in first.comparisons] == expected
    assert [comparison.likeness for comparison in second.comparisons] == [
        1,
        0,
    ] and third.comparisons == []

    fingerprint_pairs = [
        (first.fingerprint, comparison.fingerprint) for comparison in first.comparisons
    ] + [(first.fingerprint, None)]
    similarity_rows = (
        spark.createDataFrame(fingerprint_pairs, "one string, two string")
        .select(likeness("one", "two"))
        .collect()
    )
    assert [row[0] for row in similarity_rows] == [
        *(similarity for similarity, _, _ in expected),
        None,
    ]


def test_similarity_is_robust_to_single_edit_at_any_position(spark):
    text = generate_text(2, 400)[:1000]
    edits = [
        (start, num_deleted, inserted)
        for start in (0, 1, 333, 900)
        for num_deleted in (0, 1, 100)
        for inserted in ("#", "#" * 70)
    ]
    versions = [
        text[:start] + inserted + text[start + num_deleted :]
        for start, num_deleted, inserted in edits
    ]
    df = spark.createDataFrame(
        [(text, versions), ("a" * 64, ["a" * 128])],
        "text string, versions array<string>",
    )
    edited, doubled = compare_versions(df).collect()
    for (_, num_deleted, _), version, comparison in zip(
        edits, versions, edited.comparisons, strict=True
    ):
        unchanged_ratio = (len(text) - num_deleted) / max(len(text), len(version))
        assert 0.8 * unchanged_ratio <= comparison.likeness <= unchanged_ratio
    assert doubled.comparisons[0].likeness == 0.5


def test_span_queries_as_column_expressions(spark):
    df = spark.createDataFrame(
        [("xx😀abcd", "😀abzz", None)], "one string, two string, unknown int"
    )
    result_df = df.select(
        *(
            spans_equal("one", F.lit(2), "two", F.lit(0), length)
            for length in (F.lit(3), F.lit(4), "unknown")
        ),
        longest_common_extensions(
            "one", "two", F.lit([[2, 0], [3, 1], [0, 0], [-1, 0], [9, 0], [None, 0]])
        ),
    )
    assert result_df.first() == (True, False, None, [3, 2, 0, 0, 0, None])


def test_document_fingerprints_plan_has_no_collisions_on_full_corpus(spark, medium_dir):
    joined_df = plans.document_fingerprints(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    distinct_counts = (
        F.count_distinct(*columns)
        for columns in (["text"], ["fingerprint"], ["text", "fingerprint"])
    )
    assert len(set(joined_df.agg(*distinct_counts).first())) == 1
