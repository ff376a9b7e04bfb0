"""Tests for repeated passage removal and its run-length index against brute-force window counting."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepwell.llm import plans
from stepwell.llm.arrays import bounds_of
from stepwell.llm.repeated_passages import (
    _extract_fragment_batches,
    remove_repeated_passages,
)
from stepwell.llm.run_index import RunIndex, build_suffix_array
from stepwell.llm.sources import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows

BYTE_STRINGS = st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=40).map(
    bytes
)


def reference_passage_removal(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (doc_id, byte length, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if counts[text[i : i + min_bytes]] > 1:
                removed_mask[i : i + min_bytes] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], remaining)
        )
    return results


def assert_matches_reference(rows: list[tuple], min_bytes: int, **options: int) -> None:
    cleaned = remove_repeated_passages(
        make_corpus(rows), min_bytes=min_bytes, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in cleaned
    ]
    assert_same_rows(actual, reference_passage_removal(rows, min_bytes))


def build_run_index(strings: list[bytes], counts: list[int]) -> RunIndex:
    return RunIndex(
        np.frombuffer(b"".join(strings), np.uint8),
        bounds_of(list(map(len, strings))),
        np.array(counts),
    )


@given(st.lists(st.sampled_from([0, 1, 256]), min_size=1, max_size=80))
@settings(deadline=None, database=None)
def test_suffix_array_matches_naive_sort(text):
    assert build_suffix_array(np.array(text, np.uint16)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(st.lists(st.tuples(BYTE_STRINGS, st.integers(1, 3)), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_matching_statistics_equal_longest_match_with_other_suffixes(
    strings_with_counts,
):
    strings, counts = zip(*strings_with_counts)
    suffixes = Counter(
        text[i:]
        for text, count in strings_with_counts
        for i in range(len(text))
        for _ in range(count)
    )

    def longest_match_length(suffix: bytes) -> int:
        return max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes - Counter([suffix])
            ),
            default=0,
        )

    expected = [
        longest_match_length(text[i:]) for text in strings for i in range(len(text))
    ]
    assert build_run_index(strings, counts).matching_statistics().tolist() == expected


def test_duplicate_texts_add_no_runs_to_index():
    text = generate_text(1, 100).encode()
    assert (
        len(build_run_index([text] * 50, [1] * 50).heads)
        == len(build_run_index([text], [50]).heads)
        < len(text)
    )


def test_edge_case_rows_and_passages_near_min_length_match_reference():
    min_length_text = generate_text(1, 90)[:200]
    too_short_text = generate_text(2, 90)[:199]
    long_text = generate_text(3, 50_000)
    texts = [
        generate_text(4, 70),
        f"A{min_length_text}B",
        f"C{min_length_text}",
        f"E{too_short_text}F",
        f"G{too_short_text}H",
    ]
    halves = [long_text[9000:9150], long_text[9150:9300]]
    self_repeating_text = (
        f"{generate_text(5, 60)}|{generate_text(6, 10)}|{generate_text(5, 60)}"
    )
    assert_matches_reference(
        with_edge_case_rows(
            [*texts, *halves, self_repeating_text, long_text, long_text[65_000:66_000]]
        ),
        200,
    )


@pytest.mark.parametrize(
    ("size", "max_fragments"), [(1, 512), (9, 512), (60, 512), (60, 1)]
)
def test_texts_built_from_shared_passages_match_reference(size, max_fragments):
    rng = random.Random(size)
    passages = [generate_text(seed, 15, "a b ab é") for seed in range(4)]

    def sample_excerpt() -> str:
        return rng.choice(passages)[rng.randint(0, 12) :] + generate_text(
            rng.random(), 2
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(150)
    ]
    assert_matches_reference(
        with_edge_case_rows(texts), size, max_fragments=max_fragments
    )


@pytest.mark.parametrize("max_fragments", [512, 1])
def test_detects_self_overlapping_repeats_in_periodic_texts(max_fragments):
    periodic_texts = [
        "x" * 200,
        "y" * 201,
        "pq" * 100 + "p",
        "rs" * 101,
        f"<{'=' * 5000}>",
        f"{generate_text(7, 9)} " * 40,
    ]
    dash_run_texts = [
        f"{generate_text(size, 30)}{'-' * size}!" for size in range(150, 750, 50)
    ]
    assert_matches_reference(
        list(enumerate(periodic_texts + dash_run_texts)),
        200,
        max_fragments=max_fragments,
    )


def test_periodic_text_produces_fewer_fragments_than_prose():
    def count_fragments(text: str) -> int:
        batch = pa.record_batch(
            {
                "row_id": [1],
                "row_hash": [1],
                "copies": [1],
                "data": [text.encode()[:200_000]],
            }
        )
        return sum(map(len, _extract_fragment_batches([batch], 200, 32)))

    assert max(
        count_fragments("-" * 200_000), count_fragments("ab " * 70_000)
    ) < count_fragments(generate_text(1, 50_000))


def test_drops_partial_utf8_characters_and_preserves_null_text():
    rows = [(1, "keep shared é!"), (2, "ours:shared è?"), (3, None), (4, "shared")]
    cleaned = (
        remove_repeated_passages(make_corpus(rows), min_bytes=6)
        .select("doc_id", "text", "kept_bytes")
        .collect()
    )
    assert sorted(cleaned) == [
        (1, "keep !", b"keep \xa9!"),
        (2, "ours:?", b"ours:\xa8?"),
        (3, None, b""),
        (4, "", b""),
    ]


def test_passage_removal_plan_matches_reference_on_full_corpus(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_passage_removal(rows, 200)
    ]
    assert_same_rows(plans.passage_removal(spark, small_dir).collect(), expected)
