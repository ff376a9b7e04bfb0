"""Test byte-pair encoding against the tokenizers library, and the merge tree against a naive implementation."""

import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stepwell.llm import bpe, plans
from stepwell.llm.arrays import bounds_of
from stepwell.llm.merge_tree import MergeRules
from stepwell.llm.sources import read_documents, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_edge_case_rows,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[bytes, int, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        np.array(ids, "<u4").tobytes(),
        len(ids),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def coders(path):
    return bpe.BytePairCodec(path.read_text(encoding="utf-8")), Tokenizer.from_file(
        str(path)
    )


@pytest.mark.parametrize("n_words", [5, 400])
def test_merge_tree_applies_leftmost_lowest_rank_merge_first(n_words):
    rng = random.Random(n_words)
    pairs = rng.sample([(left, right) for left in range(9) for right in range(9)], 50)
    merges = [(left, right, rng.randrange(3, 9)) for left, right in pairs]

    def reference_merge(word: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in pairs
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
        return word

    words = [rng.choices(range(3), k=rng.randint(0, 40)) for _ in range(n_words)]
    merged, bounds = MergeRules(merges).apply(
        np.array(sum(words, [])), bounds_of(list(map(len, words)))
    )
    assert [merged[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(reference_merge, words)
    )


@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:15])).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_round_trip_matches_tokenizers_library_for_arbitrary_text(coders, texts):
    codec, tokenizer = coders
    ((ids, counts, decoded),) = codec.round_trip(pa.array(texts))
    actual = zip(ids.to_pylist(), counts.tolist(), pa.array(decoded).to_pylist())
    assert list(actual) == [reference_round_trip(tokenizer, text) for text in texts]


def test_encodes_and_decodes_edge_case_rows(path, coders):
    rows = with_edge_case_rows(
        [generate_text(1, 300_000), generate_text(2, 9_000).replace(" ", "")]
    )
    expected = [
        (doc_id, *reference_round_trip(coders[1], text)) for doc_id, text in rows
    ]
    actual = bpe.decode(bpe.encode(make_corpus(rows), path), path).collect()
    assert_same_rows(
        [(row.doc_id, bytes(row.ids), row.n_tokens, row.decoded) for row in actual],
        expected,
    )


def test_decode_skips_unknown_ids_and_handles_incomplete_utf8(spark, path, coders):
    id_lists = [[64, 4_000_000_000, 65], [127], []]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists]
    decoded = bpe.decode(
        spark.createDataFrame([*rows, (None,)], "ids binary"), path
    ).collect()
    assert [row.decoded for row in decoded] == [
        *(coders[1].decode(ids, False) for ids in id_lists),
        "",
    ]


@pytest.mark.parametrize(
    ("part", "change"),
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    spec = json.loads(
        resolve_tokenizer_path(TOKENIZER_FILES[1]).read_text(encoding="utf-8")
    )
    (tmp_path / "changed.json").write_text(
        json.dumps(spec | {part: spec[part] | change})
    )
    with pytest.raises(ValueError, match="not a plain|reach across"):
        bpe.encode(make_corpus([]), tmp_path / "changed.json")


def test_plan_matches_reference_on_full_corpus(spark, small_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILES[0])))
    expected = []
    for row in read_documents(spark, small_dir).collect():
        ids, count, text = reference_round_trip(tokenizer, row.text)
        expected.append(
            (
                row.doc_id,
                count,
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(plans.bpe_round_trips(spark, small_dir).collect(), expected)
