"""Tests for count-only Viterbi against the unigram tokenizers in SentencePiece and Hugging Face tokenizers."""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers.models import Unigram

from stepwell.llm import plans
from stepwell.llm.sources import read_documents, resolve_tokenizer_path
from stepwell.llm.token_counts import UnigramCounter, count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows

Piece = ModelProto.SentencePiece


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = False) -> bytes:
    """Build a serialized SentencePiece unigram model from the given piece scores."""
    model = ModelProto(pieces=[Piece(piece="<unk>", type=Piece.UNKNOWN)])
    model.pieces.extend(
        Piece(piece=piece, score=score) for piece, score in scores.items()
    )
    model.pieces.extend(
        Piece(piece=f"<0x{byte:02X}>", type=Piece.BYTE)
        for byte in range(256 * byte_fallback)
    )
    model.trainer_spec.byte_fallback, model.normalizer_spec.remove_extra_whitespaces = (
        byte_fallback,
        False,
    )
    return model.SerializeToString()


def counts(model: bytes, texts: list[str]) -> list[int]:
    return [
        count
        for batch_counts, _ in UnigramCounter(model)(pa.array(texts))
        for count in batch_counts.tolist()
    ]


@pytest.fixture(scope="module")
def library_count():
    """Return a reference token counter that uses the public vocabulary with the tokenizers library's Unigram model."""
    processor = SentencePieceProcessor(model_file=str(public_model_path()))
    vocabulary = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    model = Unigram(vocabulary, processor.unk_id(), byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def public_model_path() -> Path:
    return resolve_tokenizer_path("piece_bpe_32k.model")


def test_breaks_score_ties_by_longer_last_piece():
    char_scores = dict.fromkeys("▁abcd", -1.0)
    assert counts(
        build_unigram_model(char_scores | {"abc": -2.0, "cd": -1.0}), ["abcd"]
    ) == [4]
    assert counts(
        build_unigram_model(char_scores | {"ab": -1.0, "bcd": -2.0}), ["abcd"]
    ) == [3]


@pytest.mark.parametrize("byte_pieces", [False, True])
@pytest.mark.parametrize("seed", range(5))
def test_counts_match_sentencepiece_with_tied_scores_and_unknown_characters(
    seed, byte_pieces
):
    rng = random.Random(seed)
    words = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abxé", repeat=length)
    ]
    pieces = [
        "▁",
        "▁▁",
        "a",
        "b",
        *rng.sample(words, 70),
        *(f"▁{word}" for word in rng.sample(words, 20)),
    ]
    model = build_unigram_model(
        {piece: -rng.randint(1, 4) for piece in pieces}, byte_pieces
    )
    texts = [
        "".join(rng.choices("aabbxé😀 \n", k=rng.randint(0, 30))) for _ in range(500)
    ]
    assert counts(model, texts) == list(
        map(len, SentencePieceProcessor(model_proto=model).encode(texts))
    )


def test_rejects_vocabulary_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="spans two words"):
        UnigramCounter(build_unigram_model({"▁": -1, "a▁b": -1}))


def test_counts_match_reference_on_edge_case_rows(library_count):
    rows = with_edge_case_rows(
        [generate_text(1, 300_000), generate_text(2, 30_000).replace(" ", "")]
    )
    actual = (
        count_tokens(make_corpus(rows), public_model_path())
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert_same_rows(actual, [(doc_id, library_count(text)) for doc_id, text in rows])


def test_unigram_token_counts_plan_matches_reference_on_full_corpus(
    spark, small_dir, library_count
):
    expected = [
        (row.doc_id, library_count(row.text))
        for row in read_documents(spark, small_dir).collect()
    ]
    assert_same_rows(
        plans.unigram_token_counts(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect(),
        expected,
    )
