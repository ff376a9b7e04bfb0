"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass over those matches tracks the best
score and its token count at each position, so it needs neither a lattice nor backpointers.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stepwell.llm.arrays import Words, bounds_of, batched_text_udf
from stepwell.llm.frames import text_of, with_struct_fields

# SentencePiece encodes a space as this character, and scores an unknown character this far below its lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(
    docs: DataFrame, model_file: str | Path, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `best_score`, the token count and score of each text's best segmentation.

    `model_file` is a SentencePiece model, which supplies the normalizer, pieces and scores. For a unigram model the
    counts match the tokenizer's. Other model types are treated as a unigram vocabulary, so the segmentation may differ
    from the one they would produce.

    Segmentation follows SentencePiece's rules. Ties go to the segmentation with the longer last piece. An unknown
    character counts as one token per UTF-8 byte if the model has byte fallback; otherwise a run of them counts as one
    token. Scores are summed in double precision. A null or empty text has no tokens and a `best_score` of 0.

    Texts are never truncated. Every row gets a result, including duplicates and rows with nulls in other columns.
    Empty input gives empty output. Existing columns with the same name as an output column are overwritten.
    """
    model = Path(model_file).read_bytes()
    count_udf = batched_text_udf(
        "n_tokens bigint, best_score double", partial(UnigramCounter, model)
    )
    return with_struct_fields(docs, count_udf(text_of(text_col)))


class UnigramCounter:
    """A per-task token counter, backed by an automaton over the pieces of a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        reserved_flags = zip(
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
            processor.is_byte(ids),
        )
        scores = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score, flags in zip(
                processor.id_to_piece(ids), processor.get_score(ids), reserved_flags
            )
            if not any(flags)
        }
        if " " not in scores or any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError(
                "The model must have a piece for a space, and no piece that spans two words"
            )
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_bytes = any(processor.is_byte(ids))
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        normalized = (
            self._model.normalize(text.as_py()).replace(SPACE_MARKER, " ")
            for text in texts
        )
        words = Words.of(pa.array(normalized, pa.string()), b" ")
        word_results = np.concatenate(
            [
                np.reshape(list(map(self._viterbi, batch)), (-1, 2))
                for batch in words.in_lists()
            ]
        )
        counts = word_results[:, 0].astype(np.int64)
        scores = word_results[:, 1]
        for word_idx, bounds in words.parts():
            doc_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            yield [
                np.diff(bounds_of(counts[word_idx])[bounds]),
                np.bincount(doc_idx, scores[word_idx], len(bounds) - 1),
            ]

    def _viterbi(self, word: str) -> tuple[int, float]:
        """Return the best token count and score. List index i is the prefix through character i; -1 is the empty one."""
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_matches(word)], key=lambda match: match[0]
            )
        scores = [-np.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown_run_end = None
        # Matches are ordered by end position, longest first, so the strict comparison breaks ties by the longer piece.
        for end, (length, score, n_tokens) in matches:
            if (total := scores[end - length] + score) > scores[end]:
                if not n_tokens:
                    n_tokens = int(unknown_run_end != end - 1)
                    unknown_run_end = end
                scores[end], counts[end] = total, counts[end - length] + n_tokens
        return counts[-2], scores[-2]

    def _unknown_matches(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield a match for each unknown character. A token count of 0 means that a run of them counts as one token."""
        for position, character in enumerate(word):
            if character not in self._characters:
                yield position, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_bytes else 0,
                )
