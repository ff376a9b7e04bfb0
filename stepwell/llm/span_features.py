"""Candidate segment generation and segment-level feature extraction for PII detection.

A token is a run of letters and digits, and a gap is the text between two tokens. A candidate is a run of at most
`max_tokens` tokens within one line that contains an `ANCHOR` match. Plain prose has no anchors, so it is cheap to scan.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stepwell.llm.arrays import bounds_of
from stepwell.llm.pii_patterns import Span, find_pattern_spans
from stepwell.llm.semi_markov import CandidateSegments

# Gazetteers for words with a dedicated token class: honorifics, common given names, months, street suffixes, and the
# words used to spell out an email address.
TITLES = "Mr Mrs Ms Mx Dr Prof Herr Frau Mme Sr Sra".split()
GIVEN_NAMES = """Ahmed Aisha Alice Ana Anna Carlos Carmen Chen Daniel David Elena Elizabeth Emily Emma Fatima Hans Ivan
    James Jane Jean Jennifer John José Juan Julia Laura Linda Lukas Maria Marie Mary Michael Mohammed Olivia Paul Peter
    Pierre Priya Rahul Robert Sarah Sofia Sophie Susan Thomas Wei William Yuki""".split()
MONTHS = "January February March April May June July August September October November December".split()
STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street Way".split()
)
WORD_CLASSES = {
    **dict.fromkeys(TITLES, "title"),
    **dict.fromkeys(GIVEN_NAMES, "given"),
    **dict.fromkeys(MONTHS, "month"),
    **dict.fromkeys(STREET_SUFFIXES, "street"),
    "at": "at",
    "dot": "dot",
}

# Matches a digit, @, =, a spelled-out dot, or a capital after a title or capitalized word. Used by Python and Arrow.
ANCHOR = (
    rf"[0-9@=]+|[ (\[]dot[ )\]]|(?:[A-ZÀ-Þ][a-zß-ÿ]+|(?:{'|'.join(TITLES)})\.) [A-ZÀ-Þ]"
)

_TOKEN = re.compile(r"((?:[+(](?=[0-9]))?[^\W_]+|\n)")
_HEX = re.compile(r"[0-9a-fA-F]+")
_REPEATED_CHARS = re.compile(r"(.)\1++", re.DOTALL)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STARTS_PER_BATCH = 4096


class TokenizedLines:
    """Lines tokenized into a single sequence, with a newline token terminating each line."""

    def __init__(self, lines: Sequence[str]) -> None:
        text = "".join(f"{line}\n" for line in lines)
        self.offsets = bounds_of([len(line) + 1 for line in lines])
        self.proven = find_pattern_spans(text)

        parts = _TOKEN.split(text)
        gaps, tokens = (
            pa.array(parts[offset:-1:2], pa.large_string()).dictionary_encode()
            for offset in (0, 1)
        )
        lengths = [
            pc.utf8_length(encoded.dictionary).take(encoded.indices).to_numpy()
            for encoded in (gaps, tokens)
        ]
        self.starts, self.ends = (
            bounds_of(np.column_stack(lengths).ravel())[1:].reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)

        features = np.array(
            [_extract_token_features(token) for token in tokens.dictionary.to_pylist()],
            np.uint64,
        ).reshape(-1, 4)
        self._word, self._shape, self._class, n_digits = features.T[
            :, tokens.indices.to_numpy()
        ]
        features = np.array(
            [_extract_gap_features(gap) for gap in gaps.dictionary.to_pylist()],
            np.uint64,
        ).reshape(-1, 3)
        self._gap, self._spaced, has_at_sign = features.T[:, gaps.indices.to_numpy()]
        self._digits_before, self._spaces_before, self._ats_before = map(
            bounds_of, (n_digits, self._spaced, has_at_sign)
        )

        anchors = np.searchsorted(
            self.ends, [match.end() for match in re.finditer(ANCHOR, text)]
        )
        self._anchors = np.append(anchors, len(self.starts))
        self._proven_tokens = self.token_spans(self.proven)

    def token_spans(self, spans: Sequence[Span]) -> np.ndarray:
        """Convert character spans to rows of (first overlapping token, label, exclusive end token)."""
        starts, labels, ends = np.array(spans, np.int64).reshape(-1, 3).T
        return np.column_stack(
            [
                np.searchsorted(self.ends, starts, "right"),
                labels,
                np.searchsorted(self.starts, ends),
            ]
        )

    def candidates(self, max_tokens: int) -> Iterator[CandidateSegments]:
        """Yield all candidate segments in order, in batches of bounded size."""
        positions = np.arange(len(self.starts))
        min_ends = self._anchors[np.searchsorted(self._anchors, positions)] + 1
        max_ends = np.minimum(
            positions + max_tokens, np.repeat(self.bounds[1:] - 1, np.diff(self.bounds))
        )
        valid_starts = np.flatnonzero(min_ends <= max_ends)
        for batch_starts in np.split(
            valid_starts, range(_STARTS_PER_BATCH, len(valid_starts), _STARTS_PER_BATCH)
        ):
            windows = batch_starts[:, None] + np.arange(max_tokens)
            valid_idx = np.nonzero(
                (min_ends[batch_starts, None] <= windows + 1)
                & (windows < max_ends[batch_starts, None])
            )
            prefix_hashes = [
                self._outlines(windows, features)[valid_idx]
                for features in (self._shape, self._class, None)
            ]
            starts = batch_starts[valid_idx[0]]
            ends = windows[valid_idx] + 1
            yield CandidateSegments(
                starts, ends, self._features(starts, ends, *prefix_hashes)
            )

    def _outlines(
        self, windows: np.ndarray, token_features: np.ndarray | None
    ) -> np.ndarray:
        """Return prefix hashes of the gaps within each token window, combined with `token_features` if given."""
        hashes = self._gap.take(windows, mode="clip")
        hashes[:, 0] = 1
        if token_features is not None:
            hashes = _combine_hashes(hashes, token_features.take(windows, mode="clip"))
        for column in range(1, hashes.shape[1]):
            hashes[:, column] = _combine_hashes(
                hashes[:, column - 1], hashes[:, column]
            )
        return hashes

    def _features(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        shapes: np.ndarray,
        classes: np.ndarray,
        gaps: np.ndarray,
    ) -> np.ndarray:
        word = self._word
        shape = self._shape
        token_class = self._class
        gap = self._gap
        has_space = self._spaced
        prev = starts - 1
        last = ends - 1
        n_tokens = ends - starts
        # Context stops at the preceding newline, so a line's features do not depend on the other lines in the batch.
        prev2 = np.where(np.isin(starts, self.bounds), prev, prev - 1)
        n_digits = self._digits_before[ends] - self._digits_before[starts]
        n_spaces, n_at_signs = (
            counts[ends] - counts[starts + 1]
            for counts in (self._spaces_before, self._ats_before)
        )
        n_chars = self.ends[last] - self.starts[starts]
        second = np.minimum(starts + 1, last)
        templates = [
            (n_tokens,),
            (shapes,),
            (classes,),
            (gaps,),
            (np.minimum(n_digits, 24), 4 * n_digits // n_chars),
            (np.minimum(n_chars // 4, 16), n_tokens == 1),
            (n_spaces, n_at_signs),
            (label_candidates(starts, ends, self._proven_tokens),),
            (word[starts],),
            (word[last],),
            (shape[starts], n_tokens == 1),
            (shape[last], n_tokens == 1),
            (token_class[starts], gap[second] * (n_tokens > 1), token_class[second]),
            (gap[last] * (n_tokens > 1), token_class[last]),
            (word[prev], token_class[starts]),
            (word[prev2], token_class[starts]),
            (word[prev], classes),
            (gap[starts],),
            (gap[ends],),
            (token_class[prev], has_space[starts], token_class[starts]),
            (token_class[last], has_space[ends], token_class[ends]),
            (shape[prev], gap[starts], shape[starts]),
            (shape[last], gap[ends], shape[ends]),
        ]
        seeds = np.ones(len(starts), np.uint64)
        return np.column_stack(
            [
                reduce(_combine_hashes, template, seeds + i)
                for i, template in enumerate(templates)
            ]
        )


def label_candidates(
    starts: np.ndarray, ends: np.ndarray, token_spans: np.ndarray
) -> np.ndarray:
    """Return the label of the token span that exactly matches each of the sorted candidates, or -1 if none does."""
    _, span_idx, candidate_idx = np.intersect1d(
        token_spans[:, 0] << 32 | token_spans[:, 2], starts << 32 | ends, False, True
    )
    labels = np.full(len(starts), -1)
    labels[candidate_idx] = token_spans[span_idx, 1]
    return labels


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(29)) + values.astype(np.uint64)


def _extract_token_features(token: str) -> tuple[int, int, int, int]:
    """Return hashes of a token's word, fine-grained shape and coarse class, followed by its digit count."""
    if token.isalpha():
        case = (
            "Word"
            if token.istitle()
            else "WORD" if token.isupper() else "word" if token.islower() else "wOrd"
        )
        token_class = WORD_CLASSES.get(token, case)
        word = token.lower()
        shape = f"{token_class} {min(len(token), 3)} {len(token) > 19}"
        n_digits = 0
    elif (stripped := token.lstrip("+(")).isdigit():
        token_class = f"{token[: -len(stripped)]}0"
        n_digits = len(stripped)
        word = f"{token_class} {stripped[0] == '0'}"
        shape = f"{token_class} {min(n_digits, 24)}"
    else:
        token_class = "end" if token == "\n" else "mixed"
        n_digits = sum(map(str.isdigit, token))
        word = f"{token_class} {token[:2].isupper()} {token[:2].isalpha()} {token[2:4].isdigit()}"
        shape = f"{token_class} {bool(_HEX.fullmatch(token))} {min((len(token) + 3) // 4, 17)}"
    return (
        zlib.crc32(word.encode()),
        zlib.crc32(shape.encode()),
        zlib.crc32(token_class.encode()),
        n_digits,
    )


def _extract_gap_features(gap: str) -> tuple[int, bool, bool]:
    """Return a hash of the gap with repeated characters collapsed, and flags for containing whitespace and @."""
    return (
        zlib.crc32(_REPEATED_CHARS.sub(r"\1", gap).encode()),
        any(map(str.isspace, gap)),
        "@" in gap,
    )
