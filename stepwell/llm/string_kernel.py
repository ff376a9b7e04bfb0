"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002), and its Nyström features.

Two words are similar if they share three-character subsequences, contiguous or not. Each character that an occurrence
skips multiplies its weight by `DECAY`, so a word with inserted letters stays close to the original. The start and end
of a word count as characters.

Three-character subsequences carry little signal when many letters are inserted. The kernel therefore has a second term,
`ObfuscationMatcher`, which matches whole insults as subsequences.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from stepwell.llm.arrays import bounds_of, to_code_points, spread

DECAY = 0.7
# A whole insult rarely occurs as a subsequence by chance, so skipped characters are penalized less.
SPELLING_DECAY = 0.9

_WORDS_PER_BATCH = 512
_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 23


class LandmarkKernel:
    """A subsequence kernel evaluated against a small set of landmark words. It is normalized, and squared to sharpen it.

    Occurrences that skip more than `max_skipped` characters have little weight and are ignored. None means no limit.
    """

    def __init__(self, words: Sequence[str], max_skipped: int | None = None) -> None:
        self.words = list(words)
        self._max_skipped = max_skipped
        batches = [
            (word_idx[rows], *entries)
            for word_idx, rows, *entries in _iter_subsequence_vectors(
                self.words, max_skipped
            )
        ]
        rows, keys, weights = map(np.concatenate, zip(*batches))
        order = np.argsort(keys, kind="stable")
        self._owners = rows[order]
        self._weights = weights[order]
        keys, self._starts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._keys = pd.Index(keys)

        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        is_positive = eigenvalues > 1e-6
        self.whitening = eigenvectors[:, is_positive] / np.sqrt(
            eigenvalues[is_positive]
        )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return self.project(words, np.eye(len(self.words)))

    def features(self, words: Sequence[str]) -> np.ndarray:
        """Return Nyström features, whose dot products approximate the kernel (exactly, if one word is a landmark)."""
        return self.project(words, self.whitening)

    def project(self, words: Sequence[str], projection: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ projection` in batches."""
        result = np.empty((len(words), *projection.shape[1:]))
        n_landmarks = len(self.words)
        for word_idx, rows, keys, weights in _iter_subsequence_vectors(
            words, self._max_skipped
        ):
            key_idx = self._keys.get_indexer(keys)
            matched = np.flatnonzero(key_idx >= 0)
            counts = self._counts[key_idx[matched]]
            entries = spread(self._starts[key_idx[matched]], counts)
            flat_idx = self._owners.take(entries)
            products = self._weights.take(entries)
            flat_idx += np.repeat(rows[matched] * n_landmarks, counts)
            products *= np.repeat(weights[matched], counts)
            cosines = np.bincount(
                flat_idx, products, len(word_idx) * n_landmarks
            ).reshape(-1, n_landmarks)
            result[word_idx] = np.square(cosines, out=cosines) @ projection
        return result


class ObfuscationMatcher:
    """Scores gap-weighted subsequence matches of known insults within longer words.

    Only unusual words are scored: those containing a character 4-gram that occurs at most once in `clean_words`,
    weighted by `word_counts`. This prevents ordinary words from matching an insult by chance.
    """

    def __init__(
        self,
        insults: Sequence[str],
        clean_words: Sequence[str],
        word_counts: np.ndarray,
    ) -> None:
        self.insults = list(insults)
        self._letters = _letter_bitmasks(insults)
        word_idx, ngrams = _hash_char_ngrams(clean_words)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        is_common = np.zeros(2**_NGRAM_HASH_BITS, bool)
        is_common[unique_ngrams] = np.bincount(inverse, word_counts[word_idx]) > 1
        self._usual = np.packbits(is_common, bitorder="little")

    def are_unusual(self, words: Sequence[str]) -> np.ndarray:
        word_idx, ngrams = _hash_char_ngrams(words)
        return (
            np.bincount(
                word_idx[self._usual[ngrams >> 3] >> (ngrams & 7) & 1 == 0],
                minlength=len(words),
            )
            > 0
        )

    def occurrences(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (word index, insult index, extra character count) for each insult that is a subsequence of a word."""
        absent_masks = ~_letter_bitmasks(words)
        for insult_idx, (insult, insult_mask) in enumerate(
            zip(self.insults, self._letters)
        ):
            for word_idx in np.flatnonzero(absent_masks & insult_mask == 0).tolist():
                remaining = iter(words[word_idx])
                if all(letter in remaining for letter in insult):
                    yield word_idx, insult_idx, len(words[word_idx]) - len(insult)

    def project(self, words: Sequence[str], projection: np.ndarray) -> np.ndarray:
        """Multiply the word-by-insult score matrix by `projection`."""
        result = np.zeros((len(words), *projection.shape[1:]))
        unusual_idx = np.flatnonzero(self.are_unusual(words)).tolist()
        for i, insult_idx, n_skipped in self.occurrences(
            [words[i] for i in unusual_idx]
        ):
            if n_skipped:
                result[unusual_idx[i]] += (
                    SPELLING_DECAY**n_skipped * projection[insult_idx]
                )
        return result

    def features(self, words: Sequence[str]) -> np.ndarray:
        return self.project(words, np.eye(len(self.insults)))


def _letter_bitmasks(words: Sequence[str]) -> np.ndarray:
    """Return a bitmask of the letters in each word. Different letters may map to the same bit."""
    bits = np.uint64(1) << to_code_points("".join(words)).astype(np.uint64) % 61
    return np.bitwise_or.reduceat(bits, bounds_of(list(map(len, words)))[:-1])


def _hash_char_ngrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each character n-gram of length `_NGRAM_LENGTH`."""
    code_points = to_code_points(f" {'  '.join(words)} ")
    hashes = code_points * np.uint32(0x9E3779B1)
    for offset in range(1, _NGRAM_LENGTH):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
    padded_lengths = np.fromiter(map(len, words), np.int64) + 2
    counts = np.maximum(padded_lengths - _NGRAM_LENGTH + 1, 0)
    return (
        np.repeat(np.arange(len(words)), counts),
        hashes[spread(bounds_of(padded_lengths)[:-1], counts)] >> 32 - _NGRAM_HASH_BITS,
    )


def _iter_subsequence_vectors(
    words: Sequence[str], max_skipped: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse unit vectors for batches of equal-length words. Words must have 1 to 64 letters.

    Each batch holds the indices of its words, followed by three arrays with one element per nonzero entry: the row
    within the batch, the three characters packed into one key, and the weight.
    """
    lengths = np.fromiter(map(len, words), np.int64)
    for length in np.unique(lengths).tolist():
        max_span = 3 + (length if max_skipped is None else max_skipped)
        triples = [
            (first, *rest)
            for first in range(length)
            for rest in combinations(
                range(first + 1, min(first + max_span, length + 2)), 2
            )
        ]
        first, second, third = np.array(triples).T
        same_length_idx = np.flatnonzero(lengths == length)
        for word_idx in np.split(
            same_length_idx,
            range(_WORDS_PER_BATCH, len(same_length_idx), _WORDS_PER_BATCH),
        ):
            padded = "".join([f" {words[i]} " for i in word_idx.tolist()])
            # Any letter fits in 18 bits, which leaves the low bits of the key to carry the gap length through the sort.
            code_points = (
                to_code_points(padded).reshape(len(word_idx), -1).astype(np.int64)
            )
            keys = (
                code_points[:, first] << 42
                | code_points[:, second] << 24
                | code_points[:, third] << 6
                | (third - first - 2)
            )
            keys = np.sort(keys, axis=1).ravel()
            is_new_key = np.diff(keys >> 6, prepend=-1) != 0
            is_new_key[:: len(triples)] = True
            starts = np.flatnonzero(is_new_key)
            rows = starts // len(triples)
            weights = np.bincount(
                np.cumsum(is_new_key) - 1, (DECAY ** np.arange(64))[keys & 63]
            )
            yield word_idx, rows, keys[starts] >> 6, weights / np.sqrt(
                np.bincount(rows, weights**2)
            )[rows]
