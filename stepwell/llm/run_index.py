"""A run-length BWT index (r-index; Gagie, Navarro and Prezza, 2018) over a block of strings, built within a task.

It stores the runs of the Burrows-Wheeler transform (BWT) and samples the suffix array only at run boundaries.
Duplicate strings lengthen existing runs without adding new ones.
"""

import numpy as np

from stepwell.llm.arrays import bounds_of

# Symbols are byte values plus one. Zero is the string terminator.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class RunIndex:
    """An index over the strings concatenated in `data`, where `copies` gives each string's occurrence count."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> None:
        self._bounds = offsets
        text = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        suffix_array = build_suffix_array(text)
        # Copies of a suffix occupy adjacent BWT rows.
        row_offsets = bounds_of(np.repeat(copies, np.diff(offsets) + 1)[suffix_array])
        self._end_rows = row_offsets[np.argsort(suffix_array[: len(copies)])]

        bwt = text[suffix_array - 1]
        run_starts = np.flatnonzero(np.concatenate([[True], bwt[1:] != bwt[:-1]]))
        self.heads = bwt[run_starts]
        self.first_samples = suffix_array[run_starts]
        self.last_samples = suffix_array[np.roll(run_starts, -1) - 1]
        self._run_rows = np.append(row_offsets[run_starts], row_offsets[-1])
        self._run_marks = _RankBitVector(self._run_rows)

        # LF mapping (one step back in the text) moves each run as a block. The mapped runs are adjacent in this order.
        lf_order = np.argsort(self.heads, kind="stable")
        self._shift, self._above, self._below = np.zeros((3, len(lf_order)), np.int64)
        self._shift[lf_order] = (
            bounds_of(np.diff(self._run_rows)[lf_order])[:-1] - self._run_rows[lf_order]
        )
        lf_order = lf_order[self.heads[lf_order] != 0]
        upper_runs = lf_order[:-1]
        lower_runs = lf_order[1:]
        boundary_lcp = _longest_common_extensions(
            text, self.last_samples[upper_runs] - 1, self.first_samples[lower_runs] - 1
        )
        self._below[upper_runs] = self._above[lower_runs] = boundary_lcp

    def matching_statistics(self) -> np.ndarray:
        """For each byte, return the length of the longest substring starting there that occurs elsewhere or in a copy.

        All strings are traversed backward through the index in lockstep. The longest match is always with an adjacent
        row. Within a run, that row follows the same LF step, so the match grows by one. At a run boundary, it resets
        to the longest common prefix (LCP) length precomputed from the suffix array samples.
        """
        sizes = np.diff(self._bounds)
        longest_first = np.argsort(-sizes, kind="stable")
        rows = self._end_rows[longest_first]
        ends = self._bounds[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        match_lengths = np.empty(self._bounds[-1], np.int64)
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            runs = self._run_marks.up_to(rows) - 1
            lcp_above = np.where(
                rows == self._run_rows[runs],
                self._above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows + 1 == self._run_rows[runs + 1],
                self._below[runs],
                lcp_below[:n_active] + 1,
            )
            rows = rows + self._shift[runs]
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each round sorts only the suffixes that are still tied."""
    size = len(text)
    keys = np.zeros(size, np.int64)
    padded = np.pad(text + 1, (0, _SYMBOLS_PER_KEY))
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        starts = suffix_array[tied][order]
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(tied * is_boundary[:-1]) + 1
        suffix_array[tied], ranks[starts] = starts, group_ranks
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        keys = group_ranks[still_tied] << 32 | ranks[starts[still_tied] + prefix_length]
        prefix_length *= 2
    return suffix_array


def _longest_common_extensions(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the match length from each pair of positions, up to a terminator. Compares four symbols at a time."""
    padded = np.pad(text, (0, 4)).astype("<u2")
    # Replace the terminators on one side with an unused sentinel so that two terminators never match.
    sides = [padded, np.where(padded == 0, 2**_SYMBOL_BITS, padded).astype("<u2")]
    left_words, right_words = (
        np.ndarray(len(text), "<u8", side, strides=side.strides) for side in sides
    )
    lengths = np.empty(len(left), np.int64)
    pending = np.arange(len(left))
    offset = 0
    while len(pending):
        diff_bits = left_words[left + offset] ^ right_words[right + offset]
        lengths[pending] = (
            offset
            + np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 16
        )
        still_matching = np.flatnonzero(diff_bits == 0)
        pending = pending[still_matching]
        left = left[still_matching]
        right = right[still_matching]
        offset = offset + 4
    return lengths


class _RankBitVector:
    """A bit vector built from sorted positions, with constant-time rank queries (set bits at or before a position)."""

    def __init__(self, positions: np.ndarray) -> None:
        bits = np.zeros((positions[-1] | 63) + 1, bool)
        bits[positions] = True
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._before = bounds_of(np.bitwise_count(self._words))

    def up_to(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] << (~positions & 63).view(np.uint64)
        )
