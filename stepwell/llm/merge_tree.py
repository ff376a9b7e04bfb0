"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into its low bits. Each internal node stores the
minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves,
and each update propagates to the root in logarithmic time.
"""

from collections.abc import Sequence

import numpy as np

from stepwell.llm.arrays import bounds_of, spread

# Sentinel for an empty cell. Pairs that contain it have no merge rank.
_BLANK = 2**24 - 1
_CELL_BITS = 32
_CELL_MASK = 2**_CELL_BITS - 1
# Minimum number of words for which vectorized merging outweighs the NumPy overhead.
_MIN_BATCH_SIZE = 16


class MergeRules:
    """A vocabulary's BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._ranks = {
            left << 24 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._no_rank = len(merges)
        rank_table = sorted(
            [*self._ranks.items(), (_BLANK << 24 | _BLANK, self._no_rank)]
        )
        self._pairs, self._pair_ranks = (
            np.array(column) for column in zip(*rank_table)
        )

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word until no rule applies. Input and output are flat symbol arrays with word offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(bounds)
        # Give each tree more leaves than its word has symbols, so the last cell is always blank.
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            positions = spread(bounds[word_indices], lengths[word_indices])
            cells = spread(np.arange(len(word_indices)) << depth, lengths[word_indices])
            rows = np.full((len(word_indices), 1 << depth), _BLANK)
            rows.ravel()[cells] = symbols[positions]
            if len(word_indices) >= _MIN_BATCH_SIZE:
                self._merge_together(rows.ravel(), depth)
            else:
                rows[:] = [self._merge_alone(row) for row in rows.tolist()]
            symbols[positions] = rows.ravel()[cells]
        keep_mask = symbols != _BLANK
        return symbols[keep_mask], bounds_of(keep_mask)[bounds]

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        next_cell = [*range(1, width), width - 1]
        prev_cell = [width - 1, *range(width - 1)]

        def encode_leaf(cell: int) -> int:
            return (
                self._ranks.get(
                    symbols[cell] << 24 | symbols[next_cell[cell]], self._no_rank
                )
                << _CELL_BITS
                | cell
            )

        tree = [0] * width + [encode_leaf(cell) for cell in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> _CELL_BITS) < self._no_rank:
            left = tree[1] & _CELL_MASK
            right = next_cell[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _BLANK
            next_cell[left], prev_cell[next_cell[right]] = next_cell[right], left
            for cell in (prev_cell[left], left, right):
                node, value = width + cell, encode_leaf(cell)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return symbols

    def _merge_together(self, symbols: np.ndarray, depth: int) -> None:
        """Vectorized, in-place `_merge_alone` for words of equal width. Each word's tree is a subtree of one heap."""
        n_words = len(symbols) >> depth
        size = len(symbols)
        cells = np.arange(size)
        next_cell = np.minimum(cells + 1, size - 1)
        prev_cell = np.roll(cells.reshape(n_words, -1), 1, axis=1).ravel()

        def encode_leaves(cell: np.ndarray) -> np.ndarray:
            return (
                self._ranks_of(symbols[cell], symbols[next_cell[cell]]) << _CELL_BITS
                | cell
            )

        tree = np.concatenate([cells, encode_leaves(cells)])
        for level_start in (n_words << level for level in reversed(range(depth))):
            children = tree[2 * level_start : 4 * level_start]
            tree[level_start : 2 * level_start] = np.minimum(
                children[::2], children[1::2]
            )
        roots = tree[n_words : 2 * n_words]
        while len(best_pairs := roots[roots < self._no_rank << _CELL_BITS]):
            left = best_pairs & _CELL_MASK
            right = next_cell[left]
            symbols[left], symbols[right] = (
                self._merged[best_pairs >> _CELL_BITS],
                _BLANK,
            )
            next_cell[left], prev_cell[next_cell[right]] = next_cell[right], left
            changed_cells = np.stack([prev_cell[left], left, right], axis=1).ravel()
            nodes = size + changed_cells
            tree[nodes] = values = encode_leaves(changed_cells)
            for _ in range(depth):
                nodes, values = nodes >> 1, np.minimum(values, tree[nodes ^ 1])
                tree[nodes] = values

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(len(left), self._no_rank)
        non_blank = np.flatnonzero(np.maximum(left, right) != _BLANK)
        pairs = left[non_blank] << 24 | right[non_blank]
        indices = np.searchsorted(self._pairs, pairs)
        ranks[non_blank] = np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_rank
        )
        return ranks
