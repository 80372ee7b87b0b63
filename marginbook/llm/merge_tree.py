"""Byte-pair encoding (BPE) merges using a segment tree.

Each leaf represents a symbol and its right neighbour, and stores ``rank * width + position`` for that pair. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank.
A merge updates three leaves and their paths to the root. A piece of ``n`` symbols takes ``O(n log n)`` time in the
worst case.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from marginbook.llm.arrays import spread

# Sentinel for symbols removed by a merge and for padding at the end of a piece.
GAP = -1

_NO_PAIR = np.iinfo(np.int64).max
_CELLS_PER_STEP = 1 << 16
# Below this many pieces, the overhead of vectorization outweighs the speedup.
_SMALL_BATCH_PIECES = 24


class Merges:
    """A tokenizer's merge rules, given as (left, right, merged) symbol triples in rank order."""

    def __init__(self, rules: Sequence[Sequence[int]]):
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def merge_piece(self, piece: Sequence[int]) -> list[int]:
        """Apply merges until no rule matches. The result keeps the input length, with ``GAP`` for removed symbols."""
        width = 1 << len(piece).bit_length()
        symbols = np.full((1, width), GAP)
        symbols[0, : len(piece)] = piece
        tree = self._trees(symbols)[0].tolist()
        symbols = symbols[0].tolist()
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, prev_pos[left]):
                pair = symbols[pos] << 32 | symbols[next_pos[pos]]
                node = width + pos
                tree[node] = (
                    self._pairs.get_loc(pair) * width + pos
                    if pair in self._pairs
                    else _NO_PAIR
                )
                while node > 1:
                    tree[node >> 1] = min(tree[node], tree[node ^ 1])
                    node >>= 1
        return symbols[: len(piece)]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray, width: int
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks >= 0, ranks * width + positions, _NO_PAIR)

    def _trees(self, symbols: np.ndarray) -> np.ndarray:
        """Build a segment tree per row, with the root at 1 and the children of ``i`` at ``2i`` and ``2i + 1``."""
        width = symbols.shape[1]
        levels = [
            self._leaves(symbols, np.roll(symbols, -1, axis=1), np.arange(width), width)
        ]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        return np.concatenate([levels[0], *levels], axis=1)

    def _merge_rows(self, rows: np.ndarray) -> None:
        """Apply a vectorized ``merge_piece`` to all rows in place. Each row must end with at least one ``GAP``."""
        n_rows, width = rows.shape
        trees = self._trees(rows).ravel()
        symbols = rows.reshape(-1)
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width), shift), n_rows) for shift in (-1, 1)
        )
        row_offsets = np.arange(n_rows) * width
        while len(row_offsets := row_offsets[trees[2 * row_offsets + 1] != _NO_PAIR]):
            tree_offsets = 2 * row_offsets
            rank, left = np.divmod(trees[tree_offsets + 1], width)
            right = next_pos[row_offsets + left]
            before = prev_pos[row_offsets + left]
            after = next_pos[row_offsets + right]
            merged = self._merged[rank]
            symbols[row_offsets + left], symbols[row_offsets + right] = merged, GAP
            next_pos[row_offsets + left], prev_pos[row_offsets + after] = after, left
            for pos, value in (
                (right, _NO_PAIR),
                (left, self._leaves(merged, symbols[row_offsets + after], left, width)),
                (
                    before,
                    self._leaves(symbols[row_offsets + before], merged, before, width),
                ),
            ):
                node = width + pos
                trees[tree_offsets + node] = value
                for _ in range(width.bit_length() - 1):
                    value = np.minimum(value, trees[tree_offsets + (node ^ 1)])
                    node >>= 1
                    trees[tree_offsets + node] = value

    def merge_pieces(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge multiple pieces and return their tokens and offsets. Pieces of similar length are batched together."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(_CELLS_PER_STEP // width, _SMALL_BATCH_PIECES)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                if len(batch) < _SMALL_BATCH_PIECES:
                    for start, end in zip(offsets[batch], offsets[batch + 1]):
                        symbols[start:end] = self.merge_piece(symbols[start:end])
                    continue
                row, pos = spread(lengths[batch])
                rows = np.full((len(batch), width), GAP)
                symbol_indices = offsets[batch][row] + pos
                rows[row, pos] = symbols[symbol_indices]
                self._merge_rows(rows)
                symbols[symbol_indices] = rows[row, pos]
        token_indices = np.flatnonzero(symbols != GAP)
        return symbols[token_indices], np.searchsorted(token_indices, offsets)
