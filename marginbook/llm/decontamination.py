"""Detect benchmark contamination in documents using approximate word-level matching.

An item with a budget of ``k`` edits is split into ``k + 1`` pieces. An edit affects at most one piece, so any match
within the budget contains at least one piece unchanged. The window around each exact hit is then verified with the
algorithm of Myers, "A fast bit-vector algorithm for approximate string matching" (JACM 1999).

A piece such as the opening of a question can be common to many items and many documents. Hits are therefore grouped by
piece rather than by item, and an item is verified only if the current batch contains enough of its word bigrams.

Tokens are words: lowercased runs of letters and digits, or single characters in scripts written without spaces.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, concat, size, sort_array

from marginbook.llm.arrays import (
    batch_udf,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
    spread,
)
from marginbook.llm.documents import sanitize_text, temp_column_name
from marginbook.llm.tables import stored
from marginbook.llm.words import RunHasher, Words, split_words

_LEAKS_SCHEMA = "array<struct<item_id: long, distance: long, item_words: long>>"


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    return split_words(
        pc.replace_substring_regex(
            normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        )
    )


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    token_masks: dict[Hashable, int] = {}
    for position, token in enumerate(pattern):
        token_masks[token] = token_masks.get(token, 0) | 1 << position
    all_bits = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    # Vertical deltas: bit i marks a +1 (v_pos) or -1 (v_neg) change from row i to the next in the current DP column.
    v_pos, v_neg = all_bits, 0
    min_distance = distance = len(pattern)
    for token in text:
        match_mask = token_masks.get(token, 0) | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_bits
        v_neg = h_pos << 1 & diag_zero & all_bits
    return min_distance


def _merge_windows(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping ``[start, end)`` windows and return them sorted."""
    starts, ends = np.sort(windows, axis=0).T
    is_disjoint = starts[1:] >= ends[:-1]
    return np.column_stack(
        [starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]]
    )


class PieceIndex:
    """An inverted index of the pieces in a block of benchmark items, keyed by piece hash."""

    def __init__(self, items: Sequence[Row], error_rate: float):
        words = _words(pa.array([item.text for item in items], pa.string()))
        rate = Fraction(str(error_rate))
        self._ids = pa.array([item.item_id for item in items], pa.int64())
        self._words = words.hashes
        self._offsets = words.offsets
        self._lengths = words.counts
        self._budgets = np.array(
            [int(length * rate) for length in words.counts.tolist()], np.int64
        )

        item, piece = spread(np.where(self._lengths > 0, self._budgets + 1, 0))
        start, end = (
            (piece + side) * self._lengths[item] // (self._budgets[item] + 1)
            for side in (0, 1)
        )
        hasher = RunHasher(words.hashes)
        hashes = hasher.between(words.offsets[item] + start, words.offsets[item] + end)
        order, (unique_hashes, self._uses) = np.argsort(hashes), np.unique(
            hashes, return_counts=True
        )
        self._pieces = pd.Index(unique_hashes)
        self._widths = np.unique(end - start).tolist()
        self._first_use = counts_to_offsets(self._uses)
        self._item = item[order]
        self._start = start[order]
        self._pairs = hasher.sliding(2)

    def _hits(self, hasher: RunHasher) -> dict[int, np.ndarray]:
        """Map each piece found in the texts to the word positions where it starts."""
        hits = {}
        for width in self._widths:
            piece_ids = self._pieces.get_indexer(hasher.sliding(width))
            positions = np.flatnonzero(piece_ids >= 0)
            positions = positions[np.argsort(piece_ids[positions])]
            matched_pieces, group_starts = np.unique(
                piece_ids[positions], return_index=True
            )
            hits.update(
                zip(matched_pieces.tolist(), np.split(positions, group_starts[1:]))
            )
        return hits

    def _promising_uses(
        self, pieces: np.ndarray, hasher: RunHasher
    ) -> list[tuple[int, int, int]]:
        """Return sorted (item, piece, offset in item) postings of ``pieces``, for items that pass the bigram filter.

        An edit affects at most two word bigrams, so an item cannot match if over twice its edit budget are missing.
        """
        piece_idx, posting_offset = spread(self._uses[pieces])
        postings = self._first_use[pieces[piece_idx]] + posting_offset
        items, inverse = np.unique(self._item[postings], return_inverse=True)
        item_idx, position = spread(self._lengths[items] - 1)
        is_present = pc.is_in(
            self._pairs[self._offsets[items[item_idx]] + position],
            pa.array(hasher.sliding(2)),
        )
        n_missing = np.bincount(
            item_idx[~is_present.to_numpy(zero_copy_only=False)], minlength=len(items)
        )
        candidates = np.column_stack(
            [self._item[postings], pieces[piece_idx], self._start[postings]]
        )
        return sorted(
            map(
                tuple,
                candidates[(n_missing <= 2 * self._budgets[items])[inverse]].tolist(),
            )
        )

    def _windows(
        self, item: int, pieces: Iterable[tuple[np.ndarray, int]], words: Words
    ) -> np.ndarray:
        """Return an item's merged candidate windows, given ``pieces`` as (positions in texts, offset in item) pairs."""
        windows = np.empty((0, 2), np.int64)
        for positions, offset in pieces:
            text = words.text_at(positions)
            start = np.maximum(
                positions - offset - self._budgets[item], words.offsets[text]
            )
            end = np.minimum(
                positions - offset + self._lengths[item] + self._budgets[item],
                words.offsets[text + 1],
            )
            windows = _merge_windows(
                np.concatenate([windows, np.column_stack([start, end])])
            )
        return windows

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the leaked benchmark items found in each text."""
        words, leaks = _words(texts), []
        hasher = RunHasher(words.hashes)
        hits = self._hits(hasher)
        for item, postings in groupby(
            self._promising_uses(np.fromiter(hits, np.int64), hasher), itemgetter(0)
        ):
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            windows = self._windows(
                item, ((hits[piece], offset) for _, piece, offset in postings), words
            )
            for text, rows in groupby(
                zip(words.text_at(windows[:, 0]).tolist(), windows.tolist()),
                itemgetter(0),
            ):
                distance = min(
                    substring_edit_distance(pattern, words.hashes[start:end].tolist())
                    for _, (start, end) in rows
                )
                if distance <= self._budgets[item]:
                    leaks.append((text, item, distance))
        text, item, distance = np.array(sorted(leaks), np.int64).reshape(-1, 3).T
        matches = to_struct_array(
            item_id=self._ids.take(item),
            distance=distance,
            item_words=self._lengths[item],
        )
        return to_list_array(matches, np.searchsorted(text, np.arange(len(texts) + 1)))


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Stream distinct items in blocks of up to ``block_chars`` characters. A longer item gets its own block."""
    deduped = (
        items.select(col("item_id").cast("long"), sanitize_text().alias("text"))
        .where("text != ''")
        .distinct()
    )
    block, n_chars = [], 0
    for item in deduped.toLocalIterator():
        if block and n_chars + len(item.text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text)
    if block:
        yield block


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    column: str = "leaks",
    block_chars: int = 16 << 20,
) -> DataFrame:
    """Add ``column`` to ``docs``, listing the ``items`` (``item_id``, ``text``) found in each document, sorted by id.

    An item is a leak if its edit distance to some part of the text is at most ``error_rate`` times its word count,
    rounded down. Each leak has ``item_id``, the minimum ``distance`` and ``item_words``. Items are sent to the tasks in
    blocks of ``block_chars`` characters; each block requires one pass over the documents and no shuffle.

    Items and documents whose text is null or has no words never match. There is no minimum item length, so exclude
    items that could appear in any text. Duplicate items count once, and duplicate documents each get a result.
    An existing ``column`` is overwritten and other columns pass through. If ``items`` is empty, no leaks are reported.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must lie in [0, 1)")
    marked = docs.withColumn(column, array().cast(_LEAKS_SCHEMA))
    for block_idx, block in enumerate(_iter_item_blocks(items, block_chars)):
        leaks = batch_udf(PieceIndex(block, error_rate).search, _LEAKS_SCHEMA)(
            sanitize_text()
        )
        marked = (stored(marked) if block_idx else marked).withColumn(
            column, sort_array(concat(column, leaks))
        )
    return marked


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``mark_leaks`` finds a leak, preserving the input columns."""
    leaks_col = temp_column_name(docs)
    return (
        mark_leaks(docs, items, error_rate, leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )
