"""Split batches of texts into words on ASCII whitespace and compute their 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.arrays import (
    GOLDEN_GAMMA,
    random_at,
    mix64,
    counts_to_offsets,
    spread,
    utf8_bytes,
)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def split_words(texts: pa.Array) -> Words:
    # The padding separates texts and makes it safe to read every word in eight-byte chunks.
    data, text_starts = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    )
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return random_at(
            uint64_view[chunk_starts]
            << (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64),
            remaining,
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    word_indices, chunk_indices = spread((lengths - 1) >> 3)
    byte_offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
        ),
    )
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_starts))


class RunHasher:
    """A polynomial rolling hash that uses prefix sums to hash any span of consecutive words in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._inverses = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_GAMMA_INVERSE))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` words, including windows that cross text boundaries."""
        return self.between(slice(0, -width), slice(width, None))

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the ``width``-word shingles in each range, and each range's offset into them.

        A range shorter than ``width`` produces one shingle, or none if it is empty.
        """
        widths = np.minimum(ends - starts, width)
        counts = np.where(widths > 0, ends - starts - widths + 1, 0)
        range_indices, positions = spread(counts)
        shingle_starts = starts[range_indices] + positions
        return self.between(
            shingle_starts, shingle_starts + widths[range_indices]
        ), counts_to_offsets(counts)
