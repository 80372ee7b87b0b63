"""NumPy and Arrow helpers for processing batches of texts on executors.

The values for all texts in a batch are stored in one flat array indexed by ``offsets``: the values for text ``i`` are
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Texts are processed in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_at(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return the pseudorandom values at positions ``counters`` in the SplitMix64 streams for ``seeds``."""
    return mix64(seeds + np.atleast_1d(counters).astype(np.uint64) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ``values`` over ascending ranges. Empty ranges sum to 0, and values outside a range never affect its sum."""
    padded = np.append(values, values.dtype.type(0))
    boundaries = np.column_stack([starts, ends]).ravel().clip(0, len(values))
    return np.where(ends > starts, np.add.reduceat(padded, boundaries)[::2], 0)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _signed(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [_signed(values) for values in fields.values()], list(fields)
    )


def _signed(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to Arrow, reinterpreting NumPy uint64 hashes as int64 because Spark has no unsigned types."""
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, and their offsets."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of ``texts`` and their offsets."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def slice_batch(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``size`` bytes and ``SLICE_ROWS`` rows. An oversized text gets its own slice."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def batch_udf(
    function: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on each ``slice_batch`` slice. The first column must hold the texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_batch(columns[0], size):
                yield function(*(column[row_slice] for column in columns))

    return arrow_udf(apply, return_type)
