"""BagMinHash signatures, based on Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (KDD 2018).

Weights are discretised into levels. Each level of each element is a rate-1 Poisson process whose points are assigned to
random slots. For each slot, a bag's signature holds the earliest point among the levels its weights cover. Two bags
match in a slot if and only if the earliest point of their union is in their intersection, so the collision probability
equals their weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is treated as one process with their combined rate, and is
split in half only if its next point is early enough to affect the signature. All randomness is seeded by the element
and the range, so the points are identical across bags.
"""

import math

import numpy as np

from marginbook.llm.arrays import random_at, spread

# Times are integer ticks so that sums do not depend on summation order.
_TICKS = float(1 << 44)
_SLOT_BITS = 20
EMPTY = np.iinfo(np.int64).max

# Reserved positions in each process's random stream. Values from _POINTS onward generate its points.
_FIRST_WAIT, _HALVING, _LOWER_SEED, _UPPER_SEED, _POINTS = range(5)
_POINTS_PER_STEP = 1 << 14


def _exponential_wait(
    random_bits: np.ndarray, rate: np.ndarray | int = 1
) -> np.ndarray:
    """Sample exponential waiting times from the high bits of ``random_bits``."""
    uniform = ((random_bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (
        _SLOT_BITS - 64
    )
    return (np.log(uniform) * (-_TICKS / rate)).astype(np.int64)


def _single_levels(
    elements: np.ndarray, levels: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and first arrival time of each level with a point within its element's horizon."""
    # Start from the ranges (0, 1], (1, 2], (2, 4], ... so that low-weight elements need no splitting.
    element_idx, range_idx = spread(np.frexp(levels - 1)[1] + 1)
    low = (1 << range_idx) >> 1
    width = np.maximum(low, 1)
    seed = random_at(elements[element_idx], range_idx + 1)
    time = _exponential_wait(random_at(seed, _FIRST_WAIT), width)
    leaves = []
    while len(element_idx):
        is_active = (time <= horizons[element_idx]) & (low < levels[element_idx])
        leaf_idx = np.flatnonzero(is_active & (width == 1))
        split_idx = np.flatnonzero(is_active & (width > 1))
        leaves.append((element_idx[leaf_idx], seed[leaf_idx], time[leaf_idx]))

        # Assign the point to either half with equal probability; the other half draws a new waiting time from there.
        element_idx = element_idx[split_idx]
        low = low[split_idx]
        half_width = width[split_idx] >> 1
        seed = seed[split_idx]
        time = time[split_idx]
        random_bits = random_at(seed, _HALVING)
        in_lower = (random_bits & 1) == 0
        sibling_time = time + _exponential_wait(random_bits, half_width)
        time = np.concatenate(
            [
                np.where(in_lower, time, sibling_time),
                np.where(in_lower, sibling_time, time),
            ]
        )
        seed = np.concatenate(
            [random_at(seed, _LOWER_SEED), random_at(seed, _UPPER_SEED)]
        )
        element_idx = np.tile(element_idx, 2)
        low = np.concatenate([low, low + half_width])
        width = np.tile(half_width, 2)
    return tuple(np.concatenate(column) for column in zip(*leaves))


def _place_points(
    signatures: np.ndarray,
    horizons: np.ndarray,
    bag_idx: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
):
    """Update ``signatures`` in place with each level's points up to its bag's horizon.

    As fewer levels remain active, each draws more points per step.
    """
    size, counter = signatures.shape[1], _POINTS
    while len(bag_idx):
        num_draws = min(max(_POINTS_PER_STEP // len(bag_idx), 1), size)
        random_bits = random_at(seed, np.arange(counter, counter + num_draws)[:, None])
        slots = (
            (random_bits.view(np.int64) & ((1 << _SLOT_BITS) - 1)) * size
        ) >> _SLOT_BITS
        waits = _exponential_wait(random_bits)
        next_times = time + (waits.cumsum(axis=0) if num_draws > 1 else waits)
        np.minimum.at(
            signatures.reshape(-1),
            (bag_idx * size + slots).ravel(),
            (next_times - waits).ravel(),
        )
        active_idx = np.flatnonzero(next_times[-1] <= horizons[bag_idx])
        bag_idx = bag_idx[active_idx]
        seed = seed[active_idx]
        time = next_times[-1][active_idx]
        counter = counter + num_draws


def bag_minhash(
    elements: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    size: int,
    step: float = 1.0,
) -> np.ndarray:
    """Compute a ``size``-slot signature for each bag of distinct ``elements`` (hashes). Empty bags get ``EMPTY``.

    Weights are rounded down to multiples of ``step``; the default leaves integer counts unchanged.
    """
    levels, (bag_idx, _) = (weights / step).astype(np.int64), spread(np.diff(offsets))
    total_levels = np.bincount(bag_idx, levels, len(offsets) - 1)
    signatures = np.full((len(total_levels), size), EMPTY)
    # About 95% of bags fill every slot within this time horizon. The rest are retried with the horizon doubled.
    horizons = np.ceil(
        _TICKS * size * (math.log(size) + 3) / np.maximum(total_levels, 1)
    ).astype(np.int64)
    pending = np.flatnonzero(levels > 0)
    while len(pending):
        element_idx, seed, time = _single_levels(
            elements[pending], levels[pending], horizons[bag_idx[pending]]
        )
        _place_points(signatures, horizons, bag_idx[pending][element_idx], seed, time)
        pending = pending[(signatures.max(axis=1) > horizons)[bag_idx[pending]]]
        horizons *= 2
    return signatures
