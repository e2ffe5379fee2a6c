"""Compute the exact L1 distance between two smoothed term distributions from their sparse counts."""

from typing import NamedTuple

import numpy as np

# Shares (smoothed relative frequencies) are fixed-point integers scaled by 10**9.
SHARE_DIGITS = 9


class Profile(NamedTuple):
    """A group's term distribution: ascending term ``ids``, their ``shares``, and the share of any ``absent`` term."""

    ids: np.ndarray
    shares: np.ndarray
    absent: int

    @classmethod
    def of(
        cls, ids: np.ndarray, counts: np.ndarray, smoothing: int, denominator: int
    ) -> "Profile":
        """Build a profile with shares of ``1 + floor(10**9 * (count + smoothing) / denominator)``.

        Uses long division to avoid integer overflow.
        """
        shares, remainders = np.divmod(np.append(counts, 0) + smoothing, denominator)
        for _ in range(SHARE_DIGITS):
            digits, remainders = np.divmod(remainders * 10, denominator)
            shares = shares * 10 + digits
        return cls(ids, shares[:-1] + 1, int(shares[-1]) + 1)


def _galloping_search(
    starts: np.ndarray, needles: np.ndarray, haystack: np.ndarray
) -> np.ndarray:
    """Return each needle's lower bound at or after its start, using exponential search and then binary search."""

    def filter_below_needle(indices: np.ndarray) -> np.ndarray:
        probes = positions[indices] + strides[indices] - 1
        return indices[
            (probes < len(haystack))
            & (haystack.take(probes, mode="clip") < needles[indices])
        ]

    positions = starts.copy()
    strides = np.ones_like(starts)
    active = np.arange(len(starts))
    while len(active := filter_below_needle(active)):
        positions[active] += strides[active]
        strides[active] *= 2
    active = np.arange(len(starts))
    while len(active := active[strides[active] > 1]):
        strides[active] //= 2
        to_advance = filter_below_needle(active)
        positions[to_advance] += strides[to_advance]
    return positions


def intersect(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in each of two ascending arrays, of the values they have in common.

    Each value of the shorter array is located in the longer one by galloping search from an earlier value's position.
    Values are processed in rounds of halving spacing, so the searches are vectorized and each covers a short range.
    """
    if len(first) > len(second):
        return intersect(second, first)[::-1]
    positions = np.zeros(len(first), np.intp)
    positions[:1] = _galloping_search(positions[:1], first[:1], second)
    for spacing in (
        1 << level for level in reversed(range(max(len(first) - 1, 0).bit_length()))
    ):
        indices = np.arange(spacing, len(first), 2 * spacing)
        positions[indices] = _galloping_search(
            positions[indices - spacing], first[indices], second
        )
    matches = np.flatnonzero(second.take(positions, mode="clip") == first)
    return matches, positions[matches]


def distance(first: Profile, second: Profile, vocab_size: int) -> int:
    """Return the L1 distance between two groups' shares over a vocabulary of ``vocab_size`` terms.

    The sum has four parts: terms in both profiles, only in the first, only in the second, and in neither (each of
    which contributes the same amount). For sharded profiles, pass ``vocab_size`` for one shard and 0 for the others,
    then sum the results.
    """
    first_idx, second_idx = intersect(first.ids, second.ids)
    common_sum = np.abs(first.shares[first_idx] - second.shares[second_idx]).sum()
    first_only_sum = np.abs(np.delete(first.shares, first_idx) - second.absent).sum()
    second_only_sum = np.abs(np.delete(second.shares, second_idx) - first.absent).sum()
    n_absent = vocab_size - (len(first.ids) + len(second.ids) - len(first_idx))
    return int(common_sum + first_only_sum + second_only_sum) + n_absent * abs(
        first.absent - second.absent
    )
