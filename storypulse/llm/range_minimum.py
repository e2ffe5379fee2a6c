"""A sparse table for range minimum queries in two lookups and range extension by binary search."""

import numpy as np


class RangeMinimumTable:
    """Sparse table whose level ``k`` stores the minimum of each window of ``2**k`` values. Queries are vectorized."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while 2 * (span := 1 << len(self._levels) - 1) <= len(values):
            self._levels.append(
                np.minimum(self._levels[-1][:-span], self._levels[-1][span:])
            )

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        query_levels = np.frexp(ends - starts)[1] - 1
        result = np.empty(len(starts), self._levels[0].dtype)
        for level, minima in enumerate(self._levels):
            mask = query_levels == level
            result[mask] = np.minimum(
                minima[starts[mask]], minima[ends[mask] - (1 << level)]
            )
        return result

    def end_of_run(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return, for each start, the largest end such that no value in ``[start, end)`` is below the threshold."""
        ends = starts.copy()
        for level, minima in self._searched_levels():
            ends += (1 << level) * (
                (ends < len(minima)) & (minima.take(ends, mode="clip") >= thresholds)
            )
        return ends

    def start_of_run(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return, for each end, the smallest start such that no value in ``[start, end)`` is below the threshold."""
        starts = ends.copy()
        for level, minima in self._searched_levels():
            candidates = starts - (1 << level)
            starts = np.where(
                (candidates >= 0)
                & (minima.take(candidates, mode="clip") >= thresholds),
                candidates,
                starts,
            )
        return starts

    def _searched_levels(self) -> list[tuple[int, np.ndarray]]:
        return [
            (level, minima) for level, minima in enumerate(self._levels) if len(minima)
        ][::-1]
