"""Word shingling, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from storypulse.llm.batches import (
    Words,
    bounds_from_sizes,
    mix64,
    run_bounds,
    ngram_hashes,
)

SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate detection settings: the similarity threshold, LSH banding and candidate pruning.

    A signature has ``bands * band_size`` values. With the defaults, a pair exactly at the threshold shares no band
    with probability 3e-6 and is pruned with probability below 1e-5. Both rates drop steeply as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    def chance_of_reaching(self, matches: np.ndarray, num_compared: int) -> np.ndarray:
        """Return the posterior probability that a pair's Jaccard similarity meets the threshold (uniform prior)."""
        grid = (np.arange(10_000) + 0.5) / 10_000
        log_likelihood = np.outer(matches, np.log(grid)) + np.outer(
            num_compared - matches, np.log1p(-grid)
        )
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return posterior[:, grid >= min(self.threshold, grid[-1])].sum(
            axis=1
        ) / posterior.sum(axis=1)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of values compared after each step."""
        return {
            num_compared: int(
                np.argmax(
                    self.chance_of_reaching(np.arange(num_compared + 1), num_compared)
                    >= self.tolerance
                )
            )
            for num_compared in [
                *range(self.step, self.n_values, self.step),
                self.n_values,
            ]
        }

    def surviving(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs whose probability of meeting the threshold never drops below the tolerance."""
        matches, start = np.zeros(len(left), np.int64), 0
        for stop, min_matches in self.least_matches.items():
            values = signatures[:, start:stop]
            matches += np.count_nonzero(values[left] == values[right], axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = stop
        return left, right

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Short texts yield one, blank texts none."""
        words = Words.of(texts)
        word_hashes = words.hashes()[0]
        shingles = ngram_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, stop in zip(words.bounds, words.bounds[1:]):
            if stop - start >= self.shingle_words:
                sorted_hashes = np.sort(shingles[start : stop - self.shingle_words + 1])
            else:
                sorted_hashes = ngram_hashes(
                    word_hashes[start:stop] + np.uint64(stop - start), stop - start
                )
            shingle_sets.append(sorted_hashes[run_bounds(sorted_hashes)[:-1]])
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per non-empty shingle set, truncating each value to its low 16 bits."""
        shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets]).astype(
            np.uint32
        )
        starts = bounds_from_sizes([len(shingle_set) for shingle_set in shingle_sets])[
            :-1
        ]
        permutations = (
            mix64(np.arange(1, 2 * self.n_values + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        min_hashes = [
            np.minimum.reduceat((shingles ^ salt) * (factor | 1), starts)
            for salt, factor in permutations
        ]
        return np.column_stack(min_hashes).astype(SIGNATURE_DTYPE)
