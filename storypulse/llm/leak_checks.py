"""Benchmark contamination checks: decide whether a candidate passage of a document leaks a benchmark item."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Maximum words per clause. An item is split in half repeatedly until every clause fits.
CLAUSE_WORDS = 14


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for detecting a leak within a sliding window of ``stretch`` times the item's length.

    Words must match in order within a clause, but clauses may appear in any order. An item has leaked if at least
    ``copied_share`` of its words match this way, or if ``quote_words`` consecutive words appear verbatim. A paraphrase
    needs only ``paraphrased_share`` of the words, but also an IDF-weighted overlap of ``rare_share`` with the item
    and, if the item has an answer, of ``answer_share`` with the answer.

    To rule out chance matches, the total IDF of the shared words must always exceed the maximum possible IDF of a
    single word by ``rarity_margin``. Single-word items and stock phrases are therefore never flagged.
    """

    copied_share: float = 0.8
    quote_words: int = 13
    paraphrased_share: float = 0.6
    rare_share: float = 0.5
    answer_share: float = 0.7
    stretch: float = 1.5
    rarity_margin: float = 12.0


class LeakEvidence(NamedTuple):
    """Match metrics for a leak: per-clause LCS coverage, longest verbatim match, and whether the answer was found."""

    lcs_share: float
    quoted_words: int
    answer_found: bool


def _bit_masks(terms: Sequence[int], bit_positions: Sequence[int]) -> dict[int, int]:
    masks = defaultdict(int)
    for bit, term in zip(bit_positions, terms):
        masks[term] |= 1 << bit
    return dict(masks)


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item as term ids, with the IDF of each term. The last ``answer_words`` terms are the answer."""

    terms: Sequence[int]
    answer_words: int
    idf: Mapping[int, float]

    @cached_property
    def clause_of_word(self) -> list[int]:
        """The clause index of each word."""
        num_clauses = 1 << ((len(self.terms) - 1) // CLAUSE_WORDS).bit_length()
        return [pos * num_clauses // len(self.terms) for pos in range(len(self.terms))]

    @cached_property
    def _places(self) -> dict[int, int]:
        return _bit_masks(self.terms, range(len(self.terms)))

    @cached_property
    def _places_in_clauses(self) -> tuple[dict[int, int], int]:
        """Per-term position bitmasks and their union, with a guard bit between clauses to stop carry propagation."""
        masks = _bit_masks(
            self.terms, [pos + clause for pos, clause in enumerate(self.clause_of_word)]
        )
        return masks, sum(masks.values())

    def common_subsequence(self, text: Sequence[int]) -> int:
        """Sum each clause's longest common subsequence (LCS) length with the text (bit-parallel, Allison-Dix 1986)."""
        masks, full_mask = self._places_in_clauses
        unmatched = full_mask
        for term_mask in filter(None, map(masks.get, text)):
            matching = unmatched & term_mask
            unmatched = (unmatched + matching | unmatched - matching) & full_mask
        return len(self.terms) - unmatched.bit_count()

    def longest_quote(self, text: Sequence[int]) -> int:
        """Return the length, in terms, of the longest common substring of the item and the text."""
        end_masks, length = [self._places.get(term, 0) for term in text], 0
        while any(end_masks):
            end_masks, length = [
                prev << 1 & curr for prev, curr in zip(end_masks, end_masks[1:])
            ], length + 1
        return length

    def _rarity(self, terms: Collection[int]) -> float:
        return sum(map(self.idf.get, self.idf.keys() & terms))

    def leak_in(
        self, text: Sequence[int], criteria: LeakCriteria, max_idf: float
    ) -> LeakEvidence | None:
        """Return the strongest evidence among the text's windows that meet the leak criteria, or None if none do."""
        item_length = len(self.terms)
        min_idf_sum = max_idf + criteria.rarity_margin
        min_words = min(criteria.paraphrased_share * item_length, criteria.quote_words)
        if (
            self._rarity(text) < min_idf_sum
            or self.common_subsequence(text) < min_words
        ):
            return None
        quote_length = self.longest_quote(text)
        answer = set(self.terms[item_length - self.answer_words :])
        if quote_length == item_length:
            return LeakEvidence(1.0, quote_length, bool(answer))

        def evaluate_window(window: Sequence[int]) -> LeakEvidence | None:
            if (idf_sum := self._rarity(window)) < min_idf_sum:
                return None
            lcs_share = self.common_subsequence(window) / item_length
            covers_answer = self._rarity(
                answer.intersection(window)
            ) >= criteria.answer_share * self._rarity(answer)
            is_paraphrase = (
                covers_answer
                and idf_sum >= criteria.rare_share * self._rarity(self.terms)
            )
            min_share = (
                criteria.paraphrased_share if is_paraphrase else criteria.copied_share
            )
            is_leak = lcs_share >= min_share or quote_length >= criteria.quote_words
            return (
                LeakEvidence(lcs_share, quote_length, covers_answer and bool(answer))
                if is_leak
                else None
            )

        width = int(criteria.stretch * item_length)
        step = max(1, (width - item_length) // 4)
        windows = (
            text[start : start + width]
            for start in range(0, max(len(text) - width, 0) + step, step)
        )
        return max(filter(None, map(evaluate_window, windows)), default=None)
