"""Build the suffix array and permuted longest-common-prefix (PLCP) array for one shard of text.

The suffix array uses SA-IS, from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (DCC 2009). The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (CPM 2009). A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it
is larger. An *LMS* (leftmost S-type) suffix is an S-type suffix that follows an L-type one.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from storypulse.llm.batches import bounds_from_sizes, concat_ranges

# For chunks with fewer suffixes than this, a Python loop is faster than NumPy.
_MIN_VECTORIZED_LENGTH = 24


def _classify_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    All suffixes in a run of equal symbols have the type of the run's last one. The text's final suffix is L-type.
    """
    run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    run_is_s_type = np.append(text[run_ends[:-1]] < text[run_ends[:-1] + 1], False)
    return run_is_s_type.repeat(np.diff(run_ends, prepend=-1))


def _induce_pass(
    suffix_array: np.ndarray,
    symbols: np.ndarray,
    induce_mask: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Scan ``suffix_array`` and insert each suffix's predecessor at its bucket head if ``induce_mask`` selects it.

    All entries before the first pending slot are already known, so they are processed as one chunk.
    """
    pending = bytearray(len(suffix_array))
    pending_view = np.frombuffer(pending, bool)
    pending_view[
        concat_ranges(
            bucket_heads, np.bincount(symbols[induce_mask], minlength=len(bucket_heads))
        )
    ] = True
    # Empty slots hold 0, the only suffix without a predecessor.
    induces_predecessor = np.append(False, induce_mask)

    def iter_ready_chunks() -> Iterator[np.ndarray]:
        """Yield the empty suffix, which sorts first, then each chunk of entries as it becomes known."""
        yield np.array([len(suffix_array)])
        start = 0
        while (stop := pending.find(True, start)) > start:
            yield suffix_array[start:stop]
            start = stop

    for chunk in iter_ready_chunks():
        if len(chunk) < _MIN_VECTORIZED_LENGTH:
            for suffix in filter(induces_predecessor.item, chunk.tolist()):
                symbol = symbols.item(suffix - 1)
                slot = bucket_heads.item(symbol)
                suffix_array[slot], bucket_heads[symbol], pending[slot] = (
                    suffix - 1,
                    slot + 1,
                    False,
                )
            continue
        predecessors = chunk.compress(induces_predecessor.take(chunk)) - 1
        buckets = symbols.take(predecessors)
        bucket_order = buckets.argsort(kind="stable")
        indices = np.arange(len(buckets))
        buckets = buckets.take(bucket_order)
        run_starts = indices.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        slots = bucket_heads.take(buckets) + indices - np.maximum.accumulate(run_starts)
        suffix_array[slots], bucket_heads[buckets], pending_view[slots] = (
            predecessors.take(bucket_order),
            slots + 1,
            False,
        )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS suffixes: L-type left to right, then S-type right to left."""
    bucket_bounds = bounds_from_sizes(np.bincount(text))
    suffix_array = np.zeros(len(text), np.intp)
    lms_positions = lms_positions[np.argsort(text[lms_positions], kind="stable")]
    lms_counts = np.bincount(text[lms_positions], minlength=len(bucket_bounds) - 1)
    suffix_array[concat_ranges(bucket_bounds[1:] - lms_counts, lms_counts)] = (
        lms_positions
    )
    _induce_pass(suffix_array, text, ~is_s_type, bucket_bounds[:-1].copy())
    _induce_pass(
        suffix_array[::-1],
        text.max() - text,
        is_s_type,
        len(text) - bucket_bounds[:0:-1],
    )
    return suffix_array


def _rank_lms_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return dense ranks for sorted LMS substrings. A substring that runs past the text's end gets a unique rank."""
    in_bounds = starts + lengths <= len(text)
    candidates = np.flatnonzero(
        (lengths[:-1] == lengths[1:]) & in_bounds[:-1] & in_bounds[1:]
    )
    mismatches = (
        text[concat_ranges(starts[candidates], lengths[candidates])]
        != text[concat_ranges(starts[candidates + 1], lengths[candidates])]
    )
    is_new_rank = np.ones(len(starts) - 1, bool)
    is_new_rank[candidates] = (
        np.diff(bounds_from_sizes(mismatches)[bounds_from_sizes(lengths[candidates])])
        > 0
    )
    return bounds_from_sizes(is_new_rank)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an array of unsigned symbols, in lexicographic order."""
    if not len(text):
        return np.arange(0)
    is_s_type = _classify_s_type(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    if len(lms_positions) > 1:
        # Inducing from the LMS suffixes in any order sorts the LMS substrings (from each LMS position to the next).
        induced_order = _induced_sort(text, is_s_type, lms_positions)
        lms_order = bounds_from_sizes(is_lms)[induced_order[is_lms[induced_order]]]
        ranks = _rank_lms_substrings(
            text,
            lms_positions[lms_order],
            np.diff(lms_positions, append=len(text))[lms_order] + 1,
        )
        if ranks[-1] + 1 < len(ranks):
            reduced_text = np.empty(len(ranks), np.min_scalar_type(ranks[-1]))
            reduced_text[lms_order] = ranks
            lms_order = build_suffix_array(reduced_text)
        lms_positions = lms_positions[lms_order]
    return _induced_sort(text, is_s_type, lms_positions)


def _common_prefix_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each pair of suffixes, comparing in doubling strides."""
    max_lengths = len(text) - np.maximum(left_starts, right_starts)
    padded = np.pad(text, (0, len(text) + 8))
    lengths = np.zeros(len(left_starts), np.intp)
    active = np.flatnonzero(max_lengths)
    stride = 8
    while len(active):
        windows = sliding_window_view(padded, stride)
        offsets = lengths[active]
        mismatches = (
            windows[left_starts[active] + offsets]
            != windows[right_starts[active] + offsets]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch & (offsets + stride < max_lengths[active])]
        stride = 2 * stride
    return np.minimum(lengths, max_lengths)


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the previous suffix in ``suffix_array``, in text order.

    ``text`` must be non-empty. When both suffixes are preceded by the same symbol, the value is reducible: it is one
    less than at the previous position. Only irreducible values are computed by direct comparison.
    """
    prev_suffix = np.empty_like(suffix_array)
    prev_suffix[suffix_array] = np.append(len(text), suffix_array[:-1])
    is_reducible = (
        (np.roll(text, 1) == text[prev_suffix - 1])
        & (prev_suffix > 0)
        & (prev_suffix < len(text))
    )
    irreducible = np.append(0, np.flatnonzero(~is_reducible[1:]) + 1)
    match_ends = irreducible + _common_prefix_lengths(
        text, irreducible, prev_suffix[irreducible]
    )
    return match_ends.repeat(np.diff(irreducible, append=len(text))) - np.arange(
        len(text)
    )
