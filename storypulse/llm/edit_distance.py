"""Bounded edit distance between two strings, implemented with built-in Spark expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    call_function,
    concat,
    get,
    getbit,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    when,
)

from storypulse.functions.arrays import bind_once

# The band of 2 * limit + 1 diagonals, plus its carry bit, must fit in a signed long.
MAX_EDITS = 30

# A single edit removes at most two character bigrams and adds at most two.
PARITY_FLIPS_PER_EDIT = 4


def _pair_struct(left: Column, right: Column) -> Column:
    return struct(left.alias("left"), right.alias("right"))


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _characters(text: Column) -> Column:
    return F.slice(split(text, ""), 1, length(text))


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit fingerprint in which each occurrence of a character bigram flips the bit it hashes to."""
    # Regex matches do not overlap, so run a second search offset by one character.
    bigrams = concat(
        *[
            regexp_extract_all(part, lit("(?s).."), 0)
            for part in (text, substr(text, lit(2)))
        ]
    )
    return aggregate(
        bigrams,
        lit(0).cast("long"),
        lambda acc, bigram: acc.bitwiseXOR(_bit_mask(F.hash(bigram))),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""
    min_length = least(length(left), length(right))

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        step = _bit_mask(exponent).cast("int")
        is_match = substring(left, prefix_len + 1, step) == substring(
            right, prefix_len + 1, step
        )
        return when(is_match, prefix_len + step).otherwise(prefix_len)

    exponents = sequence(log2(min_length + 1).cast("int"), lit(0), lit(-1))
    return least(aggregate(exponents, lit(0), extend_prefix), min_length)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from both strings and reverse the remainders."""

    def reverse_suffixes(prefix_len: Column) -> Column:
        return _pair_struct(
            reverse(substr(pair.left, prefix_len + 1)),
            reverse(substr(pair.right, prefix_len + 1)),
        )

    return bind_once(common_prefix_length(pair.left, pair.right), reverse_suffixes)


def _banded_distance(row_chars: Column, col_chars: Column, limit: int) -> Column:
    """Compute the banded edit distance of two character arrays.

    Uses Hyyrö's (2003) diagonal variant of Myers's bit-vector algorithm. Bit ``k`` represents the cell
    ``k - limit`` rows below the main diagonal. ``rises`` and ``falls`` are the positive and negative vertical
    deltas in the current column of the distance matrix, and ``edits`` tracks the diagonal that ends in the last
    cell. ``edits`` never decreases, so the remaining columns are skipped once it exceeds the limit.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    above_first_row = (1 << limit) - 1
    length_diff = size(row_chars) - size(col_chars)

    def make_state(rises: Column, falls: Column, edits: Column) -> Column:
        return struct(
            rises.cast("long").alias("rises"),
            falls.cast("long").alias("falls"),
            edits.alias("edits"),
        )

    def compute_diag_zero(state: Column, match_mask: Column) -> Column:
        carry = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return carry.bitwiseOR(match_mask).bitwiseOR(state.falls).bitwiseAND(band_mask)

    def update_state(state: Column, diag_zero: Column) -> Column:
        horizontal_pos = state.falls.bitwiseOR(
            bitwise_not(diag_zero.bitwiseOR(state.rises))
        )
        horizontal_neg = diag_zero.bitwiseAND(state.rises)
        shifted = shiftright(diag_zero, 1)
        rises = horizontal_neg.bitwiseOR(
            bitwise_not(shifted.bitwiseOR(horizontal_pos))
        ).bitwiseAND(band_mask)
        return make_state(
            rises,
            shifted.bitwiseAND(horizontal_pos),
            state.edits + 1 - getbit(diag_zero, length_diff + limit),
        )

    def advance(state: Column, col_idx: Column) -> Column:
        matches = [
            get(row_chars, col_idx + bit - limit).eqNullSafe(col_chars[col_idx])
            for bit in range(2 * limit + 1)
        ]
        match_mask = reduce(
            operator.add,
            [shiftleft(match.cast("long"), bit) for bit, match in enumerate(matches)],
        )
        diag_zero = bind_once(match_mask, lambda bits: compute_diag_zero(state, bits))
        is_done = (state.edits > limit) | (col_idx == size(col_chars))
        return when(is_done, state).otherwise(
            bind_once(diag_zero, lambda bits: update_state(state, bits))
        )

    initial_state = make_state(
        lit(band_mask - above_first_row), lit(above_first_row), F.abs(length_diff)
    )
    return aggregate(
        sequence(lit(0), size(col_chars)),
        initial_state,
        advance,
        lambda state: state.edits,
    )


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance of two non-null strings in code points, capped at ``limit + 1``.

    The common prefix and suffix are stripped, and the remainder takes one bit-parallel step per character.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"The limit must be from 0 to {MAX_EDITS} edits.")
    trimmed = bind_once(
        bind_once(_pair_struct(left, right), _strip_prefix_and_reverse),
        _strip_prefix_and_reverse,
    )
    characters = bind_once(
        trimmed,
        lambda pair: _pair_struct(_characters(pair.left), _characters(pair.right)),
    )
    return least(
        bind_once(
            characters, lambda pair: _banded_distance(pair.left, pair.right, limit)
        ),
        lit(limit + 1),
    )
