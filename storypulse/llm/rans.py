"""A static range asymmetric numeral system (rANS, Duda 2013) codec for one block of token ids.

Token ``i`` of a block is assigned to lane ``i % n_lanes``. Each lane has its own 64-bit state and all lanes
interleave into one stream of 32-bit words (Giesen 2014), so NumPy advances every lane in one vectorized step.
A block is stored as segments. Each starts with a checkpoint of all states and includes a checksum of its ids,
so it can be decoded and verified independently.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
STEPS_PER_BLOCK = 1024
STEPS_PER_SEGMENT = 512

_PRECISION = np.uint64(PRECISION_BITS)
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptDataError(ValueError):
    """Raised when stored token ids do not decode to the values that were written."""


@dataclass(frozen=True)
class FrequencyTable:
    """Token id frequencies, quantized to ``2 ** PRECISION_BITS`` slots. An id with no slots cannot be encoded."""

    slots: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Assign one slot to each observed id and allocate the rest proportionally by the largest remainder method."""
        slots = (counts > 0).astype(np.uint64)
        remaining_slots = (1 << PRECISION_BITS) - int(slots.sum())
        if remaining_slots < 0:
            raise ValueError(
                f"More than 2 ** {PRECISION_BITS} different ids cannot be encoded."
            )
        if counts.any():
            quotas = counts / counts.sum() * remaining_slots
            slots += quotas.astype(np.uint64)
            slots[
                np.argsort(-(quotas % 1), kind="stable")[
                    : (1 << PRECISION_BITS) - int(slots.sum())
                ]
            ] += 1
        return cls(slots)

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The index of each id's first slot, i.e. its exclusive cumulative frequency."""
        return np.cumsum(self.slots) - self.slots

    @cached_property
    def owners(self) -> np.ndarray:
        """The lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.slots), dtype="<u4"), self.slots.astype(np.int64)
        )


@dataclass(frozen=True)
class Segment:
    """A contiguous range of a block's tokens: initial lane states, encoded word stream and CRC-32 of the ids."""

    n_tokens: int
    states: bytes
    words: bytes
    crc32: int


def encode_block(ids: np.ndarray, table: FrequencyTable) -> list[Segment]:
    """Encode little-endian 32-bit ids in reverse order, since rANS decoding is last-in, first-out."""
    n_lanes = max(1, -(-len(ids) // STEPS_PER_BLOCK))
    states = np.full(n_lanes, _STATE_LOWER_BOUND)
    segments = []
    for segment_start in reversed(range(0, len(ids), n_lanes * STEPS_PER_SEGMENT)):
        segment_ids = ids[segment_start : segment_start + n_lanes * STEPS_PER_SEGMENT]
        words = []
        if not table.slots.take(segment_ids).all():
            raise ValueError("An id has no slot in the frequency table.")
        for start in reversed(range(0, len(segment_ids), n_lanes)):
            tokens = segment_ids[start : start + n_lanes].astype(np.intp)
            frequencies = table.slots[tokens]
            active_states = states[: len(tokens)]
            overflow_lanes = np.flatnonzero(
                active_states >> np.uint64(63 - PRECISION_BITS) >= frequencies
            )
            words.append(active_states[overflow_lanes].astype("<u4"))
            active_states[overflow_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(active_states, frequencies)
            active_states[:] = (
                (quotients << _PRECISION) + remainders + table.first_slots[tokens]
            )
        stream = np.concatenate(words[::-1]).tobytes()
        segments.append(
            Segment(
                len(segment_ids),
                states.astype("<u8").tobytes(),
                stream,
                zlib.crc32(segment_ids),
            )
        )
    return segments[::-1]


def decode_segment(segment: Segment, table: FrequencyTable) -> np.ndarray:
    """Decode the segment's token ids and verify them against its checksum."""
    states = np.frombuffer(segment.states, "<u8").copy()
    words = np.frombuffer(segment.words, "<u4")
    ids, offset = np.empty(segment.n_tokens, "<u4"), 0
    for start in range(0, len(ids), len(states)):
        active_states = states[: len(ids) - start]
        slot = active_states & np.uint64((1 << PRECISION_BITS) - 1)
        tokens = ids[start : start + len(active_states)] = table.owners[
            slot.view(np.int64)
        ].astype(np.intp)
        active_states[:] = (
            table.slots[tokens] * (active_states >> _PRECISION)
            + slot
            - table.first_slots[tokens]
        )
        refill_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
        if offset + len(refill_lanes) > len(words):
            raise CorruptDataError("A segment of token ids ends too early.")
        active_states[refill_lanes] = (
            active_states[refill_lanes] << _WORD_BITS
        ) | words[offset : offset + len(refill_lanes)]
        offset += len(refill_lanes)
    if zlib.crc32(ids) != segment.crc32:
        raise CorruptDataError("A segment of token ids does not match its checksum.")
    return ids
