"""Static range asymmetric numeral systems (Duda, 2013), interleaved as in Giesen, "Interleaved entropy coders" (2014).

Symbol ``i`` belongs to lane ``i % lanes``. Each lane has a 64-bit state and all share one stream of 32-bit words, so
that one NumPy operation advances every lane by a symbol.
"""

from functools import cached_property
from typing import Self

import numpy as np

from scanmill.llm.arrays import sizes_to_offsets

PRECISION = 20

_WORD_BITS = 32
# Between symbols, each state is in [_STATE_LOWER_BOUND, 2**63).
_STATE_LOWER_BOUND = 1 << 31


class FrequencyTable:
    """An rANS coder defined by symbol frequencies that sum to ``2**PRECISION``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        if self.frequencies.sum() != 1 << PRECISION:
            raise ValueError(f"Frequencies must sum to 2**{PRECISION}")
        self._starts = sizes_to_offsets(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build a table by normalizing counts, giving every observed symbol a frequency of at least 1."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"At most 2**{PRECISION} different symbols can be coded")
        frequencies = (counts > 0) + (
            counts * (free_slots / max(counts.sum(), 1))
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` and return the decoder's initial lane states and the word stream."""
        states = np.full(lanes, _STATE_LOWER_BOUND, np.int64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), lanes)):
            batch = symbols[start : start + lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self.frequencies[batch]
            if not frequency.all():
                raise ValueError("A symbol has no frequency in this table")
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION) + remainder + self._starts[batch]
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the states and words returned by ``encode``."""
        states = states.astype(np.int64)
        symbols = np.empty(count, np.uint32)
        offset = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & ((1 << PRECISION) - 1)
            batch = symbols[start : start + len(state)] = self._symbol_at[slot].astype(
                np.intp
            )
            state[:] = (
                self.frequencies[batch] * (state >> PRECISION)
                + slot
                - self._starts[batch]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if offset != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("These words were not written with this table")
        return symbols

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        count = len(self.frequencies)
        return np.repeat(
            np.arange(count, dtype=np.min_scalar_type(count)), self.frequencies
        )
