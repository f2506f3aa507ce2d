"""Vectorized word splitting and rolling hashes for batches of texts, using NumPy."""

from collections.abc import Callable, Sequence
from typing import Self

import numpy as np

from scanmill.llm.arrays import sizes_to_offsets, concat_ranges

SPACE = ord(" ")

_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """The words of a batch of texts, stored in a flat array with a single space after each word.

    ``units`` holds the bytes or code points. Word ``i`` and its trailing space are ``units[starts[i]:starts[i + 1]]``,
    and text ``t`` contains the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    def __init__(self, joined: np.ndarray, text_sizes: Sequence[int]):
        keep_mask = joined != SPACE
        word_starts, word_ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[word_ends] = True
        self.units = joined[keep_mask]
        self.starts = sizes_to_offsets(word_ends - word_starts + 1)
        self._begins = word_starts
        self._text_begins = sizes_to_offsets(np.asarray(text_sizes, np.int64) + 1)
        self.offsets = np.searchsorted(word_starts, self._text_begins)
        self.counts = np.diff(self.offsets)

    @classmethod
    def verbatim(cls, texts: Sequence[bytes]) -> Self:
        """Split byte strings on ASCII whitespace without normalizing the words."""
        joined = b" ".join([*texts, b""]).translate(_WHITESPACE_TO_SPACES)
        return cls(np.frombuffer(joined, np.uint8), [len(text) for text in texts])

    @classmethod
    def folded(cls, texts: Sequence[str], is_word_char: Callable[[str], bool]) -> Self:
        """Split texts into runs of characters matching ``is_word_char``, stored as case-folded code points."""
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        counts = np.bincount(code_points)
        unique_codes = np.flatnonzero(counts)
        fold_table = np.empty(len(counts), np.uint32)
        fold_table[unique_codes] = [
            ord(_fold_case(char)) if is_word_char(char) else SPACE
            for char in map(chr, unique_codes)
        ]
        return cls(fold_table[code_points], [len(text) for text in texts])

    def windows(self, length: int) -> np.ndarray:
        """Return the first word index of every sliding window of ``length`` words. Windows never span texts."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def places_in(self, text_index: int) -> np.ndarray:
        """Return each word's start offset in the original text, followed by the length of that text."""
        word_starts = self._begins[
            self.offsets[text_index] : self.offsets[text_index + 1]
        ]
        return (
            np.append(word_starts, self._text_begins[text_index + 1] - 1)
            - self._text_begins[text_index]
        )

    def spelled(self, text_index: int) -> list[str]:
        """Decode the case-folded words of one text into strings."""
        start, end = self.starts[self.offsets[text_index : text_index + 2]]
        return self.units[start:end].tobytes().decode("utf-32-le").split()


def _fold_case(char: str) -> str:
    """Case-fold a character, always returning a single character."""
    return folded if len(folded := char.casefold()) == 1 else char.lower()[0]


class KarpRabin:
    """Polynomial rolling hash modulo 2**64. After one prefix sum, any slice can be hashed in constant time.

    Equal slices always have equal hashes. Collisions are possible, so callers must verify matches.
    """

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each slice ``values[starts[i]:ends[i]]``. Slices must be non-empty."""
        size = len(values)
        if size > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(size + size // 4, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(values, self._powers[:size], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[
            starts
        ]
        # The low bits of a polynomial hash depend only on the low bits of its inputs, so mix in the high bits.
        for _ in range(2):
            hashes *= np.uint64(_HASH_BASE)
            hashes ^= hashes >> np.uint64(29)
        return hashes
