"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from scanmill.llm.words import KarpRabin

# Each sequence uses its own sentinel code for marked tokens, so they never match.
_MARKED_IN_ITEM, _MARKED_IN_TEXT, _NOT_IN_ITEM, _FIRST_CODE = range(4)


class Tile(NamedTuple):
    item_word: int
    doc_word: int
    n_words: int


def greedy_string_tiling(
    item: Sequence[Hashable], text: Sequence[Hashable], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked common substring of at least ``min_match`` tokens.

    Ties are broken by earliest position in ``item``, then in ``text``. The search length starts high and is halved
    on each pass, so long matches are marked without enumerating their many short substrings.
    """
    codes = {token: code for code, token in enumerate(item, _FIRST_CODE)}
    item_codes = np.array([codes[token] for token in item], np.uint64)
    text_codes = np.array([codes.get(token, _NOT_IN_ITEM) for token in text], np.uint64)
    hasher, tiles = KarpRabin(), []
    for shift in reversed(
        range((min(len(item_codes), len(text_codes)) // min_match).bit_length())
    ):
        search_length = min_match << shift
        heap = [
            (-length, item_pos, text_pos)
            for item_pos, text_pos, length in _find_maximal_matches(
                item_codes, text_codes, search_length, hasher
            )
        ]
        heapq.heapify(heap)
        while heap and np.count_nonzero(item_codes) >= search_length:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            item_span = item_codes[item_pos : item_pos - neg_length]
            text_span = text_codes[text_pos : text_pos - neg_length]
            if (unmarked := item_span == text_span).all():
                tiles.append(Tile(item_pos, text_pos, -neg_length))
                item_span[:], text_span[:] = _MARKED_IN_ITEM, _MARKED_IN_TEXT
                continue
            for start, end in (
                np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_length:
                    heapq.heappush(
                        heap, (start - end, item_pos + start, text_pos + start)
                    )
    return tiles


def _find_maximal_matches(
    item_codes: np.ndarray,
    text_codes: np.ndarray,
    search_length: int,
    hasher: KarpRabin,
) -> Iterator[Tile]:
    """Yield every maximal match of at least ``search_length`` tokens, verifying hash matches token by token."""
    item_hashes, text_hashes = (
        hasher(
            codes,
            starts := np.arange(len(codes) - search_length + 1),
            starts + search_length,
        )
        for codes in (item_codes, text_codes)
    )
    order = np.argsort(text_hashes)
    lows, highs = (
        np.searchsorted(text_hashes, item_hashes, side, order)
        for side in ("left", "right")
    )
    for item_pos in np.flatnonzero(highs > lows).tolist():
        candidates = order[lows[item_pos] : highs[item_pos]]
        if item_pos:
            candidates = candidates[
                (candidates == 0)
                | (text_codes[candidates - 1] != item_codes[item_pos - 1])
            ]
        for text_pos in candidates.tolist():
            max_length = min(len(item_codes) - item_pos, len(text_codes) - text_pos)
            length = int(
                np.append(
                    item_codes[item_pos : item_pos + max_length]
                    != text_codes[text_pos : text_pos + max_length],
                    True,
                ).argmax()
            )
            if length >= search_length:
                yield Tile(item_pos, text_pos, length)
