"""Detect documents that contain benchmark items, even if the items' sentences are reordered or split by other text.

A seed is an n-gram of ``min_match`` words. The seeds of each block of benchmark items are broadcast and joined with
the document seeds map-side, so the corpus is not shuffled. Tiles consist of shared seeds, so a document-item pair
whose shared seeds cover too little of the item can be pruned without losing matches. The remaining pairs are verified
with greedy string tiling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.llm.annotation import annotate, sanitize_text, share, iter_slices
from scanmill.llm.arrays import sizes_to_offsets, concat_ranges
from scanmill.llm.tiling import greedy_string_tiling
from scanmill.llm.words import KarpRabin, Words
from scanmill.workspace import materialize_table

_TILE = "struct<item_word: int, doc_word: int, n_words: int>"
_MATCHES = f"array<struct<coverage: double, item_id: bigint, tiles: array<{_TILE}>>>"


@dataclass(frozen=True)
class TilingRules:
    """Settings for contamination detection.

    A document matches an item if tiles of at least ``min_match`` words cover at least ``min_coverage`` of the item's
    words. ``block_bytes`` limits how much benchmark text is broadcast at once. Each additional block costs another
    pass over the corpus and does not change the result.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "A tile has at least one word, and min_coverage lies above 0 and up to 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Compare each full ``text`` with the benchmark (``item_id``, ``text``) and add ``contaminated`` and ``matches``.

    Each match holds the item's ``coverage``, its ``item_id`` and the ``tiles``. Matches are sorted by descending
    coverage, then ascending id. Words are case-insensitive runs of letters and digits. Null texts, empty texts and
    items shorter than ``min_match`` words never match. Items are deduplicated, and a null ``item_id`` is preserved.
    Documents are evaluated independently, so duplicate rows get identical results.
    """
    df = docs.drop("matches", "contaminated")
    df = df.select(
        "text", F.struct("*").alias("row"), F.array().cast(_MATCHES).alias("earlier")
    )
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, rules.block_bytes)
    ):
        # Materialize between blocks so that each executor holds only one index in memory at a time.
        df = (
            materialize_table(df.drop("text")).withColumn("text", F.col("row.text"))
            if block_idx
            else df
        )
        df = _match_block(df, _SeedIndex(items, rules))
    sortable = F.transform(
        "earlier", lambda match: F.struct(-match["coverage"], match.alias("match"))
    )
    return df.select(
        "row.*",
        (F.size("earlier") > 0).alias("contaminated"),
        F.sort_array(sortable)["match"].alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    annotated_df = find_contamination(
        docs.select("text", F.struct("*").alias("document")), benchmark, rules
    )
    return annotated_df.filter(~F.col("contaminated")).select("document.*")


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield distinct items in blocks of at most ``block_bytes`` plus one item, fetching one partition at a time."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    block, size_bytes = [], 0
    for item in items_df.toLocalIterator():
        block.append(item)
        size_bytes += len(item.text.encode())
        if size_bytes >= block_bytes:
            yield block
            block, size_bytes = [], 0
    if block:
        yield block


def _match_block(df: DataFrame, index: "_SeedIndex") -> DataFrame:
    broadcast_index = share(df.sparkSession, index)

    def make_kernel():
        hasher = KarpRabin()
        return lambda texts: [broadcast_index.value.matches(texts, hasher)]

    annotated_df = annotate(df, "text", make_kernel, f"found {_MATCHES}")
    return annotated_df.select(
        "text", "row", F.concat("earlier", "found").alias("earlier")
    )


def _hash_seeds(
    words: Words, seed_length: int, hasher: KarpRabin
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of every seed."""
    seed_starts = words.windows(seed_length)
    return (
        hasher(
            words.units,
            words.starts[seed_starts],
            words.starts[seed_starts + seed_length],
        ),
        seed_starts,
    )


class _SeedIndex:
    """Sorted seed hashes for a block of items, each with its word position in the concatenated items."""

    def __init__(self, items: list, rules: TilingRules):
        self._rules = rules
        self._ids, self._texts = zip(*items)
        hasher = KarpRabin()
        hashes = []
        positions = []
        word_counts = []
        for batch in iter_slices(pa.array(self._texts, pa.large_string())):
            words = Words.folded(batch.to_pylist(), str.isalnum)
            seeds, seed_starts = _hash_seeds(words, rules.min_match, hasher)
            hashes.append(seeds)
            positions.append(seed_starts + sum(map(np.sum, word_counts)))
            word_counts.append(words.counts)
        hashes = np.concatenate(hashes)
        self._offsets = sizes_to_offsets(np.concatenate(word_counts))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = np.concatenate(positions)[order].astype(np.int32)
        # Prefilter on the hash prefix: a single lookup lets most document seeds skip the binary search.
        self._shift = np.uint64(60 - len(hashes).bit_length())
        self._occupied = np.zeros(1 << (64 - int(self._shift)), bool)
        self._occupied[hashes >> self._shift] = True

    def matches(self, texts: pa.Array, hasher: KarpRabin) -> list[list[tuple]]:
        words = Words.folded(texts.to_pylist(), str.isalnum)
        doc_matches = [[] for _ in range(len(texts))]
        seeds, seed_starts = _hash_seeds(words, self._rules.min_match, hasher)
        hits = np.flatnonzero(self._occupied[(seeds >> self._shift).astype(np.intp)])
        hits = hits[
            self._hashes.take(np.searchsorted(self._hashes, seeds[hits]), mode="clip")
            == seeds[hits]
        ]
        for doc_idx, (start, end) in enumerate(
            pairwise(np.searchsorted(seed_starts[hits], words.offsets).tolist())
        ):
            if end > start and (
                candidates := self._candidates(np.unique(seeds[hits[start:end]]))
            ):
                doc_matches[doc_idx] = list(
                    self._tile(candidates, words.spelled(doc_idx))
                )
        return doc_matches

    def _candidates(self, seeds: np.ndarray) -> list[int]:
        """Return the indices of the items whose coverage by the distinct ``seeds`` is at least ``min_coverage``."""
        starts, ends = (
            np.searchsorted(self._hashes, seeds, side) for side in ("left", "right")
        )
        positions = np.sort(self._places[concat_ranges(starts, ends - starts)])
        covered_words = np.minimum(
            np.diff(positions, append=self._offsets[-1]), self._rules.min_match
        )
        items, item_starts = np.unique(
            np.searchsorted(self._offsets, positions, side="right") - 1,
            return_index=True,
        )
        max_coverage = np.add.reduceat(covered_words, item_starts) / (
            self._offsets[items + 1] - self._offsets[items]
        )
        return items[max_coverage >= self._rules.min_coverage].tolist()

    def _tile(self, candidates: list[int], doc_words: list[str]) -> Iterator[tuple]:
        for candidate in candidates:
            item_words = Words.folded([self._texts[candidate]], str.isalnum).spelled(0)
            tiles = greedy_string_tiling(item_words, doc_words, self._rules.min_match)
            coverage = sum(tile.n_words for tile in tiles) / len(item_words)
            if coverage >= self._rules.min_coverage:
                yield coverage, self._ids[candidate], sorted(map(tuple, tiles))
