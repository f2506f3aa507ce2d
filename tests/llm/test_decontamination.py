import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanmill.llm import queries
from scanmill.llm.corpus import SCHEMAS, load
from scanmill.llm.decontamination import (
    TilingRules,
    drop_contaminated,
    find_contamination,
)
from scanmill.llm.tiling import greedy_string_tiling
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan


def reference_greedy_tiling(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def match_length(item_pos: int, text_pos: int) -> int:
        pairs = [*zip(item[item_pos:], text[text_pos:]), (None, None)]
        return next(
            i
            for i, (item_token, text_token) in enumerate(pairs)
            if item_token is None or item_token != text_token
        )

    while True:
        starts = (
            (i, j)
            for i in range(len(item))
            for j in range(len(text))
            if item[i] == text[j]
        )
        neg_length, item_pos, text_pos = min(
            ((-match_length(*start), *start) for start in starts), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((item_pos, text_pos, -neg_length))
        item[item_pos : item_pos - neg_length] = text[
            text_pos : text_pos - neg_length
        ] = [None] * -neg_length


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=50), st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


def test_tiling_is_fast_for_single_repeated_token():
    assert greedy_string_tiling("a" * 60, "a" * 50_000, 4) == [(0, 0, 60)]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 400], ids=["one block", "several blocks"]
)
def test_find_contamination_matches_all_pairs_tiling(spark, block_bytes):
    # The benchmark items are synthetic.
    items = [generate_text(seed, 40) for seed in range(5)] + [
        "too short",
        "",
        None,
        "same " * 8,
    ]
    chunks = [
        " ".join(items[1].split()[start : start + 5]) for start in range(0, 40, 5)
    ]
    texts = [
        f"{generate_text(10, 30)} {items[0].upper().replace(' ', ', ')}! {generate_text(11, 30)}",
        " other words ".join(reversed(chunks)),
        " ".join(items[2].split()[:20]),
        " ".join(items[2].split()[:19] * 3),
        f"{items[4]}\n{items[3]}\n{items[2][30:]}",
        generate_text(12, 200),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = make_df(spark, [*enumerate(items), (0, items[0])], SCHEMAS["benchmark"])
    actual = by_id(
        find_contamination(
            documents(spark, texts), benchmark, TilingRules(block_bytes=block_bytes)
        )
    )
    assert [actual[doc_id].contaminated for doc_id in range(6)] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]
    for doc_id, text in enumerate(texts):
        tilings = [
            reference_greedy_tiling(words(item), words(text), 4) for item in items
        ]
        matches = [
            (
                sum(length for *_, length in tiles) / len(words(items[item_id])),
                item_id,
                sorted(tiles),
            )
            for item_id, tiles in enumerate(tilings)
            if tiles
        ]
        assert actual[doc_id].matches == sorted(
            (m for m in matches if m[0] >= 0.5), key=lambda m: -m[0]
        )


def test_drop_contaminated_scans_full_text_and_preserves_clean_rows(spark):
    item = generate_text(1, 30)
    rows = [
        (1, "clean"),
        (1, "clean"),
        (None, None),
        (2, f"{generate_text(2, 200_000, 'zor ich ung')} {item}"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows),
        "contaminated",
        "matches",
        "row",
        "earlier",
        "found",
        "document",
    )
    benchmark = make_df(spark, [(None, item)], SCHEMAS["benchmark"])
    assert drop_contaminated(docs, benchmark).collect() == docs.collect()[:3]
    assert find_contamination(docs, benchmark).collect()[3].matches == [
        (1.0, None, [(0, 200_000, 30)])
    ]


def test_empty_corpus_or_benchmark(spark):
    benchmark = make_df(spark, [(1, "short")], SCHEMAS["benchmark"])
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    for items in (benchmark, benchmark.limit(0)):
        assert find_contamination(documents(spark, ["a b c d e"]), items).collect() == [
            (0, "a b c d e", False, [])
        ]


def test_query_flags_verbatim_benchmark_items_without_shuffle(spark, corpus_dir):
    items = [
        " ".join(words(row.text))
        for row in load(spark, corpus_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(words(row.text))
        for row in load(spark, corpus_dir, "documents").collect()
    }
    result = queries.benchmark_tiling(spark, corpus_dir)
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        expected_ids
        and {row.doc_id for row in result.collect() if row.contaminated} == expected_ids
    )
    assert "Exchange" not in physical_plan(result)
