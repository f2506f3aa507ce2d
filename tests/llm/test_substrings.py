import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from scanmill.llm import queries
from scanmill.llm.substrings import (
    choose_block_size,
    count_min_estimates,
    assign_blocks,
    remove_repeated_windows,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import physical_plan, sample_data_dir


def find_duplicate_positions(texts: list[str | None], window: int) -> list[set[int]]:
    doc_ngrams = [
        list(zip(*(words[k:] for k in range(window)))) for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in doc_ngrams
    ]


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.random.default_rng(1).integers(0, 2**32, 100_000, np.uint32)
    hashes[:20_000] = hashes[20_000:40_000]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(hashes, np.ones(len(hashes), np.uint8))
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.01


@pytest.mark.parametrize(
    "window, block_bytes", [(1, 1 << 20), (5, 1 << 20), (5, 9_000), (35, 50_000)]
)
def test_removal_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    passages = [
        generate_text(seed, length) for seed, length in enumerate((4, 5, 34, 35, 60))
    ]
    texts = [
        "\n".join(
            rng.choice(
                [*passages, *(generate_text(rng.getrandbits(32), 30) for _ in range(5))]
            )
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(7, 40)} and {generate_text(7, 40)}",
        f"{generate_text(8, 100_000)}\t{passages[4]}",
        "loop " * 100,
        *EDGE_CASE_TEXTS,
    ]
    result = by_id(
        remove_repeated_windows(documents(spark, texts), window, block_bytes)
    )
    for doc_id, (text, duplicate_positions) in enumerate(
        zip(texts, find_duplicate_positions(texts, window))
    ):
        row, words = result[doc_id], words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert [
            start + k for start, length in row.removed for k in range(length)
        ] == sorted(duplicate_positions)
        assert words_of(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        assert duplicate_positions or row.kept_text == text


def test_whitespace_is_ignored_when_matching_and_preserved_in_output(spark):
    texts = [
        " keep\n\na b\tc\nthis  too\n",
        "a  b\r\nc",
        "A b c",
        "b c",
        "x a",
        "b c y",
    ]
    result = by_id(remove_repeated_windows(documents(spark, texts), window=3))
    assert [result[doc_id].kept_text for doc_id in range(6)] == [
        " keep\n\nthis  too\n",
        "",
        *texts[2:],
    ]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "a b"), (1, "a b"), (None, "c d")]),
        "block",
        "c0",
        "N_words",
    )
    result = remove_repeated_windows(docs, window=2).orderBy("doc_id")
    assert result.select(
        "doc_id", "block", "c0", "`odd.name`", "n_words", "kept_text"
    ).collect() == [
        (None, "block", "c0", "odd.name", 2, "c d"),
        *[(1, "block", "c0", "odd.name", 2, "")] * 2,
    ]


def test_duplicate_rows_with_null_ids_do_not_skew_blocks(spark):
    unique_rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(1, 50)]
    docs = make_df(spark, [*[(None, generate_text(0, 40))] * 3000, *unique_rows])
    assigned_df, n_blocks = assign_blocks(docs, "doc_id", block_bytes=50_000)
    block_sizes = Counter(row.block for row in assigned_df.collect())
    assert (
        len(block_sizes) == n_blocks
        and max(block_sizes.values()) < 1.5 * 3049 / n_blocks
    )
    result = (
        remove_repeated_windows(docs, block_bytes=50_000)
        .select("doc_id", "kept_text")
        .collect()
    )
    assert Counter(result) == {(None, ""): 3000} | dict.fromkeys(unique_rows, 1)


@pytest.mark.parametrize("corpus_bytes", [1, 10**9, 10**12, 10**13, 10**14])
def test_block_size_is_bounded_and_large_relative_to_block_count(corpus_bytes):
    size = choose_block_size(corpus_bytes)
    assert size <= 64 << 20 and size / (corpus_bytes / size) > 40


def test_empty_input_and_null_text(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
    assert remove_repeated_windows(documents(spark, [None])).collect() == [
        (0, None, 0, 0, [], None)
    ]


def test_query_matches_reference_sql_and_scans_input_once(spark):
    data_dir = sample_data_dir("sf0.001")
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result = queries.substring_dedup(spark, data_dir)
    assert sorted(result.collect()) == sorted(
        conn.sql(queries.WORDS_OUTSIDE_REPEATS_SQL).fetchall()
    )
    assert physical_plan(result).count("FileScan") == 1
