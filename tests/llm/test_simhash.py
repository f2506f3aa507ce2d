import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from scanmill.llm import queries
from scanmill.llm.corpus import load
from scanmill.llm.gray_index import GrayIndex, gray_rank
from scanmill.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    group_near_duplicates,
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


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and groups[left] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return {doc_id: min(group) for doc_id, group in groups.items()}


def flip_random_bits(code: int, n_bits: int, rng: random.Random) -> int:
    return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63 + 5, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@given(
    st.randoms(use_true_random=True),
    st.lists(st.integers(1, 30), min_size=1, max_size=4),
    st.integers(0, 6),
)
def test_index_close_pairs_match_brute_force_per_tree(rng, sizes, max_distance):
    centres = [rng.getrandbits(64) for _ in range(3)]
    codes = [
        flip_random_bits(rng.choice(centres), rng.randint(0, 4), rng)
        for _ in range(sum(sizes))
    ]
    tree_ids = np.repeat(range(len(sizes)), sizes)
    index = GrayIndex(np.array(codes, np.uint64), np.array(sizes))
    pairs = [
        tuple(sorted(pair))
        for batch in index.close_pairs(max_distance)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (left, right)
        for left, right in combinations(range(len(codes)), 2)
        if tree_ids[left] == tree_ids[right]
        and (codes[left] ^ codes[right]).bit_count() <= max_distance
    ]


def test_index_prunes_most_pairs():
    codes = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    index = GrayIndex(codes, np.array([len(codes)]))
    assert sum(len(left) for left, _ in index.close_pairs(3)) == 0
    assert index.comparisons < 0.1 * len(codes) ** 2 / 2


@pytest.mark.parametrize(
    "max_shard_size", [1000, 100], ids=["roomy shards", "crowded shards"]
)
def test_clustering_matches_brute_force_on_dense_cluster_chain_and_duplicates(
    spark, max_shard_size
):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], 3, rng))
    codes = (
        [flip_random_bits(centre, rng.randint(2, 5), rng) for _ in range(400)]
        + chain
        + [2**64 - 1] * 200
    )
    fingerprints = dict(enumerate(rng.sample(codes, len(codes))))
    signed_rows = [
        (doc_id, code - (code >> 63 << 64)) for doc_id, code in fingerprints.items()
    ]
    result = cluster_fingerprints(
        make_df(spark, signed_rows, "doc_id bigint, fingerprint bigint"),
        3,
        max_shard_size,
    )
    assert {
        row.doc_id: row.component_id for row in result.collect()
    } == connected_components(fingerprints)


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "two\twords", generate_text(1, 70_000)]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    result = by_id(group_near_duplicates(documents(spark, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in result.items()
    } == connected_components(fingerprints)


def test_query_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in load(spark, corpus_dir, "documents").collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in connected_components(fingerprints).items()
    ]
    assert sorted(queries.simhash_groups(spark, corpus_dir).collect()) == sorted(
        expected
    )


def test_keeps_one_document_per_group_with_duplicates_null_ids_and_conflicting_columns(
    spark,
):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    df = make_df(
        spark,
        [
            (5, text_a),
            (4, text_a.upper()),
            (4, text_a.upper()),
            (None, text_b),
            (7, text_b),
            (8, None),
        ],
    )
    docs = with_conflicting_columns(df, "fingerprint", "component_id", "row", "place")
    groups = [
        (row.doc_id, row.component_id)
        for row in group_near_duplicates(docs).orderBy("doc_id").collect()
    ]
    assert groups == [(None, None), (4, 4), (4, 4), (5, 4), (7, 7), (8, 8)]
    assert sorted(drop_near_duplicates(docs).collect()) == sorted(
        set(docs.filter("doc_id IN (4, 7, 8)").collect())
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
