import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanmill.llm.packing import (
    BatchShape,
    build_batches,
    optimal_bucket_boundaries,
    plan_batches,
)
from tests.llm.texts import make_df, with_conflicting_columns

LENGTH_SCHEMA = "doc_id bigint, n_tokens bigint"
SHAPE = BatchShape(max_length=20, buckets=3, token_budget=50)


def total_padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * (min(bound for bound in boundaries if bound >= size) - size)
        for size, count in histogram.items()
    )


def min_padding(histogram: dict[int, int], n_buckets: int) -> int:
    *shorter, longest = sorted(histogram)
    return min(
        total_padding(histogram, (*rest, longest))
        for rest in combinations(shorter, min(n_buckets - 1, len(shorter)))
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_match_brute_force_optimum(histogram, n_buckets):
    boundaries = optimal_bucket_boundaries(
        *np.array(sorted(histogram.items())).T, n_buckets
    ).tolist()
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert total_padding(histogram, boundaries) == min_padding(histogram, n_buckets)


def test_packs_each_token_once_into_full_batches_with_minimal_padding(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 7 if doc_id % 3 == 0 else rng.randint(1, 45)) for doc_id in range(300)
    ] + [(300, 1001)]
    plan = plan_batches(make_df(spark, rows, LENGTH_SCHEMA), SHAPE).collect()

    tokens = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(plan):
        tokens[row.doc_id] += range(row.first_token, row.first_token + row.n_tokens)
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert tokens == {doc_id: list(range(length)) for doc_id, length in rows}
    assert sum(row.n_padding for row in plan) == min_padding(
        Counter(row.n_tokens for row in plan), SHAPE.buckets
    )
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= SHAPE.token_budget
        )
        assert (
            len(slots) == SHAPE.token_budget // length
            or (batch_id + 1, length) not in batches
        )
    assert sorted(
        plan_batches(
            make_df(spark, rows[::-1], LENGTH_SCHEMA).repartition(5), SHAPE
        ).collect()
    ) == sorted(plan)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    df = make_df(
        spark, [(1, 5), (1, 5), (None, 5), (2, None), (3, 0), (4, -2)], LENGTH_SCHEMA
    )
    plan = plan_batches(
        with_conflicting_columns(df, "bucket", "total", "slot"), SHAPE
    ).collect()
    assert Counter(row.doc_id for row in plan) == {1: 2, None: 1}
    assert sorted((row.batch_id, row.slot, row.n_padding) for row in plan) == [
        (0, 0, 0),
        (0, 1, 0),
        (0, 2, 0),
    ]


def test_empty_input(spark):
    assert plan_batches(make_df(spark, [], LENGTH_SCHEMA)).collect() == []


def test_built_batches_contain_padded_sequences(spark):
    docs = make_df(
        spark,
        [(1, 7, [1, 2, 3, 4, 5, 6, 7]), (2, 1, [8])],
        f"{LENGTH_SCHEMA}, token_ids array<int>",
    )
    batches = build_batches(
        plan_batches(docs, BatchShape(4, 2, 8)), docs, pad_id=0
    ).collect()
    assert {
        row.batch_id: sorted(zip(row.lengths, row.input_ids)) for row in batches
    } == {
        0: [(1, [8])],
        1: [(3, [5, 6, 7, 0]), (4, [1, 2, 3, 4])],
    }


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchShape(max_length=100, token_budget=99)
