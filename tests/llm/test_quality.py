import math
import re
from collections import Counter

import pytest
import xxhash

from scanmill.llm import queries
from scanmill.llm.corpus import load
from scanmill.llm.quality import (
    QualityRules,
    RatioModel,
    fit_ratio_model,
    score_quality,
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
from tests.support import physical_plan

BUCKETS = 512


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def hash_to_buckets(text: str | None) -> list[int]:
    tokens = [
        token.encode() for token in re.findall(r"[^\W_]+|[^\x20\x09-\x0D]", text or "")
    ]
    unigram_hashes = [xxhash.xxh64_intdigest(token, 42) for token in tokens]
    return [
        value % BUCKETS
        for value in unigram_hashes
        + list(map(xxhash.xxh64_intdigest, tokens[1:], unigram_hashes))
    ]


def test_metrics_scores_and_filter_decisions_match_brute_force(spark):
    noisy_texts = [
        generate_text(seed, 80).upper().replace(" ", "!! <#> ") for seed in range(4)
    ]
    texts = [
        *(generate_text(seed, 300) for seed in range(12)),
        *noisy_texts,
        generate_text(1, 60) * 3,
        generate_text(99, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    trusted_ids = make_df(
        spark, [(doc_id,) for doc_id in (*range(8), 3, None, 777)], "doc_id bigint"
    )
    docs = documents(spark, texts)
    rules = QualityRules()
    result = by_id(
        score_quality(
            docs, fit_ratio_model(docs, trusted_ids, BUCKETS, smoothing=2.0), rules
        )
    )

    target_counts, raw_counts = (
        Counter(bucket for text in subset for bucket in hash_to_buckets(text))
        for subset in (texts[:8], texts)
    )
    scale = target_counts.total() / raw_counts.total()
    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        log_ratios = [
            math.log((target_counts[b] + 2) / (scale * raw_counts[b] + 2))
            for b in hash_to_buckets(text)
        ]
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == compute_text_metrics(text)
        assert row.score == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-4
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.score >= rules.min_score)


def test_held_out_predictions_agree_with_labels(spark, corpus_dir):
    docs = load(spark, corpus_dir, "documents")
    labels = load(spark, corpus_dir, "labels")
    scored_df = score_quality(
        docs, fit_ratio_model(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels, "doc_id").filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in held_out_df.select("quality", "kept").collect()
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_handles_threshold_values_duplicates_null_ids_and_conflicting_columns(spark):
    boundary_text = " ".join(f"w{i}" for i in (*range(25), *[0] * 25))
    df = make_df(spark, [(1, boundary_text), (1, boundary_text), (None, boundary_text)])
    docs = with_conflicting_columns(df, "score", "Kept", "trusted", "col")
    result = score_quality(
        docs, fit_ratio_model(docs, docs.limit(0), BUCKETS), QualityRules(min_score=0.0)
    ).collect()
    assert [
        (row.n_words, row.n_repeat_words, row.score, row.kept, row.col)
        for row in result
    ] == [(50, 25, 0.0, True, "col")] * 3


def test_empty_input(spark):
    docs = documents(spark, [])
    model = fit_ratio_model(docs, docs, BUCKETS)
    assert (
        model == RatioModel((0.0,) * BUCKETS)
        and score_quality(docs, model).collect() == []
    )


def test_scoring_plan_has_no_python_udfs_or_shuffles(spark, corpus_dir):
    plan = physical_plan(queries.quality_ratio(spark, corpus_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
