import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from scanmill.llm import queries
from scanmill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
    fit_platt_scaling,
    split_by_frequency,
)
from tests.llm.texts import by_id, make_df, generate_text, with_conflicting_columns
from tests.support import physical_plan

PAGES = "page_id bigint, url string"
EXAMPLES = "url string, verdict string"

# All URLs in this module are synthetic test data.
RULE_CASES = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "https://example.org/EN/12": ("example.org", "/EN/12", "org/", ALLOW),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "x://org/a://com/de/": ("org", "/a://com/de/", "org/", ALLOW),
    "http://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", BLOCK),
    "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", ALLOW),
    "http://a.org?next=/": ("a.org", "", None, None),
    "http://a.org:80/": ("a.org:80", "/", None, None),
    "http://cyborg/": ("cyborg", "/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(seeds: range, noise: float = 0.0) -> list[tuple[str, str]]:
    def make_example(seed: int) -> tuple[str, str]:
        host, page = generate_text(
            seed, 2, "win bet xx 24 cash" if seed % 2 else "news lib wiki doc uni"
        ).split()
        mislabelled = random.Random(f"label {seed}").random() < noise
        return f"https://{host}.example/{page}/{seed}", (
            BLOCK if seed % 2 != mislabelled else ALLOW
        )

    return [make_example(seed) for seed in seeds]


def log_likelihood(
    url: str, examples: list[tuple[str, str]], verdict: str, max_order: int
) -> float:
    def extract_transitions(text: str) -> list[tuple[list[str], str]]:
        padded = "\x02" * max_order + text + "\x03"
        positions = range(max_order, len(padded))
        return [
            ([padded[pos - order : pos] for order in range(max_order + 1)], padded[pos])
            for pos in positions
        ]

    symbol_counts = defaultdict(Counter)
    context_counts = Counter()
    total = 0.0
    for text, label in examples:
        for contexts, symbol in extract_transitions(text):
            context_counts.update(contexts)
            for context in contexts if label == verdict else ():
                symbol_counts[context][symbol] += 1
    for contexts, symbol in extract_transitions(url):
        probability = 1 / 256
        for counts in (
            symbol_counts[context]
            for context in contexts
            if context_counts[context] >= 2 and symbol_counts[context]
        ):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total


def test_longest_matching_rule_takes_precedence(spark):
    result = apply_rules(
        make_df(spark, enumerate(RULE_CASES), PAGES), queries.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == RULE_CASES
    tied_rules = [UrlRule(BLOCK, "a.b"), UrlRule(ALLOW, "b", "/cd")]
    assert (
        apply_rules(make_df(spark, [(1, "x://a.b/cd")], PAGES), tied_rules)
        .first()
        .verdict
        == BLOCK
    )


@pytest.mark.parametrize(
    "bound, expected", [(0, []), (1, []), (2, [0]), (4, [0, 1]), (100, [0, 1, 2, 3])]
)
def test_frequency_split_respects_bound_and_includes_all_hot_keys(
    spark, bound, expected
):
    common_df, rare_df = split_by_frequency(
        make_df(spark, enumerate([50, 25, 24, 1]), "key int, uses bigint"), bound
    )
    assert sorted(by_id(common_df)) == expected
    assert sorted(by_id(rare_df)) == list(range(len(expected), 4))


@pytest.mark.parametrize(
    "max_broadcast", [10**6, 5000], ids=["broadcast", "partly shuffled"]
)
def test_scores_match_brute_force(spark, max_broadcast):
    examples = make_labelled_urls(range(60))
    model = fit_url_model(
        make_df(spark, [*examples, *examples[:9], ("x", None)], EXAMPLES),
        3,
        2,
        max_broadcast,
    )
    urls = [
        *(url for url, _ in make_labelled_urls(range(55, 65))),
        *RULE_CASES,
        "🙂://🙂",
        "http://a.example/" + "win" * 20_000,
    ]
    result = by_id(filter_urls(make_df(spark, enumerate(urls), PAGES), [], model))
    train_rows = [
        row
        for row in examples
        if np.uint64(xxhash.xxh64_intdigest(row[0], 42)).view(np.int64) % 5
    ]
    for page_id, url in enumerate(url or "" for url in urls):
        log_ratio = log_likelihood(url, train_rows, BLOCK, 3) - log_likelihood(
            url, train_rows, ALLOW, 3
        )
        assert result[page_id].score == pytest.approx(
            log_ratio / (len(url) + 1), abs=1e-6
        )


def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark):
    model = fit_url_model(
        make_df(spark, make_labelled_urls(range(4000), 0.1), EXAMPLES)
    )
    test_seeds = range(5000, 6000)
    pages = make_df(
        spark, enumerate(url for url, _ in make_labelled_urls(test_seeds)), PAGES
    )
    result = sorted(filter_urls(pages, [], model).collect())
    assert (
        np.mean(
            [
                row.verdict == verdict
                for row, (_, verdict) in zip(result, make_labelled_urls(test_seeds))
            ]
        )
        > 0.95
    )
    noisy_pairs = [
        (row.block_probability, label == BLOCK)
        for row, (_, label) in zip(result, make_labelled_urls(test_seeds, 0.1))
    ]
    predicted_rate, observed_rate = np.mean(
        [pair for pair in noisy_pairs if pair[0] > 0.5], axis=0
    )
    assert predicted_rate == pytest.approx(observed_rate, abs=0.06)


def test_platt_scaling_recovers_logistic_curve_and_handles_degenerate_scores():
    curve = {
        score: 1 / (1 + math.exp(1 - 3 * score)) for score in np.linspace(-2, 2, 41)
    }
    counts = [
        (score, label, round(1e6 * (p if label else 1 - p)))
        for score, p in curve.items()
        for label in (True, False)
    ]
    assert fit_platt_scaling(counts) == pytest.approx((3, -1), abs=0.01)
    for histogram in (
        [(-1.0, False, 10**9), (1.0, True, 10**9)],
        [(0.5, True, 10**12)],
        [(0.0, False, 3)],
        [],
    ):
        assert all(map(math.isfinite, fit_platt_scaling(histogram)))


def test_handles_empty_training_set_duplicates_null_ids_and_conflicting_columns(spark):
    model = fit_url_model(make_df(spark, [], EXAMPLES))
    rows = [(1, "x://a.net/"), (1, "x://a.net/"), (None, "x://a.com/de/"), (2, None)]
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGES), "verdict", "host", "score", "digest"
    )
    result = (
        filter_urls(pages, queries.URL_RULES, model)
        .select("page_id", "verdict", "block_probability")
        .collect()
    )
    assert Counter(result) == {
        (1, ALLOW, 0.5): 2,
        (None, BLOCK, 0.5): 1,
        (2, ALLOW, 0.5): 1,
    }
    assert filter_urls(pages.limit(0), queries.URL_RULES, model).collect() == []


def test_query_plan_has_no_python_udfs(spark, corpus_dir):
    plan = physical_plan(queries.url_verdicts(spark, corpus_dir))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "html")
    )
