import zlib

import numpy as np
import pytest

from scanmill.llm import queries
from scanmill.llm.corpus import load
from scanmill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    select_mixtures,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri",
    "bb": "zor grü ich schw ung ne",
    "cc": "ét eau que oi ça lo",
}
EXAMPLE_SCHEMA = "lang string, text string"


def generate_text_in_language(lang: str, n_words: int, seed: int = 100) -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text_in_language(lang, 400, seed))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        make_df(
            spark,
            [*rows, (None, "unlabelled"), ("dd", None), ("ee", "123")],
            EXAMPLE_SCHEMA,
        )
    )


def test_model_excludes_languages_without_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")


def test_identifies_languages_and_proportions(spark, model):
    mixtures = [
        {"bb": 300},
        {"aa": 280, "cc": 120},
        {"cc": 200, "bb": 120, "aa": 80},
        {"bb": 150_000, "aa": 50_000},
    ]
    texts = [
        " ".join(generate_text_in_language(*part) for part in reversed(mixture.items()))
        for mixture in mixtures
    ]
    for doc_id, row in by_id(
        identify_languages(documents(spark, texts), model)
    ).items():
        expected = {
            lang: n_words / sum(mixtures[doc_id].values())
            for lang, n_words in mixtures[doc_id].items()
        }
        assert dict(row.languages) == pytest.approx(expected, abs=0.02)
        assert (row.lang_pred, pytest.approx(row.score, abs=0.02)) == next(
            iter(expected.items())
        )


def test_mixture_weights_maximise_likelihood_and_penalty_controls_selection():
    likelihoods = np.array([[1.0, 0.05, 0.01]] * 30 + [[0.02, 1.0, 0.03]] * 10)
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = np.log(
        np.outer(grid, likelihoods[:, 0]) + np.outer(1 - grid, likelihoods[:, 1])
    ).sum(axis=1)
    best = grid[log_likelihoods.argmax()]
    gain = log_likelihoods.max() - log_likelihoods[-1] - 0.5 * np.log(40)
    assert select_mixtures(likelihoods, np.array([40]), gain - 0.1)[0] == pytest.approx(
        [best, 1 - best, 0], abs=2e-3
    )
    assert select_mixtures(likelihoods, np.array([40]), gain + 0.1).tolist() == [
        [1, 0, 0]
    ]


def test_edge_case_results_are_valid_and_independent_of_partitioning(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "漢字 かな " * 40])
    result = by_id(identify_languages(docs, model))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (result[doc_id].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= result[doc_id].score <= (result[doc_id].lang_pred != "und")
    assert (
        result[len(EDGE_CASE_TEXTS)].score == 0
        and result[len(EDGE_CASE_TEXTS)].lang_pred in model.languages
    )
    assert by_id(identify_languages(docs.repartition(5), model)) == result


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(
            spark,
            [("yy", generate_text(1, 200)), ("xx", generate_text(1, 200))],
            EXAMPLE_SCHEMA,
        )
    )
    row = identify_languages(
        documents(spark, [generate_text(2, 50)]), tied_model
    ).first()
    assert (row.lang_pred, row.score) == ("xx", 0.5)


def test_filter_preserves_rows_with_duplicates_and_conflicting_columns(spark, model):
    rows = [(1, generate_text_in_language("aa", 50))] * 2 + [
        (None, generate_text_in_language("aa", 9)),
        (2, generate_text_in_language("bb", 50)),
        (3, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "score", "lang_pred", "row")
    assert filter_by_language(docs, model).collect() == docs.collect()[:4]
    assert filter_by_language(docs, model, ("bb",)).collect() == docs.collect()[3:4]
    assert identify_languages(docs, model).first().lang_pred == "aa"


def test_empty_input_and_empty_model(spark):
    empty_model = fit_language_model(make_df(spark, [], EXAMPLE_SCHEMA))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert identify_languages(documents(spark, ["text"]), empty_model).first()[2:] == (
        "und",
        0.0,
        [],
    )


def test_held_out_accuracy(spark, corpus_dir):
    labelled_docs = by_id(load(spark, corpus_dir, "documents"))
    result = queries.language_mixtures(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert len(result) == len(labelled_docs)
    assert (
        np.mean(
            [
                row.lang_pred == labelled_docs[row.doc_id].lang
                for row in result
                if row.held_out
            ]
        )
        > 0.95
    )
