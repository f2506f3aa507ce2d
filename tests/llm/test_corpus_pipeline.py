from pathlib import Path

import pytest

import corpus_pipeline
from scanmill.llm.corpus import SCHEMAS, load
from scanmill.sources.tables import store
from tests.llm.texts import make_df, generate_text, with_conflicting_columns

PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 30)
TEXTS = {
    1: generate_text(1, 3000),
    2: generate_text(1, 3000) + " ka",
    3: f"{generate_text(3, 80)} one\n{PASSAGE}",
    4: f"{PASSAGE}\ntwo {generate_text(4, 80)}",
    5: f"{generate_text(5, 80)} {ITEM}",
    6: "123 456",
    7: None,
    8: generate_text(8, 70, "zor grü ich schw ung"),
    9: PASSAGE,
    10: "",
}


def write_corpus(spark, output_dir: Path, rows: list[tuple]) -> str:
    make_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        str(output_dir / "documents.parquet")
    )
    make_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    langs = {3: None, 8: "bb"}
    rows = [
        (doc_id, text, langs.get(doc_id, "aa"), None, len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[7], (None, generate_text(11, 50), "aa", "s", 0)],
    )


def test_each_stage_filters_previous_stage_output(spark, planted, tmp_path):
    docs = with_conflicting_columns(
        load(spark, planted, "documents"), "score", "rest", "n_words", "kept_text"
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, planted), str(tmp_path / name))
        assert result.dtypes == docs.dtypes
        docs, ids_by_stage[name] = result, sorted(
            row.doc_id or 0 for row in result.collect()
        )
    assert ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 5, 8, 8, 9],
        "near_dedup": [1, 3, 4, 5, 8, 9],
        "substring_dedup": [1, 3, 4, 5, 8],
        "decontamination": [1, 3, 4, 8],
    }
    expected_texts = {
        1: TEXTS[1],
        3: f"{generate_text(3, 80)} one\n",
        4: f"two {generate_text(4, 80)}",
        8: TEXTS[8],
    }
    assert sorted(docs.select("doc_id", "text", "n_chars", "kept_text").collect()) == [
        (doc_id, text, len(text), "kept_text")
        for doc_id, text in expected_texts.items()
    ]


def test_full_pipeline_packs_retained_documents(spark, planted):
    plan = corpus_pipeline.run(spark, planted).collect()
    assert sorted((row.doc_id, row.piece) for row in plan) == [
        (1, 0),
        (1, 1),
        (3, 0),
        (4, 0),
        (8, 0),
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
