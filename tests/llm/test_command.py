from scanmill.llm.__main__ import main
from scanmill.llm.corpus import load


def test_runs_query_by_name(spark, corpus_dir, tmp_path):
    main(["page_texts", corpus_dir, str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == load(spark, corpus_dir, "pages").count()
    )
