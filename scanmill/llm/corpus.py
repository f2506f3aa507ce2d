"""Corpus schemas and preprocessing settings. A corpus is a folder containing the following Parquet tables.

``documents``
    Texts with a unique ``doc_id``, the language declared by their source, and their length in characters.
``labels``
    Human annotations for a subset of documents: ``quality`` and ``toxic``, each 0 or 1.
``benchmark``
    Evaluation items that must be excluded from the training data.
``pages``
    Raw web pages.
"""

from pyspark.sql import DataFrame, SparkSession

from scanmill.llm.tokens import Vocabulary

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{corpus_dir}/{table}.parquet")


def load_vocabulary() -> Vocabulary:
    """Load the tokenizer used to store and pack the corpus from ``TOKENIZER_DIR``."""
    return Vocabulary.load("word_bpe_49k.json", end_id=2, word_by_word=True)
