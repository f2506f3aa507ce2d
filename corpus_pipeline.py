"""Pipeline that turns the raw documents of a corpus (see ``scanmill.llm.corpus``) into a training batch plan.

Each stage consumes the full output of the previous one. Every stage but the last preserves its input columns, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.llm.corpus import load, load_vocabulary
from scanmill.llm.decontamination import drop_contaminated
from scanmill.llm.language import fit_language_model, filter_by_language
from scanmill.llm.packing import plan_batches
from scanmill.llm.simhash import drop_near_duplicates
from scanmill.llm.substrings import remove_repeated_windows
from scanmill.llm.tokens import with_token_counts
from scanmill.sources.tables import store
from scanmill.workspace import new_work_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the declared languages and keep documents written mostly in one of them.

    A null ``lang`` alone does not exclude a document. Null texts, texts without letters and mixed-language texts in
    which no language reaches 50% are dropped. If no document declares a language, all are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each SimHash cluster. Duplicate rows and rows with a null ID are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word window and update ``n_chars``. Documents left with no words are dropped."""
    other_columns = F.struct("*").dropFields("text").alias("rest")
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", other_columns), window=35
    )
    non_empty_df = deduped_df.filter("n_removed < n_words").select(
        "rest.*", F.col("kept_text").alias("text")
    )
    return non_empty_df.withColumn("n_chars", F.length("text").cast("bigint")).to(
        docs.schema.toNullable()
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, in any order. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its batch and slot. Null or empty text yields only the EOS token."""
    return plan_batches(with_token_counts(docs, load_vocabulary()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, writing each stage's output to the shared work directory."""
    docs = load(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
