"""Queries that run each operator with production settings on a full corpus table (see ``corpus``)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.llm.corpus import load, load_vocabulary
from scanmill.llm.decontamination import find_contamination
from scanmill.llm.expressions import normalize_whitespace
from scanmill.llm.html_text import extract_text
from scanmill.llm.language import fit_language_model, identify_languages
from scanmill.llm.license_rules import BASE_RULES, RULES
from scanmill.llm.licenses import scan_licenses
from scanmill.llm.packing import plan_batches
from scanmill.llm.quality import fit_ratio_model, score_quality
from scanmill.llm.simhash import group_near_duplicates
from scanmill.llm.substrings import remove_repeated_windows
from scanmill.llm.token_archive import read_archive, write_archive
from scanmill.llm.tokens import with_token_counts
from scanmill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from scanmill.workspace import new_work_folder

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

WORDS_OUTSIDE_REPEATS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed),
counted AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def length_buckets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sequences with their length bucket, padding, batch and slot."""
    return plan_batches(
        with_token_counts(load(spark, corpus_dir, "documents"), load_vocabulary())
    )


def quality_ratio(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return quality metrics and flags per document, using those labelled good and not toxic as the trusted set."""
    docs = load(spark, corpus_dir, "documents").select("doc_id", "text")
    trusted = load(spark, corpus_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return score_quality(docs, fit_ratio_model(docs, trusted)).drop("text")


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest ``doc_id`` in its near-duplicate group."""
    groups = group_near_duplicates(load(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_mixtures(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify each document's languages. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs = load(spark, corpus_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def token_archive(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all token ids to an archive, then read back each document's offset, length and checksum."""
    path = new_work_folder(spark, "tokens")
    write_archive(load(spark, corpus_dir, "documents"), path, load_vocabulary())
    return (
        read_archive(spark, path, packed=True)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(load(spark, corpus_dir, "pages")).drop("html")


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return license labels per document. Base rule matches also get a count and positions and are never suppressed."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections",
        lambda detection: detection["rule"].isin(*map(RULES.index, BASE_RULES)),
    )
    return (
        scan_licenses(load(spark, corpus_dir, "documents"))
        .withColumn("base", base_detections)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            format_labels(F.col("base.label")).alias("base_labels"),
            format_labels(F.concat("base.label", "labels")).alias("labels"),
            "score",
        )
    )


def benchmark_tiling(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report any matching items and passages."""
    docs = load(spark, corpus_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, load(spark, corpus_dir, "benchmark")).drop("text")


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's number of words in duplicate passages and a digest of the remaining words."""
    kept_text = normalize_whitespace(F.coalesce("kept_text", F.lit("")))
    deduped_df = remove_repeated_windows(
        load(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to models trained on the rule-labelled URLs."""
    pages = load(spark, corpus_dir, "pages")
    return filter_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    ).select("page_id", "host", "path", "rule", "verdict", "score", "block_probability")
