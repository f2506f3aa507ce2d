"""Document quality scoring: a likelihood ratio of trusted documents to the raw corpus, plus repetition heuristics.

The score is the importance weight of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), normalized by document length and thresholded rather than used for sampling. Everything is implemented with
column expressions, and no text is shuffled.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.llm.expressions import WORD, let, map_windows, split_words

BUCKETS = 1 << 16
MAX_TRUSTED = 500_000

# An n-gram token is an alphanumeric run or any other single non-whitespace character.
_TOKEN = r"[\p{L}\p{N}]+|[^\x20\x09-\x0D]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Word count, repetition and score thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.2


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of each hash bucket's probability in trusted text to its probability in the corpus."""

    log_ratios: tuple[float, ...] = field(repr=False)

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's unigrams and bigrams, or 0 if it has no tokens."""
        # Spark constant-folds this; an array of literals would need one expression per bucket.
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def mean_log_ratio(tokens: Column) -> Column:
            def score_token(token: Column, index: Column) -> Column:
                unigram, bigram = (
                    _hash_bucket(ngram, len(self.log_ratios))
                    for ngram in ([token], [tokens[index - 1], token])
                )
                return log_ratios[unigram] + F.when(
                    index > 0, log_ratios[bigram]
                ).otherwise(0.0)

            total = F.aggregate(
                F.transform(tokens, score_token),
                F.lit(0.0),
                lambda acc, weight: acc + weight,
            )
            return total / F.greatest(2 * F.size(tokens) - 1, F.lit(1))

        return let(_tokenize(text), mean_log_ratio)


def fit_ratio_model(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = 16.0,
    max_trusted: int = MAX_TRUSTED,
) -> RatioModel:
    """Fit the model in one scan by counting hashed n-grams in all ``docs`` and in those with a ``trusted`` ``doc_id``.

    The trusted ids are broadcast, so at most ``max_trusted`` are used, sampled by hash. Each trusted bucket gets
    ``smoothing`` pseudocounts and each corpus bucket a proportional amount, which shrinks the ratio of rare buckets
    towards 1. Null and duplicate trusted ids are ignored. If there are no trusted words, every ratio is 1.
    """
    trusted_ids = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    bigram_bucket = F.when(
        F.col("next").isNotNull(), _hash_bucket(["token", "next"], buckets)
    )
    counts = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select("trusted", _tokenize(F.col("text")).alias("token"))
        .select(
            "trusted",
            F.inline(
                F.arrays_zip(
                    "token", F.slice("token", 2, F.size("token")).alias("next")
                )
            ),
        )
        .select(
            "trusted",
            F.explode(F.array(_hash_bucket(["token"], buckets), bigram_bucket)).alias(
                "bucket"
            ),
        )
        .dropna(subset="bucket")
        .groupBy("bucket")
        .agg(F.count("trusted").alias("in_trusted"), F.count("*").alias("in_corpus"))
        .collect()
    )
    trusted_fraction = sum(row.in_trusted for row in counts) / max(
        sum(row.in_corpus for row in counts), 1
    )
    log_ratios = [0.0] * buckets
    for bucket, trusted_count, corpus_count in counts:
        log_ratios[bucket] = round(
            math.log(
                (trusted_count + smoothing)
                / (trusted_fraction * corpus_count + smoothing)
            ),
            5,
        )
    return RatioModel(tuple(log_ratios))


def score_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for the full ``text``, its ``score``, and the ``base_failed`` and ``kept`` flags.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in trigrams
    that occur more than once in the text. Null or empty text gets 0 for every metric and fails the word count check.
    Rows are scored independently, so duplicate rows get the same result. Thresholds are inclusive.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    metrics = {
        "n_words": F.size,
        "word_chars": lambda words: F.length(F.array_join(words, "")),
        "n_symbols": lambda _: F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": lambda _: _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words,
    }

    def compute_metrics(words: Column) -> Column:
        counts = (
            metric_fn(words).cast("bigint").alias(name)
            for name, metric_fn in metrics.items()
        )
        return F.struct(*counts, model.score(text).alias("score"))

    # The inline generator makes Spark compute the metrics once, even with a downstream filter on the flags.
    metrics_df = docs.drop(*metrics, "score").select(
        "*", F.inline(F.array(let(split_words(text), compute_metrics)))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= rules.min_score)}
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def _hash_bucket(ngram: list[Column | str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*ngram), F.lit(buckets))


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Sort all windows by hash, then only those sharing a hash by their words."""

    def encode_window(window_words: list[Column], start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window_words), 32).bitwiseOR(start)

    def decode_window(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.slice(words, start + 1, _REPEAT_WINDOW).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    candidates = _find_duplicate_entries(
        map_windows(words, _REPEAT_WINDOW, encode_window),
        lambda entry: F.shiftright(entry, 32),
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, decode_window), lambda window: window["words"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` is not unique. ``key`` must be their leading sort key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)
