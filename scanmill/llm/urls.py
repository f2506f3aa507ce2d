"""URL filtering with explicit rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs, both with Witten-Bell smoothing.
A URL's score is its mean log-likelihood ratio per character. Platt scaling on a holdout set converts the score to a
rejection probability. All row-level processing uses native column expressions, joins and aggregations.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.llm.expressions import let, map_windows
from scanmill.operators.skew import skew_join, partition_count_for_compute
from scanmill.workspace import materialize_table

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_NGRAMS = 500_000

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
# Uniform prior probability of a character, before conditioning on any context.
_BASE_PROBABILITY = 1 / 256
_HOLDOUT_MODULUS = 5
# Log-likelihoods are summed as fixed-point integers so that row order cannot affect a verdict.
_SCALE = 1_000_000


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True, eq=False)
class UrlModel:
    """Per-class (context, symbol) counts, plus the total and distinct symbol counts of each context."""

    ngrams: DataFrame
    contexts: DataFrame
    max_order: int
    max_broadcast: int
    slope: float = 0.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path`` and add the longest matching ``rule`` and its ``verdict``, or nulls.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. Ties between rules of equal length go to the one listed first.
    """
    host, path = (
        F.regexp_extract(_url_or_empty(), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_model(
    examples: DataFrame,
    max_order: int = 5,
    min_context_count: int = 2,
    max_broadcast: int = MAX_BROADCAST_NGRAMS,
) -> UrlModel:
    """Fit a model on distinct (``url``, ``verdict``) pairs, holding out 20% of the URLs by hash for calibration.

    Contexts have up to ``max_order`` characters. Those seen fewer than ``min_context_count`` times back off to
    shorter suffixes. Scoring broadcasts at most ``max_broadcast`` frequent n-grams and shuffle-joins the rest; this
    limit does not affect scores. Rows whose verdict is neither ``allow`` nor ``block`` are ignored.
    """
    labelled = examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
    is_blocked = F.col("verdict") == BLOCK
    deduped = materialize_table(
        labelled.select(
            _url_or_empty().alias("url"), is_blocked.alias("blocked")
        ).distinct()
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_HOLDOUT_MODULUS)) == 0

    ngrams = materialize_table(_count_ngrams(deduped.filter(~is_holdout), max_order))
    contexts = ngrams.groupBy("context").agg(
        _per_class_struct("total", lambda label: F.sum(F.col("seen")[label])),
        _per_class_struct("kinds", lambda label: F.count_if(F.col("seen")[label] > 0)),
    )
    contexts = materialize_table(
        contexts.filter(
            F.col("total.accepted") + F.col("total.rejected") >= min_context_count
        )
    )
    model = UrlModel(ngrams, contexts, max_order, max_broadcast)
    scores = _score_urls(deduped.filter(is_holdout), model, "blocked")
    # Scores are means of bounded log ratios, so rounding them bounds the size of the collected histogram.
    histogram = scores.groupBy(F.round("score", 3), "blocked").count().collect()
    slope, intercept = fit_platt_scaling(sorted(histogram))
    return replace(model, slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each page (``page_id``, ``url``) with the ``apply_rules`` columns, ``score`` and ``block_probability``.

    If no rule matches, ``verdict`` is ``block`` when the probability is strictly above ``threshold`` and ``allow``
    otherwise, so by default a model fitted on no data allows the URL. Each distinct URL is scored once, in full, with
    null treated as an empty string. Duplicate rows and null ids are preserved.
    """
    pages = pages.select("page_id", "url")
    scores = _score_urls(
        materialize_table(pages.select(_url_or_empty().alias("url")).distinct()), model
    )
    scored = skew_join(
        pages.withColumn("digest", _digest(_url_or_empty())), scores, ["digest"]
    ).drop("digest")
    probability = F.round(
        1 / (1 + F.exp(-(model.slope * F.col("score") + model.intercept))), 6
    )
    verdict = F.coalesce(
        "verdict", F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    return apply_rules(scored, rules).withColumns(
        {"block_probability": probability, "verdict": verdict}
    )


def fit_platt_scaling(
    histogram: Sequence[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit a logistic curve to (score, label, count) rows using Newton's method and return its slope and intercept.

    Following Platt (1999), targets are smoothed away from 0 and 1 to keep the slope finite for separable scores.
    """
    totals = {
        label: sum(count for _, row_label, count in histogram if row_label == label)
        for label in (False, True)
    }
    targets = {
        True: (totals[True] + 1) / (totals[True] + 2),
        False: 1 / (totals[False] + 2),
    }
    slope = 0.0
    intercept = 0.0
    tolerance = 1e-9 * max(sum(totals.values()), 1)
    for _ in range(100):
        gradient, hessian = [0.0, 0.0], [tolerance, 0.0, tolerance]
        for score, label, count in histogram:
            fitted = 0.5 + 0.5 * math.tanh((slope * score + intercept) / 2)
            gradient = [
                total + count * (targets[label] - fitted) * score**k
                for k, total in enumerate(gradient)
            ]
            hessian = [
                total + count * fitted * (1 - fitted) * score**k
                for k, total in enumerate(hessian)
            ]
        if max(map(abs, gradient)) < tolerance:
            break
        determinant = hessian[0] * hessian[2] - hessian[1] ** 2
        slope += (hessian[0] * gradient[1] - hessian[1] * gradient[0]) / determinant
        intercept += (hessian[2] * gradient[0] - hessian[1] * gradient[1]) / determinant
    return slope, intercept


def split_by_frequency(df: DataFrame, max_common: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into common (at least ``1 / max_common`` of total ``uses``) and rare, dropping ``uses`` from both.

    There are at most ``max_common`` common rows, so they are safe to broadcast. No rare row can be a hot join key.
    """
    total = df.agg(F.zeroifnull(F.sum("uses"))).first()[0]
    is_common = F.col("uses") >= -(-total // max_common) if max_common else F.lit(False)
    return df.filter(is_common).drop("uses"), df.filter(~is_common).drop("uses")


def _url_or_empty() -> Column:
    return F.coalesce(F.col("url"), F.lit(""))


def _digest(url: Column) -> Column:
    """Hash a URL to a fixed-size key. Repeating the URL on each per-character row would take quadratic space."""
    return F.unhex(F.substring(F.sha2(url, 256), 1, 32))


def _per_class_struct(alias: str, agg_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(agg_fn(label).alias(label) for label in _CLASSES)).alias(alias)


def _explode_char_windows(urls: DataFrame, max_order: int) -> DataFrame:
    """Explode each ``url`` into one row per character, plus one for the end marker.

    ``step`` is a sliding window containing that character and the ``max_order`` characters before it.
    """
    # Spark sizes partitions by input bytes, which is too coarse when every character explodes into a row.
    num_chars = urls.agg(F.zeroifnull(F.sum(F.length("url")))).first()[0]
    repartitioned = urls.repartition(
        partition_count_for_compute(urls.sparkSession, num_chars), "url"
    )
    padded = F.split(F.concat(F.lit(_START * max_order), "url", F.lit(_END)), "")
    windows = let(
        padded,
        lambda chars: map_windows(
            chars, max_order + 1, lambda window, _: F.concat(*window)
        ),
    )
    return repartitioned.withColumn("digest", _digest(F.col("url"))).withColumn(
        "step", F.explode(windows)
    )


def _explode_context_orders(windows: DataFrame, max_order: int) -> DataFrame:
    """Explode each window into one row per ``order``, with its final ``symbol`` and the preceding ``context``."""
    contexts = (
        F.substring("step", max_order - order + 1, order)
        for order in range(max_order + 1)
    )
    symbol = F.substring("step", max_order + 1, 1).alias("symbol")
    return windows.select(
        "*", symbol, F.posexplode(F.array(*contexts)).alias("order", "context")
    )


def _count_ngrams(examples: DataFrame, max_order: int) -> DataFrame:
    class_counts = F.count_if(~F.col("blocked")).alias("accepted"), F.count_if(
        "blocked"
    ).alias("rejected")
    window_counts = (
        _explode_char_windows(examples, max_order).groupBy("step").agg(*class_counts)
    )
    return (
        _explode_context_orders(window_counts, max_order)
        .groupBy("context", "symbol")
        .agg(_per_class_struct("seen", F.sum))
    )


def _compute_log_ratios(windows: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the rejected-to-accepted ``log_ratio`` of each distinct window, interpolating from order 0 upwards."""

    def compute_probability(label: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            count, total, distinct = (
                level[field][label] for field in ("seen", "total", "kinds")
            )
            return F.coalesce(
                F.try_divide(
                    F.coalesce(count, F.lit(0)) + distinct * backoff, total + distinct
                ),
                backoff,
            )

        return F.aggregate("levels", F.lit(_BASE_PROBABILITY), interpolate)

    context_stats = skew_join(
        _explode_context_orders(windows, model.max_order),
        model.contexts,
        ["context"],
        "left",
    )
    log_ratio = F.log(compute_probability("rejected") / compute_probability("accepted"))
    return (
        skew_join(context_stats, model.ngrams, ["context", "symbol"], "left")
        .groupBy("step", "uses")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("order", "seen", "total", "kinds"))
            ).alias("levels")
        )
        .select(
            "step", "uses", F.rint(log_ratio * _SCALE).cast("bigint").alias("log_ratio")
        )
    )


def _score_urls(urls: DataFrame, model: UrlModel, *passthrough_cols: str) -> DataFrame:
    """Return the ``digest`` and ``score`` of each distinct ``url``. A positive score favours the rejected class."""
    windows = _explode_char_windows(urls, model.max_order)
    ratios = materialize_table(
        _compute_log_ratios(
            windows.groupBy("step").agg(F.count("*").alias("uses")), model
        )
    )
    common, rare = split_by_frequency(ratios, model.max_broadcast)
    broadcast_joined = windows.join(F.broadcast(common), "step", "left")
    shuffle_joined = (
        broadcast_joined.filter("log_ratio IS NULL")
        .drop("log_ratio")
        .join(rare, "step")
    )
    score = F.sum("log_ratio") / F.count("*") / _SCALE
    scored = broadcast_joined.filter("log_ratio IS NOT NULL").unionByName(
        shuffle_joined
    )
    return scored.groupBy("digest", *passthrough_cols).agg(score.alias("score"))
