"""Language identification for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
Each language is a distribution over hashed character n-grams. A document is modelled as a mixture in which each span
of a few words comes from one language. Expectation-maximisation (EM) estimates the mixture weights, and a language is
selected only if it improves the log-likelihood by more than a penalty. An additional uniform background component
accounts for spans that match no trained language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.llm.annotation import annotate, sanitize_text, share, iter_slices
from scanmill.llm.arrays import sizes_to_offsets, concat_ranges
from scanmill.llm.words import SPACE, Words

UNDETERMINED = "und"
# Limits the size of the broadcast model to 128 MiB.
MAX_LANGUAGES = 255

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_ORDERS = range(1, 5)
_SMOOTHING_WEIGHT = 0.01
_SPAN_WORDS = 4
_TOLERANCE = 1e-4
# Caps each span's log-likelihood ratio (in nats) so that likelihoods never underflow to zero.
_MAX_LOG_LIKELIHOOD_RATIO = 60.0
_CELL_BATCH_SIZE = 1 << 21
_SPAN_BATCH_SIZE = 1 << 12
_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """N-gram model. ``log_probs`` has a row per hash bucket, a column per language and a last one for unknown text."""

    languages: tuple[str, ...]
    log_probs: np.ndarray


def fit_language_model(train_df: DataFrame) -> LanguageModel:
    """Fit a model from n-gram counts of the full ``text`` per ``lang``, ignoring rows where either is null."""
    train_df = (
        train_df.select("lang", "text")
        .dropna()
        .select(F.col("lang").cast("string"), sanitize_text("text"))
    )
    labels = sorted(
        row.lang
        for row in train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros((len(labels), _BUCKETS), np.int64)
        for batch in batches:
            langs, texts = batch.columns
            for lang in langs.unique().to_pylist():
                for chunk in iter_slices(texts.filter(pc.equal(langs, lang))):
                    for buckets in _ngram_buckets(
                        Words.folded(chunk.to_pylist(), str.isalpha).units
                    ):
                        partition_counts[labels.index(lang)] += np.bincount(
                            buckets, minlength=_BUCKETS
                        )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partition_counts),
                "uses": partition_counts[partition_counts > 0],
            }
        )

    partial_counts_df = train_df.toDF("lang", "text").mapInArrow(
        count_ngrams, "cell bigint, uses bigint"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(labels), _BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    trained_indices = np.flatnonzero(counts.any(axis=1))
    freqs = counts[trained_indices] / counts[trained_indices].sum(axis=1, keepdims=True)
    probs = np.vstack(
        [
            (1 - _SMOOTHING_WEIGHT) * freqs + _SMOOTHING_WEIGHT / _BUCKETS,
            np.full(_BUCKETS, 1 / _BUCKETS, "f4"),
        ]
    )
    return LanguageModel(
        tuple(labels[index] for index in trained_indices),
        np.ascontiguousarray(np.log(probs).T),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 6.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``languages`` of the full ``text`` with their shares.

    Each additional language must improve the log-likelihood by ``penalty`` plus half the log of the span count.
    ``lang_pred`` is the trained language with the largest share, with ties broken alphabetically. Its score is that
    share times the probability that its spans belong to no other language, so text in an unknown script scores 0.
    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Rows are scored independently, so duplicate rows get identical results.
    """
    broadcast_model = share(docs.sparkSession, model)
    slice_bytes = _CELL_BATCH_SIZE // model.log_probs.shape[1]
    return annotate(
        docs,
        "text",
        lambda: lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        _SCHEMA,
        slice_bytes,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows scoring at least ``min_score`` in one of ``languages`` (default: all in the model)."""
    scored_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_target_language = F.col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return scored_df.filter(is_target_language & (F.col("score") >= min_score)).select(
        "row.*"
    )


def select_mixtures(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select each document's languages by penalised likelihood and return their mixture weights.

    Greedy forward selection starts from the best single language and tries the rest by descending full-mixture weight.
    The full mixture's likelihood is an upper bound, so the search stops once the possible gain cannot beat the penalty.
    """
    single_logliks = _sum_per_document(np.log(likelihoods), span_counts)
    weights = np.eye(likelihoods.shape[1])[single_logliks.argmax(axis=1)]
    logliks = single_logliks.max(axis=1)
    full_weights, full_logliks = _fit_mixture_weights(
        likelihoods, span_counts, np.ones(weights.shape, bool)
    )
    penalties = penalty + 0.5 * np.log(span_counts)
    for candidates in np.argsort(-full_weights, axis=1, kind="stable").T:
        can_improve = (full_logliks > logliks + penalties) & (
            weights[np.arange(len(span_counts)), candidates] == 0
        )
        if not can_improve.any():
            continue
        doc_indices = np.flatnonzero(can_improve)
        language_mask = weights[doc_indices] > 0
        language_mask[np.arange(len(doc_indices)), candidates[doc_indices]] = True
        new_weights, new_logliks = _fit_mixture_weights(
            likelihoods[np.repeat(can_improve, span_counts)],
            span_counts[doc_indices],
            language_mask,
        )
        improved = new_logliks > logliks[doc_indices] + penalties[doc_indices]
        weights[doc_indices[improved]], logliks[doc_indices[improved]] = (
            new_weights[improved],
            new_logliks[improved],
        )
    return weights


def _fit_mixture_weights(
    likelihoods: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence per document over its allowed languages and return the weights and log-likelihoods."""
    weights = language_mask / language_mask.sum(axis=1, keepdims=True)
    active_docs = np.arange(len(span_counts))
    active_likelihoods = likelihoods
    while len(active_docs):
        counts = span_counts[active_docs]
        new_weights = (
            _sum_per_document(
                _responsibilities(active_likelihoods, weights[active_docs], counts),
                counts,
            )
            / counts[:, None]
        )
        unconverged = (
            np.abs(new_weights - weights[active_docs]).max(axis=1) > _TOLERANCE
        )
        weights[active_docs] = new_weights
        active_docs = active_docs[unconverged]
        active_likelihoods = active_likelihoods[np.repeat(unconverged, counts)]
    return weights, _sum_per_document(
        np.log(
            np.einsum("ij,ij->i", likelihoods, np.repeat(weights, span_counts, axis=0))
        ),
        span_counts,
    )


def _responsibilities(
    likelihoods: np.ndarray, weights: np.ndarray, span_counts: np.ndarray
) -> np.ndarray:
    weighted = likelihoods * np.repeat(weights, span_counts, axis=0)
    return weighted / np.einsum("ij->i", weighted)[:, None]


def _sum_per_document(values: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, sizes_to_offsets(span_counts)[:-1])


def _ngram_buckets(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per order, the hash bucket of the n-gram ending at each character, without crossing word boundaries."""
    hashes = np.zeros(len(chars), np.uint32)
    continues_word = chars[:-1] != SPACE
    for order in _NGRAM_ORDERS:
        hash_inputs = chars + np.uint32(order << 24)
        hash_inputs[1:] += (hashes[:-1] ^ hashes[:-1] >> 15) * continues_word
        hashes = hash_inputs * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)


def _span_log_likelihoods(
    chars: np.ndarray, span_starts: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return each span's log-likelihood per language, relative to its maximum. Long texts are processed in batches."""
    bounds = np.append(span_starts, len(chars))
    span_sums = []
    for batch_start in range(0, len(span_starts), _SPAN_BATCH_SIZE):
        batch_bounds = bounds[batch_start : batch_start + _SPAN_BATCH_SIZE + 1]
        ngram_log_probs = (
            log_probs.take(buckets, axis=0)
            for buckets in _ngram_buckets(chars[batch_bounds[0] : batch_bounds[-1]])
        )
        span_sums.append(
            np.add.reduceat(sum(ngram_log_probs), batch_bounds[:-1] - batch_bounds[0])
        )
    # Each character appears in 1 + 2 + 3 + 4 n-grams, so normalise to avoid overcounting it.
    logliks = np.concatenate(span_sums, dtype=np.float64) / sum(_NGRAM_ORDERS)
    return np.maximum(
        logliks - logliks.max(axis=1, keepdims=True), -_MAX_LOG_LIKELIHOOD_RATIO
    )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> list:
    words = Words.folded(texts.to_pylist(), str.isalpha)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    mixtures = [[]] * len(texts)
    nonempty_indices = np.flatnonzero(words.counts)
    if not len(nonempty_indices) or not model.languages:
        return [predictions, scores, mixtures]

    span_counts = -(-words.counts[nonempty_indices] // _SPAN_WORDS)
    span_starts = words.starts[
        concat_ranges(words.offsets[nonempty_indices], span_counts, _SPAN_WORDS)
    ]
    logliks = _span_log_likelihoods(words.units, span_starts, model.log_probs)
    likelihoods = np.exp(logliks)
    weights = select_mixtures(likelihoods, span_counts, penalty)

    known_weights = weights[:, :-1]
    doc_indices = np.arange(len(span_counts))
    top_langs = np.where(
        known_weights.any(axis=1),
        known_weights.argmax(axis=1),
        _sum_per_document(logliks[:, :-1], span_counts).argmax(axis=1),
    )
    responsibilities = _responsibilities(likelihoods, weights, span_counts)[
        np.arange(len(logliks)), np.repeat(top_langs, span_counts)
    ]
    weighted_logliks = _sum_per_document(
        logliks * responsibilities[:, None], span_counts
    )
    odds = np.exp(weighted_logliks - weighted_logliks.max(axis=1, keepdims=True))
    predictions[nonempty_indices] = np.array(model.languages, object)[top_langs]
    scores[nonempty_indices] = np.round(
        known_weights[doc_indices, top_langs]
        * odds[doc_indices, top_langs]
        / odds.sum(axis=1),
        6,
    )
    for text_index, doc_weights in zip(
        nonempty_indices.tolist(), known_weights.round(6).tolist()
    ):
        mixtures[text_index] = sorted(
            (pair for pair in zip(model.languages, doc_weights) if pair[1]),
            key=lambda pair: -pair[1],
        )
    return [predictions, scores, mixtures]
