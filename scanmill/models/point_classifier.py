"""Point classification from intensity, colour and height above ground.

The model is naive Bayes over binned features. Training takes two counting passes, so it scales like any aggregation.
Unlike tree learners that sample their input, it produces exactly the same model regardless of partitioning. Null
features are omitted from the likelihood.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.color import brightness
from scanmill.functions.numeric import alias_columns
from scanmill.operators.terrain import estimate_ground_levels, with_height

_BINS = 48
_COUNT_SCHEMA = "classification int, feature string, low double, high double, bin int, points bigint"
# Fraction of training values trimmed from each tail when computing a feature's bin range.
_TAIL_QUANTILE = 0.002
# The range is estimated from a histogram with 0.01-wide buckets over [-20, 20]; features are logarithms and ratios.
_STEPS, _MAX_STEP = 100, 2000


def with_features(points: DataFrame) -> DataFrame:
    """Add a ``features`` struct column. Labels and ids are never used as features."""
    red, green, blue = (
        F.col(channel).cast("double") for channel in ("red", "green", "blue")
    )
    rgb_sum = red + green + blue
    # Separate hue from brightness because the raw RGB channels are correlated.
    features = {
        "intensity": F.log1p("intensity"),
        "brightness": brightness(),
        "warmth": F.try_divide(red - blue, rgb_sum),
        "greenness": F.try_divide(green, rgb_sum),
        "height": F.asinh(F.col("height") * 20),
    }
    points_with_height = with_height(points, estimate_ground_levels(points))
    return points_with_height.select(
        *points.columns, F.struct(*alias_columns(features)).alias("features")
    )


def _bin_index(value: Column, low: Column | float, high: Column | float) -> Column:
    """Return the equal-width bin index between ``low`` and ``high``, clamping out-of-range values to the edge bins."""
    index = F.floor((value - low) * (_BINS / (high - low)))
    return F.when(
        value.isNotNull(), F.greatest(F.least(index, F.lit(_BINS - 1)), F.lit(0))
    ).cast("int")


def train(labelled: DataFrame, path: str) -> None:
    """Compute bin ranges and per-class counts from labelled :func:`with_features` output and save them to ``path``."""
    values = labelled.select("classification", "features.*").unpivot(
        "classification", None, "feature", "value"
    )
    ranges = (
        F.when(F.col("feature") == name, F.lit(limits))
        for name, limits in _compute_feature_ranges(values).items()
    )
    bounds = F.coalesce(*ranges, F.lit([0.0, 1.0]))
    binned = values.withColumns(
        {
            "low": bounds[0],
            "high": bounds[1],
            "bin": _bin_index(F.col("value"), bounds[0], bounds[1]),
        }
    )
    binned.groupBy("classification", "feature", "low", "high", "bin").agg(
        F.expr("count(*) points")
    ).write.parquet(path)


def _compute_feature_ranges(values: DataFrame) -> dict[str, list[float]]:
    bucket = F.floor(
        F.greatest(
            F.least(F.col("value") * _STEPS, F.lit(_MAX_STEP)), F.lit(-_MAX_STEP)
        )
    )
    histogram = values.dropna().groupBy("feature", bucket).count().collect()
    ranges = {}
    for feature, rows in groupby(sorted(histogram), lambda row: row.feature):
        buckets, counts = np.array([row[1:] for row in rows]).T
        low, high = buckets[
            np.searchsorted(
                counts.cumsum() / counts.sum(), [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE]
            )
        ].tolist()
        ranges[feature] = [low / _STEPS, (high + 1) / _STEPS]
    return ranges


@dataclass(frozen=True)
class PointClassifier:
    """Naive Bayes classifier with class log-priors and per-feature log-likelihoods of each bin given the class."""

    classes: list[int]
    priors: np.ndarray
    evidence: Mapping[str, np.ndarray]
    spans: Mapping[str, tuple[float, float]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PointClassifier":
        """Load a saved model. It has one row per class, feature and bin, regardless of training set size."""
        rows = spark.read.schema(_COUNT_SCHEMA).parquet(path).collect()
        classes = sorted({row.classification for row in rows})
        class_counts = np.zeros(len(classes))
        bin_counts = {
            feature: np.ones((len(classes), _BINS))
            for feature in sorted({row.feature for row in rows})
        }
        for row in rows:
            class_counts[classes.index(row.classification)] += row.points
            if row.bin is not None:
                bin_counts[row.feature][classes.index(row.classification), row.bin] += (
                    row.points * _BINS
                )
        log_likelihoods = {
            feature: np.log(_smooth_histogram(counts))
            for feature, counts in bin_counts.items()
        }
        return cls(
            classes,
            np.log(class_counts),
            log_likelihoods,
            {row.feature: (row.low, row.high) for row in rows},
        )

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``predicted_class`` to points from :func:`with_features`; null if the model has no classes."""
        if not self.classes:
            return points.withColumn("predicted_class", F.lit(None).cast("int"))
        scores_sql = ", ".join(
            f"struct({self._score(class_index)}, {label} AS label)"
            for class_index, label in enumerate(self.classes)
        )
        bins = {
            name: _bin_index(F.col("features")[name], *bounds)
            for name, bounds in self.spans.items()
        }
        binned = points.withColumn(
            "bins", F.explode(F.array(F.struct(*alias_columns(bins))))
        )
        return binned.withColumn(
            "predicted_class", F.expr(f"array_max(array({scores_sql})).label")
        ).drop("bins")

    def _score(self, class_index: int) -> str:
        """Build the SQL expression for one class's unnormalised log-probability."""
        terms = [f"{self.priors[class_index]:.6f}D"]
        for feature, log_likelihoods in self.evidence.items():
            weights_sql = ", ".join(
                f"{weight:.6f}D" for weight in log_likelihoods[class_index]
            )
            terms.append(f"zeroifnull(get(array({weights_sql}), bins.{feature}))")
        return " + ".join(terms)


def _smooth_histogram(counts: np.ndarray) -> np.ndarray:
    """Smooth counts across adjacent bins and normalise, so that small training sets leave no spurious gaps."""
    padded = np.pad(counts, ((0, 0), (1, 1)), mode="edge")
    smoothed = padded[:, :-2] + 2 * counts + padded[:, 2:]
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute ``points`` and ``accuracy`` per class from labelled predictions. The overall row has a null class."""
    is_correct = F.col("predicted_class").eqNullSafe(F.col("classification"))
    return predictions.rollup("classification").agg(
        F.count("*").alias("points"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
