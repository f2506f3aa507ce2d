"""Feature statistics (mean, standard deviation, correlation) and z-score standardisation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is rounding error, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class FeatureScale:
    """Population mean and standard deviation of each feature. Constant features have a standard deviation of 0."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def standardized(self) -> list[Column]:
        """Return a z-score column for each feature. Null values and constant features map to 0."""
        return [
            F.expr(f"zeroifnull(({name} - {mean}D) / {stddev}D)" if stddev else "0D")
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]


def fit_scale(df: DataFrame, features: Sequence[str]) -> FeatureScale:
    """Compute each feature's mean and standard deviation in a single pass, ignoring nulls."""
    stats = df.selectExpr(
        *(
            f"struct(zeroifnull(avg({name})), zeroifnull(stddev_pop({name})))"
            for name in features
        )
    ).first()
    stddevs = [
        stddev if stddev > _CONSTANT_TOLERANCE * abs(mean) else 0.0
        for mean, stddev in stats
    ]
    return FeatureScale(features, [mean for mean, _ in stats], stddevs)


def correlation_matrix(df: DataFrame, scale: FeatureScale) -> np.ndarray:
    """Compute the correlation matrix, assuming no nulls. A constant feature's row and column are all zeros."""
    standardized = df.select(*scale.standardized()).toDF(*scale.features)
    products = (
        f"zeroifnull(avg({a} * {b}))"
        for a, b in combinations_with_replacement(scale.features, 2)
    )
    matrix, (row_indices, col_indices) = np.zeros(
        (len(scale.features),) * 2
    ), np.triu_indices(len(scale.features))
    matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = (
        standardized.selectExpr(*products).first()
    )
    return matrix
