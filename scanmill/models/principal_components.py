"""Principal component analysis (PCA) and Mahalanobis distance."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import squared_norm, total
from scanmill.models.scaling import FeatureScale, correlation_matrix, fit_scale
from scanmill.workspace import materialize

_VARIANCE_TOLERANCE = 1e-12


def principal_components(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the eigenvalues and ``loadings`` of the feature correlation matrix, dropping rows with a null feature.

    The matrix is aggregated on the executors, and its size depends only on the number of features.
    """
    non_null_df = materialize(df.select(*features).dropna())
    eigvals, eigvecs = _compute_eigenpairs(
        non_null_df, fit_scale(non_null_df, features)
    )
    components = {
        "component": pa.array(range(1, len(features) + 1), pa.int32()),
        "eigenvalue": eigvals,
        "explained_share": (
            eigvals / eigvals.sum()
            if eigvals.any()
            else pa.nulls(len(eigvals), pa.float64())
        ),
        "loadings": eigvecs.tolist(),
    }
    return df.sparkSession.createDataFrame(pa.table(components))


def squared_mahalanobis(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance from the mean of ``df``, ignoring zero-variance components."""
    scale = fit_scale(df, features)
    standardized = scale.standardized()
    projections = [
        total(
            feature * float(weight)
            for feature, weight in zip(standardized, eigvec / np.sqrt(eigval))
        )
        for eigval, eigvec in zip(*_compute_eigenpairs(df, scale))
        if eigval > _VARIANCE_TOLERANCE
    ]
    return squared_norm(F.lit(0.0), *projections)


def _compute_eigenpairs(
    df: DataFrame, scale: FeatureScale
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the corresponding unit eigenvectors as rows."""
    eigvals, eigvecs = np.linalg.eigh(correlation_matrix(df, scale))
    return eigvals[::-1].clip(min=0), eigvecs.T[::-1]
