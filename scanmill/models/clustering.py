"""K-means clustering on standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import squared_norm
from scanmill.models.scaling import fit_scale
from scanmill.operators import skew
from scanmill.workspace import materialize_table


def cluster_rows(
    df: DataFrame, key: str, features: Sequence[str], clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each row to its nearest centroid, returning ``key``, ``cluster_no``, ``centre`` and ``squared_distance``.

    Rows with a null feature are dropped. Returns fewer clusters than requested only if there are too few distinct rows.
    """
    non_null_df = materialize_table(
        df.select(key, *features).dropna(subset=list(features))
    )
    scaled_df = non_null_df.withColumns(
        dict(zip(features, fit_scale(non_null_df, features).standardized()))
    )
    # Limit partition size: MLlib caches vectors as objects several times their raw size and rescans them every pass.
    num_rows = non_null_df.count()
    training_df = (
        skew.repartition_by_row_count(scaled_df, num_rows, key)
        if num_rows > skew.TASK_ROWS
        else scaled_df
    )
    centroids = _fit_centroids(training_df, features, clusters, seed)
    cluster_no = (F.array_position("distances", F.array_min("distances")) - 1).cast(
        "int"
    )
    return scaled_df.withColumn(
        "distances", _squared_distances(features, centroids)
    ).select(
        key,
        cluster_no.alias("cluster_no"),
        F.get(F.lit(centroids), cluster_no).alias("centre"),
        F.array_min("distances").alias("squared_distance"),
    )


def _fit_centroids(
    scaled_df: DataFrame, features: Sequence[str], clusters: int, seed: int
) -> list[list[float]]:
    if scaled_df.isEmpty():
        return [[0.0] * len(features)]
    training_df = scaled_df.select(
        array_to_vector(F.array(*features)).alias("features")
    )
    # MLlib would otherwise pick the block solver, which fails when initialisation finds fewer than k centroids.
    model = KMeans(k=clusters, seed=seed, tol=0.01, solver="row").fit(training_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # Random initialisation can find too few centroids when most rows are duplicates. Add the farthest rows to reach k.
    while len(centroids) < clusters:
        min_distance = F.array_min(_squared_distances(features, centroids))
        farthest = (
            scaled_df.filter(min_distance > 1e-18)
            .agg(F.max_by(F.array(*features), min_distance))
            .first()[0]
        )
        if farthest is None:
            break
        centroids.append(farthest)
    return centroids


def _squared_distances(features: Sequence[str], centroids: list[list[float]]) -> Column:
    return F.array(
        *(
            squared_norm(
                *(F.col(name) - value for name, value in zip(features, centroid))
            )
            for centroid in centroids
        )
    )
