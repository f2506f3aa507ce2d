"""Queries that build feature vectors and train models on them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.color import CHANNELS
from scanmill.functions.numeric import AXES
from scanmill.functions.rules import POINT_FIELDS, UNLABELLED
from scanmill.functions.times import timestamp_literal
from scanmill.models import point_classifier
from scanmill.models.anomalies import score_frames
from scanmill.models.clustering import cluster_rows
from scanmill.models.falloff import fit_falloff
from scanmill.models.principal_components import principal_components
from scanmill.models.scaling import fit_scale
from scanmill.operators.validation import deduplicate_points
from scanmill.operators.voxels import FEATURE_MEANS, downsample
from scanmill.queries.shared import (
    CUTOFF,
    LATEST_HEADERS,
    VALID_POINTS,
    load_points,
    load_valid_points,
)
from scanmill.queries.voxels import VOXEL_MEANS_SQL, downsample_valid_points
from scanmill.sources.dataset import load
from scanmill.sources.tables import store
from scanmill.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)


def voxel_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each voxel's eight means as a standardised feature vector for downstream models."""
    voxels = materialize(downsample_valid_points(spark, data_dir))
    features = F.array(*fit_scale(voxels, list(FEATURE_MEANS)).standardized())
    return store(
        voxels.select("voxel_id", features.alias("features")),
        new_work_folder(spark, "feature-vectors"),
    )


FEATURE_VECTORS_SQL = f"""
WITH scaled AS (SELECT voxel_id, coalesce((COLUMNS('mean_') - avg(COLUMNS('mean_')) OVER ())
                                          / nullif(stddev_pop(COLUMNS('mean_')) OVER (), 0), 0)
                FROM ({VOXEL_MEANS_SQL}))
SELECT voxel_id, list_value(*COLUMNS(* EXCLUDE voxel_id)) AS features FROM scaled
"""


def classify_points(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on the labelled points received before ``cutoff`` and predict the class of all other valid points.

    Accuracy on the held-out labelled points is logged and stored next to the model.
    """
    output_dir = new_work_folder(spark, "classifier")
    points = deduplicate_points(
        load_valid_points(spark, data_dir), *POINT_FIELDS, *CHANNELS, "received_at"
    )
    is_labelled = F.col("classification") != UNLABELLED
    for_training = (
        is_labelled & (F.col("received_at") < timestamp_literal(cutoff))
    ).alias("for_training")
    point_features = materialize(
        point_classifier.with_features(points).select(
            "point_id", "classification", "features", for_training
        )
    )

    point_classifier.train(point_features.filter("for_training"), f"{output_dir}/model")
    model = point_classifier.PointClassifier.load(spark, f"{output_dir}/model")
    predictions = model.predict(point_features.filter(~F.col("for_training"))).select(
        "point_id", "classification", "predicted_class"
    )
    scores = store(
        point_classifier.accuracy(predictions.filter(is_labelled)),
        f"{output_dir}/accuracy",
    )
    log.info(
        "Held-out accuracy by class, None being overall: %s",
        {row.classification: row.accuracy for row in scores.collect()},
    )
    return predictions


def cluster_voxel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster voxels into eight surface types by mean intensity and colour, without using labels."""
    means = {f"mean_{name}": name for name in ("intensity", *CHANNELS)}
    return cluster_rows(
        downsample(load_valid_points(spark, data_dir), means=means),
        "voxel_id",
        list(means),
    )


def voxel_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the voxels' mean position, intensity and colour."""
    means = {f"mean_{name}": name for name in (*AXES, "intensity", *CHANNELS)}
    return principal_components(
        downsample(load_valid_points(spark, data_dir), means=means), list(means)
    )


def fit_intensity_falloff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit intensity falloff with range for each sensor model and class, so that vehicles can be compared."""
    return fit_falloff(
        load_valid_points(spark, data_dir),
        load(spark, data_dir, "frame_headers"),
        load(spark, data_dir, "vehicles"),
    )


INTENSITY_FALLOFF_SQL = f"""
WITH ranged AS (SELECT sensor_model, classification, intensity,
                       sqrt((p.x - h.pose.x) ** 2 + (p.y - h.pose.y) ** 2 + (p.z - h.pose.z) ** 2) AS distance
                FROM {VALID_POINTS} p JOIN {LATEST_HEADERS} h USING (frame_id)
                JOIN vehicles v ON p.vehicle_id = v.vehicle_id)
SELECT sensor_model, classification, count(*) AS points, regr_intercept(ln(intensity), ln(distance)) AS intercept,
       regr_slope(ln(intensity), ln(distance)) AS slope,
       if(min(intensity) < max(intensity), regr_r2(ln(intensity), ln(distance)), NULL) AS r_squared
FROM ranged WHERE intensity > 0 AND distance BETWEEN 1 AND 100 AND sensor_model IS NOT NULL
GROUP BY sensor_model, classification HAVING points >= 10 AND min(distance) < max(distance)
"""


def frame_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each frame relative to a typical frame in this dataset."""
    return score_frames(load_points(spark, data_dir))
