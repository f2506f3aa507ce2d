"""Frame-level anomaly detection for outliers that fixed per-point thresholds cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import null_to_false, alias_columns
from scanmill.functions.rules import DEFAULT_RULES, PointRules
from scanmill.models.principal_components import squared_mahalanobis
from scanmill.workspace import materialize

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47


def score_frames(
    points: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    rules: PointRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute an anomaly score for each frame that has valid rows.

    The features are log row count, invalid row fraction, mean intensity and the standard deviation of ``z``.
    """
    is_valid = null_to_false(rules.accepts())
    features = {
        "log_rows": F.log(F.count("*")),
        "dirty_share": F.count_if(~is_valid) / F.count("*"),
        "mean_intensity": F.avg(F.when(is_valid, F.col("intensity"))),
        "z_deviation": F.stddev_pop(F.when(is_valid, F.col("z"))),
    }
    frames = materialize(
        points.groupBy("frame_id").agg(*alias_columns(features)).dropna()
    )
    score = squared_mahalanobis(frames, list(features))
    scored = frames.select(
        "frame_id", F.array(*features).alias("features"), score.alias("score")
    )
    return scored.withColumn("is_anomaly", F.col("score") > threshold)
