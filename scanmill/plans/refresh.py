"""A scheduled job that incrementally ingests and cleans the clouds uploaded since its last run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.grid import voxel_indices
from scanmill.functions.rules import CLEAN, DEFAULT_RULES, DIRTY, PointRules, verdict
from scanmill.plans.convert import CLOUD, convert_files, read_points
from scanmill.sources.batch_folder import Batch, BatchFolder, append_routed
from scanmill.sources.cloud_scan import STANDARD_SCHEMA
from scanmill.sources.files import list_files

_FILE_SCHEMA = "file_path string, size_bytes bigint, location string"
_POINT_SCHEMA = f"file_path string, vertex_no bigint, {STANDARD_SCHEMA}, reason string"
_FEATURE_SCHEMA = (
    "file_path string, run_no int, converted boolean, vertices bigint, clean_points bigint, voxels bigint, "
    "min_z double, max_z double"
)


class UploadRefresh:
    """Maintains a point table, a quarantine table and a per-file feature table under ``lake_dir``.

    Each run writes a manifest of its input files, then their points, and finally their features. An interrupted run
    resumes from its manifest, so it never picks up files uploaded in the meantime.
    """

    def __init__(
        self,
        spark: SparkSession,
        upload_dir: str,
        lake_dir: str,
        rules: PointRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.upload_dir = upload_dir
        self.lake_dir = lake_dir
        self.rules = rules
        self._runs = BatchFolder(spark, f"{lake_dir}/runs")
        self._points = BatchFolder(spark, f"{lake_dir}/points")
        self._quarantine = BatchFolder(spark, f"{lake_dir}/quarantine")
        self._features = BatchFolder(spark, f"{lake_dir}/features")

    def run(self, run_no: int | None = None) -> int | None:
        """Ingest all new clouds and return the run number, or None if there are no new files.

        A scheduler may pass its own increasing ``run_no``; otherwise runs that find new files are numbered from 1.
        """
        last_batch = Batch(
            "run",
            max(
                (Batch.parse(name).number for name in self._runs.batch_names()),
                default=0,
            ),
        )
        if last_batch.number and not self._features.has(last_batch):
            self._ingest(last_batch)
        uploaded_files = CLOUD.select(list_files(self.spark, self.upload_dir))
        new_files = uploaded_files.join(
            self._runs.read(_FILE_SCHEMA), "file_path", "left_anti"
        )
        if new_files.isEmpty():
            return None
        batch = Batch("run", max(last_batch.number + 1, run_no or 0))
        self._runs.append(new_files, batch)
        self._ingest(batch)
        return batch.number

    def points(self) -> DataFrame:
        return self._points.read(_POINT_SCHEMA).drop("reason")

    def quarantine(self) -> DataFrame:
        return self._quarantine.read(_POINT_SCHEMA)

    def features(self) -> DataFrame:
        """Return one row per ingested file, including files that failed to convert."""
        return self._features.read(_FEATURE_SCHEMA)

    def _ingest(self, batch: Batch) -> None:
        results = convert_files(
            self._runs.read(_FILE_SCHEMA, [batch.name]),
            f"{self.lake_dir}/clouds",
            [CLOUD],
        )
        validated = read_points(results).withColumn("reason", self.rules.loose_reason())
        outputs = {CLEAN: self._points, DIRTY: self._quarantine}
        append_routed(
            validated.withColumn("result", verdict(F.col("reason"))),
            "result",
            outputs,
            batch,
        )

        file_stats = (
            self._points.read(_POINT_SCHEMA, [batch.name])
            .groupBy("file_path")
            .agg(
                F.count("*").alias("clean_points"),
                F.count_distinct(*voxel_indices()).alias("voxels"),
                F.min("z").alias("min_z"),
                F.max("z").alias("max_z"),
            )
        )
        files = results.select(
            "file_path",
            F.lit(batch.number).alias("run_no"),
            F.col("error").isNull().alias("converted"),
            F.col("rows_written").alias("vertices"),
        )
        self._features.append(
            files.join(file_stats, "file_path", "left").fillna(
                0, ["clean_points", "voxels"]
            ),
            batch,
        )
