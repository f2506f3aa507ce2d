"""Assemble frames from the point and header streams, and release those that are complete and valid when they close."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanmill.functions.numeric import null_to_false
from scanmill.functions.rules import DEFAULT_RULES, PointRules
from scanmill.functions.times import interval_seconds
from scanmill.operators import skew
from scanmill.operators.frames import MAX_DIRTY_RATIO
from scanmill.operators.skew import skew_join
from scanmill.operators.validation import deduplicate_points
from scanmill.sources.batch_folder import Batch
from scanmill.sources.dataset import POINT_SCHEMA
from scanmill.sources.versioned_table import VersionedTable, id_range_shard
from scanmill.streaming.runner import INTERVAL, start_stream
from scanmill.workspace import cached

RELEASED = "released"

_FRAME_KEYS = ["frame_id"]
_HEADER_FIELDS = ("header_id", "declared_points")
_ARRIVAL_SCHEMA = f"{POINT_SCHEMA}, header_id bigint, declared_points bigint"
_FRAME_SCHEMA = (
    "frame_id bigint, closed_at timestamp_ntz, declared_points bigint, points bigint, dirty_points bigint, "
    "late_points bigint, status string, revision bigint"
)


class FrameValidator:
    """Validates each frame on the rows received by its cutoff, ``wait_seconds`` after its first point was received.

    Lateness depends only on ``received_at``, and the two streams may be read in any order, so a row that is read later
    can change a frame's result. All input rows are therefore stored. Each batch revalidates only the affected frames
    and appends their results and points as a new revision. The tables are sharded by ``frame_id`` range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        wait_seconds: int = 60,
        max_dirty_share: float = MAX_DIRTY_RATIO,
        rules: PointRules = DEFAULT_RULES,
    ):
        shard = id_range_shard("frame_id", bits=14)
        self.arrivals = VersionedTable(
            spark, f"{path}/arrivals", shard, _ARRIVAL_SCHEMA
        )
        self.frames = VersionedTable(
            spark, f"{path}/frames", shard, _FRAME_SCHEMA, fold=_get_latest_revisions
        )
        self.released = VersionedTable(
            spark, f"{path}/released", shard, f"{POINT_SCHEMA}, revision bigint"
        )
        self.wait_seconds = wait_seconds
        self.max_dirty_share = max_dirty_share
        self.rules = rules

    def start(
        self,
        points: DataFrame,
        headers: DataFrame,
        checkpoint: str,
        interval: str | None = INTERVAL,
    ) -> StreamingQuery:
        header_events = headers.select("frame_id", "received_at", *_HEADER_FIELDS)
        arrivals = points.unionByName(header_events, allowMissingColumns=True)
        return start_stream(
            arrivals.filter(F.col("frame_id").isNotNull()),
            self._write,
            checkpoint,
            interval,
        )

    def verdicts(self) -> DataFrame:
        """Return the latest validation result for each frame."""
        return self.frames.read().drop("revision")

    def released_points(self) -> DataFrame:
        """Return the valid, on-time points of the currently released frames."""
        points = self.released.read()
        return skew_join(
            points, self.frames.read(), ["frame_id", "revision"], "left_semi"
        ).drop("revision")

    def _write(self, arrivals: DataFrame, batch: Batch) -> None:
        with cached(arrivals.select("frame_id").distinct()) as affected_frames:
            shards, range_filter = self.arrivals.locate(affected_frames, "frame_id")
            self.arrivals.append(arrivals, batch, into=shards)
            self._revise(
                self.arrivals.read(shards=shards).filter(range_filter),
                affected_frames,
                batch,
            )

    def _revise(
        self, arrivals: DataFrame, affected_frames: DataFrame, batch: Batch
    ) -> None:
        """Revalidate ``affected_frames`` and write a new revision.

        Points are written first, since readers see them only once the results of their revision are committed.
        """
        revision = F.lit(self.arrivals.latest_version()).cast("bigint")
        with cached(
            self._judge(
                _prefilter_by_frames(arrivals, affected_frames), affected_frames
            ).withColumn("revision", revision)
        ) as results:
            on_time_points = self._timely_points(
                arrivals, results.filter(F.col("status") == RELEASED)
            )
            self.released.append(
                on_time_points.withColumn("revision", revision), batch, gathered=True
            )
            self.frames.append(results, batch)

    def _timely_points(
        self, arrivals: DataFrame, released_frames: DataFrame
    ) -> DataFrame:
        """Return the valid, on-time points of ``released_frames``, deduplicated and partitioned by shard.

        The points are shuffled only once. To handle skew, each shard gets one salt bucket (the ``lane`` column) per
        task that its points need. Points are salted by a hash of their id, and each frame's cutoff is replicated to
        every bucket of its shard, so a frame of any size is distributed across tasks.
        """
        shard = self.released.shard.alias("shard")
        num_buckets = F.col("lanes")
        bucket = F.col("lane")
        # There are at most a few thousand shards, so a single-partition window can compute the bucket offsets.
        bucket_layout = (
            released_frames.groupBy(shard)
            .agg(F.ceil(F.sum("points") / skew.TASK_ROWS).alias("lanes"))
            .withColumn(
                "first_lane",
                F.sum(num_buckets).over(Window.orderBy("shard")) - num_buckets,
            )
        )
        bucket_layout = arrivals.sparkSession.createDataFrame(
            arrow_layout := bucket_layout.toArrow(), bucket_layout.schema
        )

        def assign_buckets(df: DataFrame, salt: Column) -> DataFrame:
            salted_df = (
                df.select("*", shard)
                .join(F.broadcast(bucket_layout), "shard")
                .withColumn("lane", salt)
            )
            return salted_df.select(
                *df.columns, (F.col("first_lane") + bucket).cast("int").alias("lane")
            )

        points = _prefilter_by_frames(
            arrivals.filter(self.rules.accepts()).drop(*_HEADER_FIELDS), released_frames
        )
        cutoffs = assign_buckets(
            released_frames.select("frame_id", "closed_at"),
            F.explode(F.sequence(F.lit(0), num_buckets - 1)),
        )
        on_time_points = (
            assign_buckets(points, F.pmod(F.xxhash64("point_id"), num_buckets))
            .unionByName(cutoffs, allowMissingColumns=True)
            .repartitionById(max(sum(arrow_layout["lanes"].to_pylist()), 1), bucket)
            .withColumn(
                "closed_at",
                F.max("closed_at").over(Window.partitionBy(bucket, "frame_id")),
            )
            .filter("received_at <= closed_at")
        )
        return deduplicate_points(on_time_points, within=["lane"]).select(
            points.columns
        )

    def _judge(self, arrivals: DataFrame, affected_frames: DataFrame) -> DataFrame:
        is_point = F.col("point_id").isNotNull()
        is_on_time = F.col("received_at") <= F.col("closed_at")
        closed_at = F.min("received_at") + interval_seconds(self.wait_seconds)
        cutoffs = (
            arrivals.filter(is_point)
            .groupBy("frame_id")
            .agg(closed_at.alias("closed_at"))
        )
        cutoffs = cutoffs.join(affected_frames, _FRAME_KEYS, "left_semi")
        is_valid = null_to_false(self.rules.accepts()).alias("is_valid")
        events = arrivals.select(
            "frame_id", "point_id", "received_at", *_HEADER_FIELDS, is_valid
        ).distinct()
        frame_counts = (
            skew_join(events, cutoffs, _FRAME_KEYS)
            .groupBy("frame_id", "closed_at")
            .agg(
                F.max_by(
                    "declared_points", F.when(is_on_time, F.col("header_id"))
                ).alias("declared_points"),
                F.count_if(is_point & is_on_time).alias("points"),
                F.count_if(is_point & is_on_time & ~F.col("is_valid")).alias(
                    "dirty_points"
                ),
                F.count_if(is_point & ~is_on_time).alias("late_points"),
            )
        )
        status = (
            F.when(F.col("declared_points").isNull(), "undeclared")
            .when(F.col("points") < F.col("declared_points"), "incomplete")
            .when(
                F.col("dirty_points") / F.col("points") > self.max_dirty_share,
                "corrupt",
            )
            .otherwise(RELEASED)
        )
        return frame_counts.withColumn("status", status)


def _prefilter_by_frames(df: DataFrame, frames: DataFrame) -> DataFrame:
    """Filter ``df`` to ``frames`` if they can be broadcast. Otherwise return it unfiltered to avoid a shuffle."""
    if frames.count() > skew.MAX_BROADCAST_ROWS:
        return df
    return df.join(
        F.broadcast(frames.select(_FRAME_KEYS)), _FRAME_KEYS, "left_semi"
    ).select(df.columns)


def _get_latest_revisions(verdicts: DataFrame) -> DataFrame:
    return (
        verdicts.groupBy("frame_id")
        .agg(F.max_by(F.struct("*"), "revision").alias("newest"))
        .select("newest.*")
    )
