"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scanmill.sources import storage
from scanmill.sources.tables import store

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="scanmill-"))
    return storage.qualify_path(spark, sc.getCheckpointDir())


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new folder on shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` as Parquet with the given writer ``options``.

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size statistics, which
    keeps size estimates from compounding in loops.
    """
    return store(df, new_work_folder(df.sparkSession, "table"), **options)


class LoopState:
    """Materializes a loop's state between iterations. Only the latest state is kept on disk."""

    def __init__(self):
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Write the next state and delete the previous one, invalidating any DataFrame that still reads from it."""
        previous_folder, self._folder = self._folder, new_work_folder(
            df.sparkSession, "state"
        )
        materialized_df = store(df, self._folder)
        if previous_folder:
            filesystem, path = storage.locate(previous_folder)
            filesystem.delete_dir(path)
        return materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
