"""Versioned Parquet tables with atomic commits.

Rows are partitioned into shards. A commit writes only its own rows to a new folder, followed by a small manifest that
lists the current folders of every shard. Readers see the previous version until that manifest exists. Concurrent
writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanmill.sources import storage
from scanmill.sources.batch_folder import Batch
from scanmill.sources.tables import parquet_writer

# Maps each shard to {folder name: size in bytes}, oldest folder first.
Layout = dict[str, dict[str, int]]

_SHARD_COLUMN = "_shard"
_FEW_SHARDS_THRESHOLD = 4
_FOLDERS_PER_MERGE = 8


def id_range_shard(column: Column | str, bits: int, shards: int = 4096) -> Column:
    """Assign a shard per ``2**bits`` consecutive ids, modulo ``shards``, so that recent ids fall into few shards."""
    return F.pmod(F.shiftright(column, bits), F.lit(shards))


def day_shard(timestamp_column: str) -> Column:
    """Assign a shard per day of a timestamp column."""
    return id_range_shard(F.unix_date(F.col(timestamp_column).cast("date")), bits=0)


class VersionedTable:
    """A sharded Parquet table with one manifest per version.

    ``shard`` is an expression over the table's columns that must evaluate to a non-null number or path-safe string.

    If ``schema`` is set, the table reads as empty before its first write. ``fold`` is an optional merge function that
    reduces rows to one per key and must be associative and commutative. With it, appending rows with unique keys is a
    merge-on-read upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shard: Column | None = None,
        schema: str | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.schema = schema
        self.fold = fold
        self.shard = (F.lit(0) if shard is None else shard).cast("string")
        self._is_sharded = shard is not None

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 before the first write."""
        version, step = 0, 1
        # Versions are contiguous, so an exponential search finds the latest without listing the whole history.
        while step:
            if storage.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def has(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed. Batches may be committed out of order."""
        ranges = self._manifest()["applied"].get(batch.writer, []) if batch else []
        return any(first <= batch.number <= last for first, last in ranges)

    def read(
        self, version: int | None = None, shards: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (the latest by default), optionally pruned to ``shards``."""
        manifest = self._manifest(version)
        schema = (
            StructType.fromJson(manifest["schema"])
            if manifest["version"]
            else self.schema
        )
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        layout = {
            shard: folders
            for shard, folders in manifest["shards"].items()
            if shards is None or shard in shards
        }
        to_merge = {
            shard: folders
            for shard, folders in layout.items()
            if self.fold and len(folders) > 1
        }
        df = self._scan(_drop_from_layout(layout, to_merge), schema)
        return (
            df.unionByName(self.fold(self._scan(to_merge, schema))) if to_merge else df
        )

    def superseded_paths(self, before_version: int) -> set[str]:
        """Return the folders used only by versions before ``before_version``. Deletion is left to retention policy."""
        *earlier, current = (
            self._paths(self._manifest(version)["shards"])
            for version in range(before_version + 1)
        )
        return set().union(*earlier).difference(current)

    def shards_of(self, df: DataFrame) -> set[str]:
        """Return the distinct shards that the rows of ``df`` belong to."""
        return {row[0] for row in df.select(self.shard).distinct().collect()}

    def locate(self, df: DataFrame, column: str) -> tuple[set[str], Column]:
        """Return the shards of ``df`` and a min/max predicate on ``column`` for skipping older files in them."""
        bounds = df.groupBy(self.shard).agg(F.min(column), F.max(column)).collect()
        shards, min_values, max_values = (
            zip(*bounds) if bounds else ((), [None], [None])
        )
        return set(shards), F.col(column).between(
            F.lit(min(min_values)), F.lit(max(max_values))
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the new version number."""
        return self._commit(
            df, self._manifest()["shards"], None, gather=self._is_sharded
        )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        into: Collection[str] | None = None,
        gathered: bool = False,
    ) -> None:
        """Append ``df`` to the table.

        Listing the target shards in ``into``, or setting ``gathered`` when ``df`` is already partitioned by shard, can
        avoid a shuffle.

        Small folders that have accumulated in a shard are compacted in the same commit. Compaction is size-tiered: a
        large folder is included only once the newer ones reach a comparable total size, so each row is rewritten a
        logarithmic number of times.
        """
        to_compact = {
            shard: selected
            for shard, folders in self._manifest()["shards"].items()
            if (selected := _select_folders_to_compact(folders))
        }
        if to_compact:
            df = df.unionByName(self._scan(to_compact, df.schema))
            df = self.fold(df) if self.fold else df
        needs_shuffle = not gathered and (
            into is None or len(into) > _FEW_SHARDS_THRESHOLD
        )
        self._commit(df, to_compact, batch, gather=bool(to_compact) or needs_shuffle)

    def replace(
        self,
        df: DataFrame,
        shards: Collection[str],
        batch: Batch | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite ``shards`` with ``df``. Set ``gathered`` to skip the shuffle if ``df`` is partitioned by shard."""
        to_drop = {
            shard: folders
            for shard, folders in self._manifest()["shards"].items()
            if shard in shards
        }
        self._commit(df, to_drop, batch, gather=not gathered)

    def _commit(
        self, df: DataFrame, to_drop: Layout, batch: Batch | None, gather: bool
    ) -> int:
        """Add ``df`` and remove the ``to_drop`` folders from the manifest in one commit. Return the latest version."""
        previous_manifest = self._manifest()
        if self.has(batch):
            return previous_manifest["version"]
        folder = uuid.uuid4().hex
        sharded_df = df.withColumn(_SHARD_COLUMN, self.shard)
        if gather:
            # Rebalancing writes one file per small shard and splits skewed shards across tasks.
            sharded_df = sharded_df.hint("rebalance", _SHARD_COLUMN)
        parquet_writer(sharded_df).partitionBy(_SHARD_COLUMN).save(
            f"{self.path}/data/{folder}"
        )

        layout = _drop_from_layout(previous_manifest["shards"], to_drop)
        for name in storage.names(f"{self.path}/data/{folder}"):
            if name.startswith(f"{_SHARD_COLUMN}="):
                size = sum(
                    file.size
                    for file in storage.list_entries(
                        f"{self.path}/data/{folder}/{name}"
                    )
                )
                layout.setdefault(name.removeprefix(f"{_SHARD_COLUMN}="), {})[
                    folder
                ] = size
        version = previous_manifest["version"] + 1
        applied = previous_manifest["applied"]
        if batch:
            applied[batch.writer] = _add_to_ranges(
                applied.get(batch.writer, []), batch.number
            )
        if storage.exists(self._manifest_path(version)):
            raise RuntimeError(
                f"Another writer changed {self.path}; nothing was committed"
            )
        manifest = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "shards": layout,
            "applied": applied,
        }
        storage.write_text(self._manifest_path(version), json.dumps(manifest))
        return version

    def _scan(self, layout: Layout, schema: StructType | str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*self._paths(layout))
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins and unions with it.
        return df if layout else df.limit(0)

    def _paths(self, layout: Layout) -> list[str]:
        return [
            f"{self.path}/data/{name}/{_SHARD_COLUMN}={shard}"
            for shard, folders in layout.items()
            for name in folders
        ]

    def _manifest(self, version: int | None = None) -> dict:
        version = self.latest_version() if version is None else version
        if version == 0:
            return {"version": 0, "shards": {}, "applied": {}}
        return json.loads(storage.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


def _drop_from_layout(layout: Layout, to_drop: Layout) -> Layout:
    remaining = {
        shard: {
            name: size
            for name, size in folders.items()
            if name not in to_drop.get(shard, ())
        }
        for shard, folders in layout.items()
    }
    return {shard: folders for shard, folders in remaining.items() if folders}


def _select_folders_to_compact(folders: dict[str, int]) -> dict[str, int]:
    """Select a shard's folders, newest first, stopping before one that is over twice the total size selected so far.

    Return an empty dict if there are too few to be worth compacting.
    """
    selected = {}
    for name, size in reversed(folders.items()):
        if selected and size > 2 * sum(selected.values()):
            break
        selected[name] = size
    return selected if len(selected) >= _FOLDERS_PER_MERGE else {}


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Add ``number`` to inclusive ranges, merging adjacent ones so that consecutive batches need only one range."""
    merged = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
