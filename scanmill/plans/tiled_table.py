"""A Parquet table partitioned by map tile, with additive schema evolution."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scanmill.functions.grid import TILE_COLUMNS, tile_indices
from scanmill.sources import storage
from scanmill.sources.tables import parquet_writer


class TiledTable:
    """Tile-partitioned table that stores its merged schema, so reads avoid opening every file to merge schemas."""

    def __init__(self, spark: SparkSession, path: str, tile_size: float = 100.0):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.tile_size = tile_size
        self._schema_path = f"{self.path}/_schema.json"

    def append(self, points: DataFrame) -> None:
        """Append rows with ``x`` and ``y``. Existing files are not rewritten; new columns are null for their rows."""
        tile_columns = {
            name: index.cast("int")
            for name, index in zip(TILE_COLUMNS, tile_indices(self.tile_size))
        }
        tiled = points.withColumns(tile_columns)
        fields = (
            {field.name: field for field in self._schema()}
            if storage.exists(self._schema_path)
            else {}
        )
        for field in tiled.schema:
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise ValueError(
                    f"Column {field.name!r} is stored as {fields[field.name].dataType.simpleString()}"
                )
        storage.write_text(self._schema_path, StructType(list(fields.values())).json())
        parquet_writer(tiled.hint("rebalance", *TILE_COLUMNS)).save(
            self.path, mode="append", partitionBy=list(TILE_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(self.path)

    def read_tile(self, tile_x: int, tile_y: int) -> DataFrame:
        """Read a single tile without listing the other partitions."""
        partition_paths = filter(
            storage.exists, [f"{self.path}/tile_x={tile_x}/tile_y={tile_y}"]
        )
        return (
            self.spark.read.schema(self._schema())
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(storage.read_text(self._schema_path)))
