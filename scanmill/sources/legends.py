"""Parse and stage class legends: text files with one ``<name words> <id>`` entry per line."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.sources import storage
from scanmill.sources.file_tables import PART_SCHEMA, FileTableWriter
from scanmill.sources.files import (
    RANGE_BYTES,
    arrow_schema,
    split_into_byte_ranges,
    map_files,
    repartition_by_size,
)

LEGEND_SCHEMA = "class_id bigint, class_name string"

_CHUNK_SCHEMA = "file_path string, size_bytes bigint, start bigint, content binary"
# Matches anything except Unicode whitespace and the four ASCII separator control characters.
_WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def parse_legends(chunks: DataFrame) -> DataFrame:
    """Parse line-aligned chunks, each with a ``start`` offset and ``content``, into one row per file and class.

    Lines with fewer than two words are skipped, and duplicate ids keep the last entry. Invalid input produces a row
    with an ``error``. Skipped lines produce one row with no class or error, so empty legends still appear.
    """
    text = F.col("content").cast("string")
    lines = chunks.select(
        "file_path",
        "size_bytes",
        "start",
        F.is_valid_utf8(text).alias("is_text"),
        F.posexplode(F.split(F.make_valid_utf8(text), r"[\r\n]")).alias(
            "line_no", "line"
        ),
    ).withColumn("words", F.regexp_extract_all("line", F.lit(_WORD_PATTERN), 0))

    is_entry = F.size("words") >= 2
    last_word = F.try_element_at("words", F.lit(-1))
    class_id = F.when(
        is_entry & last_word.rlike(r"^[+-]?[0-9]+$"), last_word.try_cast("bigint")
    )
    class_name = F.when(
        is_entry, F.array_join(F.slice("words", 1, F.size("words") - 1), " ")
    )
    error = F.when(~F.col("is_text"), "the file is not UTF-8").when(
        is_entry & class_id.isNull(), "an id is no integer"
    )
    return lines.groupBy("file_path", "size_bytes", class_id.alias("class_id")).agg(
        F.max_by(class_name, F.struct("start", "line_no")).alias("class_name"),
        F.min(error).alias("error"),
    )


def stage_legends(
    files: DataFrame, tables: FileTableWriter, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Stage each legend as a single part file, or as one part per byte range if the file is large."""
    legend_schema = arrow_schema(LEGEND_SCHEMA)
    part_schema = arrow_schema(PART_SCHEMA)

    def read_range(split: dict) -> Iterator[dict]:
        with storage.open_file(split["location"]) as source:
            yield split | {
                "content": storage.read_lines(source, split["start"], split["stop"])
            }

    def stage_part(key: tuple, entries: pa.Table) -> pa.Table:
        file_path, part_no = (value.as_py() for value in key)
        if errors := entries["error"].drop_null().to_pylist():
            part = {"file_path": file_path, "error": min(errors)}
        else:
            classes = (
                entries.select(legend_schema.names)
                .drop_null()
                .sort_by("class_id")
                .cast(legend_schema)
            )
            part = tables.stage(file_path, part_no, legend_schema, [classes])
        return pa.Table.from_pylist([part], part_schema)

    ranges = repartition_by_size(
        split_into_byte_ranges(files, range_bytes), size_bytes="stop - start"
    )
    chunks = map_files(ranges, read_range, _CHUNK_SCHEMA, rows_per_batch=1)
    part_no = F.pmod(
        F.hash("class_id"), F.floor(F.col("size_bytes") / range_bytes) + 1
    ).cast("int")
    entries = parse_legends(chunks).withColumn("part_no", part_no)
    return entries.groupBy("file_path", "part_no").applyInArrow(stage_part, PART_SCHEMA)
