"""Reader for colour scales: XML files with ``<step r g b pos>`` elements at any depth.

Spark's XML source silently returns partial results for malformed files, so tasks use a streaming parser instead.
"""

import re
from collections import deque
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from scanmill.sources import storage
from scanmill.sources.file_tables import PART_SCHEMA, FileTableWriter
from scanmill.sources.files import arrow_schema, map_files, repartition_by_size

SCALE_SCHEMA = "r bigint, g bigint, b bigint, position double"

_INTEGER = re.compile(r"[+-]?[0-9]+")
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_STEPS_PER_CHUNK = 100_000


def stage_color_scales(files: DataFrame, tables: FileTableWriter) -> DataFrame:
    """Write each scale's steps, in document order, as one staged part. Any parse error rejects the whole file."""
    schema = arrow_schema(SCALE_SCHEMA)

    def read_chunks(location: str) -> Iterator[pa.Table]:
        steps = _read_steps(location)
        while chunk := list(islice(steps, _STEPS_PER_CHUNK)):
            yield pa.Table.from_pylist(chunk, schema)

    def stage_file(file: dict) -> Iterator[dict]:
        try:
            # Validate the whole file before writing anything.
            deque(read_chunks(file["location"]), maxlen=0)
        except (
            ElementTree.ParseError,
            LookupError,
            OverflowError,
            ValueError,
        ) as error:
            yield file | {"error": str(error)}
        else:
            yield tables.stage(
                file["file_path"], 0, schema, read_chunks(file["location"])
            )

    return map_files(repartition_by_size(files), stage_file, PART_SCHEMA)


def _read_steps(location: str) -> Iterator[dict]:
    with storage.open_file(location) as source:
        ancestors = []
        for event, element in ElementTree.iterparse(source, events=("start", "end")):
            if event == "end":
                ancestors.pop()
                if ancestors:
                    ancestors[-1].clear()
                continue
            if ancestors and element.tag == "step":
                color = {
                    name: int(_read_attribute(element, name, _INTEGER))
                    for name in "rgb"
                }
                yield color | {
                    "position": float(_read_attribute(element, "pos", _DECIMAL))
                }
            ancestors.append(element)


def _read_attribute(step: ElementTree.Element, name: str, pattern: re.Pattern) -> str:
    text = step.get(name, "").strip()
    if not pattern.fullmatch(text):
        raise ValueError(f"a step has no usable {name!r}")
    return text
