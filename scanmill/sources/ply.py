"""Parse PLY headers and convert PLY point clouds to Parquet part files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.sources import storage
from scanmill.sources.cloud_layout import (
    ASCII,
    BIG_ENDIAN,
    LITTLE_ENDIAN,
    VERTEX,
    Element,
    Header,
    Property,
    iter_header_lines,
)
from scanmill.sources.cloud_scan import plan_splits, read_split
from scanmill.sources.file_tables import PART_SCHEMA, FileTableWriter
from scanmill.sources.files import RANGE_BYTES, map_files, repartition_by_size

# Maps PLY scalar types, both the classic names and their sized aliases, to NumPy dtypes.
PLY_TYPES = {
    "char": "i1",
    "uchar": "u1",
    "short": "i2",
    "ushort": "u2",
    "int": "i4",
    "uint": "u4",
    "float": "f4",
    "double": "f8",
    "int8": "i1",
    "uint8": "u1",
    "int16": "i2",
    "uint16": "u2",
    "int32": "i4",
    "uint32": "u4",
    "float32": "f4",
    "float64": "f8",
}

# Properties a vertex must have to pass validation.
REQUIRED_FIELDS = ["x", "y", "z", "classification"]

_HEADER_SCHEMA = (
    "file_path string, size_bytes bigint, encoding string, declared_vertices bigint, "
    "properties array<string>, origin array<double>"
)


def parse_header(source: pa.NativeFile) -> Header:
    """Parse the header of a PLY file. Raises ``ValueError`` if it is invalid or unsupported."""
    lines = iter_header_lines(source)
    if next(lines, ([], 0))[0] != ["ply"]:
        raise ValueError("the first line is not 'ply'")
    encoding, elements, origin = None, [], None
    for tokens, offset in lines:
        match tokens:
            case ["format", name, *_] if name in (ASCII, LITTLE_ENDIAN, BIG_ENDIAN):
                encoding = name
            case ["element", name, count] if count.isdecimal() and int(count) < 2**63:
                elements.append(Element(name, int(count), []))
            case ["property", "list", len_type, item_type, name] if (
                elements and {len_type, item_type} <= PLY_TYPES.keys()
            ):
                elements[-1].properties.append(
                    Property(name, PLY_TYPES[item_type], PLY_TYPES[len_type])
                )
            case ["property", scalar_type, name] if (
                elements and scalar_type in PLY_TYPES
            ):
                elements[-1].properties.append(Property(name, PLY_TYPES[scalar_type]))
            case ["format" | "element" | "property", *_]:
                raise ValueError(f"bad header line: {' '.join(tokens)}")
            case ["comment", "origin", x, y, z] if origin is None:
                origin = _parse_floats(x, y, z)
            case ["end_header"]:
                if encoding is None or all(
                    element.name != VERTEX for element in elements
                ):
                    raise ValueError("the header lacks a format or a vertex element")
                return Header(encoding, elements, offset, origin)
    raise ValueError("the header has no 'end_header' line")


def _parse_floats(*tokens: str) -> list[float] | None:
    try:
        return [float(token) for token in tokens]
    except ValueError:
        return None


def read_headers(files: DataFrame) -> DataFrame:
    """Return each file's header metadata without reading its body. ``encoding`` is null for an invalid header."""

    def read_header(file: dict) -> Iterator[dict]:
        try:
            with storage.open_file(file["location"]) as source:
                header = parse_header(source)
        except ValueError:
            yield file
        else:
            yield file | {
                "encoding": header.encoding,
                "declared_vertices": header.vertex.records,
                "properties": [prop.name for prop in header.vertex.properties],
                "origin": header.origin,
            }

    return map_files(
        repartition_by_size(files, size_bytes="0"), read_header, _HEADER_SCHEMA
    )


def catalog_clouds(files: DataFrame) -> DataFrame:
    """Build a catalog of point clouds from their headers, listing any required fields that each is missing."""
    headers = read_headers(files)
    return headers.select(
        "file_path",
        "size_bytes",
        F.col("encoding").isNotNull().alias("header_ok"),
        "encoding",
        "declared_vertices",
        F.array_join("properties", ",").alias("property_names"),
        F.array_join(F.array_except(F.lit(REQUIRED_FIELDS), "properties"), ",").alias(
            "missing_fields"
        ),
    )


def stage_clouds(
    files: DataFrame, tables: FileTableWriter, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Stage one part file per point cloud split, preserving the name and type of every vertex property."""

    def stage_split(split: dict) -> Iterator[dict]:
        try:
            vertices = read_split(split, parse_header).table
        except ValueError as error:
            yield split | {"error": str(error)}
        else:
            yield tables.stage(
                split["file_path"], split["part_no"], vertices.schema, [vertices]
            )

    return map_files(
        plan_splits(files, parse_header, range_bytes), stage_split, PART_SCHEMA
    )
