"""Brute-force reference implementations of the jobs, written from their specs and sharing no code with the library."""

import json
import math
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean
from xml.etree import ElementTree

import numpy as np

from tests.awkward import STRUCT_CODES

FIELDS = ("x", "y", "z", "intensity", "classification")
CHANNELS = ("red", "green", "blue")

_CODES = STRUCT_CODES | dict(
    zip("int8 uint8 int16 uint16 int32 uint32 float32 float64".split(), "bBhHiIfd")
)


def group_by(rows: Iterable[dict], key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def converted(point: dict) -> dict:
    """Cast the point fields to numbers, skipping absent fields."""
    return {
        name: (int if name == "classification" else float)(point[name])
        for name in FIELDS
        if name in point
    }


def get_validation_reason(
    point: dict | None, max_intensity: int = 65535, max_class: int = 9
) -> str:
    if point is None:
        return "json_parse_error"
    try:
        values = converted(point)
    except (TypeError, ValueError, OverflowError):
        values = {}
    checks = {
        "parse_error": lambda: values.keys() >= set("xyz"),
        "coord_out_of_bounds": lambda: abs(values["x"]) <= 2000
        and abs(values["y"]) <= 2000
        and -200 <= values["z"] <= 500,
        "intensity_out_of_range": lambda: "intensity" not in values
        or 0 <= values["intensity"] <= max_intensity,
        "invalid_class": lambda: values.get("classification") in range(max_class + 1),
    }
    return next((reason for reason, check in checks.items() if not check()), "valid")


def valid(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if get_validation_reason(row) == "valid"]


def once(rows: Iterable[dict]) -> list[dict]:
    return sorted(
        {row["point_id"]: row for row in rows}.values(), key=lambda row: row["point_id"]
    )


def to_xyz_array(rows: Iterable[dict]) -> np.ndarray:
    return np.array([[row[axis] for axis in "xyz"] for row in rows]).reshape(-1, 3)


def distances(xyz: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.subtract.outer(axis, axis) ** 2 for axis in xyz.T))


def get_voxel_index(point: dict, voxel_size: float = 0.1) -> tuple[int, ...]:
    return tuple(
        int(Decimal(point[axis] / voxel_size).to_integral_value(ROUND_HALF_UP))
        for axis in "xyz"
    )


def group_by_voxel(
    points: Iterable[dict], voxel_size: float = 0.1
) -> dict[str, list[dict]]:
    return group_by(
        points, lambda point: "_".join(map(str, get_voxel_index(point, voxel_size)))
    )


def column_mean(rows: list[dict], column: str) -> float | None:
    values = [row[column] for row in rows if row.get(column) is not None]
    return fmean(values) if values else None


def voxel_table(records: Iterable[dict]) -> list[dict]:
    """Compute the eight per-voxel means from records with normalized color channels."""
    table = []
    for voxel_id, rows in group_by_voxel(
        row for row in records if all(row.get(axis) is not None for axis in "xyz")
    ).items():
        colors = [
            [row.get(f"{channel}_normalized") for channel in CHANNELS] for row in rows
        ]
        table.append(
            {
                "voxel_id": voxel_id,
                "mean_brightness": column_mean(
                    [{"b": fmean(rgb)} for rgb in colors if None not in rgb], "b"
                ),
            }
            | {f"mean_{name}": column_mean(rows, name) for name in FIELDS[:4]}
            | {
                f"mean_{channel}_norm": column_mean(rows, f"{channel}_normalized")
                for channel in CHANNELS
            }
        )
    return table


def enriched_records(lines: Iterable[dict]) -> list[dict]:
    records = []
    for line in (line for line in lines if line["json_text"].strip()):
        parsed = parse_json_object(line["json_text"])
        fields = {
            key: float(value)
            for key, value in (parsed or {}).items()
            if type(value) in (int, float) and math.isfinite(value)
        }
        label = (parsed or {}).get("brightness_class")
        label = label if isinstance(label, str) else None
        records.append(
            fields
            | {
                "line_id": line["line_id"],
                "malformed": parsed is None,
                "brightness_class": label,
            }
        )
    return records


def profile(records: list[dict]) -> dict:
    records_with_xyz = [record for record in records if record.keys() >= set("xyz")]
    result = {
        "loaded_rows": len(records),
        "malformed_rows": sum(record["malformed"] for record in records),
        "located_rows": len(records_with_xyz),
        "distance_count": sum("distance_from_origin" in record for record in records),
        "unique_voxels": len(group_by_voxel(records_with_xyz)),
    }
    for label, name in (
        ("distance", "distance_from_origin"),
        ("intensity", "intensity"),
    ):
        values = [record[name] for record in records if name in record]
        result |= {
            f"min_{label}": min(values, default=None),
            f"max_{label}": max(values, default=None),
        }
        result[f"avg_{label}"] = column_mean(records, name)
    return result


def parse_ply_header(data: bytes) -> tuple[str, list, bytes] | None:
    """Return the encoding, the elements as (name, count, properties) and the body, or None for an invalid header."""
    match = re.match(
        rb"ply\r?\n(.*?)^end_header\r?$\n?(.*)", data, re.DOTALL | re.MULTILINE
    )
    if not match:
        return None
    encoding, elements = None, []
    for keyword, *tokens in (line.split() for line in match[1].decode().splitlines()):
        if keyword == "format":
            encoding = tokens[0]
        elif keyword == "element":
            elements.append((tokens[0], int(tokens[1]), []))
        elif keyword == "property":
            if not set(tokens[:-1]) - {"list"} <= _CODES.keys():
                return None
            elements[-1][2].append(tokens)
    is_supported = encoding in ("ascii", "binary_little_endian", "binary_big_endian")
    return (
        (encoding, elements, match[2])
        if is_supported and any(name == "vertex" for name, _, _ in elements)
        else None
    )


def ply_vertices(data: bytes) -> list[dict] | None:
    if not (header := parse_ply_header(data)):
        return None
    encoding, elements, body = header
    lines, tokens, offset, vertices = body.splitlines()[::-1], [], 0, []

    def read_value(type_name: str):
        nonlocal offset
        code = (">" if "big" in encoding else "<") + _CODES[type_name]
        if encoding == "ascii":
            return struct.unpack(
                code,
                struct.pack(code, (float if code[1] in "fd" else int)(tokens.pop(0))),
            )[0]
        offset += struct.calcsize(code)
        return struct.unpack_from(code, body, offset - struct.calcsize(code))[0]

    try:
        for name, count, properties in elements:
            for _ in range(count):
                tokens = lines.pop().split() if encoding == "ascii" else []
                row = {
                    p[-1]: (
                        [read_value(p[2]) for _ in range(read_value(p[1]))]
                        if p[0] == "list"
                        else read_value(p[0])
                    )
                    for p in properties
                }
                vertices += [row] * (name == "vertex")
    except (IndexError, ValueError, struct.error):
        return None
    return vertices


def legend_classes(data: bytes) -> dict[int, str] | None:
    try:
        entries = [line.split() for line in re.split("[\r\n]", data.decode())]
        classes = {
            int(tokens[-1]): " ".join(tokens[:-1]) for tokens in entries if tokens[1:]
        }
    except ValueError:
        return None
    return (
        classes if all(-(2**63) <= class_id < 2**63 for class_id in classes) else None
    )


def scale_steps(data: bytes) -> list[dict] | None:
    try:
        steps = [
            step.attrib
            for child in ElementTree.fromstring(data)
            for step in child.iter("step")
        ]
        return [
            {name: int(step[name]) for name in "rgb"} | {"position": float(step["pos"])}
            for step in steps
        ]
    except (ElementTree.ParseError, KeyError, ValueError):
        return None


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def positions(points: list[dict]) -> tuple[list[list[dict]], np.ndarray]:
    """Group points by position and return the groups, ordered by lowest point id, with their distance matrix."""
    groups = list(
        group_by(
            once(points), lambda point: (point["x"], point["y"], point["z"])
        ).values()
    )
    return groups, distances(to_xyz_array(group[0] for group in groups))


def density_clusters(points: list[dict]) -> list[dict]:
    groups, dist_matrix = positions(points)
    is_core = (dist_matrix <= 0.25).sum(axis=1) >= 5
    labels = components((dist_matrix <= 0.25) & np.outer(is_core, is_core))
    result = []
    for index, group in enumerate(groups):
        core_dists = np.where(is_core, dist_matrix[index], np.inf)
        role = (
            "core"
            if is_core[index]
            else "border" if core_dists.min() <= 0.25 else "noise"
        )
        cluster_id = (
            None
            if role == "noise"
            else groups[labels[core_dists.argmin()]][0]["point_id"]
        )
        result += [
            {"point_id": point["point_id"], "role": role, "cluster_id": cluster_id}
            for point in group
        ]
    return result


def objects(points: list[dict]) -> list[dict]:
    candidates = []
    for classification, rows in group_by(
        once(points), lambda point: point["classification"]
    ).items():
        voxels = np.array([get_voxel_index(row, 0.25) for row in rows])
        labels = components(np.abs(voxels[:, None] - voxels).max(axis=2) <= 1)
        for root in np.unique(labels):
            members = [rows[index] for index in np.flatnonzero(labels == root)]
            candidates.append(
                {
                    "object_id": rows[root]["point_id"],
                    "classification": classification,
                    "points": len(members),
                }
                | {"voxels": len(group_by_voxel(members, 0.25))}
                | {
                    f"{agg.__name__}_{axis}": agg(row[axis] for row in members)
                    for agg in (min, max)
                    for axis in "xyz"
                }
                | {f"mean_{name}": column_mean(members, name) for name in FIELDS[:4]}
            )
    return [row for row in candidates if row["points"] >= 10]


def farthest_points(points: list[dict], picks: int = 32) -> list[dict]:
    result = []
    for frame_id, rows in group_by(
        once(points), lambda point: point["frame_id"]
    ).items():
        dist_matrix, selected, gaps = distances(to_xyz_array(rows)), [0], [None]
        while (
            len(selected) < picks
            and (min_dists := dist_matrix[selected].min(axis=0)).max() > 0
        ):
            selected.append(min_dists.argmax())
            gaps.append(float(min_dists.max()))
        result += [
            {name: rows[index][name] for name in ("frame_id", "point_id", *"xyz")}
            | {"pick_no": pick_no, "gap": gap}
            for pick_no, (index, gap) in enumerate(zip(selected, gaps), start=1)
            if frame_id is not None
        ]
    return result


def ground_planes(points: list[dict]) -> list[dict]:
    result = []
    for (tile_x, tile_y), rows in group_by(
        once(points), lambda p: (math.floor(p["x"] / 10), math.floor(p["y"] / 10))
    ).items():
        x, y, z = (to_xyz_array(rows) - [tile_x * 10 + 5, tile_y * 10 + 5, 0]).T
        design = np.column_stack([np.ones(len(z)), x, y])
        plane = np.array([sorted(z)[math.ceil(len(z) / 4) - 1], 0, 0])
        for threshold in (0.5, 0.4, 0.3, 0.2, 0.1):
            inliers = np.abs(z - design @ plane) <= threshold
            if (
                inliers.sum() >= 10
                and np.linalg.det(np.cov(x[inliers], y[inliers], bias=True)) >= 1e-6
            ):
                plane = np.linalg.lstsq(design[inliers], z[inliers])[0]
        result.append(
            {
                "tile_x": tile_x,
                "tile_y": tile_y,
                "points": len(z),
                "inliers": int((np.abs(z - design @ plane) <= 0.1).sum()),
            }
            | dict(zip(("centre_z", "slope_x", "slope_y"), plane.tolist()))
        )
    return [row for row in result if row["points"] >= 50]


def field_report(records: list[dict], expected_types: dict[str, str]) -> list[dict]:
    def infer_type(value) -> str:
        if type(value) is int and -(2**63) <= value < 2**63:
            return "bigint"
        return {bool: "boolean", list: "array", dict: "object", str: "string"}.get(
            type(value), "double"
        )

    def profile_field(name: str) -> dict:
        values = [record[name] for record in records if name in record]
        types = [infer_type(value) for value in values if value is not None]
        widened_types = set(types) - {"bigint"} if "double" in types else set(types)
        allowed_types = {
            "number": ("bigint", "double"),
            "string": ("string",),
            None: types,
        }[expected_types.get(name)]
        mistyped_count = sum(type_name not in allowed_types for type_name in types)
        status_checks = {
            "unexpected": name not in expected_types,
            "missing": not types,
            "mistyped": mistyped_count,
        }
        status_checks |= {"incomplete": len(types) < len(records), "ok": True}
        return {
            "field_name": name,
            "inferred_type": (
                "string" if len(widened_types) > 1 else min(widened_types, default=None)
            ),
            "absent_lines": len(records) - len(values),
            "null_lines": len(values) - len(types),
            "mistyped_lines": mistyped_count,
            "status": next(
                status for status, applies in status_checks.items() if applies
            ),
        }

    return [profile_field(name) for name in set(expected_types).union(*records)]
