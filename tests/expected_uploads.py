"""Expected outputs of the upload jobs for a set of files, given as a mapping from path to content."""

import re
from collections.abc import Callable

from tests import brute_force
from tests.brute_force import CHANNELS, FIELDS

_STANDARD_FIELDS = (*FIELDS, *CHANNELS)
_FILE_TYPES = {
    ".ply": ("cloud", ".parquet", brute_force.ply_vertices),
    ".txt": ("legend", "_metadata.parquet", brute_force.legend_classes),
    ".xml": ("scale", "_colorscale.parquet", brute_force.scale_steps),
}


def _parse_files(files: dict[str, bytes], extension: str) -> dict:
    return {
        path: _FILE_TYPES[extension][2](data)
        for path, data in files.items()
        if path.endswith(extension)
    }


def _paths(path: str) -> dict:
    return {"file_path": path, "output_path": path[:-4] + _FILE_TYPES[path[-4:]][1]}


def report(files: dict[str, bytes]) -> list[dict]:
    clouds = list(_parse_files(files, ".ply").values())
    return [
        _paths(path)
        | {
            "kind": kind,
            "size_bytes": len(files[path]),
            "converted": rows is not None,
            "rows_written": len(rows or []),
        }
        | {"all_clouds_converted": bool(clouds) and None not in clouds}
        for extension, (kind, _, _) in _FILE_TYPES.items()
        for path, rows in _parse_files(files, extension).items()
    ]


def vertices(files: dict[str, bytes]) -> list[dict]:
    result = []
    for path, rows in _parse_files(files, ".ply").items():
        for vertex_no, row in enumerate(rows or []):
            extra_fields = {
                name: float(value)
                for name, value in row.items()
                if not isinstance(value, list)
            }
            standard_fields = {
                name: extra_fields.pop(name, None) for name in _STANDARD_FIELDS
            }
            result.append(
                {
                    "file_path": path,
                    "vertex_no": vertex_no,
                    "other_names": list(extra_fields),
                    "other_values": list(extra_fields.values()),
                }
                | standard_fields
            )
    return result


def legends(files: dict[str, bytes]) -> list[dict]:
    return [
        _paths(path) | {"class_id": class_id, "class_name": name}
        for path, classes in _parse_files(files, ".txt").items()
        for class_id, name in (classes or {}).items()
    ]


def color_scales(files: dict[str, bytes]) -> list[dict]:
    return [
        _paths(path) | step | {"step_no": step_no}
        for path, steps in _parse_files(files, ".xml").items()
        for step_no, step in enumerate(steps or [])
    ]


def catalog(files: dict[str, bytes]) -> list[dict]:
    result = []
    for path in _parse_files(files, ".ply"):
        header, header_values = brute_force.parse_ply_header(files[path]), [None] * 4
        if header:
            count, names = next(
                (count, [p[-1] for p in properties])
                for name, count, properties in header[1]
                if name == "vertex"
            )
            missing = [
                name for name in ("x", "y", "z", "classification") if name not in names
            ]
            header_values = [header[0], count, ",".join(names), ",".join(missing)]
        result.append(
            {
                "file_path": path,
                "size_bytes": len(files[path]),
                "header_ok": bool(header),
            }
            | dict(
                zip(
                    (
                        "encoding",
                        "declared_vertices",
                        "property_names",
                        "missing_fields",
                    ),
                    header_values,
                )
            )
        )
    return result


def remapped_points(files: dict[str, bytes]) -> list[dict]:
    result = []
    for path, rows in _parse_files(files, ".ply").items():
        if rows is None:
            continue
        origin = re.search(rb"\ncomment origin (\S+) (\S+) (\S+)", files[path])
        offsets = dict(zip("xyz", map(float, origin.groups()))) if origin else {}
        remapped = [
            {
                new: row[old]
                for new, old in (
                    ("intensity", "reflectance"),
                    ("classification", "label"),
                )
                if old in row
            }
            | {
                name: value - offsets[name] if name in offsets else value
                for name, value in row.items()
            }
            for row in rows
        ]
        counts = {
            "clean_as_is": len(brute_force.valid(rows)),
            "clean_remapped": len(brute_force.valid(remapped)),
        }
        result.append(
            {"file_path": path, "has_origin": bool(origin), "vertices": len(rows)}
            | counts
        )
    return result


def file_features(
    files: dict[str, bytes], get_run_no: Callable[[str], int]
) -> list[dict]:
    result = []
    for path, rows in _parse_files(files, ".ply").items():
        valid_rows = brute_force.valid(rows or [])
        heights = [float(row["z"]) for row in valid_rows]
        result.append(
            {
                "file_path": path,
                "run_no": get_run_no(path),
                "converted": rows is not None,
                "vertices": len(rows or []),
            }
            | {
                "clean_points": len(valid_rows),
                "voxels": len(brute_force.group_by_voxel(valid_rows)),
            }
            | {"min_z": min(heights, default=None), "max_z": max(heights, default=None)}
        )
    return result


def voxel_table(
    files: dict[str, bytes], max_rows_per_file: int = 500_000
) -> list[dict]:
    return brute_force.voxel_table(
        row
        | {
            f"{channel}_normalized": row[channel] / 255
            for channel in CHANNELS
            if channel in row
        }
        for path, rows in _parse_files(files, ".ply").items()
        if not re.search("(metadata|colorscale)[^/]*$", path)
        for row in brute_force.valid((rows or [])[:max_rows_per_file])
    )
