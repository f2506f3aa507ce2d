"""A small synthetic dataset of edge cases: ties, boundary values, nulls, sparse ids, hot keys and malformed files."""

import json
import math
import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scanmill.sources.dataset import SCHEMAS
from scanmill.sources.files import arrow_schema

FILE_NAMES = [
    "hot",
    "hot",
    "hot",
    "a",
    "a b",
    "a.b",
    "Z",
    "é",
    "～",
    "\U0001f697",
    "_x[1]",
    "Metadata",
    "my_metadata",
]
STRUCT_CODES = {
    "char": "b",
    "uchar": "B",
    "short": "h",
    "ushort": "H",
    "int": "i",
    "uint": "I",
    "float": "f",
    "double": "d",
}
BASE_POINT = {"x": 1, "y": 2, "z": 3, "intensity": 10, "classification": 1}


def make_message(without: str | None = None, **overrides) -> str:
    return json.dumps(
        {
            key: value
            for key, value in (BASE_POINT | overrides).items()
            if key != without
        }
    )


def make_message_with_members(members: str) -> str:
    return f"{make_message()[:-1]}, {members}}}"


MESSAGES_BY_REASON = {
    "valid": [
        make_message(),
        make_message(x=2000, y=-2000, z=500, intensity=65535, classification=9),
        make_message(z=-200, intensity=0, classification=0),
        make_message(
            sensor={
                "id": 7,
                "x": "far",
                "_clean_result": "inner",
                "_clean_reason": "inner",
            }
        ),
        *(
            make_message(x=value)
            for value in ("1.5", True, " 2 ", " 2\n", "+.5e1", "5.", -0.0, 1e-320)
        ),
        make_message(without="intensity"),
        *(
            make_message(classification=value)
            for value in (3.0, 9.9, -0.9, "3", " +03 ", True)
        ),
        make_message_with_members('"x": 9999, "x": 1'),
        make_message_with_members('"red": NaN, "green": -Infinity'),
        make_message_with_members('"unit": {"a": 1, "a": 2}, "": 0, "a\\" b": []'),
        make_message_with_members('"note": "-INF \\" }, +Infinity \\\\"'),
        make_message(_clean_result="dirty", _clean_reason="invalid_class"),
        make_message(
            _clean_result={"nested": [1, {"a": "],"}]},
            tail=[{"_clean_reason": None}],
            _clean_reason=None,
        ),
        make_message_with_members(
            '"\\u005fclean_result": 5, "_clean_result": [1, 2], "red": NaN'
        ),
        make_message(
            _message={"id": 5, "received_at": "now"}, note='"},', unreadable=1
        ),
        '{"_clean_reason" : "a, b" , ' + make_message()[1:],
        f" \t{json.dumps(BASE_POINT, indent=2)}\r\n",
        make_message(
            waveform=list(range(20_000)), _clean_result="dirty", text='"\\' * 20_000
        ),
        make_message().replace('"x"', '"\\u0078"'),
    ],
    "coord_out_of_bounds": [
        make_message(x=2000.001),
        make_message(z=-200.001),
        make_message(z=500.001),
        *(
            make_message(x=value)
            for value in (math.nan, math.inf, "NaN", "-nan", "Infinity", "-inf", 10**40)
        ),
        make_message(x=9999, intensity=-1, classification=12),
        make_message_with_members('"y": 1e999'),
    ],
    "intensity_out_of_range": [
        *(make_message(intensity=value) for value in (-1, 65535.5, 131071, math.nan)),
        make_message(intensity=-1, classification=12),
    ],
    "invalid_class": [
        make_message(without="classification"),
        *(make_message(classification=value) for value in (10, 31, -1, 1e12, 1e300)),
    ],
    "parse_error": [
        make_message(without="x"),
        make_message(without="x", X=1),
        *(
            make_message(x=value)
            for value in (
                None,
                "abc",
                "",
                [1],
                {"a": 1},
                "1d",
                "1f",
                "0x1p3",
                "1,5",
                "true",
            )
        ),
        make_message_with_members('"x": {"a": 1, "a": 2}'),
        make_message(intensity=None),
        *(
            make_message(classification=value)
            for value in (None, "3.0", "1e0", math.nan, math.inf)
        ),
        make_message(x=9999, classification="abc"),
        "{}",
        "{ }",
        '{"_clean_result": "clean"}',
    ],
    "json_parse_error": [
        None,
        "",
        " ",
        '{"x":1',
        "{'x':1}",
        *(
            make_message() + suffix
            for suffix in (
                "junk",
                "]",
                "]junk",
                "]}",
                ",",
                make_message(),
                "," + make_message(),
            )
        ),
        *(
            make_message_with_members(member)
            for member in (
                "",
                '"a": +INF',
                '"a": 01',
                '"a": "\t"',
                '"a": [tru]',
                '"a": nan',
            )
        ),
        f"[{make_message()}]",
        "5",
        "null",
        '""',
    ],
}


def make_ply_bytes(
    encoding: str,
    elements: dict[str, tuple[list[str], list[tuple]]],
    newline: str = "\n",
    note: str = "",
) -> bytes:
    """Build a PLY file. Each element has property declarations (e.g. ``float x``, ``list uchar int ids``) and rows."""
    lines = ["ply", f"format {encoding} 1.0", f"comment {note}"]
    body = b""
    for name, (declarations, rows) in elements.items():
        lines += [
            f"element {name} {len(rows)}",
            *(f"property {declaration}" for declaration in declarations),
        ]
        for row in rows:
            codes, values = "", []
            for types, value in zip(
                (declaration.split()[:-1] for declaration in declarations), row
            ):
                if types[0] == "list":
                    codes += STRUCT_CODES[types[1]] + STRUCT_CODES[types[2]] * len(
                        value
                    )
                    values += [len(value), *value]
                else:
                    codes += STRUCT_CODES[types[0]]
                    values.append(value)
            if encoding == "ascii":
                body += (" ".join(map(str, values)) + newline).encode()
            else:
                body += struct.pack(
                    (">" if "big" in encoding else "<") + codes, *values
                )
    return newline.join([*lines, "end_header", ""]).encode() + body


def upload_files() -> dict[str, bytes]:
    rng = random.Random(5)
    declarations = [
        "float x",
        "double y",
        "float z",
        "ushort intensity",
        "uchar classification",
        "uint pulse",
        "char tilt",
    ]
    declarations += ["uchar red", "uchar green", "uchar blue"]
    rows = [
        (
            rng.randint(-40, 40) / 100,
            rng.random(),
            rng.choice([0.1, 0.25, math.nan]),
            65535,
            n % 12,
            2**32 - 1 - n,
            -n % 9 - 8,
            255,
            n,
            0,
        )
        for n in range(150)
    ]
    vertex_only = {"vertex": (declarations, rows)}
    faces = (["list uchar int corners"], [([1, 2, 3],), ([],), ([4, 5, 6, 7],)] * 20)
    vertices_with_lists = (
        ["list ushort short echoes", *declarations],
        [(list(range(-1, n % 4 * n // 3)), *row) for n, row in enumerate(rows)],
    )
    files = {}
    for encoding in ("ascii", "binary_little_endian", "binary_big_endian"):
        mesh_ply = make_ply_bytes(
            encoding, {"edge": faces, "vertex": vertices_with_lists, "face": faces}
        )
        files |= {
            f"{encoding}/plain.ply": make_ply_bytes(encoding, vertex_only),
            f"{encoding}/_hidden/.crlf [1] ü%20{{a}}.v2.ply": make_ply_bytes(
                encoding, vertex_only, "\r\n", "element vertex 5"
            ),
            f"{encoding}/mesh.ply": mesh_ply,
            f"{encoding}/cut_mesh.ply": mesh_ply[: len(mesh_ply) * 3 // 4],
            f"{encoding}/cut.ply": make_ply_bytes(encoding, vertex_only)[:-20],
            f"{encoding}/none.ply": make_ply_bytes(
                encoding, {"vertex": (vertices_with_lists[0], [])}
            ),
            f"{encoding}/faces_only.ply": make_ply_bytes(encoding, {"face": faces}),
        }
    ascii_ply = files["ascii/plain.ply"]
    offset_vertices = (
        ["double x", "double y", "double z", "float reflectance", "float label"],
        [(4e5 + n, 5e6, 41, n * 9e3, n + 0.5) for n in range(12)],
    )
    return files | {
        "words.ply": ascii_ply[:-300] + ascii_ply[-300:].replace(b"65535", b"lost", 1),
        "overflow.ply": ascii_ply.replace(b"65535", b"65536", 1),
        "signed.ply": ascii_ply.replace(b" 65535", b"\t +65535").rstrip(),
        "half.ply": ascii_ply.replace(b"float x", b"half x"),
        "unended.ply": ascii_ply.replace(b"end_header\n", b""),
        "nameless.ply": ascii_ply[4:],
        "empty.ply": b"",
        "both_metadata.ply": ascii_ply,
        "metadata/kept.ply": make_ply_bytes(
            "ascii", {"vertex": (declarations, [(77, *row[1:]) for row in rows[:9]])}
        ),
        "wordy_faces.ply": files["ascii/mesh.ply"][:-2] + b"seven\n",
        "short_faces.ply": files["ascii/mesh.ply"][:-3],
        "folder.ply/inner.ply": ascii_ply,
        "flat.ply": make_ply_bytes(
            "ascii",
            {"vertex": (["float x", "float y", "int classification"], [(1, 2, 3)])},
        ),
        "bare.ply": make_ply_bytes(
            "ascii",
            {
                "vertex": (
                    ["float x", "float y", "float z", "float classification"],
                    [(1, 2, 3, -0.9)],
                )
            },
        ),
        "national.ply": make_ply_bytes(
            "ascii", {"vertex": offset_vertices}, note="origin 400000 5e6 40.0"
        ),
        "UPPER.PLY": ascii_ply,
        "both.txt": "Ground 1\r\n Road \t marking 2\r\rorphan\nRoad 001\nvoid -1\n路肩　石 +3".encode(),
        "_empty.txt": b"",
        "long.txt": "".join(
            f"name {line} {line % 70}\n" for line in range(300)
        ).encode(),
        "words.txt": b"Road 1\nTree three\n",
        "huge_id.txt": b"Road 9223372036854775808\n",
        "latin.txt": "Böschung 4\n".encode("latin-1"),
        "scale.xml": b"""<s><step r="1" g="2" b="3" pos="0.5"/><!-- <step/> --><Step/>
            <a><step pos='2.5e-1' b='9' g='-8' r=' 7 '>
            <step r="1" g="2" b="3" pos="0.5"/></step></a><step xmlns="urn:other"/></s>""",
        "root.xml": b'<step r="1" g="2" b="3" pos="0.5"/>',
        "cut.xml": b'<s><step r="1" g="2" b="3" pos="0.5"/>',
        "fraction.xml": b'<s><step r="1" g="2" b="3" pos="0.5"/><step r="8.5" g="2" b="3" pos="1"/></s>',
        "unplaced.xml": b'<s><step r="1" g="2" b="3"/></s>',
        "empty.xml": b"",
        "notes.log": b"Road 1",
    }


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 11) -> str:
    rng = random.Random(seed)

    def maybe_replace(default, *alternatives, probability=0.03):
        return rng.choice(alternatives) if rng.random() < probability else default

    def random_arrival_time() -> datetime:
        return datetime(2025, 3, 6) + timedelta(
            days=rng.choice([-9, -2, -1, 0, 0, 2, 3]),
            seconds=rng.choice([-1, 0, 60, 61, 9000]),
        )

    def random_event_time(received_at: datetime) -> datetime | None:
        delay = timedelta(
            seconds=rng.choice(
                [0, 0, 1e-6, -1e-6, 60, 60.000001, 1800, 172800, 172800.000001]
            )
        )
        return maybe_replace(
            received_at - delay,
            None,
            datetime(1969, 12, 31, 23, 59, 59, 1),
            probability=0.1,
        )

    def random_position(extent: int = 16) -> dict:
        return {
            axis: maybe_replace(
                rng.randint(-extent, extent) / 16,
                None,
                math.nan,
                math.inf,
                probability=0.01,
            )
            for axis in "xyz"
        }

    points = []
    ids = {
        *range(-300, 300),
        *range(65_300, 65_900),
        *(rng.randint(-(2**62), 2**62) for _ in range(900)),
    }
    for point_id in sorted(ids):
        frame_id = maybe_replace(
            rng.choice([1, 1, rng.randint(-3, 30), rng.randint(-3, 30)]), None, 2**50
        )
        received_at = maybe_replace(
            datetime(2025, 3, 3 + (frame_id or 0) % 6),
            random_arrival_time(),
            probability=0.3,
        )
        position = maybe_replace(
            random_position(),
            {"x": -0.0, "y": 0.0, "z": 0.0},
            {"x": 0.0, "y": 0.0, "z": 0.0},
            random_position(60),
            probability=0.3,
        )
        points += [
            {
                "point_id": point_id,
                "source_file": rng.choice(FILE_NAMES),
                "frame_id": frame_id,
                "ts": random_event_time(received_at),
            }
            | {
                "vehicle_id": maybe_replace(rng.randint(1, 6), None),
                "received_at": received_at,
            }
            | maybe_replace(
                position,
                {"x": 2000.0, "y": -2000.0, "z": 500.0},
                {"x": 0.15, "y": 0.35, "z": -200.001},
            )
            | {
                "intensity": maybe_replace(
                    float(rng.randint(0, 65535)),
                    None,
                    0.0,
                    65535.0,
                    65535.5,
                    math.nan,
                    32767.5,
                )
            }
            | {
                "classification": maybe_replace(
                    rng.choice([0, 1, 4, 4, 5, 9]), None, -1, 10
                )
            }
            | {
                channel: maybe_replace(rng.choice([0, 85, 170, 255]), None, 256)
                for channel in ("red", "green", "blue")
            }
        ] * maybe_replace(1, 2, 3, 30)
    points += [
        point | {"source_file": "copies", "point_id": 7**20} for point in points[:1]
    ] * 300
    rng.shuffle(points)

    headers = [
        {
            "header_id": header_id,
            "frame_id": maybe_replace(rng.randint(0, 150), 1, probability=0.2),
            "source_file": rng.choice(FILE_NAMES[:5]),
        }
        | {
            "vehicle_id": maybe_replace(rng.randint(1, 2), None),
            "frame_no": maybe_replace(
                rng.randint(-5, 40), None, 2**20, 2**45, probability=0.1
            ),
        }
        | {
            "received_at": (received_at := random_arrival_time()),
            "captured_at": random_event_time(received_at),
        }
        | {
            "declared_points": maybe_replace(rng.randint(15, 35), None),
            "pose": maybe_replace(
                random_position(maybe_replace(60, 2000)) | {"yaw": 0.5}, None
            ),
        }
        for header_id in rng.sample(range(1000), 500)
    ]
    regions = [
        {
            "region_id": region_id,
            "shape": maybe_replace(
                rng.choice(["box", "sphere", "polygon"]), None, "Box"
            ),
        }
        | {
            "box_min": maybe_replace(
                {"x": -0.5, "y": -1e300, "z": 0.0},
                None,
                random_position(),
                probability=0.5,
            ),
            "box_max": random_position(),
        }
        | {
            "centre": random_position(),
            "radius": rng.choice([0.0, 0.25, 0.5, 0.5, -0.5, None, math.inf]),
        }
        | {
            "outline": maybe_replace(
                [
                    maybe_replace(random_position(40), None)
                    for _ in range(rng.randint(2, 9))
                ],
                None,
                [],
            )
        }
        for region_id in range(60)
    ]
    lines = [
        json.dumps(
            random_position()
            | {
                "intensity": maybe_replace(rng.randint(0, 99), "5", True, None),
                "distance_from_origin": rng.choice([4.9, 5, 100, 101, None]),
            }
            | {
                f"{channel}_normalized": maybe_replace(rng.random(), None, "NaN", [1])
                for channel in ("red", "green", "blue")
            }
            | {
                "brightness_class": rng.choice(
                    ["dark", "Dark", "", 'a" b', None, 5, {"a": 1}]
                )
            }
        )
        for _ in range(300)
    ]
    payloads = [
        payload for group in MESSAGES_BY_REASON.values() for payload in group
    ] * 2
    lines += [
        make_message(x=1e15),
        *(
            payload
            for payload in payloads
            if payload is not None and str(10**40) not in payload
        ),
    ]
    return _write_tables(
        output_dir,
        lidar_points=points,
        frame_headers=headers,
        crop_regions=regions,
        raw_messages=[
            {"message_id": -n, "received_at": random_arrival_time(), "payload": text}
            for n, text in enumerate(payloads)
        ],
        enriched_lines=[
            {"line_id": n, "json_text": text} for n, text in enumerate(lines)
        ],
        upload_files=[
            {
                "file_path": path,
                "modified_at": random_arrival_time(),
                "file_bytes": data,
            }
            for path, data in upload_files().items()
        ],
        vehicles=[
            {
                "vehicle_id": n,
                "fleet": fleet,
                "sensor_model": model,
                "max_range": max_range,
            }
            for n, (fleet, model, max_range) in enumerate(
                zip("aaAb", "mmMm", [9.0, 2.0, math.nan, None])
            )
        ]
        + [{"vehicle_id": 4}],
        class_legend=[
            {"class_id": n, "class_name": f"class {n}"} for n in (0, 1, 5, 2**40)
        ],
        color_steps=[
            {"r": n, "g": n * n, "b": 7, "position": pos}
            for n, pos in enumerate([0.5, 0.1, 0.5, math.nan, 1.5, 0.501])
        ],
    )


def write_empty_dataset(output_dir: Path) -> str:
    return _write_tables(output_dir)


def _write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
