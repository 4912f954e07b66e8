"""Synthetic edge-case rows and deliberately malformed files for tests.

Values are drawn from short lists to produce duplicate keys, ties and most combinations of edge cases.
"""

import gzip
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["A1", "a-1", "A12", "B1", "B2", " A1", "C 3", "", None, "\uff5e", "\U0001f41d"]
CONSTRUCTS = [
    "P{a}",
    "P{b}",
    "P{c}",
    'P{"q"}\t',
    "NOT_IN_FB",
    "not_in_fb",
    " ",
    "",
    None,
]
DOIS = [
    "10.0000/nq.1",
    "10.0000/nq.1",
    "10.0000/vx.2",
    "10x0000/vx-21",
    "10.0000/wm(21)4",
    "\uff5e",
    "\U0001f41d",
    "",
    None,
]
AREAS = ["Brain", "Brain", "Brain", "VNC", "Brain+VNC", "brain", None]
GENDERS = ["Female", "Male", "Male ", None]
SPECIMEN_VALUES = {
    "doi": DOIS,
    "publishing_name": NAMES,
    "ad": ["s1", "s2", "", None],
    "dbd": ["s1", "s3", None],
    "gender": GENDERS,
    "sample_id": ["1", "2", "3", "04", "", None],
    "age": ["3 days", "\t3 days", "NA", "a\rb", "", None],
    "published_externally": ["1", "1", "1", "10", "0", None],
    "effector": ["glow", "twice", " GLOW ", "a_flip_b", "FLIP", "blank", "", None],
    "line": [
        "GMR_A1",
        "JHS_K_1",
        "GMGMR_R_x",
        "JRC_JRC_B1",
        "GMR_a\u00a0b",
        "XY_1|2",
        "BJD_\u2003",
        "",
        None,
    ],
    "objective_name": ["lens", "lens 1.0", None],
    "mounting_protocol": [
        "resin",
        'gel "soft"',
        "a\tb",
        "a\r\nb",
        "back\\",
        " #",
        None,
    ],
}
TILES = [
    "ventral",
    "left_dorsal",
    "right_dorsal",
    None,
    None,
    "ventral_cord",
    "null",
    "nullpoint",
    "left_dorsal, right_dorsal",
    "",
]
MIDNIGHT = datetime(2024, 1, 1, tzinfo=timezone.utc)
TIMESTAMPS = [
    MIDNIGHT + timedelta(days=days, microseconds=micros)
    for days in (-19723, -40, -1, 0, 1)
    for micros in (-1, 0, 1)
]

_IMAGE = {
    "doi": "10.0000/nq.1",
    "published_externally": 1,
    "area": "Brain",
    "objective": "20x",
    "publishing_name": "A1",
}
_DOCUMENT = json.dumps(
    {
        "images": [
            _IMAGE
            | {
                "sampleId": 12345678901234567890123,
                "Age": "x",
                "tile": {"a": [1, None]},
            },
            {},
        ]
    }
)
CATALOGUES = {
    "plain.json": _DOCUMENT.encode(),
    "_hidden/é [1]+%20:.json.gz": gzip.compress(_DOCUMENT.encode()),
    f"{'图' * 30}.json": _DOCUMENT.encode(),
    f"_{'长' * 120}.json": _DOCUMENT.encode(),
    "stray.parquet": b"PAR1",
    "escapes.json": (
        b' {"images":\n[{"d\\u006fi": "\\ud83d\\udc1d\\n", "age": "", "line": "null", "ad": true, "ad": 2.5}]}\n'
    ),
    "many.json": json.dumps(
        {"images": [{"sampleId": n} for n in range(2100)]}
    ).encode(),
    "no_images.json": b'{"images": []}',
    "no_bytes.json": b"",
    "cut.json": _DOCUMENT[:-2].encode(),
    "cut.json.gz": gzip.compress(_DOCUMENT.encode())[:-4],
    "not_gzip.json.gz": _DOCUMENT.encode(),
    "trailing.json": _DOCUMENT.encode() + b" x",
    "twice.json": _DOCUMENT.encode() * 2,
    "two_with_comma.json": f"{_DOCUMENT},{_DOCUMENT}".encode(),
    "closes_early.json": _DOCUMENT.encode() + b'], "more": [1',
    "single_quotes.json": b"{'images': []}",
    "not_utf8.json": b'{"images": [{"doi": "\xff"}]}',
    "root_list.json": f"[{_DOCUMENT}]".encode(),
    "root_null.json": b"null",
    "root_text.json": json.dumps(_DOCUMENT).encode(),
    "upper_key.json": b'{"Images": [{}]}',
    "images_object.json": b'{"images": {"doi": "x"}}',
    "images_text.json": b'{"images": ""}',
    "number_element.json": b'{"images": [{"doi": "x"}, 1]}',
    "null_element.json": b'{"images": [{"doi": "x"}, null]}',
}
_HEADER = "doi,filename,publishing_name,ad,dbd,gender,area"
DELIMITED_FILES = [
    (
        "quoted.csv",
        "listing",
        f'\n{_HEADER}\r\n10.0000/nq.1,"a,\r\n\n""b""", A1 ,"NA",n/a,x"y,Brain\r\n\r\n10.0000/nq.1,short\n \n""',
    ),
    (
        ".padded *.csv",
        "listing",
        '\u00a0area ,extra,\tdoi,"gender",dbd,ad,publishing_name,filename\nVNC,,10.0000/vx.2,,,,A1,\\,1,2\n',
    ),
    (
        "long.csv",
        "listing",
        f'{_HEADER}\n10.0000/nq.1,"' + 'x""\n' * 30_000 + '",A1,,,Male,Brain',
    ),
    ("header_only.csv", "listing", _HEADER),
    ("upper_header.csv", "listing", f"{_HEADER.upper()}\n1,2,3,4,5,6,7\n"),
    ("no_text.csv", "listing", ""),
    (
        "more.tsv",
        "constructs",
        "DBD:construct\t#FL combination symbol\tAD:construct\nP{d}\tA1\tP{a}\n#N/A\t#B1\t\n\t\t\n",
    ),
    (
        "padded.tsv",
        "constructs",
        "#FL combination symbol \tAD:construct\tDBD:construct\nA1\ta\td\n",
    ),
    ("more_denied.tsv", "denylist", "Effector\nflip\n(\n \nNA"),
    ("notes.txt", "notes", "anything"),
]


def _images(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(70):
        specimen = {
            column: rng.choice(choices) for column, choices in SPECIMEN_VALUES.items()
        }
        specimen["slide_code"] = rng.choice(
            [f"s{rng.randrange(50)}"] * 8 + ["", None, "\uff5e", "\U0001f41d"]
        )
        for _ in range(rng.randrange(1, 22)):
            objective = rng.choice(["63x"] * 6 + ["20x", "20x", "20x/63x", "40x", None])
            row = {
                **specimen,
                "area": rng.choice(AREAS),
                "objective": objective,
                "tile": rng.choice(TILES),
            }
            if rng.random() < 0.15:
                column = rng.choice(list(SPECIMEN_VALUES))
                row[column] = rng.choice(SPECIMEN_VALUES[column])
            rows.append({**row, "captured_at": rng.choice([*TIMESTAMPS, None])})
    return [
        {**row, "seq": seq}
        for row, seq in zip(rows, rng.sample(range(-(10**12), 10**6), len(rows)))
    ]


def _generate_construct(rng: random.Random) -> dict:
    return {
        "symbol": rng.choice(NAMES),
        "ad_construct": rng.choice(CONSTRUCTS),
        "dbd_construct": rng.choice(CONSTRUCTS),
    }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate the edge-case rows to append, keyed by table name."""
    rng = random.Random(seed)
    current_images = _images(rng)
    filenames = [
        "Stack-1-Brain-63x_a",
        "Stack-2-VNC-20x_",
        "Stack-04-Brain+VNC-20x/63x_b",
        "Stack--VNC-20x_c",
        " Stack-1-a-b_",
        "",
        None,
    ]
    fixes = [
        {
            **_generate_construct(rng),
            "fix_id": -fix_id,
            "withdrawn": rng.random() < 0.2,
            "fixed_at": rng.choice(TIMESTAMPS),
        }
        for fix_id in range(40)
    ]
    doi_patterns = ["10.0000/nq.1", "vx.2|10.0000/wm(21)4|", "^$", "nothing", "(", None]
    return {
        "images": current_images,
        "images_prev": [
            {**row, "seq": seq}
            for seq, row in enumerate(
                rng.sample(current_images, 400) + _images(rng)[:200]
            )
        ],
        "image_files": [
            {**row, "filename": rng.choice(filenames)}
            for row in rng.sample(current_images, 150)
        ],
        "constructs": [_generate_construct(rng) for _ in range(14)],
        "construct_fixes": fixes + fixes[:5],
        "known_constructs": [
            {"entry_id": -n, "construct": name}
            for n, name in enumerate(CONSTRUCTS[1:] * 2, 1)
        ],
        "reporters": [
            {"reporter_code": code, "genotype": genotype}
            for code, genotype in [
                ("glow", "g"),
                ("glow", "g"),
                ("twice", "g2"),
                ("twice", "g1"),
                ("twice", None),
                ("blank", None),
            ]
        ],
        "denylist": [
            {"effector_pattern": pattern}
            for pattern in ("flip", "fl.p", "^$", "(", "  ", "it's")
        ],
        "run_requests": [
            {
                "request_id": request_id,
                "dataset": rng.choice(["a/b c", "é=%41", "007", "", "..", None]),
                "doi_pattern": rng.choice(doi_patterns),
                "batch_year": rng.choice(["2020", "2020", "", None]),
                "curator": rng.choice(["cur", None]),
                "requested_at": rng.choice(TIMESTAMPS[-6:]),
            }
            for request_id in range(24)
        ],
        "catalogue_files": [
            {"file_name": name, "file_bytes": content}
            for name, content in CATALOGUES.items()
        ],
        "delimited_files": [
            {"file_name": name, "kind": kind, "file_text": text}
            for name, kind, text in DELIMITED_FILES
        ],
    }


def write_edge_case_tables(data_dir: str, output_dir: Path, seed: int = 1) -> None:
    """Copy the tables from ``data_dir`` to ``output_dir``, appending the edge-case rows."""
    for name, extra_rows in generate_edge_case_rows(seed).items():
        source_table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(extra_rows, source_table.schema)]
            ),
            output_dir / f"{name}.parquet",
        )
