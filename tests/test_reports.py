"""Tests for the report queries, using small synthetic inputs and hand-computed expected results."""

import math
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.tables import (
    CONSTRUCT_SCHEMA,
    FIX_SCHEMA,
    IMAGE_SCHEMA,
    DEFAULT_IMAGE,
    REQUEST_SCHEMA,
    make_tile_overrides,
)
from tilewright.queries import audit, constructs, lines, snapshots, summaries

SCHEMAS = {
    "reporters": "reporter_code string, genotype string",
    "denylist": "effector_pattern string",
    "constructs": CONSTRUCT_SCHEMA,
    "construct_fixes": FIX_SCHEMA,
    "run_requests": REQUEST_SCHEMA,
}
UNPUBLISHED = {"published_externally": None}


def make_timestamp(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


def make_column_overrides(column: str, *values) -> list[dict]:
    return [{column: value} for value in values]


def make_requests(*patterns: str | None) -> list[tuple]:
    return [
        (number, f"set{number}", pattern, "2025", None, make_timestamp(1))
        for number, pattern in enumerate(patterns, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables. Image rows are overrides of ``DEFAULT_IMAGE``."""

    def run_query(query, **tables: list) -> Counter:
        for name, records in tables.items():
            schema = to_arrow_schema(
                StructType.fromDDL(SCHEMAS.get(name, IMAGE_SCHEMA))
            )
            if name in SCHEMAS:
                input_rows = [dict(zip(schema.names, record)) for record in records]
            else:
                input_rows = [
                    {"seq": seq, **DEFAULT_IMAGE, **overrides}
                    for seq, overrides in enumerate(records)
                ]
            pq.write_table(
                pa.Table.from_pylist(input_rows, schema), tmp_path / f"{name}.parquet"
            )
        result_rows = query(spark, str(tmp_path)).toArrow().to_pylist()
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row.values())
            for row in result_rows
        )

    return run_query


def test_vocabulary_violations(report):
    images = [
        {},
        {"gender": None, "area": "brain"},
        *make_column_overrides("gender", "", None, "Male "),
    ]
    assert report(
        audit.vocabulary_violations,
        images=images,
        image_files=make_column_overrides("area", "VNC", None),
    ) == {
        ("images", "gender", None, 2, 1): 1,
        ("images", "gender", "", 1, 2): 1,
        ("images", "gender", "Male ", 1, 4): 1,
        ("images", "area", "brain", 1, 1): 1,
        ("image_files", "area", None, 1, 1): 1,
    }


def test_selection_funnel(report):
    *first_tiles, last_tile = make_tile_overrides("split")
    early_stage_images = [
        {"doi": None, **UNPUBLISHED},
        {"effector": "flip", **UNPUBLISHED},
        {"effector": "a flip"},
        {"objective": "20x/63x"},
    ]
    images = [
        *early_stage_images,
        {"objective": "40x"},
        *make_tile_overrides(None),
        *make_tile_overrides("whole"),
        *first_tiles,
        last_tile | {"doi": "e"},
    ]
    outcomes = dict(
        unpublished=1,
        denylisted=1,
        kept_20x=1,
        unrouted=1,
        no_slide=4,
        kept_63x=4,
        incomplete=3,
    )
    assert report(
        audit.selection_funnel, images=images, denylist=[("fl.p",), (" ",), ("(",)]
    ) == Counter(
        [
            (None, "no_doi", 1),
            ("e", "incomplete", 1),
            *(("d.1", *outcome) for outcome in outcomes.items()),
        ]
    )


def test_unrouted_images(report):
    vnc_images = [
        {"area": "VNC", "objective": "63x", "slide_code": slide}
        for slide in ("a", "a", "b", "c", None)
    ]
    images = [
        *vnc_images,
        {"slide_code": "a", "doi": "e"},
        {"slide_code": "b", **UNPUBLISHED},
        {"area": None},
    ]
    expected = [("d.1", "VNC", "63x", 5, 3, 2), ("d.1", None, "20x", 1, 1, 1)]
    assert report(audit.unrouted_images, images=images) == Counter(expected)


def test_preferred_vnc_images(report):
    overrides = make_column_overrides("objective", "63x", "63x", "120x", None)
    overrides += [{"objective": "99x", **UNPUBLISHED}, {"publishing_name": None}]
    assert report(
        audit.preferred_vnc_images,
        images=[{"area": "VNC", **override} for override in overrides],
    ) == Counter(
        [
            ("A1", "s1", 1, "63x", "1", "whole", 3),
            (None, "s1", 5, "20x", "1", "whole", 1),
        ]
    )


def test_incomplete_tile_sets(report):
    images = [
        *make_tile_overrides("a", ["ventral_cord"], publishing_name=None),
        *make_tile_overrides("a", [None, "null"]),
        *make_tile_overrides("whole"),
    ]
    assert report(audit.incomplete_tile_sets, images=images) == {
        ("a", None, "left_dorsal, right_dorsal", 3, 2): 1
    }


def test_slide_attribute_conflicts(report):
    images = [
        *make_column_overrides("age", None, "a", "a", None),
        {"age": "b", "gender": "Male"},
        {"slide_code": None, "ad": "x"},
    ]
    expected = [("s1", "age", 3, None, 3), ("s1", "gender", 2, "Female", 1)]
    assert report(audit.slide_attribute_conflicts, images=images) == Counter(expected)


def test_missing_value_profile(report):
    images = make_column_overrides("age", None, "", "NA", "na", "é😀\t", " a")
    profile = report(audit.missing_value_profile, images=images, images_prev=[])
    assert len(profile) == 32
    assert {
        ("images", "age", 6, 1, 1, 1, 2, 5, 3),
        ("images_prev", "age", 0, 0, 0, 0, 0, 0, None),
    } <= set(profile)


def test_missing_construct_worklist(report):
    construct_rows = [
        ("a", "", "x"),
        ("b", None, "NOT_IN_FB"),
        ("d", "x", None),
        ("ok", "x", "x"),
    ]
    construct_rows += [("s", "x", ""), ("s", "", "x")]
    images = [
        *make_column_overrides("publishing_name", "a", "b", "d", "s", "ok", "z", None),
        {"publishing_name": "z", "doi": "e"},
    ]
    assert report(
        audit.missing_construct_worklist, images=images, constructs=construct_rows
    ) == Counter(
        [
            ("z", "no_row", 2, 2, 1),
            ("a", "ad", 1, 1, 2),
            ("b", "both", 1, 1, 3),
            ("d", "dbd", 1, 1, 4),
        ]
        + [("s", "split", 1, 1, 5)]
    )


def test_lookup_key_conflicts(report):
    reporters = [
        ("glow", "g"),
        ("glow", "g"),
        ("glow", None),
        ("unused", "g"),
        ("unused", "g"),
        ("once", "g"),
    ]
    construct_rows = [(None, "a", None), (None, None, "a")]
    images = make_column_overrides("publishing_name", None, "A1")
    assert report(
        audit.lookup_key_conflicts,
        images=images,
        reporters=reporters,
        constructs=construct_rows,
    ) == Counter(
        [
            ("reporters", "glow", 3, 2, 2, 4),
            ("reporters", "unused", 2, 1, 0, 0),
            ("constructs", None, 2, 2, 1, 1),
        ]
    )


def test_unmapped_effectors(report):
    images = make_column_overrides(
        "effector", "glow", " GLOW", " GLOW", "blank", "flip", "É", None
    )
    reporters = [("glow", "g"), ("Glow ", "g"), ("blank", None), ("é", "g")]
    assert report(
        audit.unmapped_effectors,
        images=images,
        reporters=reporters,
        denylist=[("flip",)],
    ) == Counter(
        [
            (" GLOW", "no_row", 2, "Glow "),
            ("blank", "no_genotype", 1, None),
            ("É", "no_row", 1, None),
        ]
    )


def test_denylist_impact(report):
    images = [
        *make_column_overrides("effector", "flip", "flop", None),
        {"effector": "flop", **UNPUBLISHED},
    ]
    denylist = [(entry,) for entry in ("flip", "flip", "fl.p", "dead", "(", " ", None)]
    expected = [("flip", 1, 1, 1, 0), ("fl.p", 2, 3, 2, 2), ("dead", 0, 0, 0, 0)]
    assert report(audit.denylist_impact, images=images, denylist=denylist) == Counter(
        expected
    )


def test_construct_history(report):
    fixes = [
        (3, "A", "b", None, False, make_timestamp(2)),
        (2, "A", "a", None, True, make_timestamp(2)),
        (9, "A", "a", None, False, make_timestamp(1)),
    ]
    noop_fixes = [
        fixes[0],
        (4, "A", "b", None, False, make_timestamp(3)),
        (5, None, "a", "d", False, make_timestamp(1)),
    ]
    assert report(constructs.construct_history, construct_fixes=fixes + noop_fixes) == {
        ("A", 1, 9, "a", None, False, make_timestamp(1), make_timestamp(2)): 1,
        ("A", 2, 2, "a", None, True, make_timestamp(2), make_timestamp(2)): 1,
        ("A", 3, 3, "b", None, False, make_timestamp(2), None): 1,
    }


def test_catalogue_growth(report):
    captures = [
        ("a", make_timestamp(5)),
        ("a", make_timestamp(1, 31, 23)),
        ("b", make_timestamp(3)),
        ("c", make_timestamp(3)),
        ("d", None),
        (None, make_timestamp(9)),
    ]
    images = [
        {"slide_code": slide, "captured_at": timestamp} for slide, timestamp in captures
    ]
    assert report(summaries.catalogue_growth, images=images) == Counter(
        [
            ("d.1", date(2025, 1, 1), 1, 1),
            ("d.1", date(2025, 2, 1), 0, 1),
            ("d.1", date(2025, 3, 1), 2, 3),
        ]
    )


def test_protocol_rules(report):
    doi_ages = (
        [("d", "old")] * 5 + [("d", "young")] + [("e", "old")] * 2 + [("e", None)] * 2
    )
    null_fields = {"effector": None, "mounting_protocol": None, "gender": None}
    images = [
        {"slide_code": str(n), "doi": doi, "age": age, **null_fields}
        for n, (doi, age) in enumerate(doi_ages)
    ]
    assert report(summaries.protocol_rules, images=[*images, {"slide_code": "0"}]) == {
        (
            "d",
            None,
            None,
            None,
            None,
            "age",
            "old",
            5,
            round(5 / 6, 9),
            round(5 / 6 / 0.7, 9),
        ): 1
    }


def test_unusual_metadata_scores(report):
    images = [
        {},
        {},
        {"age": None},
        {"gender": "Male", "area": "VNC", "age": None},
        {"doi": "e"},
        {"doi": None},
    ]
    low_score = round(math.log(4 / 3 * 4 / 3 * 2), 9)
    high_score = round(math.log(4 * 4 * 2), 9)
    assert report(summaries.unusual_metadata_scores, images=images) == Counter(
        [
            (0, low_score, "age"),
            (1, low_score, "age"),
            (2, low_score, "age"),
            (3, high_score, "gender"),
            (4, 0, "gender"),
        ]
    )


def test_line_coverage(report):
    images = [
        {},
        {},
        {"area": "VNC", "gender": "Male"},
        *make_tile_overrides("t"),
        *make_tile_overrides("u", [None]),
        {"publishing_name": "B1"},
    ]
    expected = [("A1", 3, 1, 1, 2, 1, True), ("B1", 1, 1, 0, 0, 0, False)]
    assert report(summaries.line_coverage, images=images) == Counter(expected)


def test_top_lines_per_publication(report):
    images = [
        *make_column_overrides("publishing_name", *"gfeedcbaa"),
        {"publishing_name": "g", "slide_code": "s2"},
    ]
    ranked_lines = [
        ("g", 2, 2, 0.2),
        ("a", 1, 2, 0.2),
        ("e", 1, 2, 0.2),
        ("b", 1, 1, 0.1),
        ("c", 1, 1, 0.1),
    ]
    expected = (("d.1", rank, *line) for rank, line in enumerate(ranked_lines, 1))
    assert report(summaries.top_lines_per_publication, images=images) == Counter(
        expected
    )


def test_publication_overlap(report):
    records = [
        ("a", "x", "1"),
        ("a", "x", "1"),
        ("a", "y", "2"),
        ("b", "x", "3"),
        ("b", "z", None),
        ("c", None, "2"),
    ]
    images = [
        dict(zip(("doi", "publishing_name", "sample_id"), row)) for row in records
    ] + [{"doi": "d", **UNPUBLISHED}]
    expected = [("a", "b", 1, 0, round(1 / 3, 9)), ("a", "c", 0, 1, 0)]
    assert report(summaries.publication_overlap, images=images) == Counter(expected)


def test_snapshot_field_changes(report):
    current = [
        {"tile": None, "age": None},
        {"tile": None, "ad": "later"},
        {"sample_id": None, "ad": "x"},
        {"area": "VNC"},
    ]
    actual = report(
        snapshots.snapshot_field_changes,
        images=current,
        images_prev=[{"tile": None}, {"sample_id": None}],
    )
    assert actual == {("1", "Brain", "20x", None, "age", "3 days", None): 1}


def test_unknown_line_prefixes(report):
    images = make_column_overrides(
        "line", "gmr_b_1", "gmr_a", "gmr_a", "bare", "x_JHS_1", None
    )
    assert report(lines.unknown_line_prefixes, images=images) == Counter(
        [("gmr_", 2, 3, "gmr_a"), ("", 1, 1, "bare")]
    )
