"""Test the business rules of both curation jobs against hand-computed results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.tables import (
    CONSTRUCT_SCHEMA,
    FULL_TILE_SET,
    images,
    listing,
    make_lookups,
    create_df,
    make_tile_overrides,
)
from tilewright.functions import naming
from tilewright.operators.ordering import number_sections
from tilewright.plans.curation import (
    Lookups,
    Selection,
    annotate,
    curate,
    select_publications,
    term_warnings,
)
from tilewright.plans.legacy import curate_listing, find_unrecognised
from tilewright.sources.scratch import tabulate

COMBINED_TILE_NAMES = "ventral, left_dorsal, right_dorsal"

# Case name -> (overrides for each input image, expected tile or tile list of each output record).
SELECTION_CASES = {
    "plain": ([{}], ["whole"]),
    "second_doi": ([{"doi": "d.2"}], ["whole"]),
    "dot_matches_anything": ([{"doi": "dx2"}], ["whole"]),
    "longer_doi": ([{"doi": "d.10"}], ["whole"]),
    "other_doi": ([{"doi": "d.3"}, {"doi": "D.1"}, {"doi": None}], []),
    "flag_holds_one": ([{"published_externally": "10"}], ["whole"]),
    "unpublished": (
        [{"published_externally": "0"}, {"published_externally": None}],
        [],
    ),
    "denylisted": ([{"effector": "flip"}, {"effector": "a_flip_b"}], []),
    "denylist_minds_case": ([{"effector": "FLIP"}], ["whole"]),
    "null_effector": ([{"effector": None}], ["whole"]),
    "unrouted": (
        [
            {"objective": "40x"},
            {"area": "VNC", "objective": "63x"},
            {"area": None},
            {"objective": None},
        ],
        [],
    ),
    "two_branches": ([{"area": "Brain+VNC"}], ["whole", "whole"]),
    "repeated_overview": ([{}, {}], ["whole", "whole"]),
    "overview_without_tile": ([{"tile": None}], ["null"]),
    "complete": (make_tile_overrides("t1"), [COMBINED_TILE_NAMES]),
    "leading_null": (
        make_tile_overrides("t2", [None, "ventral", "left_dorsal", "right_dorsal"]),
        [f"null, {COMBINED_TILE_NAMES}"],
    ),
    "not_stitched": (
        make_tile_overrides("t3", ["ventral", "left_dorsal", "right_dorsal"]),
        [],
    ),
    "tile_by_substring": (
        make_tile_overrides("t4", ["ventral_cord", *FULL_TILE_SET[1:]]),
        ["ventral_cord, left_dorsal, right_dorsal"],
    ),
    "null_inside_a_tile": (
        make_tile_overrides("t5", [*FULL_TILE_SET, "nullpoint"]),
        [f"{COMBINED_TILE_NAMES}point"],
    ),
    "no_slide": (make_tile_overrides(None), []),
    "repeated_tile": (
        make_tile_overrides("t6") + make_tile_overrides("t6", ["ventral"], doi="d.2"),
        [COMBINED_TILE_NAMES],
    ),
    "tiles_disagree": (
        make_tile_overrides("t7") + make_tile_overrides("t7", ["ventral"], age="old"),
        [f"{COMBINED_TILE_NAMES}, ventral"] * 2,
    ),
    "tile_unpublished": (
        make_tile_overrides("t8", FULL_TILE_SET[1:])
        + make_tile_overrides("t8", ["ventral"], published_externally=None),
        [],
    ),
    "tile_denylisted": (
        make_tile_overrides("t9", FULL_TILE_SET[1:])
        + make_tile_overrides("t9", ["ventral"], effector="flip"),
        [],
    ),
}

# Case name -> (overrides for the input image, expected subset of fields of each output record).
FIELD_CASES = {
    "cord": (
        {"area": "VNC", "gender": "Male"},
        [
            {
                "template": "JRC2018UnisexVNC_c",
                "part_of": "male organism|adult ventral nerve cord",
            }
        ],
    ),
    "inexact_area": (
        {"area": "Brain (left)", "gender": "Male"},
        [{"template": "", "part_of": "male organism|"}],
    ),
    "unknown_sex": ({"gender": "Unknown"}, [{"part_of": "adult brain"}]),
    "unknown_effector": ({"effector": "new"}, [{"comment": "", "status": "accepted"}]),
    "unknown_slide": (
        {"slide_code": None},
        [{"label": "", "comment": "", "status": "accepted"}],
    ),
    "unlisted_line": (
        {"publishing_name": "new"},
        [{"ad_construct": "", "dbd_construct": "", "status": "quarantined"}],
    ),
    "null_name": (
        {"publishing_name": None},
        [{"label": "", "ad_construct": "P{n}", "status": "accepted"}],
    ),
    "listed_thrice": (
        {"publishing_name": "B1"},
        [
            {"ad_construct": " ", "status": "accepted"},
            {"ad_construct": "NOT_IN_FB", "status": "quarantined"},
            {"dbd_construct": "", "status": "quarantined"},
        ],
    ),
}


@pytest.fixture(scope="module")
def records_by_case(spark) -> dict[str, list[dict]]:
    """Curate all cases in a single run, using each case name as its sample ID."""
    cases = {name: overrides for name, (overrides, _) in SELECTION_CASES.items()}
    cases |= {name: [override] for name, (override, _) in FIELD_CASES.items()}
    catalogue_df = images(
        spark,
        *(
            {**override, "sample_id": name}
            for name, overrides in cases.items()
            for override in overrides
        ),
    )
    lookups = make_lookups(
        spark,
        reporters=[("glow", "g1"), ("FLIP", "g2"), (None, "g3")],
        denylist=["flip", "", " ", "(", None],
        constructs=[
            ("A1", "P{a}", "P{d}"),
            (None, "P{n}", "P{n}"),
            ("B1", " ", "x"),
            ("B1", "NOT_IN_FB", "x"),
            ("B1", "x", None),
        ],
    )
    records = sorted(curate(catalogue_df, lookups, "d.1|d.2", "2020").collect())
    return {
        name: [
            record.asDict()
            for record in records
            if record.filename.endswith(f"-{name}")
        ]
        for name in cases
    }


def test_default_image_produces_expected_record(records_by_case):
    assert records_by_case["plain"] == [
        {
            "filename": "20x-Brain-plain",
            "label": "JRC_A1_Brain_2020_s1_20x",
            "ad_construct": "P{a}",
            "dbd_construct": "P{d}",
            "part_of": "female organism|adult brain",
            "template": "JRC2018Unisex_c",
            "synonyms": "A1|GMR_A1|JRC_A1",
            "comment": "tile(s): 'whole', effector genotype: 'g1', objective: 'lens', mounting protocol: 'resin', "
            "slide_code: 's1', age: '3 days'",
            "status": "accepted",
        }
    ]


@pytest.mark.parametrize("case", SELECTION_CASES)
def test_image_selection_rules(records_by_case, case):
    assert [
        record["comment"].split("'")[1] for record in records_by_case[case]
    ] == SELECTION_CASES[case][1]


@pytest.mark.parametrize("case", FIELD_CASES)
def test_edge_case_values_produce_expected_fields(records_by_case, case):
    for record, expected in zip(
        records_by_case[case], FIELD_CASES[case][1], strict=True
    ):
        assert {field: record[field] for field in expected} == expected


def test_synonyms(spark):
    expected = {
        "GMR_A1": "A1|GMR_A1|JRC_A1",
        "JRC_A1": "A1|JRC_A1",
        "A1": "A1|JRC_A1",
        "JHS_K_1": "K_1|JHS_K_1|JRC_JHS_K_1",
        "JRGMR_C_x": "x|JRGMR_C_x|JRC_x",
        "GMR_a b": "a|b|GMR_a|JRC_a",
        "\ta\u00a0a": "a|JRC_",
        None: "JRC_",
    }
    lines_df = create_df(spark, "line string", [(line,) for line in expected])
    assert dict(lines_df.select("line", naming.format_synonyms()).collect()) == expected


def test_archive_index_counts_denylisted_images_and_restarts_for_tile_sets(spark):
    catalogue_df = images(
        spark,
        {},
        {"doi": "other"},
        {"effector": "flip"},
        {"area": "VNC"},
        *make_tile_overrides("b"),
        *make_tile_overrides("a"),
        {},
    )
    archive_df = Selection(
        select_publications(catalogue_df, "d.1"), make_lookups(spark)
    ).archive_rows(F.lit("2020"))
    assert [
        (row.row_index, row.area, row.slide_code, row.ad)
        for row in archive_df.collect()
    ] == [
        (0, "Brain", "s1", "stock_a"),
        (11, "Brain", "s1", "stock_a"),
        (0, "Brain", "a", "stock_a"),
        (1, "Brain", "b", "stock_a"),
        (2, "VNC", "s1", "stock_a"),
    ]


def test_selection_is_materialised_without_shuffle_and_nulls_excluded_image_fields(
    spark, monkeypatch, capsys
):
    materialised_dfs = []

    def explain_and_materialise(selected_df, **options):
        selected_df.explain()
        materialised_dfs.append(tabulate(selected_df, **options))
        return materialised_dfs[-1]

    monkeypatch.setattr("tilewright.plans.curation.tabulate", explain_and_materialise)
    catalogue_df = images(spark, {}, {"effector": "flip"}, {"objective": "40x"})
    Selection(select_publications(catalogue_df, "d.1"), make_lookups(spark))
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(materialised_dfs[0].select("seq", "slide_code").collect()) == [
        (0, "s1"),
        (10, None),
        (20, None),
    ]


def test_archive_sort_scans_selection_once(spark, monkeypatch, capsys):
    sorted_slides = []

    def explain_and_number(partitioned_df, *args):
        partitioned_df.explain()
        sorted_slides.extend(
            partitioned_df.filter("branch IS NULL")
            .select("seq", "slide_code")
            .collect()
        )
        return number_sections(partitioned_df, *args)

    monkeypatch.setattr("tilewright.plans.curation.number_sections", explain_and_number)
    excluded_images = [
        *make_tile_overrides("t", ["ventral"]),
        {"effector": "flip"},
        {"area": None},
    ]
    catalogue_df = images(
        spark,
        *excluded_images,
        {"slide_code": None},
        {"objective": "20x 63x"},
        {"seq": 50},
        {"seq": 50},
    )
    archive_df = Selection(
        select_publications(catalogue_df, "d.1"), make_lookups(spark)
    ).archive_rows(F.lit("2020"))
    assert capsys.readouterr().out.count("FileScan") == 1
    assert sorted(seq for seq, slide_code in sorted_slides if slide_code is None) == [
        0,
        10,
        20,
        30,
    ]
    assert archive_df.select("row_index", "slide_code").collect() == [
        (3, None),
        (4, "s1"),
        (5, "s1"),
        (6, "s1"),
    ]


def test_term_warnings_scan_input_once_regardless_of_constructs_size(
    spark, as_at_scale, tmp_path
):
    catalogue_df = images(
        spark,
        {},
        {"gender": None},
        {"gender": None},
        {"area": "", "publishing_name": None},
    )
    annotate(
        catalogue_df.withColumn("genotype", F.lit("g")), F.lit("2020")
    ).write.parquet(str(tmp_path / "named"))
    warnings_df = term_warnings(
        spark.read.parquet(str(tmp_path / "named")), make_lookups(spark).constructs
    )
    assert not [path for path in warnings_df.inputFiles() if str(tmp_path) in path]
    actual = rows(warnings_df, "column_name", "bad_value", "is_accepted")
    assert actual == {("gender", None, True): 2, ("area", "", False): 1}


def test_missing_required_columns_fail_fast(spark):
    with pytest.raises(ValueError, match="images lacks required columns: tile, age"):
        curate(images(spark, {}).drop("tile", "age"), make_lookups(spark), "d", "2020")
    with pytest.raises(ValueError, match="listing lacks required columns: ad"):
        curate_listing(
            listing(spark, {}).drop("ad"), make_lookups(spark).constructs, "d", "2020"
        )
    with pytest.raises(ValueError, match="reporters lacks required columns: genotype"):
        Lookups.of(*[create_df(spark, "reporter_code string", [])] * 3)


def test_legacy_labels_are_numbered_before_construct_join_fan_out(spark):
    listing_df = listing(
        spark,
        {},
        {"doi": "other"},
        {"area": "VNC", "gender": "Male"},
        {"gender": "Unknown"},
        {"area": None},
    )
    constructs_df = create_df(
        spark, CONSTRUCT_SCHEMA, [("A1", "a", "d"), ("A1", "a", "NOT_IN_FB")]
    )
    expected_files = [
        ("file0", "JRC_A1_Brain_2020__1", "female organism|adult brain"),
        ("file2", "JRC_A1_VNC_2020__1", "male organism|thoracico-abdominal ganglion"),
        ("file3", "JRC_A1_Brain_2020__2", "nanadult brain"),
        ("file4", "", "female organism|"),
    ]
    assert rows(
        curate_listing(listing_df, constructs_df, "d.1", "2020"),
        "filename",
        "label",
        "part_of",
        "status",
    ) == Counter(
        (*file, status)
        for file in expected_files
        for status in ("accepted", "quarantined")
    )


def test_records_failing_knowledge_base_validation_are_unrecognised(spark):
    name_overrides = (
        {"publishing_name": name} for name in ("unknown", "twice", "unlisted")
    )
    listing_df = listing(spark, {}, {"gender": None, "filename": None}, *name_overrides)
    construct_rows = [
        ("A1", "a", "d"),
        ("unknown", "a", "new"),
        ("twice", "a", "d"),
        ("twice", "d", "d"),
    ]
    constructs_df = create_df(spark, CONSTRUCT_SCHEMA, construct_rows)
    known_df = create_df(spark, "construct string", [("a",), ("d",), ("d",)])
    validated_df = find_unrecognised(
        curate_listing(listing_df, constructs_df, "d.1", "2020"),
        constructs_df,
        known_df,
    )
    assert rows(validated_df, "seq", "status", "reasons") == {
        (0, "ready", ""): 1,
        (10, "unrecognised", "filename,part_of"): 1,
        (20, "unrecognised", "dbd_construct"): 1,
        (30, "unrecognised", "ambiguous_line"): 2,
    }
