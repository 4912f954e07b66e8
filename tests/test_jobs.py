"""Tests for job output files, including after reruns and failures."""

import re
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
import yaml
from pyspark.sql import functions as F

from tests.comparison import rows, values
from tests.tables import (
    CONSTRUCT_SCHEMA,
    FIX_SCHEMA,
    images,
    listing,
    make_lookups,
    read_output,
    create_df,
    make_tile_overrides,
)
from tilewright.jobs import outputs
from tilewright.jobs.curate import DatasetResults, curate_dataset, export_records
from tilewright.jobs.legacy import curate_legacy_holding_unrecognised
from tilewright.jobs.outputs import Run
from tilewright.jobs.release import release_quarantined_records
from tilewright.jobs.upkeep import ConstructStore, RecordStore, write_delta
from tilewright.plans.curation import Selection, select_publications
from tilewright.queries.defaults import MAIN_RUN, load_curation_inputs
from tilewright.schema import RECORD_FIELDS, string_schema

RUN = Run("d.1", "atlas", "2020", "cur", date(2025, 7, 1))
HEADER = [
    "filename",
    "label",
    "AD",
    "DBD",
    "part_of",
    "Template",
    "synonyms",
    "comment",
]


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def fail_after_write(
    monkeypatch, module, writer_name: str, path_substring: str
) -> None:
    """Patch ``writer_name`` in ``module`` to raise after writing to a path containing ``path_substring``."""
    original_write = getattr(module, writer_name)

    def write_then_fail(df, path, *options):
        original_write(df, path, *options)
        if path_substring in path:
            raise SimulatedFailure

    monkeypatch.setattr(module, writer_name, write_then_fail)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, tzinfo=timezone.utc)


def list_visible_names(directory) -> set[str]:
    return {
        path.name
        for path in directory.iterdir()
        if not path.name.startswith((".", "_"))
    }


def read_output_filenames(output_path) -> list[str]:
    return [record[0] for record in read_output(output_path)[1]]


def test_run_writes_outputs_and_rerun_clears_stale_quarantine(
    spark, tmp_path, monkeypatch
):
    images_df = images(
        spark,
        {"area": "VNC"},
        *make_tile_overrides("t"),
        {"sample_id": "2"},
        {"publishing_name": "B1", "sample_id": "3"},
    )
    accepted, quarantine, archive, manifest = (
        tmp_path / name
        for name in (
            "split_atlas_250701.tsv",
            "split_missing_hemis_atlas_250701.tsv",
            "allsplit_atlas_250701.tsv",
            "split_atlas_250701.yaml",
        )
    )
    curate_dataset(RUN, images_df, make_lookups(spark), str(tmp_path))
    assert list_visible_names(tmp_path) == {
        accepted.name,
        quarantine.name,
        archive.name,
        manifest.name,
    }
    assert read_output(accepted)[0] == HEADER
    assert read_output_filenames(accepted) == [
        "20x-Brain-2",
        "63x-Brain-1",
        "20x-VNC-1",
    ]
    assert read_output_filenames(quarantine) == ["20x-Brain-3"]
    header, archive_rows = read_output(archive)
    assert (len(header), header[0], header[8], header[17]) == (
        23,
        "index",
        "sampleId",
        "JRC Genotype",
    )
    assert [record[0] for record in archive_rows] == ["5", "6", "0", "0"]

    fixed_lookups = make_lookups(spark, constructs=[("A1", "a", "d"), ("B1", "a", "d")])
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        fail_after_write(patch, outputs, "write_tsv", "allsplit")
        curate_dataset(RUN, images_df, make_lookups(spark), str(tmp_path))
    assert not manifest.exists()

    curate_dataset(RUN, images_df, fixed_lookups, str(tmp_path))
    assert read_output_filenames(accepted) == [
        "20x-Brain-2",
        "20x-Brain-3",
        "63x-Brain-1",
        "20x-VNC-1",
    ]
    assert not quarantine.exists()
    assert [
        read_output_filenames(path)
        for path in tmp_path.glob(f"_superseded/*{quarantine.name}")
    ] == [["20x-Brain-3"]] * 2
    assert len(read_output(archive)[1]) == 4
    assert yaml.safe_load(manifest.read_text()) == {
        "DataSet": "atlas",
        "Curator": "cur",
        "Imaging_type": "confocal microscopy",
    }


def test_shared_results_write_identical_outputs_without_recomputation(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        {"publishing_name": None},
        {"gender": None},
        {"doi": None},
        {"seq": 0},
        {"effector": "flip"},
    ]
    images_df = images(
        spark, {}, *make_tile_overrides("t"), *make_tile_overrides(None), *edge_cases
    )
    lookups = make_lookups(spark)
    next_day_run = replace(RUN, run_date=RUN.run_date + timedelta(days=1))
    baseline = curate_dataset(next_day_run, images_df, lookups, str(tmp_path / "alone"))

    results = DatasetResults(RUN, images_df, lookups)
    curate_dataset(RUN, images_df, lookups, str(tmp_path / "shared"), results=results)
    for step in (
        "select_publications",
        "make_sorted_records",
        "term_warnings",
        "Selection.archive_rows",
    ):
        monkeypatch.setattr(
            f"tilewright.jobs.curate.{step}", lambda *_: pytest.fail("computed again")
        )
    shared = curate_dataset(
        next_day_run, images_df, lookups, str(tmp_path / "shared"), results=results
    )

    assert (rows(shared.records), shared.n_warnings) == (rows(baseline.records), 1)
    for name in (
        "split_atlas",
        "split_missing_hemis_atlas",
        "allsplit_atlas",
        "warnings_atlas",
    ):
        for day in ("250701", "250702"):
            actual = read_output(tmp_path / "shared" / f"{name}_{day}.tsv")
            assert actual == read_output(tmp_path / "alone" / f"{name}_250702.tsv")
    assert (
        tmp_path / "shared" / "split_atlas_250702.yaml"
    ).read_text() == next_day_run.manifest()


def test_rejects_results_from_different_inputs_before_writing(spark, tmp_path):
    images_df = images(spark)
    lookups = make_lookups(spark)
    results = DatasetResults(RUN, images_df, lookups)
    for mismatched_args in [
        (replace(RUN, doi_pattern="e"), images_df, lookups),
        (replace(RUN, year="1999"), images_df, lookups),
        (RUN, images(spark, {}), lookups),
        (RUN, images_df, make_lookups(spark, constructs=[])),
    ]:
        with pytest.raises(ValueError, match="results were made for other"):
            curate_dataset(*mismatched_args, str(tmp_path), results=results)
    assert not list_visible_names(tmp_path)


def test_empty_run_writes_headers_and_prevents_path_traversal(spark, tmp_path):
    run = replace(RUN, doi_pattern="nothing", dataset="../a: b", curator=None)
    assert curate_dataset(
        run, images(spark, {}), make_lookups(spark), str(tmp_path / "out")
    ).records.isEmpty()
    stem = "..%2Fa%3A b_250701"
    assert list_visible_names(tmp_path) == {"out"}
    assert list_visible_names(tmp_path / "out") == {
        f"split_{stem}.tsv",
        f"allsplit_{stem}.tsv",
        f"split_{stem}.yaml",
    }
    assert read_output(tmp_path / "out" / f"split_{stem}.tsv") == (HEADER, [])
    manifest = yaml.safe_load((tmp_path / "out" / f"split_{stem}.yaml").read_text())
    assert (manifest["DataSet"], manifest["Curator"]) == ("../a: b", None)


def test_part_files_contain_exported_lines_in_order(
    spark, odd_dir, tmp_path, as_at_scale
):
    lines = sorted(
        export_records(
            MAIN_RUN, *load_curation_inputs(spark, odd_dir), str(tmp_path)
        ).collect()
    )
    assert len(list((tmp_path / "split_atlas_main_250701.tsv").glob("part-*"))) > 1
    assert list_visible_names(tmp_path) == {line.file_name for line in lines}
    for name in list_visible_names(tmp_path):
        header, *body = (
            f"{line.line_text}\n".encode() for line in lines if line.file_name == name
        )
        parts = [path.read_bytes() for path in sorted((tmp_path / name).glob("part-*"))]
        assert all(part.startswith(header) for part in parts)
        assert b"".join(part.removeprefix(header) for part in parts) == b"".join(body)


def test_unrecognised_records_are_written_to_separate_output(spark, tmp_path):
    files_df = listing(spark, {}, {"gender": "M"}, {"publishing_name": "B1"})
    curate_legacy_holding_unrecognised(
        replace(RUN, template="T"),
        files_df,
        make_lookups(spark).constructs,
        str(tmp_path),
    )
    assert read_output_filenames(tmp_path / "split_atlas_250701.tsv") == ["file0"]
    assert read_output_filenames(tmp_path / "split_atlas_unrec_250701.tsv") == ["file1"]
    assert read_output_filenames(tmp_path / "split_missing_hemis_atlas_250701.tsv") == [
        "file2"
    ]
    assert (
        yaml.safe_load((tmp_path / "split_atlas_250701.yaml").read_text())["Template"]
        == "T"
    )


def test_multi_run_archive_is_numbered_without_extra_shuffle(
    spark, as_at_scale, capsys
):
    selected_df = select_publications(
        images(spark, {"area": "VNC"}, *make_tile_overrides("t"), *[{}] * 9), "d.1"
    )
    runs_df = selected_df.withColumn("run", F.explode(F.lit(["a", "b"]))).filter(
        "run = 'a' OR seq > 0"
    )
    archive_df = Selection(runs_df, make_lookups(spark), ["run"]).archive_rows(
        F.lit("2020")
    )
    archive_rows = archive_df.collect()
    assert [row.row_index for row in archive_rows if row.run == "a"] == [
        *range(5, 14),
        0,
        0,
    ]
    assert [row.row_index for row in archive_rows if row.run == "b"] == [
        *range(4, 13),
        0,
    ]
    archive_df.explain("formatted")
    assert not re.search(r"\) Exchange\nInput.*slide_code", capsys.readouterr().out)


def test_no_record_is_released_twice(spark, tmp_path):
    images_df = images(
        spark,
        *({"publishing_name": name, "sample_id": name} for name in ("A1", "B1", "C1")),
    )
    lookups = make_lookups(spark, constructs=[("A1", "a", "d"), ("A1", "a", "")])
    fixes = [
        (1, "B1", "a", "d", False, make_timestamp(1)),
        (2, "A1", "a", "d", False, make_timestamp(1)),
        (3, "C1", "a", "d", False, make_timestamp(2)),
    ]
    quarantine = tmp_path / "split_missing_hemis_atlas_250701.tsv"
    for _ in range(2):
        status_df = release_quarantined_records(
            RUN,
            images_df,
            lookups,
            create_df(spark, FIX_SCHEMA, fixes[:2]),
            str(tmp_path),
        )
        assert rows(status_df, "publishing_name", "status") == Counter(
            [("B1", "released"), ("C1", "held")]
        )
        assert read_output_filenames(quarantine) == ["20x-Brain-A1", "20x-Brain-C1"]
    release_quarantined_records(
        RUN, images_df, lookups, create_df(spark, FIX_SCHEMA, fixes), str(tmp_path)
    )
    assert read_output_filenames(quarantine) == ["20x-Brain-A1"]
    releases = [
        read_output_filenames(release)
        for release in sorted(tmp_path.glob("split_atlas_release*"))
    ]
    assert releases == [["20x-Brain-B1"], ["20x-Brain-C1"]]


def test_each_record_is_in_one_active_output_after_rerun_between_releases(
    spark, tmp_path
):
    overrides = [
        {"publishing_name": name, "sample_id": str(n)}
        for n, name in enumerate(["A1", "B1", "C1", "B1", "B1"])
    ]
    fixes = [
        (1, "B1", "a", "d", False, make_timestamp(1)),
        (2, "B1", "a", "d", True, make_timestamp(2)),
    ]

    def run_release(images_df, n_fixes: int) -> dict[str, list[str]]:
        release_quarantined_records(
            RUN,
            images_df,
            make_lookups(spark),
            create_df(spark, FIX_SCHEMA, fixes[:n_fixes]),
            str(tmp_path),
        )
        return {
            path.name: [name[-1] for name in read_output_filenames(path)]
            for path in tmp_path.glob("split_*.tsv")
        }

    for images_df in (
        images(spark, *overrides[:3]),
        images(spark, *overrides, overrides[-1]),
    ):
        curate_dataset(RUN, images_df, make_lookups(spark), str(tmp_path))
        active_outputs = run_release(images_df, 1)
    assert active_outputs == {
        "split_atlas_250701.tsv": ["0"],
        "split_atlas_release1_250701.tsv": ["1", "3", "4", "4"],
        "split_missing_hemis_atlas_250701.tsv": ["2"],
    }
    assert run_release(images_df, 2) == active_outputs
    with pytest.raises(ValueError, match="inputs of its run"):
        run_release(images(spark, *overrides[:2]), 1)


def test_run_warns_once_per_row_and_column_and_rerun_clears_stale_warnings(
    spark, tmp_path
):
    duplicate_key_lookups = make_lookups(
        spark, constructs=[("A1", "a", "d"), ("A1", "", "d")]
    )
    two_warning_row = {"gender": None, "area": "Brain ", "publishing_name": None}
    excluded_rows = [
        {"gender": "x", "doi": "e"},
        {"gender": "x", "effector": "flip"},
        {"area": "brain"},
    ]
    images_df = images(
        spark,
        {},
        *make_tile_overrides("t", gender="male"),
        two_warning_row,
        two_warning_row,
        *excluded_rows,
    )
    curated = curate_dataset(RUN, images_df, duplicate_key_lookups, str(tmp_path))
    assert rows(curated.warnings) == {
        (
            "gender",
            "male",
            "63x-Brain-1",
            "JRC_A1_Brain_2020_t_63x",
            "adult brain",
            True,
        ): 1,
        ("gender", None, "20x-Brain -1", "", "", False): 2,
        ("area", "Brain ", "20x-Brain -1", "", "", False): 2,
    }
    assert (
        curated.n_warnings
        == len(read_output(tmp_path / "warnings_atlas_250701.tsv")[1])
        == 5
    )
    assert (
        curate_dataset(
            RUN, images(spark, {}), duplicate_key_lookups, str(tmp_path)
        ).n_warnings
        == 0
    )
    assert "warnings_atlas_250701.tsv" not in list_visible_names(tmp_path)


def test_construct_store_merge_is_order_independent_and_atomic(spark, tmp_path):
    constructs = [
        ("A", "a", "d"),
        ("A", "b", "d"),
        ("B", "a", "d"),
        ("C", "a", "d"),
        ("C", "a", "d"),
        (None, "a", "d"),
    ]
    newer_fixes = [
        (2, "A", "new", None, False, make_timestamp(2)),
        (3, "B", "a", "d", True, make_timestamp(2)),
        (4, None, "x", "x", False, make_timestamp(2)),
    ]
    older_fixes = [
        (5, "A", "old", "d", False, make_timestamp(1)),
        (1, "B", "tie", "d", False, make_timestamp(2)),
        (6, "D", "a", "d", False, make_timestamp(1)),
    ]
    store = ConstructStore(spark, str(tmp_path))
    store.fill(create_df(spark, CONSTRUCT_SCHEMA, constructs))
    for fixes in (newer_fixes, older_fixes, newer_fixes):
        store.merge(create_df(spark, FIX_SCHEMA, fixes))
    error_expr = F.raise_error("symbol").cast("string")
    failing_df = (
        create_df(spark, FIX_SCHEMA, older_fixes)
        .repartition(2)
        .withColumn("ad_construct", error_expr)
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.merge(failing_df)
    assert rows(store.read()) == Counter(
        [
            ("A", "new", None, 2),
            ("C", "a", "d", None),
            ("C", "a", "d", None),
            (None, "a", "d", None),
            ("D", "a", "d", 6),
        ]
    )


def records(spark, *filename_label_pairs: tuple[str, str]):
    """Create a records DataFrame from ``(filename, label)`` pairs."""
    return create_df(
        spark,
        string_schema(RECORD_FIELDS),
        [(*pair, *[""] * 6) for pair in filename_label_pairs],
    )


def test_record_store_merge_is_idempotent(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.merge(
        records(spark, ("same", "1"), ("changed", "1"), ("gone", "1"), ("", "1")), 1
    )
    for _ in range(2):
        store.merge(
            records(
                spark, ("same", "2"), ("same", "1"), ("changed", "2"), ("new", "1")
            ),
            2,
        )
        assert rows(store.read(), "filename", "label", "outcome") == Counter(
            [
                ("same", "1", "unchanged"),
                ("changed", "2", "updated"),
                ("gone", "1", "retired"),
                ("new", "1", "inserted"),
            ]
        )
    store.merge(records(spark, ("gone", "1")), 3)
    assert values(store.read(), "outcome") == {"inserted": 1, "retired": 3}


def test_write_delta_writes_both_outputs_when_one_is_empty(spark, tmp_path):
    write_delta(
        records(spark, ("new", "1")).withColumn("change_kind", F.lit("load")),
        str(tmp_path),
    )
    assert read_output_filenames(tmp_path / "load.tsv") == ["new"]
    assert read_output(tmp_path / "retract.tsv") == (HEADER, [])
