"""End-to-end CLI tests using synthetic input files in the formats that curators provide."""

import gzip
import json
from datetime import datetime, timezone

import pytest
import yaml

from tests.tables import (
    FIX_SCHEMA,
    DEFAULT_IMAGE,
    REQUEST_SCHEMA,
    images,
    read_output,
    read_table_rows,
    create_df,
)
from tilewright import cli

RUN_ARGS = [
    "--doi",
    "d.1",
    "--dataset",
    "atlas",
    "--year",
    "2020",
    "--curator",
    "cur",
    "--run-date",
    "2025-07-01",
]
LEGACY_ARGS = ["legacy", *RUN_ARGS, "--template", "T"]
LOOKUP_FILES = {
    "reporters": "reporters.csv",
    "denylist": "denylist.tsv",
    "constructs": "constructs.tsv",
}


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that returns captured output. Its keyword arguments are paths relative to ``tmp_path``."""
    image = {**DEFAULT_IMAGE, "sampleId": 7000000000000000001, "objectiveName": "lens"}
    (tmp_path / "now.json.gz").write_bytes(
        gzip.compress(
            json.dumps({"images": [image, image | {"publishing_name": "B1"}]}).encode()
        )
    )
    (tmp_path / "before.json").write_text(
        json.dumps({"images": [{"doi": "draft"}, image]})
    )
    (tmp_path / "reporters.csv").write_text(
        '\ufeffReporter Code,JRC Genotype\r\nglow,"g1, g2"', encoding="utf-8"
    )
    (tmp_path / "denylist.tsv").write_text("Effector\nflip")
    (tmp_path / "constructs.tsv").write_text(
        "#FL combination symbol\tAD:construct\tDBD:construct\nA1\ta\td\nB1\tNA\td\n"
    )
    (tmp_path / "listing.csv").write_text(
        "doi, filename, publishing_name, ad, dbd, gender, area\nd.1,f,A1,,,Male,VNC\n"
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str, **paths: str) -> str:
        cli.main(
            [
                *args,
                *(
                    f"--{option}={tmp_path / name}"
                    for option, name in ({"out": "out"} | paths).items()
                ),
            ]
        )
        return "".join(capsys.readouterr())

    return run_cli


def test_curate(command, tmp_path):
    output = command("curate", *RUN_ARGS, images="now.json.gz", **LOOKUP_FILES)
    assert output == "accepted\t1\nquarantined\t1\n"
    _, (record,) = read_output(tmp_path / "out" / "split_atlas_250701.tsv")
    assert record[0] == "20x-Brain-7000000000000000001"
    assert "effector genotype: 'g1, g2'" in record[-1]


def test_legacy(command, tmp_path):
    assert (
        command(*LEGACY_ARGS, listing="listing.csv", constructs="constructs.tsv")
        == "accepted\t1\n"
    )
    assert read_output(tmp_path / "out" / "split_atlas_250701.tsv") == (
        ["filename", "label", "AD", "DBD", "part_of"],
        [
            [
                "f",
                "JRC_A1_VNC_2020__1",
                "a",
                "d",
                "male organism|thoracico-abdominal ganglion",
            ]
        ],
    )
    assert (
        yaml.safe_load((tmp_path / "out" / "split_atlas_250701.yaml").read_text())[
            "Template"
        ]
        == "T"
    )


def test_literal_flag_matches_dois_exactly(command, tmp_path):
    records = "".join(
        f"{doi},{doi},A1,,,Male,VNC\n"
        for doi in ("w(21).4", "w21.4", "w(21).40", "d.1", "dx1")
    )
    (tmp_path / "brackets.csv").write_text(
        f"doi,filename,publishing_name,ad,dbd,gender,area\n{records}"
    )
    command(
        *LEGACY_ARGS,
        "--doi",
        "w(21).4|d.1",
        "--literal",
        listing="brackets.csv",
        constructs="constructs.tsv",
    )
    _, accepted = read_output(tmp_path / "out" / "split_atlas_250701.tsv")
    assert [record[0] for record in accepted] == ["w(21).4", "d.1"]


def test_legacy_reports_unrecognised_constructs_and_warning_count(command, tmp_path):
    (tmp_path / "known.tsv").write_text("construct\na\n")
    (tmp_path / "odd.csv").write_text(
        (tmp_path / "listing.csv").read_text() + "d.1,g,B1\n"
    )
    output = command(
        *LEGACY_ARGS,
        listing="odd.csv",
        constructs="constructs.tsv",
        **{"known-constructs": "known.tsv"},
    )
    warnings_path = tmp_path / "out" / "warnings_atlas_250701.tsv"
    assert (
        output
        == f"unrecognised\t1\nSexes and areas without a term: 2; see {warnings_path}\n"
    )
    assert [
        record[0]
        for record in read_output(tmp_path / "out" / "split_atlas_unrec_250701.tsv")[1]
    ] == ["f"]


def test_release_reports_invalid_file(spark, command, tmp_path):
    create_df(spark, FIX_SCHEMA, []).write.parquet(str(tmp_path / "fixes"))
    output = command(
        "release", *RUN_ARGS, images="listing.csv", fixes="fixes", **LOOKUP_FILES
    )
    assert (
        output
        == f"Some files could not be loaded; see {tmp_path}/out/release_bad_files_atlas_250701.tsv\n"
    )


def test_legacy_reports_invalid_file(command, tmp_path):
    report_path = tmp_path / "out" / "bad_files_atlas_250701.tsv"
    output = command(*LEGACY_ARGS, listing="listing.csv", constructs="denylist.tsv")
    assert (
        output == f"quarantined\t1\nSome files could not be loaded; see {report_path}\n"
    )
    assert read_output(report_path)[1] == [
        ["constructs", "denylist.tsv", "wrong_shape", "0"]
    ]


def test_release(spark, command, tmp_path):
    fix = (1, "B1", "a", "d", False, datetime(2025, 7, 2, tzinfo=timezone.utc))
    create_df(spark, FIX_SCHEMA, [fix]).write.parquet(str(tmp_path / "fixes"))
    output = command(
        "release",
        *RUN_ARGS,
        "--dataset",
        "a{b}",
        images="now.json.gz",
        fixes="fixes",
        **LOOKUP_FILES,
    )
    assert output == "released\t1\n"
    assert (
        len(read_output(tmp_path / "out" / "split_a%7Bb%7D_release1_250701.tsv")[1])
        == 1
    )


def test_query(command, small_dir, tmp_path):
    command("query", "snapshots.snapshot_nth_record", data=small_dir)
    assert len(read_table_rows(str(tmp_path / "out"), "snapshot_nth_record")) == 2
    for unknown_query in ("snapshots", "snapshots.nothing", "nothing.at all"):
        with pytest.raises(SystemExit):
            command("query", unknown_query, data=small_dir)


def test_batch(spark, command, tmp_path):
    request = (
        1,
        "atlas",
        "d.1",
        "2020",
        "cur",
        datetime(2025, 7, 1, 23, tzinfo=timezone.utc),
    )
    create_df(spark, REQUEST_SCHEMA, [request]).write.parquet(
        str(tmp_path / "requests")
    )
    images(spark, {}, {"area": "VNC"}).write.partitionBy("area").parquet(
        str(tmp_path / "by_area")
    )
    command("batch", requests="requests", images="by_area", **LOOKUP_FILES)
    assert (
        len(
            read_output(
                tmp_path / "out" / "archive" / "dataset=atlas" / "run_date=2025-07-01"
            )[1]
        )
        == 2
    )


def test_compare_loaded_table_with_json_snapshot(command, tmp_path):
    command("load", catalogues="now.json.gz", out="loaded")
    assert (
        command("compare", current="loaded", previous="before.json")
        == "kept\t1\nremoved\t1\n"
    )
    assert read_output(tmp_path / "out" / "publications.tsv")[1] == [
        ["draft", "0", "1", "", "1", "removed"],
        ["d.1", "2", "1", "1", "2", "kept"],
    ]
    assert [
        "sampleId",
        "string",
        "7000000000000000001",
        "number",
        "7000000000000000001",
    ] in read_output(tmp_path / "out" / "records.tsv")[1]
