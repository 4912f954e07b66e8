"""Tests for raw file parsing, using plain Python parsers as a reference and synthetic malformed files."""

import gzip
import json
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests import plain_readers
from tests.comparison import assert_matches_sql, rows, run_sql, values
from tests.sessions import settings
from tests.tables import read_output, create_df
from tilewright.jobs.ingest import load_catalogues
from tilewright.jobs.snapshots import review_snapshots
from tilewright.queries import files
from tilewright.queries.curation import CURATED_RECORDS_SQL
from tilewright.queries.defaults import read_packed_delimited
from tilewright.queries.legacy import LEGACY_RECORDS_SQL
from tilewright.sources.catalogue_json import profile_json_keys, parse_catalogues
from tilewright.sources.delimited import CONSTRUCTS, LISTING, parse_delimited
from tilewright.sources.inputs import open_images
from tilewright.sources.parsing import (
    RANGE_BYTES_SETTING,
    FileFormat,
    ReaderMarker,
    parse_files,
)
from tilewright.sources.raw_files import list_files


def deliver(folder, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_reports_status_for_every_file(spark, odd_dir):
    parsed = {
        ("catalogue", name): file
        for name, file in plain_readers.catalogues(odd_dir).items()
    }
    parsed |= plain_readers.parse_delimited_files(odd_dir)
    expected = Counter(
        (*key, status, len(records)) for key, (status, records) in parsed.items()
    )
    assert rows(files.check_source_files(spark, odd_dir)) == expected
    assert {status for status, _ in parsed.values()} == {
        "ok",
        "empty",
        "wrong_shape",
        "unreadable",
    }


def test_limits_files_per_task_for_large_packed_input(spark):
    def read_partition_id(_):
        return iter([ReaderMarker.BEGIN, TaskContext.get().partitionId()])

    n_files = 20 * spark.sparkContext.defaultParallelism
    one_megabyte_expr = f"binary(rpad(string(id), {2**20}, ' ')) AS content"
    files_df = spark.range(n_files, numPartitions=2).selectExpr(
        "string(id) AS file_name", one_megabyte_expr
    )
    file_format = FileFormat(
        "probe",
        re.compile(b"\n"),
        read_partition_id,
        lambda ids: [pa.array(ids)],
        "task bigint",
    )
    files_per_task = values(parse_files(files_df, file_format).records(), "task")
    assert files_per_task.total() == n_files
    assert max(files_per_task.values()) <= 10


def test_catalogue_must_be_a_single_json_object(spark):
    statuses = {
        b'{"images": [{}]}\n': "ok",
        b'{"images": [{"sampleId": %s, "tile": %s}]}'
        % (b"1" * 2000, b"[" * 1100 + b"]" * 1100): "ok",
        b'{"images": [{"age": 1e999, "line": "\\ud800"}]}': "ok",
        b'{"images": []}': "empty",
        b'{"images": [{}]} x': "unreadable",
        b'{"images": [{"age": NaN}]}': "unreadable",
        b"[" * 100_000: "unreadable",
        b'[{"images": [{}]}]': "wrong_shape",
        b'{"images": [{}, null]}': "wrong_shape",
    }
    files_df = create_df(
        spark,
        "file_name string, content binary",
        [(str(n), text) for n, text in enumerate(statuses)],
    )
    assert [
        row.status for row in sorted(parse_catalogues(files_df).report().collect())
    ] == list(statuses.values())
    assert set(values(profile_json_keys(files_df), "value_type")) == {
        "number",
        "array",
        "string",
    }


def test_catalogue_files_load_atomically(spark, odd_dir):
    assert rows(files.load_catalogue_files(spark, odd_dir)) == Counter(
        plain_readers.read_catalogue_rows(odd_dir)
    )


def test_listings_are_parsed_with_per_file_headers(spark, odd_dir):
    assert rows(files.load_listing_files(spark, odd_dir)) == Counter(
        plain_readers.read_delimited_rows(odd_dir, "listing")
    )


def test_unions_all_three_lookup_kinds(spark, odd_dir):
    row_builders = {
        "reporters": lambda code, genotype: (code, genotype, None, None),
        "denylist": lambda pattern: (pattern, None, None, None),
        "constructs": lambda symbol, ad, dbd: (symbol, None, ad, dbd),
    }
    assert rows(files.load_lookup_files(spark, odd_dir)) == Counter(
        (name, position, kind, *build_row(*record))
        for kind, build_row in row_builders.items()
        for name, position, *record in plain_readers.read_delimited_rows(odd_dir, kind)
    )


def test_listing_parser_handles_csv_edge_cases(spark):
    text = (
        '\ufeff\n area ,extra,\tdoi,"gender",dbd,ad,publishing_name,filename\r\n'
        'VNC,x,"d,1","NA",n/a,x"y, A1 ,"a\r\n\n""b""",surplus\n'
        "\r\n"
        "#sh\rort,,\\\n"
        f',,,,,,,"{"x" * 200_000}"'
    )
    files_df = create_df(
        spark,
        "file_name string, content binary",
        [("quirks", text.encode()), ("latin", b"doi\n\xe9")],
    )
    parsed = parse_delimited(files_df, LISTING)
    assert sorted(map(tuple, parsed.records().collect())) == [
        ("quirks", 0, "d,1", 'a\r\n\n"b"', " A1 ", 'x"y', None, None, "VNC"),
        ("quirks", 1, "\\", None, None, None, None, None, "#sh\rort"),
        ("quirks", 2, None, "x" * 200_000, None, None, None, None, None),
    ]
    assert rows(parsed.bad_files()) == {("listing", "latin", "unreadable", 0): 1}


def test_delimited_parser_matches_sql_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    header = "\t".join(plain_readers.HEADERS["constructs"]) + "\n"
    tokens = ["a", "é", " ", "\t", "\t", '"', '"', "\n", "\r\n", "\r", "NA", "\\"]
    texts = [
        header + "".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(1500)
    ]
    packed = {
        "file_name": [str(n) for n in range(len(texts))],
        "kind": ["constructs"] * len(texts),
        "file_text": texts,
    }
    pq.write_table(pa.table(packed), tmp_path / "delimited_files.parquet")
    parsed = parse_delimited(read_packed_delimited(spark, str(tmp_path)), CONSTRUCTS)
    columns = "file_name, place, lookup_key AS symbol, ad_construct, dbd_construct"
    assert_matches_sql(
        parsed.records(),
        f"SELECT {columns} FROM ({files.LOOKUP_RECORDS_SQL})",
        str(tmp_path),
    )


def test_key_census_counts_each_key_by_type(spark, odd_dir):
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    files_by_key_and_type = defaultdict(list)
    for name, (_, elements) in plain_readers.catalogues(odd_dir).items():
        for element in elements:
            for key, value in element.items():
                files_by_key_and_type[key, type_names.get(type(value), "null")].append(
                    name
                )
    assert rows(files.catalogue_key_census(spark, odd_dir)) == Counter(
        (
            key,
            value_type,
            len(names),
            len(set(names)),
            min(names),
            key in plain_readers.JSON_KEYS,
        )
        for (key, value_type), names in files_by_key_and_type.items()
    )


@pytest.fixture(scope="module")
def parsed_dir(odd_dir, tmp_path_factory) -> str:
    """Return a folder of Parquet tables parsed from the raw files, with ``seq`` numbering records in source order."""
    folder = tmp_path_factory.mktemp("parsed")
    tables = {
        "images": [
            (seq, *row[2:], None)
            for seq, row in enumerate(plain_readers.read_catalogue_rows(odd_dir))
        ],
        "image_files": [
            (seq, *row[2:])
            for seq, row in enumerate(
                plain_readers.read_delimited_rows(odd_dir, "listing")
            )
        ],
    }
    for kind in ("reporters", "denylist", "constructs"):
        tables[kind] = [
            row[2:] for row in plain_readers.read_delimited_rows(odd_dir, kind)
        ]
    for name, records in tables.items():
        schema = pq.read_schema(f"{odd_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([dict(zip(schema.names, r)) for r in records], schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_main_job_output_matches_for_files_and_tables(spark, odd_dir, parsed_dir):
    assert_matches_sql(
        files.curate_dataset_from_files(spark, odd_dir), CURATED_RECORDS_SQL, parsed_dir
    )


def test_legacy_job_numbers_labels_across_files(spark, odd_dir, parsed_dir):
    source_rows = plain_readers.read_delimited_rows(odd_dir, "listing")
    expected = (
        record.values()
        for record in run_sql(LEGACY_RECORDS_SQL, parsed_dir).to_pylist()
    )
    assert rows(files.curate_legacy_from_files(spark, odd_dir)) == Counter(
        (*source_rows[seq][:2], *rest) for seq, *rest in expected
    )


def test_incremental_load_adds_only_new_and_repaired_files(spark, tmp_path):
    input_dir = tmp_path / "in 100%"
    table_dir = tmp_path / "table"
    input_dir.mkdir()
    document = json.dumps({"images": [{"doi": "d"}, {"doi": "d"}]})
    (input_dir / "a b+%41.json").write_text(document)
    (input_dir / "later.json").write_text("")
    assert values(
        load_catalogues(spark, str(input_dir), str(table_dir)), "file_name"
    ) == {"a b+%41.json": 2}
    assert read_output(table_dir / "bad_files" / "catalogue")[1] == [
        ["catalogue", "later.json", "unreadable", "0"]
    ]

    (input_dir / "later.json").write_text(document)
    loaded_df = load_catalogues(spark, str(input_dir), str(table_dir))
    assert values(loaded_df, "file_name") == {"a b+%41.json": 2, "later.json": 2}
    assert read_output(table_dir / "bad_files" / "catalogue")[1] == []


def test_preserves_text_of_long_and_deeply_nested_values(spark, tmp_path):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "2123456789012345678.0",
        "1E400",
        "7" * 5000,
        "[" * 50_000 + "]" * 50_000,
    ]
    expected_by_input = {text: text for text in literals} | {
        '{ "z": [1.0, null], "é": "\\u00e9\\/\\n", "a": {}, "a": [] }': '{"a":[],"z":[1.0,null],"é":"é/\\n"}',
        "false": "false",
        '"1.50"': "1.50",
    }
    images = ",".join(f'{{"age": {text}}}' for text in expected_by_input)
    document = (
        f'{{"note": {literals[-1]}, "images": [{images}], "count": {literals[-2]}}}'
    )
    loaded_df = parse_catalogues(
        list_files(spark, deliver(tmp_path, {"a.json": document}))
    ).records()
    assert sorted(rows(loaded_df, "place", "age")) == list(
        enumerate(expected_by_input.values())
    )


def test_every_input_file_is_loaded_or_reported(spark, tmp_path):
    document = '{"images": [{}]}'
    names = ["a.json", "_b.json", ".c.json", "sub/a.json", "day=1/d:e.json"]
    non_json_files = {"x.parquet": "PAR1", "_SUCCESS": ""}
    snapshot = open_images(
        spark, deliver(tmp_path, dict.fromkeys(names, document) | non_json_files)
    )
    assert values(snapshot.rows, "file_name") == Counter(names)
    assert rows(snapshot.bad_files, "file_name", "status") == {
        ("x.parquet", "unreadable"): 1
    }
    assert open_images(spark, f"raw::{tmp_path}/x.parquet").bad_files.count() == 1


def test_catalogues_parse_identically_in_small_byte_ranges(spark, tmp_path):
    # Strings and nested arrays that resemble the boundary between two image records.
    edge_cases = [
        "plain",
        'é},{"doi": "no"},{',
        [{"a": 1}, {"doi": "no"}, {}] * 9,
        "\\",
        "},{" * 60,
    ]
    images = [{"doi": str(n), "note": edge_cases[n % 5]} for n in range(40)]
    document = json.dumps({"images": images})
    images_json = json.dumps(images)
    valid_files = {
        "plain.json": document,
        "indented.json": json.dumps(
            {"before": images, "images": images, "after": images}, indent=1
        ),
        "repeated.json": f'{{"images": {images_json[:-1]}, 7], "images": {images_json}}}',
        "packed.json.gz": gzip.compress(document.encode()),
    }
    bad_files = {
        "cut.json": (document[:-1], "unreadable"),
        "trailing.json": (f"{document},{document}", "unreadable"),
        "middle.json": (document.replace('"20"', "2 0"), "unreadable"),
        "misfit.json": (f'{{"images": {images_json[:-1]}, null]}}', "wrong_shape"),
        "other.json": (json.dumps({"pictures": images}), "wrong_shape"),
        "emptied.json": (f'{{"images": {images_json}, "images": []}}', "empty"),
    }
    folder = deliver(
        tmp_path,
        valid_files | {name: content for name, (content, _) in bad_files.items()},
    )
    with settings(spark, {RANGE_BYTES_SETTING: "150"}):
        parsed = parse_catalogues(list_files(spark, folder))
    expected = Counter(
        (name, position, str(position))
        for name in valid_files
        for position in range(40)
    )
    assert rows(parsed.records(), "file_name", "place", "doi") == expected
    statuses = [(name, "ok", 40) for name in valid_files] + [
        (name, status, 0) for name, (_, status) in bad_files.items()
    ]
    assert rows(parsed.report(), "file_name", "status", "n_records") == Counter(
        statuses
    )


def test_delimited_files_parse_identically_in_small_byte_ranges(spark, tmp_path):
    rng = random.Random(1)
    header = (
        "\n" * 30
        + "\t".join(plain_readers.HEADERS["constructs"])
        + '\t"more\ncolumns"\n'
    )
    tokens = ["a", "é", "\t", "\t", '"', "\n", "\n", "\r\n", "\r", "\ufeff"]
    texts = {
        f"{n}.tsv": (
            header + "".join(rng.choices(tokens, k=rng.randrange(150)))
        ).encode()
        for n in range(100)
    }
    texts |= {
        "damaged.tsv": header.encode() + b"a\tb\n" * 50 + b"\xff",
        "blank.tsv": b"\n" * 99,
    }
    unsplit_result = parse_delimited(
        create_df(spark, "file_name string, content binary", texts.items()), CONSTRUCTS
    )
    with settings(spark, {RANGE_BYTES_SETTING: "17"}):
        split_result = parse_delimited(
            list_files(spark, deliver(tmp_path, texts)), CONSTRUCTS
        )
    assert rows(split_result.rows) == rows(unsplit_result.rows)
    assert rows(split_result.bad_files(), "status") == {
        ("unreadable",): 1,
        ("wrong_shape",): 1,
    }


def test_large_file_is_parsed_in_parallel_and_skipped_if_truncated(spark, tmp_path):
    document = json.dumps({"images": [{"doi": str(n)} for n in range(30_000)]})
    folder = deliver(
        tmp_path,
        {"large.json": document, "cut.json.gz": gzip.compress(document.encode())[:-3]},
    )
    with settings(spark, {RANGE_BYTES_SETTING: "50000"}):
        loaded_df = parse_catalogues(list_files(spark, folder)).records()
    assert rows(loaded_df, "file_name", "place", "doi") == Counter(
        ("large.json", n, str(n)) for n in range(30_000)
    )
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_snapshot_review_shows_full_records_and_warns_about_bad_files(
    spark, tmp_path, caplog
):
    document = '{"images": [{"doi": "d", "n": 1.50, "tags": {"b": [], "a": null}, "Doi": null}, {"late": true}]}'
    current = {
        "B.json": '{"images": [{"first": 1}]}',
        "a.json.gz": gzip.compress(document.encode()),
        "0.json": "{",
    }
    snapshots = deliver(tmp_path / "now", current), deliver(
        tmp_path / "then", {"a.json": '{"images": [{"doi": "x"}]}'}
    )
    review = review_snapshots(spark, *snapshots, str(tmp_path))
    assert list(map(tuple, review.records.collect())) == [
        ("Doi", "null", None, None, None),
        ("doi", "string", "d", "absent", None),
        ("first", "absent", None, None, None),
        ("late", "absent", None, None, None),
        ("n", "number", "1.50", None, None),
        ("tags", "object", '{"a":null,"b":[]}', None, None),
    ]
    assert len(read_output(tmp_path / "records.tsv")[1]) == 6
    assert (
        review.bad_file_reports == [str(tmp_path / "bad_files_current.tsv")]
        and "incomplete" in caplog.text
    )
    assert read_output(tmp_path / "bad_files_current.tsv")[1] == [
        ["catalogue", "0.json", "unreadable", "0"]
    ]


def test_snapshot_review_lists_every_json_key(spark, odd_dir):
    keys = {
        key
        for _, images in plain_readers.catalogues(odd_dir).values()
        for image in images
        for key in image
    }
    review_df = files.review_snapshot_files(spark, odd_dir)
    assert values(review_df, "json_key") == Counter(keys)
    records = plain_readers.read_catalogue_rows(odd_dir)
    dois = [
        [doi for name, _, doi, *_ in records if name.endswith(".gz") == is_gzipped]
        for is_gzipped in (True, False)
    ]
    assert rows(
        review_df.filter("json_key = 'doi'"), "current_value", "previous_value"
    ) == {(dois[0][1], dois[1][1]): 1}


def test_each_job_reports_term_warnings_for_its_own_rows(spark, odd_dir, parsed_dir):
    assert_matches_sql(
        files.run_term_warnings(spark, odd_dir),
        files.TERM_WARNINGS_OF_TABLES_SQL,
        parsed_dir,
    )
