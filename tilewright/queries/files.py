"""Queries over raw files. The files are stored packed in tables and unpacked for jobs that read directories."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs import ingest
from tilewright.jobs.curate import curate_from_paths
from tilewright.jobs.legacy import curate_legacy_from_paths
from tilewright.jobs.outputs import Curated
from tilewright.jobs.snapshots import review_snapshots
from tilewright.operators.groups import union_tagged
from tilewright.queries import sql_parts as sql
from tilewright.queries.defaults import (
    LEGACY_RUN,
    MAIN_RUN,
    read_packed_catalogues,
    read_packed_delimited,
    unpack_delivery,
)
from tilewright.schema import CONSTRUCT_FIELDS, LEGACY_RECORD_FIELDS
from tilewright.session import run_concurrently
from tilewright.sources.catalogue_json import CATALOGUE, profile_json_keys
from tilewright.sources.delimited import CONSTRUCTS, DENYLIST, LISTING, REPORTERS
from tilewright.sources.raw_files import unpack_files
from tilewright.sources.scratch import new_scratch_path

_LOOKUP_KEYS = {
    REPORTERS.kind: "reporter_code",
    DENYLIST.kind: "effector_pattern",
    CONSTRUCTS.kind: "symbol",
}

_LISTING_HEADER = ("doi", "filename", "publishing_name", "ad", "dbd", "gender", "area")
_LISTING = sql.delimited_records(
    "listing", ",", {name: name for name in _LISTING_HEADER}, padded_header=True
)
_REPORTERS = sql.delimited_records(
    "reporters", ",", {"Reporter Code": "lookup_key", "JRC Genotype": "genotype"}
)
_DENYLIST = sql.delimited_records("denylist", "\t", {"Effector": "lookup_key"})
_CONSTRUCTS = sql.delimited_records(
    "constructs",
    "\t",
    {
        "#FL combination symbol": "symbol",
        "AD:construct": "ad_construct",
        "DBD:construct": "dbd_construct",
    },
)


def _run_main_job(spark: SparkSession, data_dir: str) -> Curated:
    paths = unpack_delivery(
        spark, data_dir, [CATALOGUE, REPORTERS.kind, DENYLIST.kind, CONSTRUCTS.kind]
    )
    return curate_from_paths(
        spark,
        MAIN_RUN,
        *(f"raw::{path}" for path in paths.values()),
        new_scratch_path(spark, "curated"),
    )


def _run_legacy_job(spark: SparkSession, data_dir: str) -> Curated:
    paths = unpack_delivery(spark, data_dir, [LISTING.kind, CONSTRUCTS.kind])
    listing_path, constructs_path = (f"raw::{path}" for path in paths.values())
    return curate_legacy_from_paths(
        spark,
        LEGACY_RUN,
        listing_path,
        constructs_path,
        new_scratch_path(spark, "curated"),
    )


def curate_dataset_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with the default configuration on raw files instead of tables."""
    return _run_main_job(spark, data_dir).records


def curate_legacy_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy job with the default configuration on raw files instead of tables."""
    return _run_legacy_job(spark, data_dir).records.select(
        "seq.file_name", "seq.place", *LEGACY_RECORD_FIELDS, "status"
    )


LEGACY_RECORDS_FROM_FILES_SQL = f"""
SELECT seq.file_name, seq.place, * EXCLUDE (seq, publishing_name)
FROM {sql.legacy_curation(f"(SELECT *, struct_pack(file_name, place) AS seq FROM {_LISTING})", _CONSTRUCTS)}"""


def load_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the images from all valid JSON files into a table, recording each one's source file and position."""
    paths = unpack_delivery(spark, data_dir, [CATALOGUE])
    return ingest.load_catalogues(
        spark, paths[CATALOGUE], new_scratch_path(spark, "loaded")
    )


def load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listing files into one table, regardless of each file's column order."""
    paths = unpack_delivery(spark, data_dir, [LISTING.kind])
    return ingest.load_delimited(spark, paths, new_scratch_path(spark, "loaded"))[
        LISTING.kind
    ]


LISTING_RECORDS_SQL = f"SELECT * FROM {_LISTING}"


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporter, denylist and construct files into separate tables and return their union."""
    paths = unpack_delivery(spark, data_dir, list(_LOOKUP_KEYS))
    tables = ingest.load_delimited(spark, paths, new_scratch_path(spark, "loaded"))
    keyed_tables = {
        kind: table.withColumnRenamed(_LOOKUP_KEYS[kind], "lookup_key")
        for kind, table in tables.items()
    }
    return union_tagged(keyed_tables, "kind").select(
        "file_name", "place", "kind", "lookup_key", "genotype", *CONSTRUCT_FIELDS
    )


LOOKUP_RECORDS_SQL = f"""
SELECT file_name, place, kind, lookup_key, genotype, ad_construct, dbd_construct FROM (
    SELECT 'reporters' AS kind, * FROM {_REPORTERS}
    UNION ALL BY NAME SELECT 'denylist' AS kind, * FROM {_DENYLIST}
    UNION ALL BY NAME SELECT 'constructs' AS kind, symbol AS lookup_key, * FROM {_CONSTRUCTS})"""


def check_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's validation status and record count, so a bad delivery can be rejected before use."""
    return ingest.validate_input_files(
        read_packed_catalogues(spark, data_dir), read_packed_delimited(spark, data_dir)
    )


def catalogue_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON keys and value types to detect schema drift; a renamed key would otherwise silently load as null."""
    return profile_json_keys(read_packed_catalogues(spark, data_dir))


def run_term_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs on the raw files and return their warnings for sex and area values with no vocabulary term."""
    main, legacy = run_concurrently(
        spark,
        lambda: _run_main_job(spark, data_dir),
        lambda: _run_legacy_job(spark, data_dir),
    )
    return union_tagged({"main": main.warnings, "legacy": legacy.warnings}, "job")


# Assumes the tables contain the same data as the raw files.
TERM_WARNINGS_OF_TABLES_SQL = f"""{sql.curation()},
checked AS (
    SELECT 'main' AS job, gender, area, coalesce(filename, '') AS filename, coalesce(label, '') AS label, part_of,
        EXISTS (FROM constructs WHERE symbol IS NOT DISTINCT FROM publishing_name AND {sql.LOADABLE}) AS is_accepted
    FROM branch_rows
    UNION ALL
    SELECT 'legacy', gender, area, made.filename, label, part_of, bool_or(status = 'accepted')
    FROM {sql.legacy_curation("image_files", "constructs")} made JOIN image_files USING (seq)
    GROUP BY seq, gender, area, made.filename, label, part_of)
SELECT job, 'gender' AS column_name, gender AS bad_value, filename, label, part_of, is_accepted
FROM checked WHERE coalesce(gender, '') NOT IN ('Female', 'Male')
UNION ALL
SELECT job, 'area', area, filename, label, part_of, is_accepted
FROM checked WHERE coalesce(area, '') NOT IN ('Brain', 'VNC')"""


def review_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gzipped and uncompressed catalogues and return a key-by-key comparison of their second records."""
    catalogues = read_packed_catalogues(spark, data_dir)
    review_dir = new_scratch_path(spark, "review")
    run_concurrently(
        spark,
        lambda: unpack_files(
            catalogues.filter("endswith(file_name, '.gz')"), f"{review_dir}/current"
        ),
        lambda: unpack_files(
            catalogues.filter("NOT endswith(file_name, '.gz')"),
            f"{review_dir}/previous",
        ),
    )
    return review_snapshots(
        spark, f"raw::{review_dir}/current", f"raw::{review_dir}/previous", review_dir
    ).records
