"""Queries for the legacy job and for migrating its records to the current naming scheme."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs.legacy import curate_legacy, curate_legacy_holding_unrecognised
from tilewright.plans.legacy import match_files_to_images, number_labels
from tilewright.queries import sql_parts as sql
from tilewright.queries.defaults import LEGACY_RUN
from tilewright.sources.scratch import new_scratch_path
from tilewright.sources.tables import read_table, read_tables

_RECORDS = sql.legacy_curation("image_files", "constructs")


def curate_legacy_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy job with the default configuration and return its records with numbered labels."""
    listing, constructs = read_tables(spark, data_dir, "image_files", "constructs")
    return curate_legacy(
        LEGACY_RUN, listing, constructs, new_scratch_path(spark, "curated")
    ).records


LEGACY_RECORDS_SQL = f"SELECT * EXCLUDE (publishing_name) FROM {_RECORDS}"


def number_listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a sequence number to each listed file's label to make it unique across all publications."""
    listing = read_table(spark, data_dir, "image_files").select(
        "seq", "publishing_name", "area"
    )
    return number_labels(listing, LEGACY_RUN.year).select("seq", "label")


NUMBERED_LABELS_SQL = f"SELECT seq, {sql.LEGACY_LABEL} AS label FROM image_files"


def hold_unrecognised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy job, excluding unloadable records from the accepted file and reporting the reasons for each."""
    listing, constructs, known_constructs = read_tables(
        spark, data_dir, "image_files", "constructs", "known_constructs"
    )
    return curate_legacy_holding_unrecognised(
        LEGACY_RUN,
        listing,
        constructs,
        new_scratch_path(spark, "curated"),
        known_constructs,
    ).records


UNRECOGNISED_RECORDS_SQL = f"""
WITH pairs AS (
    SELECT symbol, count(DISTINCT (ad_construct, dbd_construct)) AS n_pairs
    FROM constructs WHERE {sql.LOADABLE} GROUP BY ALL),
checked AS (
    SELECT *, concat_ws(',',
        if(filename = '', 'filename', NULL),
        if(label = '', 'label', NULL),
        if(ad_construct IN (SELECT construct FROM known_constructs), NULL, 'ad_construct'),
        if(dbd_construct IN (SELECT construct FROM known_constructs), NULL, 'dbd_construct'),
        if(part_of LIKE '%|_%', NULL, 'part_of'),
        if(n_pairs > 1, 'ambiguous_line', NULL)) AS reasons
    FROM {_RECORDS} JOIN pairs ON publishing_name IS NOT DISTINCT FROM symbol WHERE status = 'accepted')
SELECT seq, filename, label, ad_construct, dbd_construct, part_of,
    if(reasons = '', 'ready', 'unrecognised') AS status, reasons
FROM checked"""


def match_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listed file to its source image and current filename so legacy records can be renamed."""
    matches = match_files_to_images(
        *read_tables(spark, data_dir, "image_files", "images")
    )
    return matches.select("seq", "new_filename", "status", "image_seq", "current_name")


MATCHED_FILES_SQL = """
WITH files AS (
    SELECT *, regexp_extract(filename, '^Stack-([0-9]+)-([^-]+)-([^_]+)_', ['id', 'area', 'objective']) AS piece,
        nullif(piece['id'], '') AS id
    FROM image_files)
SELECT f.seq, f.piece.objective || '-' || f.piece.area || '-' || f.id AS new_filename,
    CASE WHEN f.id IS NULL THEN 'unparsed' WHEN i.seq IS NULL THEN 'missing'
         WHEN i.publishing_name IS DISTINCT FROM f.publishing_name THEN 'renamed' ELSE 'matched' END AS status,
    i.seq AS image_seq, i.publishing_name AS current_name
FROM files f LEFT JOIN images i ON i.sample_id = f.id AND i.area = f.piece.area AND i.objective = f.piece.objective
QUALIFY row_number() OVER (
    PARTITION BY f.seq ORDER BY i.publishing_name IS DISTINCT FROM f.publishing_name, i.seq) = 1"""
