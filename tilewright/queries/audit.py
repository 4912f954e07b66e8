"""Data quality reports for the image and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.plans import image_audit, lookup_audit
from tilewright.plans.curation import get_denylist_patterns
from tilewright.queries import sql_parts as sql
from tilewright.sources.tables import read_table, read_tables

_DENIED = sql.DENIED.format(images="images")
_MISSING_TILES = """array_to_string(list_filter(['left_dorsal', 'right_dorsal', 'ventral', 'null'],
    lambda token: NOT contains(tiles, token)), ', ')"""


def vocabulary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sex and area values that are not in the vocabulary and so leave records without a term."""
    table_names = ("images", "image_files")
    return image_audit.find_vocabulary_violations(
        dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    )


VOCABULARY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS bad_value,
            count(*) AS n_rows, min(seq) AS first_seq
        FROM {table} WHERE {column} IS NULL OR {column} NOT IN {allowed_values} GROUP BY {column}"""
    for table in ("images", "image_files")
    for column, allowed_values in (
        ("gender", "('Female', 'Male')"),
        ("area", "('Brain', 'VNC')"),
    )
)


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publication's images by outcome in the main job, so that every image is accounted for."""
    images, denylist = read_tables(spark, data_dir, "images", "denylist")
    return image_audit.build_selection_funnel(images, get_denylist_patterns(denylist))


SELECTION_FUNNEL_SQL = f"""
WITH slides AS (
    SELECT doi, slide_code, {sql.TILE_SET_COMPLETE} AS is_complete FROM {sql.TILES}
    WHERE {sql.PUBLISHED} AND NOT {_DENIED} GROUP BY ALL),
judged AS (
    SELECT doi, CASE WHEN doi IS NULL THEN 'no_doi'
        WHEN {sql.PUBLISHED} IS NOT TRUE THEN 'unpublished'
        WHEN {_DENIED} THEN 'denylisted'
        WHEN {sql.BRAIN_20X} OR {sql.VNC_20X} THEN 'kept_20x'
        WHEN {sql.BRAIN_63X} IS NOT TRUE THEN 'unrouted'
        WHEN slide_code IS NULL THEN 'no_slide'
        WHEN is_complete THEN 'kept_63x' ELSE 'incomplete' END AS outcome
    FROM images LEFT JOIN slides USING (doi, slide_code))
SELECT doi, outcome, count(*) AS n_images FROM judged GROUP BY ALL"""


def unrouted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published images that match no branch, and the slides dropped entirely as a result."""
    return image_audit.count_unrouted_images(read_table(spark, data_dir, "images"))


UNROUTED_IMAGES_SQL = f"""
WITH judged AS (
    SELECT *, ({sql.BRAIN_20X} OR {sql.BRAIN_63X} OR {sql.VNC_20X}) IS TRUE AS is_routed
    FROM images WHERE {sql.PUBLISHED})
SELECT doi, area, objective, count(*) AS n_images, count(DISTINCT slide_code) AS n_slides,
    count(DISTINCT slide_code) FILTER (NOT is_kept) AS n_lost_slides
FROM (SELECT *, bool_or(is_routed) OVER (PARTITION BY slide_code) AS is_kept FROM judged)
WHERE NOT is_routed GROUP BY ALL"""


def preferred_vnc_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-magnification nerve cord image for each line and slide."""
    return image_audit.select_preferred_cord_images(
        read_table(spark, data_dir, "images")
    )


PREFERRED_CORD_IMAGES_SQL = f"""
SELECT publishing_name, slide_code, seq, objective, sample_id, tile,
    count(*) OVER (PARTITION BY publishing_name, slide_code) AS n_candidates
FROM images WHERE contains(area, 'VNC') AND {sql.PUBLISHED} AND slide_code IS NOT NULL AND objective IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY publishing_name, slide_code ORDER BY objective DESC, seq DESC) = 1"""


def incomplete_tile_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing tiles that each incomplete 63x slide needs to produce a record."""
    return image_audit.find_incomplete_tile_sets(read_table(spark, data_dir, "images"))


INCOMPLETE_TILE_SETS_SQL = f"""
SELECT slide_code, publishing_name, {_MISSING_TILES} AS missing_tiles, n_images, n_tiles
FROM (
    SELECT slide_code, first(publishing_name ORDER BY seq) AS publishing_name, string_agg(tile, ' ') AS tiles,
        count(*) AS n_images, count(DISTINCT tile) AS n_tiles
    FROM {sql.TILES} GROUP BY slide_code HAVING NOT {sql.TILE_SET_COMPLETE})"""


def recoverable_tile_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 63x slides dropped from a publication only because some tiles are unpublished or have another DOI."""
    return image_audit.find_recoverable_tile_sets(read_table(spark, data_dir, "images"))


RECOVERABLE_TILE_SETS_SQL = f"""
SELECT doi, slide_code, {_MISSING_TILES} AS missing_tiles, n_images
FROM (SELECT doi, slide_code, string_agg(tile, ' ') AS tiles, count(*) AS n_images FROM {sql.TILES}
      WHERE doi IS NOT NULL AND {sql.PUBLISHED} GROUP BY doi, slide_code HAVING NOT {sql.TILE_SET_COMPLETE})
SEMI JOIN (SELECT slide_code FROM {sql.TILES} GROUP BY slide_code HAVING {sql.TILE_SET_COMPLETE}) USING (slide_code)"""


def slide_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values within a slide, reporting the most frequent value as likely correct."""
    return image_audit.find_slide_conflicts(read_table(spark, data_dir, "images"))


SLIDE_CONFLICTS_SQL = """
WITH tallies AS (
    SELECT slide_code, column_name, value, count(*) AS n, min(seq) AS seq
    FROM images UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (publishing_name, ad, dbd, gender, sample_id, age, effector, line, mounting_protocol))
    WHERE slide_code IS NOT NULL GROUP BY ALL)
SELECT slide_code, column_name, count(*) AS n_values, first(value ORDER BY n DESC, seq) AS usual_value,
    (sum(n) - max(n))::BIGINT AS n_deviating
FROM tallies GROUP BY slide_code, column_name HAVING n_values > 1"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, placeholder and padded values per column to compare data quality across snapshots."""
    table_names = ("images", "images_prev")
    return image_audit.profile_missing_values(
        dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    )


MISSING_VALUES_SQL = " UNION ALL ".join(
    rf"""SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS n_rows,
            count(*) - count({column}) AS n_null, count(*) FILTER ({column} = '') AS n_empty,
            count(*) FILTER ({column} IN ('NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'NOT_IN_FB')) AS n_placeholder,
            count(*) FILTER (regexp_matches({column}, '^[ \t]|[ \t]$')) AS n_padded,
            count(DISTINCT {column}) AS n_distinct, max(length({column})) AS max_length
        FROM {table}"""
    for table in ("images", "images_prev")
    for column in f"doi, {sql.IMAGE}".replace(",", " ").split()
)


def missing_construct_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a curator worklist of lines with missing constructs, prioritised by the number of images blocked."""
    return lookup_audit.build_missing_construct_worklist(
        *read_tables(spark, data_dir, "images", "constructs")
    )


CONSTRUCT_WORKLIST_SQL = f"""
WITH demand AS (
    SELECT publishing_name, count(*) AS n_images, count(DISTINCT doi) AS n_dois FROM images
    WHERE doi IS NOT NULL AND publishing_name IS NOT NULL AND {sql.PUBLISHED} GROUP BY ALL),
supply AS (
    SELECT symbol, count(*) FILTER (ad_construct NOT IN ('', 'NOT_IN_FB')) AS n_ad,
        count(*) FILTER (dbd_construct NOT IN ('', 'NOT_IN_FB')) AS n_dbd, bool_or({sql.LOADABLE}) AS is_loadable
    FROM constructs GROUP BY ALL)
SELECT publishing_name,
    CASE WHEN symbol IS NULL THEN 'no_row' WHEN n_ad + n_dbd = 0 THEN 'both' WHEN n_ad = 0 THEN 'ad'
         WHEN n_dbd = 0 THEN 'dbd' ELSE 'split' END AS reason,
    n_images, n_dois, row_number() OVER (ORDER BY n_images DESC, publishing_name) AS priority
FROM demand LEFT JOIN supply ON symbol = publishing_name WHERE is_loadable IS NOT TRUE"""


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys, and count the extra rows each adds to a run through join fan-out."""
    return lookup_audit.find_key_conflicts(
        *read_tables(spark, data_dir, "images", "reporters", "constructs")
    )


KEY_CONFLICTS_SQL = """
WITH repeated AS (
    SELECT 'reporters' AS lookup, reporter_code AS lookup_key, count(*) AS n_rows,
        count(DISTINCT [genotype]) AS n_variants,
        (SELECT count(*) FROM images WHERE effector IS NOT DISTINCT FROM reporter_code) AS n_images
    FROM reporters GROUP BY reporter_code
    UNION ALL
    SELECT 'constructs', symbol, count(*), count(DISTINCT [ad_construct, dbd_construct]),
        (SELECT count(*) FROM images WHERE publishing_name IS NOT DISTINCT FROM symbol)
    FROM constructs GROUP BY symbol)
SELECT *, n_images * (n_rows - 1) AS n_extra_rows FROM repeated WHERE n_rows > 1"""


def unmapped_effectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find effectors with no genotype in the reporter table. Their records get no comment until one is added."""
    images, reporters, denylist = read_tables(
        spark, data_dir, "images", "reporters", "denylist"
    )
    return lookup_audit.find_unmapped_effectors(
        images, reporters, get_denylist_patterns(denylist)
    )


_NORMALISED_TEXT = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
UNMAPPED_EFFECTORS_SQL = f"""
WITH used AS (
    SELECT effector, count(*) AS n_images FROM images
    WHERE effector IS NOT NULL AND {sql.PUBLISHED} AND NOT {_DENIED} GROUP BY ALL),
mapped AS (SELECT reporter_code FROM reporters WHERE genotype IS NOT NULL)
SELECT effector, if(EXISTS (FROM reporters WHERE reporter_code = effector), 'no_genotype', 'no_row') AS reason,
    n_images,
    (SELECT min(reporter_code) FROM mapped WHERE {_NORMALISED_TEXT.format("reporter_code")} = {_NORMALISED_TEXT.format("effector")})
        AS near_code
FROM used ANTI JOIN mapped ON reporter_code = effector"""


def denylist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and exclusive image matches per denylist entry. An entry with no exclusive matches is redundant."""
    images, denylist = read_tables(spark, data_dir, "images", "denylist")
    return lookup_audit.measure_denylist_impact(images, get_denylist_patterns(denylist))


DENYLIST_IMPACT_SQL = f"""
WITH hits AS (
    SELECT effector, effector_pattern, count(*) OVER (PARTITION BY effector) AS n_entries
    FROM (SELECT DISTINCT effector FROM images)
    JOIN {sql.DENY_PATTERNS} ON try(regexp_matches(effector, effector_pattern)))
SELECT effector_pattern, count(DISTINCT effector) AS n_effectors, count(seq) AS n_images,
    count(*) FILTER ({sql.PUBLISHED}) AS n_published, count(*) FILTER (n_entries = 1) AS n_sole
FROM {sql.DENY_PATTERNS} LEFT JOIN hits USING (effector_pattern) LEFT JOIN images USING (effector) GROUP BY ALL"""
