"""Queries that inspect and compare the current and previous catalogue snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.operators.groups import union_tagged
from tilewright.plans import snapshots as plans
from tilewright.queries import sql_parts as sql
from tilewright.sources.tables import read_table, read_tables

_SNAPSHOTS = ("images", "images_prev")


def compare_snapshot_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each DOI's row count and first-seen order across snapshots, and mark it added, kept or removed."""
    return plans.compare_values(*read_tables(spark, data_dir, *_SNAPSHOTS))


_DOI_LIST = "SELECT doi, count(*) AS n, row_number() OVER (ORDER BY min(seq)) AS place FROM {} GROUP BY doi"
COMPARED_DOIS_SQL = f"""
SELECT coalesce(c.doi, p.doi) AS doi, coalesce(c.n, 0) AS n_current, coalesce(p.n, 0) AS n_previous,
    c.place AS place_current, p.place AS place_previous,
    CASE WHEN p.n IS NULL THEN 'added' WHEN c.n IS NULL THEN 'removed' ELSE 'kept' END AS status
FROM ({_DOI_LIST.format("images")}) c FULL JOIN ({_DOI_LIST.format("images_prev")}) p
    ON c.doi IS NOT DISTINCT FROM p.doi"""


def snapshot_nth_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second record of each snapshot as a spot check that their layouts match."""
    snapshots = zip(_SNAPSHOTS, read_tables(spark, data_dir, *_SNAPSHOTS))
    return union_tagged(
        {name: plans.get_nth_record(snapshot, 1) for name, snapshot in snapshots},
        "source_table",
    )


SECOND_RECORDS_SQL = """
(SELECT 'images' AS source_table, * FROM images ORDER BY seq LIMIT 1 OFFSET 1)
UNION ALL (SELECT 'images_prev', * FROM images_prev ORDER BY seq LIMIT 1 OFFSET 1)"""


def distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate images, returning each one's first-seen order and occurrence count."""
    return plans.deduplicate_images(read_table(spark, data_dir, "images"))


DISTINCT_IMAGES_SQL = f"""
SELECT min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq)) - 1 AS place, first(doi ORDER BY seq) AS doi,
    {sql.IMAGE}, count(*) AS n_rows, count(DISTINCT doi) AS n_dois
FROM images GROUP BY {sql.IMAGE}"""


def diff_snapshot_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the two snapshots."""
    return plans.diff_images(*read_tables(spark, data_dir, *_SNAPSHOTS))


IMAGE_DIFFERENCES_SQL = f"""
SELECT doi, {sql.IMAGE}, count(*) FILTER (NOT is_new) AS n_previous, count(*) FILTER (is_new) AS n_current,
    CASE WHEN n_previous = 0 THEN 'added' WHEN n_current = 0 THEN 'removed' ELSE 'recounted' END AS change_kind
FROM (SELECT *, true AS is_new FROM images UNION ALL SELECT *, false FROM images_prev)
GROUP BY doi, {sql.IMAGE} HAVING n_previous <> n_current"""


def snapshot_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each changed field for images present in both snapshots."""
    return plans.diff_fields(*read_tables(spark, data_dir, *_SNAPSHOTS))


_FIELD_VALUES = """
    SELECT *, (sample_id, area, objective, tile, column_name) AS field
    FROM (FROM {} WHERE sample_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY sample_id, area, objective, tile ORDER BY seq) = 1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (doi, publishing_name, ad, dbd, gender, slide_code, age,
        published_externally, effector, line, objective_name, mounting_protocol))"""
FIELD_CHANGES_SQL = f"""
SELECT c.sample_id, c.area, c.objective, c.tile, c.column_name, p.value AS old_value, c.value AS new_value
FROM ({_FIELD_VALUES.format("images")}) c JOIN ({_FIELD_VALUES.format("images_prev")}) p
    ON c.field IS NOT DISTINCT FROM p.field
WHERE c.value IS DISTINCT FROM p.value"""
