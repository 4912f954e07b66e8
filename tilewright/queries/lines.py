"""Queries for fly line synonyms and aliases."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.plans import lines as plans
from tilewright.queries import sql_parts as sql
from tilewright.sources.tables import read_table, read_tables

_NAME_STOCK_EDGES = "SELECT DISTINCT publishing_name AS node, nullif(line, '') AS link FROM images WHERE node <> ''"


def line_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock name with the synonyms used in its records."""
    return plans.get_line_synonyms(read_table(spark, data_dir, "images"))


LINE_SYNONYMS_SQL = f"""
SELECT line, array_to_string({sql.SYNONYM_LIST}, '|') AS synonyms, n_images
FROM (SELECT line, count(*) AS n_images FROM images GROUP BY line)"""


def unknown_line_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidates for the prefix list from stock names that contain no known prefix."""
    return plans.find_unknown_prefixes(read_table(spark, data_dir, "images"))


UNKNOWN_PREFIXES_SQL = """
SELECT regexp_extract(line, '^[^_]*_') AS prefix, count(DISTINCT line) AS n_lines, count(*) AS n_images,
    min(line) AS example_line
FROM images WHERE NOT regexp_matches(line, 'GMR_|JRC_|BJD_|JHS_') GROUP BY ALL"""


def ambiguous_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synonyms that map to multiple published names and so give ambiguous search results."""
    return plans.find_ambiguous_synonyms(read_table(spark, data_dir, "images"))


AMBIGUOUS_SYNONYMS_SQL = f"""
SELECT synonym, count(DISTINCT publishing_name) AS n_names, count(DISTINCT line) AS n_lines,
    min(publishing_name) AS first_name, max(publishing_name) AS last_name
FROM (SELECT publishing_name, line, unnest({sql.SYNONYM_LIST}) AS synonym FROM images
      WHERE line <> '' AND publishing_name <> '')
GROUP BY synonym HAVING n_names > 1"""


def line_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each published name to its alias group, the connected component of names linked by shared stocks."""
    return plans.find_alias_groups(read_table(spark, data_dir, "images"))


ALIAS_GROUPS_SQL = f"""
SELECT node AS publishing_name, least_node AS group_name, n_nodes AS group_size
FROM ({sql.connected_components(_NAME_STOCK_EDGES)})"""


def nearest_resolved_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name with missing constructs, find the nearest alias they could be copied from."""
    return plans.find_nearest_resolved_alias(
        *read_tables(spark, data_dir, "images", "constructs")
    )


NEAREST_ALIASES_SQL = f"""
WITH RECURSIVE members AS ({_NAME_STOCK_EDGES}),
reached(node, origin, n_links) USING KEY (node) AS (
    SELECT DISTINCT node, node, 0::BIGINT FROM members JOIN constructs ON symbol = node WHERE {sql.LOADABLE}
    UNION ALL
    SELECT b.node, min(origin), min(n_links) + 1
    FROM reached JOIN members a USING (node) JOIN members b USING (link)
    WHERE b.node NOT IN (SELECT node FROM recurring.reached) GROUP BY b.node)
SELECT node AS publishing_name, origin AS resolved_name, n_links
FROM (SELECT DISTINCT node FROM members) LEFT JOIN reached USING (node) WHERE n_links IS DISTINCT FROM 0"""
