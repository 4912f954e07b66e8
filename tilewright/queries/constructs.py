"""Queries that apply and suggest fixes to the construct table."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs.upkeep import ConstructStore, write_history
from tilewright.plans import constructs as plans
from tilewright.queries import sql_parts as sql
from tilewright.sources.scratch import new_scratch_path
from tilewright.sources.tables import read_table, read_tables


def apply_construct_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the construct table, merge in each line's latest fix to replace its rows, and return the result."""
    constructs, fixes = read_tables(spark, data_dir, "constructs", "construct_fixes")
    store = ConstructStore(spark, new_scratch_path(spark, "constructs"))
    store.fill(constructs)
    store.merge(fixes)
    return store.read()


FIXED_CONSTRUCTS_SQL = f"SELECT * FROM {sql.FIXED_CONSTRUCTS}"


def construct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fix log as an SCD Type 2 history table for point-in-time lookups of a line's constructs."""
    return write_history(
        read_table(spark, data_dir, "construct_fixes"),
        new_scratch_path(spark, "history"),
    )


CONSTRUCT_VERSIONS_SQL = """
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM construct_fixes WHERE symbol IS NOT NULL)
    QUALIFY (ad_construct, dbd_construct, withdrawn) IS DISTINCT FROM
        lag((ad_construct, dbd_construct, withdrawn)) OVER (PARTITION BY symbol ORDER BY fixed_at, fix_id))
SELECT symbol, row_number() OVER by_time AS version_no, fix_id, ad_construct, dbd_construct, withdrawn,
    fixed_at AS valid_from, lead(fixed_at) OVER by_time AS valid_to
FROM starts WINDOW by_time AS (PARTITION BY symbol ORDER BY fixed_at, fix_id)"""


def suggest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match line names missing from the construct table against its symbols to find likely misspellings."""
    return plans.suggest_symbols(*read_tables(spark, data_dir, "images", "constructs"))


CLOSE_SYMBOLS_SQL = """
WITH names AS (
    SELECT publishing_name, upper(regexp_replace(publishing_name, '[^A-Za-z0-9]', '', 'g')) AS a, count(*) AS n_images
    FROM images ANTI JOIN constructs ON symbol = publishing_name GROUP BY ALL),
symbols AS (SELECT DISTINCT symbol, upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS b FROM constructs)
SELECT publishing_name, symbol, levenshtein(a, b) AS distance, n_images
FROM names JOIN symbols ON levenshtein(a, b) <= 1 WHERE a <> '' AND b <> ''"""


def suggest_constructs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing construct, suggest the most frequent one among other lines of the same stock."""
    return plans.suggest_constructs(
        *read_tables(spark, data_dir, "images", "constructs")
    )


SUGGESTED_CONSTRUCTS_SQL = " UNION ALL ".join(
    f"""(
    WITH stocks AS (
        SELECT publishing_name, {side} AS stock FROM images WHERE publishing_name IS NOT NULL AND {side} IS NOT NULL
        GROUP BY publishing_name, stock
        QUALIFY row_number() OVER (PARTITION BY publishing_name ORDER BY count(*) DESC, stock) = 1),
    known AS (
        SELECT DISTINCT symbol AS publishing_name, {side}_construct AS suggestion FROM constructs
        WHERE suggestion NOT IN ('', 'NOT_IN_FB')),
    winners AS (
        SELECT stock, suggestion, count(*) AS n_votes, count(*) / sum(count(*)) OVER (PARTITION BY stock) AS vote_share
        FROM stocks JOIN known USING (publishing_name) GROUP BY stock, suggestion
        QUALIFY row_number() OVER (PARTITION BY stock ORDER BY count(*) DESC, suggestion) = 1)
    SELECT publishing_name, '{side}' AS side, stock, suggestion, n_votes, vote_share
    FROM stocks ANTI JOIN known USING (publishing_name) JOIN winners USING (stock))"""
    for side in ("ad", "dbd")
)


def same_construct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with identical AD and DBD constructs, which may be aliases of the same line."""
    return plans.find_same_construct_lines(
        *read_tables(spark, data_dir, "constructs", "images")
    )


SAME_CONSTRUCT_LINES_SQL = f"""
SELECT ad_construct, dbd_construct, list(DISTINCT symbol ORDER BY symbol) AS symbols,
    count(DISTINCT symbol) AS n_symbols, count(DISTINCT seq) AS n_images
FROM constructs LEFT JOIN images ON publishing_name = symbol WHERE symbol IS NOT NULL AND {sql.LOADABLE}
GROUP BY ad_construct, dbd_construct HAVING n_symbols > 1"""


def construct_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into connected components by shared construct, so that review can be split among curators."""
    return plans.find_construct_families(read_table(spark, data_dir, "constructs"))


_FAMILIES = sql.connected_components("""
    SELECT DISTINCT symbol AS node, side || nullif(nullif(construct, ''), 'NOT_IN_FB') AS link
    FROM constructs UNPIVOT INCLUDE NULLS (construct FOR side IN (ad_construct, dbd_construct))
    WHERE symbol IS NOT NULL""")
CONSTRUCT_FAMILIES_SQL = f"SELECT node AS symbol, least_node AS family_name, n_nodes AS family_size FROM ({_FAMILIES})"
