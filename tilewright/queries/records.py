"""Queries that validate the main job's accepted records and sync them to the knowledge base."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs.curate import curate_dataset
from tilewright.jobs.release import release_quarantined_records
from tilewright.jobs.upkeep import RecordStore, write_delta
from tilewright.plans import records as plans
from tilewright.plans.curation import curate, filter_by_status
from tilewright.queries import sql_parts as sql
from tilewright.queries.defaults import MAIN_RUN, load_curation_inputs
from tilewright.sources.scratch import new_scratch_path
from tilewright.sources.tables import read_table
from tilewright.vocabulary import ACCEPTED

_BOTH_RUNS = f"""{sql.curation(f"{sql.select_run_images('images')} UNION ALL {sql.select_run_images('images_prev')}")},
later AS (SELECT {sql.RECORD} FROM accepted WHERE run = 'images'),
earlier AS (SELECT {sql.RECORD} FROM accepted WHERE run = 'images_prev')"""
_DELTA = """
SELECT *, 'load' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'retract' FROM (FROM earlier EXCEPT FROM later)"""


def _get_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_status(
        curate(
            *load_curation_inputs(spark, data_dir), MAIN_RUN.doi_pattern, MAIN_RUN.year
        ),
        ACCEPTED,
    )


def _curate_both_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    images, lookups = load_curation_inputs(spark, data_dir)
    previous = read_table(spark, data_dir, "images_prev")
    return plans.curate_both_snapshots(
        images, previous, lookups, MAIN_RUN.doi_pattern, MAIN_RUN.year
    )


def record_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filenames and labels shared by distinct accepted records, and list the fields that differ."""
    return plans.find_name_collisions(_get_accepted_records(spark, data_dir))


_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT {field}) > 1, '{field}', NULL)"
    for field in sql.RECORD.split(", ")
)
NAME_COLLISIONS_SQL = f"""{sql.curation()}
SELECT name_kind, record_name, count(*) AS n_records, count(DISTINCT ({sql.RECORD})) AS n_variants,
    concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields
FROM (SELECT 'filename' AS name_kind, filename AS record_name, * FROM accepted
      UNION ALL SELECT 'label', label, * FROM accepted)
WHERE record_name <> '' GROUP BY name_kind, record_name HAVING n_variants > 1"""


def flawed_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted records with empty or malformed fields that the quarantine check does not catch."""
    return plans.find_flawed_records(_get_accepted_records(spark, data_dir))


FLAWED_RECORDS_SQL = f"""{sql.curation()}
SELECT {sql.RECORD},
    concat_ws(',',
        if(filename = '', 'filename', NULL),
        if(label = '', 'label', NULL),
        if(template = '', 'template', NULL),
        if(comment = '', 'comment', NULL),
        if(contains(part_of, '|'), NULL, 'sex'),
        if(synonyms = 'JRC_', 'synonyms', NULL),
        if(starts_with(comment, 'tile(s): ''null'), 'tile', NULL)) AS flaws,
    count(*) AS n_records
FROM accepted GROUP BY {sql.RECORD} HAVING flaws <> ''"""


def record_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accepted records to (filename, relation, term) triples for a graph or search index."""
    return plans.extract_record_terms(_get_accepted_records(spark, data_dir))


RECORD_TERMS_SQL = f"""{sql.curation()}
SELECT * FROM (
    SELECT filename, 'ad_construct' AS relation, ad_construct AS term FROM accepted
    UNION SELECT filename, 'dbd_construct', dbd_construct FROM accepted
    UNION SELECT filename, 'template', template FROM accepted
    UNION SELECT filename, 'part_of', unnest(string_split(part_of, '|')) FROM accepted
    UNION SELECT filename, 'synonyms', unnest(string_split(synonyms, '|')) FROM accepted)
WHERE filename <> '' AND term <> ''"""


def record_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minimal delta that updates the knowledge base from the previous snapshot to the current one."""
    return write_delta(
        plans.compute_record_delta(_curate_both_snapshots(spark, data_dir)),
        new_scratch_path(spark, "delta"),
    )


RECORD_DELTA_SQL = f"{_BOTH_RUNS} {_DELTA}"


def record_delta_after_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delta produced by the construct fixes, including retractions of loaded records they invalidate."""
    fixes = read_table(spark, data_dir, "construct_fixes")
    images, lookups = load_curation_inputs(spark, data_dir)
    accepted = plans.curate_before_and_after_fixes(
        images, lookups, fixes, MAIN_RUN.doi_pattern, MAIN_RUN.year
    )
    return write_delta(
        plans.compute_record_delta(accepted), new_scratch_path(spark, "delta")
    )


DELTA_AFTER_FIXES_SQL = f"""
WITH earlier AS ({sql.curation()} SELECT {sql.RECORD} FROM accepted),
later AS ({sql.curation(constructs=sql.FIXED_CONSTRUCTS)} SELECT {sql.RECORD} FROM accepted)
{_DELTA}"""


def merge_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a record store from the previous snapshot, merge in the current one, and return its contents."""
    accepted = _curate_both_snapshots(spark, data_dir)
    store = RecordStore(spark, new_scratch_path(spark, "records"))
    store.merge(accepted.filter("NOT is_current"), run_number=1)
    store.merge(accepted.filter("is_current"), run_number=2)
    return store.read()


_DEDUPLICATE_BY_FILENAME = f"WHERE filename <> '' QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {sql.RECORD}) = 1"
RECORD_STORE_SQL = f"""{_BOTH_RUNS},
incoming AS (FROM later {_DEDUPLICATE_BY_FILENAME}),
kept AS (FROM earlier {_DEDUPLICATE_BY_FILENAME})
SELECT incoming.*,
    CASE WHEN kept.filename IS NULL THEN 'inserted' WHEN incoming = kept THEN 'unchanged' ELSE 'updated' END AS outcome
FROM incoming LEFT JOIN kept ON incoming.filename = kept.filename
UNION ALL SELECT *, 'retired' FROM kept ANTI JOIN incoming USING (filename)"""


def release_held_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default curation, apply fixes to the quarantined records, and release those that become loadable."""
    inputs = load_curation_inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "curated")
    curate_dataset(MAIN_RUN, *inputs, output_dir)
    return release_quarantined_records(
        MAIN_RUN, *inputs, read_table(spark, data_dir, "construct_fixes"), output_dir
    )


RELEASED_RECORDS_SQL = f"""
SELECT after_fixes.publishing_name, {sql.RECORD}, if(status = 'accepted', 'released', 'held') AS status
FROM ({sql.curation(constructs=sql.FIXED_CONSTRUCTS)} FROM records) after_fixes
JOIN ({sql.curation()} SELECT publishing_name FROM records GROUP BY ALL HAVING bool_and(status = 'quarantined')) held
    ON after_fixes.publishing_name IS NOT DISTINCT FROM held.publishing_name"""
