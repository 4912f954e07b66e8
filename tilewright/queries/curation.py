"""Queries that run the main curation job, either end to end or one stage at a time."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.text import recode
from tilewright.jobs import curate
from tilewright.jobs.outputs import RunOutputs
from tilewright.plans import curation
from tilewright.plans.constructs import apply_fixes
from tilewright.queries import sql_parts as sql
from tilewright.queries.defaults import MAIN_RUN, load_curation_inputs
from tilewright.schema import IMAGE_FIELDS, RECORD_FIELDS
from tilewright.sources.scratch import new_scratch_path
from tilewright.sources.tables import read_table, read_tables
from tilewright.vocabulary import BRANCHES


def curate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the default run end to end and return the written records, each marked accepted or quarantined."""
    return curate.curate_dataset(
        MAIN_RUN,
        *load_curation_inputs(spark, data_dir),
        new_scratch_path(spark, "curated"),
    ).records


CURATED_RECORDS_SQL = f"{sql.curation()} SELECT {sql.RECORD}, status FROM records"


def archive_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default run's archive, which provides lineage from each record to its source values."""
    return curate.archive_dataset(
        MAIN_RUN,
        *load_curation_inputs(spark, data_dir),
        new_scratch_path(spark, "curated"),
    )


ARCHIVE_SQL = f"""{sql.curation()}
SELECT row_index, {sql.IMAGE}, reporter_code, genotype, label, filename, part_of, template, comment FROM branch_rows"""


def export_curation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default run's two record files and return their lines as the loader will read them."""
    return curate.export_records(
        MAIN_RUN,
        *load_curation_inputs(spark, data_dir),
        new_scratch_path(spark, "curated"),
    )


EXPORTED_LINES_SQL = rf"""{sql.curation()},
lines AS (
    SELECT branch, if(branch = 2, slide_code, '') AS slide, seq,
        if(status = 'accepted', 'split_', 'split_missing_hemis_') || 'atlas_main_250701.tsv' AS file_name,
        array_to_string(list_transform([{sql.RECORD}],
            lambda f: if(regexp_matches(f, '[\t"\r\n]'), '"' || replace(f, '"', '""') || '"', f)), chr(9)) AS line_text
    FROM records)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY branch, slide, seq, line_text) AS line_no,
    line_text
FROM lines
UNION ALL
SELECT file_name, 0, concat_ws(chr(9), 'filename', 'label', 'AD', 'DBD', 'part_of', 'Template', 'synonyms', 'comment')
FROM (SELECT file_name FROM lines UNION SELECT 'split_atlas_main_250701.tsv')"""


def rerun_after_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate two run dates, rerun the second with fixed constructs and fewer DOIs, and return the stored records."""
    images, lookups = load_curation_inputs(spark, data_dir)
    fixed_constructs = apply_fixes(
        lookups.constructs, read_table(spark, data_dir, "construct_fixes")
    ).drop("fix_id")
    previous_run = replace(MAIN_RUN, run_date=MAIN_RUN.run_date - timedelta(days=1))
    rerun_config = replace(MAIN_RUN, doi_pattern="10.0000/vx.2")
    output_dir = new_scratch_path(spark, "curated")
    original_results = curate.DatasetResults(MAIN_RUN, images, lookups)
    curate.curate_dataset(
        previous_run, images, lookups, output_dir, results=original_results
    )
    curate.curate_dataset(
        MAIN_RUN, images, lookups, output_dir, results=original_results
    )
    curate.curate_dataset(
        rerun_config, images, replace(lookups, constructs=fixed_constructs), output_dir
    )
    previous_records, current_records = (
        RunOutputs(spark, output_dir, run)
        .read_records(RECORD_FIELDS)
        .select(F.lit(run.run_date).alias("run_date"), "*")
        for run in (previous_run, MAIN_RUN)
    )
    return previous_records.unionByName(current_records)


_CORRECTED_RUN = sql.curation(
    sql.select_run_images("images", "regexp_matches(doi, '10.0000/vx.2')"),
    sql.FIXED_CONSTRUCTS,
)
RECORDS_AFTER_RERUN_SQL = f"""
SELECT DATE '2025-06-30' AS run_date, * FROM ({CURATED_RECORDS_SQL})
UNION ALL SELECT DATE '2025-07-01', * FROM ({_CORRECTED_RUN} SELECT {sql.RECORD}, status FROM records)"""


def curate_whole_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all publications as a single dataset and return the records without writing them."""
    return curation.curate(
        *load_curation_inputs(spark, data_dir), doi_pattern="", year=MAIN_RUN.year
    )


_WHOLE_RUN = sql.curation(sql.select_run_images("images", "doi IS NOT NULL"))
ALL_RECORDS_SQL = f"{_WHOLE_RUN} SELECT {sql.RECORD}, status FROM records"


def select_eligible_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select published, non-denylisted images matching the default run's DOI pattern, joined with their genotypes."""
    images, reporters, denylist = read_tables(
        spark, data_dir, "images", "reporters", "denylist"
    )
    selected = curation.select_publications(images, MAIN_RUN.doi_pattern)
    return curation.filter_eligible_images(
        selected, reporters, curation.get_denylist_patterns(denylist)
    )


ELIGIBLE_IMAGES_SQL = f"{sql.curation()} SELECT seq, doi, {sql.IMAGE}, reporter_code, genotype FROM eligible"


def route_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route catalogue images to the main job's three branches. An image can match zero or more branches."""
    branch_name = recode(
        F.expr("string(branch)"), {str(branch.rank): branch.name for branch in BRANCHES}
    )
    return curation.route_to_branches(
        read_table(spark, data_dir, "images"), BRANCHES
    ).select("seq", branch_name.alias("branch"))


ROUTED_IMAGES_SQL = f"""
SELECT seq, 'brain_20x' AS branch FROM images WHERE {sql.BRAIN_20X}
UNION ALL SELECT seq, 'brain_63x' FROM images WHERE {sql.BRAIN_63X}
UNION ALL SELECT seq, 'vnc_20x' FROM images WHERE {sql.VNC_20X}"""


def assemble_tile_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 63x branch on the whole catalogue, returning one row with a tile list per complete slide and variant."""
    images = read_table(spark, data_dir, "images").selectExpr("seq", *IMAGE_FIELDS)
    return curation.assemble_tile_sets(images).selectExpr(
        "seq AS first_seq", *IMAGE_FIELDS
    )


TILE_SETS_SQL = f"""
WITH tiles AS (SELECT {sql.IMAGE}, min(seq) AS seq FROM {sql.TILES} GROUP BY ALL),
slides AS (
    SELECT slide_code, replace(string_agg(tile, ', ' ORDER BY seq), ', null', '') AS tile
    FROM tiles GROUP BY slide_code HAVING {sql.TILE_SET_COMPLETE})
SELECT first_seq, {sql.IMAGE}
FROM (SELECT {sql.ATTRIBUTES}, min(seq) AS first_seq FROM tiles GROUP BY ALL) JOIN slides USING (slide_code)"""


def annotate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the record text fields derived for each image, whether or not a run selects it."""
    enriched = curation.attach_genotypes(
        *read_tables(spark, data_dir, "images", "reporters")
    )
    annotated = curation.annotate(enriched, F.lit(MAIN_RUN.year))
    return annotated.select(
        "seq", "label", "filename", "comment", "template", "part_of"
    )


ANNOTATED_IMAGES_SQL = f"""
SELECT seq, label, filename, comment, template, part_of FROM (
    SELECT seq, {sql.ANNOTATIONS}
    FROM (SELECT '2025' AS batch_year, * REPLACE (coalesce(tile, 'null') AS tile) FROM images)
    LEFT JOIN reporters ON effector IS NOT DISTINCT FROM reporter_code)"""
