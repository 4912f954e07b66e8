"""Queries for exact and approximate catalogue summaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs.snapshots import SpecimenSummaries
from tilewright.plans import habits, sketches, summaries
from tilewright.queries import sql_parts as sql
from tilewright.session import run_concurrently
from tilewright.sources.scratch import new_scratch_path
from tilewright.sources.tables import read_table, read_tables


def catalogue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up image, slide and line counts by DOI, area and objective, including subtotals and a grand total."""
    return summaries.build_catalogue_rollup(read_table(spark, data_dir, "images"))


CATALOGUE_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(doi, area, objective)))::BIGINT AS depth, doi, area, objective,
    count(*) AS n_images, count(*) FILTER ({sql.PUBLISHED}) AS n_published,
    count(DISTINCT slide_code) AS n_slides, count(DISTINCT publishing_name) AS n_names
FROM images GROUP BY ROLLUP (doi, area, objective)"""


def line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slides per line and branch to identify gaps in imaging coverage."""
    return summaries.compute_line_coverage(read_table(spark, data_dir, "images"))


LINE_COVERAGE_SQL = f"""
WITH slides AS (
    SELECT publishing_name, slide_code, {sql.TILE_SET_COMPLETE} AS is_complete
    FROM {sql.TILES} WHERE {sql.PUBLISHED} GROUP BY ALL)
SELECT publishing_name, count(DISTINCT slide_code) AS n_slides,
    count(DISTINCT slide_code) FILTER ({sql.BRAIN_20X}) AS n_brain_20x,
    count(DISTINCT slide_code) FILTER ({sql.VNC_20X}) AS n_vnc_20x,
    count(DISTINCT slide_code) FILTER ({sql.BRAIN_63X}) AS n_brain_63x,
    count(DISTINCT slide_code) FILTER (is_complete) AS n_complete_63x,
    count(DISTINCT gender) FILTER (gender IN ('Female', 'Male')) = 2 AS both_sexes
FROM images LEFT JOIN slides USING (publishing_name, slide_code)
WHERE {sql.PUBLISHED} AND publishing_name IS NOT NULL AND slide_code IS NOT NULL GROUP BY publishing_name"""


def publication_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and specimens shared by each pair of publications; these would be loaded twice."""
    return summaries.compute_publication_overlap(read_table(spark, data_dir, "images"))


PUBLICATION_OVERLAP_SQL = f"""
WITH members AS (
    SELECT *, count(*) FILTER (kind = 'publishing_name') OVER (PARTITION BY doi) AS n_names FROM (
        SELECT DISTINCT doi, kind, item FROM images UNPIVOT (item FOR kind IN (publishing_name, sample_id))
        WHERE {sql.PUBLISHED}))
SELECT a.doi AS doi_a, b.doi AS doi_b, count(*) FILTER (kind = 'publishing_name') AS n_shared_names,
    count(*) FILTER (kind = 'sample_id') AS n_shared_samples,
    n_shared_names / greatest(max(a.n_names + b.n_names) - n_shared_names, 1) AS name_overlap
FROM members a JOIN members b USING (kind, item) WHERE a.doi < b.doi GROUP BY a.doi, b.doi"""


def top_lines_per_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's top five lines by slide count, with their share of its images."""
    return summaries.get_top_lines(read_table(spark, data_dir, "images"))


TOP_LINES_SQL = f"""
SELECT doi, row_number() OVER (PARTITION BY doi ORDER BY n_slides DESC, n_images DESC, publishing_name) AS place,
    publishing_name, n_slides, n_images, n_images / sum(n_images) OVER (PARTITION BY doi) AS image_share
FROM (SELECT doi, publishing_name, count(DISTINCT slide_code) AS n_slides, count(*) AS n_images FROM images
      WHERE doi IS NOT NULL AND publishing_name IS NOT NULL AND {sql.PUBLISHED} GROUP BY ALL)
QUALIFY place <= 5"""


def catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series of new and cumulative slide counts per publication."""
    return summaries.compute_catalogue_growth(read_table(spark, data_dir, "images"))


CATALOGUE_GROWTH_SQL = """
WITH slides AS (
    SELECT doi, slide_code, date_trunc('month', make_timestamp(epoch_us(min(captured_at))))::DATE AS month_start
    FROM images WHERE doi IS NOT NULL AND slide_code IS NOT NULL AND captured_at IS NOT NULL GROUP BY doi, slide_code),
months AS (
    SELECT doi, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM slides GROUP BY doi)
SELECT doi, month_start, count(slide_code) AS n_new_slides,
    (sum(count(slide_code)) OVER (PARTITION BY doi ORDER BY month_start))::BIGINT AS n_slides_so_far
FROM months LEFT JOIN slides USING (doi, month_start) GROUP BY doi, month_start"""


def protocol_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules (e.g. DOI -> mounting protocol) for validating new metadata."""
    return habits.mine_protocol_rules(read_table(spark, data_dir, "images"))


_ANTECEDENT_COLUMNS_SQL = ", ".join(
    f"given[{index}] AS given_{column}"
    for index, column in enumerate(
        ("doi", "effector", "mounting_protocol", "age", "gender"), 1
    )
)
PROTOCOL_RULES_SQL = f"""
WITH cases AS (
    SELECT slide_code, first([doi, effector, mounting_protocol, age, gender] ORDER BY seq) AS facts
    FROM images WHERE slide_code IS NOT NULL GROUP BY slide_code),
fact_sets AS (
    SELECT list_transform(facts, lambda fact, i: if((mask >> (i - 1)) & 1 = 1, fact, NULL)) AS picked,
        count(DISTINCT slide_code) AS n
    FROM (SELECT *, unnest(range(32)) AS mask FROM cases) GROUP BY picked),
rules AS (
    SELECT n AS n_slides, k, picked[k] AS then_value,
        list_transform(picked, lambda fact, i: if(i = k, NULL, fact)) AS given,
        list_transform(picked, lambda fact, i: if(i = k, fact, NULL)) AS further
    FROM (SELECT *, unnest(range(1, 6)) AS k FROM fact_sets)
    WHERE picked[k] IS NOT NULL AND list_count(picked) > 1 AND n >= 5 AND n * 500 >= (SELECT count(*) FROM cases))
SELECT {_ANTECEDENT_COLUMNS_SQL}, ['doi', 'effector', 'mounting_protocol', 'age', 'gender'][k] AS then_column, then_value, n_slides,
    n_slides / g.n AS confidence, (n_slides / g.n) / (f.n / (SELECT count(*) FROM cases)) AS lift
FROM rules JOIN fact_sets g ON g.picked IS NOT DISTINCT FROM given
JOIN fact_sets f ON f.picked IS NOT DISTINCT FROM further
WHERE n_slides * 5 >= g.n * 4"""


def unusual_metadata_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per image; the highest scores within a publication indicate the most likely typos."""
    return habits.score_anomalies(read_table(spark, data_dir, "images"))


ANOMALY_SCORES_SQL = """
WITH shares AS (
    SELECT seq, name, count(*) OVER (PARTITION BY doi, name, value) / count(*) OVER (PARTITION BY doi, name) AS share,
        list_position(['gender', 'area', 'age', 'effector', 'objective_name', 'mounting_protocol'], name) AS place
    FROM images UNPIVOT INCLUDE NULLS (
        value FOR name IN (gender, area, age, effector, objective_name, mounting_protocol))
    WHERE doi IS NOT NULL)
SELECT seq, sum(ln(1 / share)) AS score, first(name ORDER BY share, place) AS rarest_column FROM shares GROUP BY seq"""


def approx_distinct_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per snapshot and estimate per-snapshot and combined distinct specimens from the sketches alone."""
    table_names = ("images", "images_prev")
    store = SpecimenSummaries(spark, new_scratch_path(spark, "summaries"))
    snapshots = zip(table_names, read_tables(spark, data_dir, *table_names))
    run_concurrently(
        spark,
        *(partial(store.store_sketches, name, images) for name, images in snapshots),
    )
    return store.estimate(*table_names)


def approx_imaging_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of slide imaging duration; slides older than these are unlikely to receive more images."""
    return sketches.summarise_imaging_durations(read_table(spark, data_dir, "images"))


def screen_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the previous snapshot's specimens and identify current ones that are definitely new."""
    current, previous = read_tables(spark, data_dir, "images", "images_prev")
    store = SpecimenSummaries(spark, new_scratch_path(spark, "summaries"))
    store.store_filter("images_prev", previous)
    return store.screen(current, "images_prev")


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 slides per publication for spot checks."""
    return summaries.sample_slides(read_table(spark, data_dir, "images"))
