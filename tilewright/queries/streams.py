"""Queries that run each streaming job until it has processed all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.queries import sql_parts as sql
from tilewright.queries.defaults import MAIN_RUN, load_curation_inputs, unpack_delivery
from tilewright.sources.catalogue_json import CATALOGUE
from tilewright.sources.scratch import new_scratch_path
from tilewright.sources.tables import read_table, stream_table, table_path
from tilewright.streaming.backlog import HeldBacklog
from tilewright.streaming.catalogues import CatalogueWatcher
from tilewright.streaming.intake import DailyIngestionMetrics
from tilewright.streaming.latest import LatestImages
from tilewright.streaming.overviews import OverviewRecords
from tilewright.streaming.pairs import BrainCordPairs
from tilewright.streaming.tile_sets import CompleteTileSets


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str = "images"
) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table_name))


def stream_curate_20x(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the default run's 20x records from the image stream in micro-batches."""
    _, lookups = load_curation_inputs(spark, data_dir)
    records = OverviewRecords(spark, new_scratch_path(spark, "overviews"))
    records.start(
        _read_stream(spark, data_dir), lookups, MAIN_RUN.doi_pattern, MAIN_RUN.year
    ).awaitTermination()
    return records.read()


OVERVIEW_RECORDS_SQL = (
    f"{sql.curation()} SELECT seq, {sql.RECORD}, status FROM records WHERE branch <> 2"
)


def stream_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each JSON file in a watched directory once and return running counts per publication."""
    input_dir = unpack_delivery(spark, data_dir, [CATALOGUE])[CATALOGUE]
    watcher = CatalogueWatcher(spark, input_dir, new_scratch_path(spark, "watched"))
    watcher.start().awaitTermination()
    return watcher.read()


def stream_tile_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the table of complete 63x slides from the image stream."""
    slides = CompleteTileSets(spark, new_scratch_path(spark, "tile-sets"))
    slides.start(_read_stream(spark, data_dir)).awaitTermination()
    return slides.read()


COMPLETE_SLIDES_SQL = f"""
WITH tiles AS (SELECT slide_code, tile, min(seq) AS seq, count(*) AS n FROM {sql.TILES} GROUP BY ALL),
growing AS (SELECT *, string_agg(tile, ' ') OVER (PARTITION BY slide_code ORDER BY seq) AS so_far FROM tiles)
SELECT slide_code, min(seq) AS first_seq,
    min(seq) FILTER (contains(so_far, 'left_dorsal') AND contains(so_far, 'right_dorsal')
        AND contains(so_far, 'ventral') AND contains(so_far, 'null')) AS completed_seq,
    list(tile ORDER BY seq) AS tiles, sum(n)::BIGINT AS n_images
FROM growing GROUP BY slide_code HAVING completed_seq IS NOT NULL"""


def stream_latest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest row for each image in the stream, by capture time."""
    latest = LatestImages(spark, new_scratch_path(spark, "latest"))
    latest.start(_read_stream(spark, data_dir)).awaitTermination()
    return latest.read()


LATEST_IMAGES_SQL = """
SELECT * FROM images WHERE sample_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sample_id, area, objective, tile ORDER BY captured_at DESC NULLS LAST, seq DESC) = 1"""


def stream_held_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the backlog of lines with unresolved constructs from the image and fix streams."""
    backlog = HeldBacklog(spark, new_scratch_path(spark, "backlog"))
    fixes = _read_stream(spark, data_dir, "construct_fixes")
    constructs = read_table(spark, data_dir, "constructs")
    backlog.start(_read_stream(spark, data_dir), fixes, constructs).awaitTermination()
    return backlog.read()


HELD_BACKLOG_SQL = f"""
SELECT publishing_name, count(*) AS n_images, min(seq) AS first_seq, fix_id
FROM images ANTI JOIN (FROM {sql.FIXED_CONSTRUCTS} WHERE {sql.LOADABLE}) c ON c.symbol = publishing_name
LEFT JOIN {sql.LATEST_FIXES} f ON f.symbol = publishing_name
WHERE publishing_name IS NOT NULL AND {sql.PUBLISHED} GROUP BY ALL"""


def stream_daily_ingestion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count images and data quality issues per capture date from the image stream."""
    metrics = DailyIngestionMetrics(spark, new_scratch_path(spark, "intake"))
    metrics.start(_read_stream(spark, data_dir)).awaitTermination()
    return metrics.read()


DAILY_INGESTION_METRICS_SQL = f"""
SELECT make_timestamp(epoch_us(captured_at))::DATE AS capture_date,
    if(area IN ('Brain', 'VNC'), area, 'other') AS area_class,
    count(*) AS n_images, count(*) FILTER ({sql.PUBLISHED}) AS n_published, count(*) - count(doi) AS n_no_doi,
    count(*) - count(*) FILTER (gender IN ('Female', 'Male')) AS n_bad_gender
FROM images WHERE captured_at IS NOT NULL GROUP BY ALL"""


def stream_brain_cord_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join matching 20x brain and nerve cord images from the image stream, keeping unmatched brain images."""
    pairs = BrainCordPairs(spark, new_scratch_path(spark, "pairs"))
    pairs.start(_read_stream(spark, data_dir)).awaitTermination()
    return pairs.read()


BRAIN_CORD_PAIRS_SQL = """
WITH overviews AS (
    SELECT seq, sample_id, area, epoch_us(captured_at) AS micros FROM images
    WHERE objective = '20x' AND sample_id IS NOT NULL AND captured_at IS NOT NULL)
SELECT b.seq AS brain_seq, c.seq AS cord_seq, b.sample_id, trunc((c.micros - b.micros) / 1e6)::BIGINT AS gap_seconds
FROM (FROM overviews WHERE area = 'Brain') b LEFT JOIN (FROM overviews WHERE area = 'VNC') c
    ON b.sample_id = c.sample_id AND c.micros BETWEEN b.micros - 86400000000 AND b.micros + 86400000000"""
