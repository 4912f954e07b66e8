"""Tests that streams match the batch results given shuffled micro-batches and a batch replayed after a restart."""

import random
from collections import Counter, defaultdict
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests import plain_readers
from tests.comparison import assert_matches_sql, rows, values
from tests.sessions import settings
from tests.tables import images, make_tile_overrides
from tilewright.operators.joins import enrich
from tilewright.queries import streams
from tilewright.queries.defaults import (
    MAIN_RUN,
    load_curation_inputs,
    read_packed_catalogues,
)
from tilewright.sources.raw_files import unpack_files
from tilewright.sources.tables import read_table, stream_table
from tilewright.streaming.backlog import HeldBacklog
from tilewright.streaming.catalogues import CatalogueWatcher
from tilewright.streaming.intake import DailyIngestionMetrics
from tilewright.streaming.latest import LatestImages
from tilewright.streaming.overviews import OverviewRecords
from tilewright.streaming.pairs import BrainCordPairs
from tilewright.streaming.tile_sets import CompleteTileSets

N_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_with_restart(
    write_batch: Callable[[int], None],
    start_query: Callable[[], StreamingQuery],
    folder: Path,
) -> None:
    """Stream two batches, delete the second's commit files to force a replay, and restart with the third pending."""
    for batch_id in range(N_BATCHES):
        write_batch(batch_id)
        start_query().awaitTermination()
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (folder / "progress" / "commits" / commit_file).unlink()


class FileStreamFeed:
    """File stream source for tests that writes shuffled table rows to input folders one batch at a time."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder

    def deliver(self, batch_id: int) -> None:
        for name in ("images", "construct_fixes"):
            table = pq.read_table(f"{self._data_dir}/{name}.parquet")
            indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
            (self._folder / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(indices[batch_id::N_BATCHES]),
                self._folder / name / f"{batch_id}.parquet",
            )

    def stream(self, name: str = "images"):
        return stream_table(self._spark, str(self._folder / name))


@pytest.fixture
def feed(spark, odd_dir, tmp_path) -> FileStreamFeed:
    return FileStreamFeed(spark, odd_dir, tmp_path / "feed")


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        pytest.param(CompleteTileSets, streams.COMPLETE_SLIDES_SQL, id="tile_sets"),
        pytest.param(LatestImages, streams.LATEST_IMAGES_SQL, id="latest_images"),
        pytest.param(
            DailyIngestionMetrics,
            streams.DAILY_INGESTION_METRICS_SQL,
            id="daily_intake",
        ),
        pytest.param(BrainCordPairs, streams.BRAIN_CORD_PAIRS_SQL, id="pairs"),
    ],
)
def test_image_stream(spark, odd_dir, feed, tmp_path, job_class, statement):
    job = job_class(spark, str(tmp_path))
    assert job.read().isEmpty()
    run_with_restart(feed.deliver, lambda: job.start(feed.stream()), tmp_path)
    assert_matches_sql(job.read(), statement, odd_dir)


def test_tile_lookup_reads_only_earlier_batches(spark, tmp_path, monkeypatch):
    scanned_batches = []

    def spy_enrich(stored_df, *args):
        scanned_batches.append(values(stored_df, "_batch"))
        return enrich(stored_df, *args)

    monkeypatch.setattr("tilewright.sources.stores.enrich", spy_enrich)
    first_batch = [
        *make_tile_overrides("late", ["ventral", None]),
        *make_tile_overrides(""),
        *make_tile_overrides(None),
    ]
    catalogue_df = images(
        spark,
        *first_batch,
        *make_tile_overrides("late"),
        *make_tile_overrides("open", ["ventral"]),
    )
    job = CompleteTileSets(spark, str(tmp_path / "job"))
    folder = str(tmp_path / "feed")
    for batch_filter in ("seq < 100", "seq >= 100"):
        catalogue_df.filter(batch_filter).write.mode("append").parquet(folder)
        job.start(stream_table(spark, folder)).awaitTermination()
    assert scanned_batches == [{0: 2}]
    assert rows(job.read()) == {
        ("", 20, 50, ("ventral", "left_dorsal", "null", "right_dorsal"), 4): 1,
        ("late", 0, 130, ("ventral", "null", "left_dorsal", "right_dorsal"), 6): 1,
    }


def test_running_stream_processes_backlog_in_bounded_batches(
    spark, odd_dir, feed, tmp_path
):
    for batch_id in range(N_BATCHES):
        feed.deliver(batch_id)
    job = DailyIngestionMetrics(spark, str(tmp_path))
    query = job.start(
        stream_table(spark, str(tmp_path / "feed" / "images"), files_per_batch=1),
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (
        sum(progress.numInputRows > 0 for progress in query.recentProgress) == N_BATCHES
    )
    assert_matches_sql(job.read(), streams.DAILY_INGESTION_METRICS_SQL, odd_dir)


def test_overview_records(spark, odd_dir, feed, tmp_path):
    job = OverviewRecords(spark, str(tmp_path))
    _, lookups = load_curation_inputs(spark, odd_dir)
    run_with_restart(
        feed.deliver,
        lambda: job.start(feed.stream(), lookups, MAIN_RUN.doi_pattern, MAIN_RUN.year),
        tmp_path,
    )
    assert_matches_sql(job.read(), streams.OVERVIEW_RECORDS_SQL, odd_dir)


def test_backlog_from_image_and_fix_streams(spark, odd_dir, feed, tmp_path):
    job = HeldBacklog(spark, str(tmp_path))
    constructs_df = read_table(spark, odd_dir, "constructs")
    run_with_restart(
        feed.deliver,
        lambda: job.start(feed.stream(), feed.stream("construct_fixes"), constructs_df),
        tmp_path,
    )
    assert_matches_sql(job.read(), streams.HELD_BACKLOG_SQL, odd_dir)


def compute_expected_counts(data_dir: str) -> Counter:
    by_doi = defaultdict(list)
    for name, _, *fields in plain_readers.read_catalogue_rows(data_dir):
        image = dict(zip(plain_readers.JSON_KEYS, fields))
        by_doi[image["doi"]].append(
            (name, "1" in (image["published_externally"] or ""))
        )
    return Counter(
        (
            doi,
            len(entries),
            sum(is_published for _, is_published in entries),
            len(dict(entries)),
            max(entries)[0],
        )
        for doi, entries in by_doi.items()
    )


def test_watched_folder(spark, odd_dir, tmp_path):
    watched_dir = str(tmp_path / "watched")
    job = CatalogueWatcher(spark, watched_dir, str(tmp_path))
    packed_df = read_packed_catalogues(spark, odd_dir)

    def write_batch(batch_id: int) -> None:
        unpack_files(
            packed_df.filter(f"pmod(hash(file_name), {N_BATCHES}) = {batch_id}"),
            watched_dir,
        )

    run_with_restart(write_batch, job.start, tmp_path)
    assert rows(job.images()) == Counter(plain_readers.read_catalogue_rows(odd_dir))
    assert rows(job.read()) == compute_expected_counts(odd_dir)
    assert rows(job.bad_files(), "file_name", "status") == Counter(
        (name, status)
        for name, (status, _) in plain_readers.catalogues(odd_dir).items()
        if status not in ("ok", "empty")
    )


def test_catalogues_in_one_batch(spark, odd_dir):
    assert rows(
        streams.stream_catalogue_files(spark, odd_dir)
    ) == compute_expected_counts(odd_dir)
