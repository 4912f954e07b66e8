"""Compare a new catalogue snapshot with a previous one."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tilewright.operators.membership import FILTER_SCHEMA, build_bloom_filter
from tilewright.plans import sketches
from tilewright.plans.snapshots import compare_values, compare_nth_records
from tilewright.session import run_concurrently
from tilewright.sources import filesystem
from tilewright.sources.inputs import Input, open_whole_images
from tilewright.sources.scratch import checkpoint
from tilewright.sources.stores import WriteLog
from tilewright.sources.tsv import write_tsv


class SnapshotReview(NamedTuple):
    """The two comparison tables and the bad file report paths. Any report means the review is incomplete."""

    publications: DataFrame
    records: DataFrame
    bad_file_reports: list[str]


def review_snapshots(
    spark: SparkSession, current: str, previous: str, folder: str, position: int = 1
) -> SnapshotReview:
    """Write side-by-side comparisons of two snapshots' publications and of their records at ``position``.

    A snapshot is a table or a set of plain or compressed JSON catalogues. Bad files are skipped and reported with a
    warning, since their publications would otherwise appear to have been added or removed.
    """
    snapshots = run_concurrently(
        spark,
        *(partial(open_whole_images, spark, path) for path in (current, previous)),
    )
    images = [snapshot.rows for snapshot in snapshots]

    def write_sorted(df: DataFrame, name: str, *sort_columns: str) -> DataFrame:
        checkpointed = checkpoint(df.orderBy(*sort_columns))
        write_tsv(checkpointed, f"{folder}/{name}.tsv")
        return checkpointed

    def report_bad_files(side: str, snapshot: Input) -> str | None:
        path = f"{folder}/bad_files_{side}.tsv"
        filesystem.archive_existing_output(spark, path)
        if snapshot.bad_files is None or snapshot.bad_files.isEmpty():
            return None
        write_tsv(snapshot.bad_files, path)
        logging.getLogger(__name__).warning(
            "The review is incomplete: some files could not be loaded; see %s", path
        )
        return path

    publications, records, *report_paths = run_concurrently(
        spark,
        lambda: write_sorted(
            compare_values(*images), "publications", "place_current", "place_previous"
        ),
        lambda: write_sorted(
            compare_nth_records(*images, position), "records", "json_key"
        ),
        *(
            partial(report_bad_files, *args)
            for args in zip(("current", "previous"), snapshots)
        ),
    )
    return SnapshotReview(
        publications, records, [path for path in report_paths if path]
    )


class SpecimenSummaries:
    """Persisted summaries of named snapshots, for comparison with later snapshots without the original images."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _log(self, snapshot: str, summary_type: str, schema: str) -> WriteLog:
        return WriteLog(
            self._spark,
            f"{self._folder}/{summary_type}-{filesystem.escape_name(snapshot)}",
            schema,
        )

    def _read(self, snapshot: str, summary_type: str, schema: str) -> DataFrame:
        log = self._log(snapshot, summary_type, schema)
        if not log.numbers():
            raise LookupError(
                f"no {summary_type} of the snapshot {snapshot!r} in {self._folder}"
            )
        return log.read_latest()

    def store_sketches(self, snapshot: str, images: DataFrame) -> None:
        """Store a snapshot's specimen cardinality sketches for use by ``estimate``."""
        self._log(snapshot, "sketches", sketches.SKETCH_SCHEMA).write(
            sketches.build_specimen_sketches(images)
        )

    def estimate(self, current: str, previous: str) -> DataFrame:
        """Estimate distinct specimen counts per publication for each snapshot and for their union."""
        stored = (
            self._read(snapshot, "sketches", sketches.SKETCH_SCHEMA)
            for snapshot in (current, previous)
        )
        return sketches.estimate_specimens(*stored)

    def store_filter(self, snapshot: str, images: DataFrame) -> None:
        """Store a Bloom filter of a snapshot's sample IDs for use by ``screen``."""
        self._log(snapshot, "filter", FILTER_SCHEMA).write(
            build_bloom_filter(images, "sample_id")
        )

    def screen(self, images: DataFrame, previous: str) -> DataFrame:
        """Flag each specimen in ``images`` that may be in the ``previous`` snapshot, using its Bloom filter."""
        return sketches.flag_maybe_seen_specimens(
            images, self._read(previous, "filter", FILTER_SCHEMA)
        )
