"""Ingest JSON catalogues as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.predicates import matches_doi
from tilewright.sources.catalogue_json import CATALOGUE, parse_catalogues
from tilewright.sources.inputs import open_catalogue_log
from tilewright.sources.parsing import REPORT_SCHEMA, SKIPPED, UNREADABLE, ParsedFiles
from tilewright.sources.raw_files import stream_files, list_unstreamable_files
from tilewright.sources.stores import WriteLog
from tilewright.streaming.sink import start_foreach_batch

_PUBLICATION_COUNTS_SCHEMA = (
    "doi string, n_images bigint, n_published bigint, n_files bigint, last_file string"
)


def _update_publication_counts(
    previous_counts: DataFrame, images: DataFrame
) -> DataFrame:
    per_file = images.groupBy("doi", F.expr("file_name AS last_file")).agg(
        F.expr("count(*) AS n_images"),
        F.count_if(matches_doi()).alias("n_published"),
        F.expr("1L AS n_files"),
    )
    sum_exprs = [
        F.expr(f"sum({column}) AS {column}")
        for column in ("n_images", "n_published", "n_files")
    ]
    return (
        previous_counts.unionByName(per_file)
        .groupBy("doi")
        .agg(*sum_exprs, F.expr("max(last_file) AS last_file"))
    )


class CatalogueWatcher:
    """Ingest images from the catalogues in ``source_dir``, tracking per-publication counts and bad files."""

    def __init__(self, spark: SparkSession, source_dir: str, folder: str):
        self._spark = spark
        self._watched = source_dir
        self._folder = folder
        self._images = open_catalogue_log(spark, folder)
        self._bad_files = WriteLog(spark, f"{folder}/bad_files", REPORT_SCHEMA)
        self._tallies = WriteLog(spark, f"{folder}/tally", _PUBLICATION_COUNTS_SCHEMA)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = ParsedFiles(
            CATALOGUE, self._images.write(parse_catalogues(batch_df).rows, batch_id)
        )
        self._bad_files.write(parsed.bad_files(), batch_id)
        self._tallies.write(
            _update_publication_counts(
                self._tallies.read_latest(before=batch_id), parsed.records()
            ),
            batch_id,
        )

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, loading each file once. Files must arrive atomically, e.g. by a move into the directory."""
        files = stream_files(self._spark, self._watched, files_per_batch)
        return start_foreach_batch(files, self._folder, self._store, interval)

    def images(self) -> DataFrame:
        """Return the images loaded so far."""
        return ParsedFiles(CATALOGUE, self._images.read()).records()

    def bad_files(self) -> DataFrame:
        """Return the files that could not be loaded. Hidden files, which may be in-progress writes, are ``skipped``."""
        status = f"if(size = 0, '{UNREADABLE}', '{SKIPPED}')"
        unstreamable_files = list_unstreamable_files(
            self._spark, self._watched
        ).selectExpr(f"'{CATALOGUE}'", "file_name", status, "0L")
        return self._bad_files.read().union(unstreamable_files)

    def read(self) -> DataFrame:
        """Return each publication's image, public image and file counts, and its last file in name order."""
        return self._tallies.read_latest()
