"""Default run configuration and shared input loaders for the queries."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs.outputs import Run
from tilewright.plans.curation import Lookups
from tilewright.session import run_concurrently
from tilewright.sources.catalogue_json import CATALOGUE
from tilewright.sources.raw_files import unpack_files
from tilewright.sources.scratch import new_scratch_path
from tilewright.sources.tables import read_table, read_tables
from tilewright.vocabulary import BRAIN, TEMPLATES

MAIN_RUN = Run(
    "10.0000/nq.1|10.0000/vx.2", "atlas_main", "2025", "cur01", date(2025, 7, 1)
)
LEGACY_RUN = replace(MAIN_RUN, template=TEMPLATES[BRAIN])

# Training cutoff: models are trained on data captured before the previous snapshot was taken.
LEARN_BEFORE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def load_curation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookups]:
    """Load the current images and the three lookup tables."""
    images, *lookups = read_tables(
        spark, data_dir, "images", "reporters", "denylist", "constructs"
    )
    return images, Lookups.of(*lookups)


def read_packed_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON catalogues, which are stored in ``data_dir`` as one row per file."""
    return read_table(spark, data_dir, "catalogue_files").selectExpr(
        "file_name", "file_bytes AS content"
    )


def read_packed_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV and TSV files, which are stored in ``data_dir`` as one row per file."""
    files = read_table(spark, data_dir, "delimited_files")
    return files.selectExpr("file_name", "kind", "binary(file_text) AS content")


def unpack_delivery(
    spark: SparkSession, data_dir: str, kinds: Sequence[str]
) -> dict[str, str]:
    """Unpack the files of the given kinds byte for byte and return a mapping from kind to output directory."""
    delivery_dir = new_scratch_path(spark, "delivery")

    def unpack(kind: str) -> str:
        if kind == CATALOGUE:
            files = read_packed_catalogues(spark, data_dir)
        else:
            files = read_packed_delimited(spark, data_dir).filter(f"kind = '{kind}'")
        unpack_files(files, f"{delivery_dir}/{kind}")
        return f"{delivery_dir}/{kind}"

    return dict(
        zip(kinds, run_concurrently(spark, *(partial(unpack, kind) for kind in kinds)))
    )
