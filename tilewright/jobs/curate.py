"""Run the main curation job for a single dataset."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright import vocabulary
from tilewright.functions.predicates import is_chosen
from tilewright.functions.text import format_tsv_line
from tilewright.jobs.outputs import Curated, Run, RunOutputs
from tilewright.operators.ordering import number_sections
from tilewright.plans.curation import (
    Lookups,
    Selection,
    annotate,
    make_sorted_records,
    select_publications,
    term_warnings,
)
from tilewright.schema import RECORD_FIELDS
from tilewright.session import run_concurrently
from tilewright.sources.delimited import CONSTRUCTS, DENYLIST, REPORTERS
from tilewright.sources.inputs import union_bad_files, open_delimited, open_images
from tilewright.sources.scratch import checkpoint
from tilewright.sources.tsv import header_line


def _build_selection(
    run: Run, images: DataFrame, lookups: Lookups, for_archive: bool = True
) -> Selection:
    return Selection(
        select_publications(images, run.doi_pattern), lookups, for_archive=for_archive
    )


def _build_sorted_records(
    run: Run, selection: Selection, lookups: Lookups
) -> DataFrame:
    records = make_sorted_records(
        selection.branch_rows(), lookups.constructs, F.lit(run.year)
    )
    return records.selectExpr(*RECORD_FIELDS, "status")


class DatasetResults:
    """A dataset's records, warnings and archive, each computed lazily and cached.

    Results are independent of run date, curator and dataset name, so runs differing only in those can share them.
    """

    def __init__(self, run: Run, images: DataFrame, lookups: Lookups):
        self._run = run
        self._images = images
        self._lookups = lookups
        self._selection = _build_selection(run, images, lookups)

    def are_for(self, run: Run, images: DataFrame, lookups: Lookups) -> bool:
        """Check whether a run has the same DOIs and year, and the same images and lookups by object identity."""
        same_config = (run.doi_pattern, run.year) == (
            self._run.doi_pattern,
            self._run.year,
        )
        return same_config and images is self._images and lookups is self._lookups

    @cached_property
    def records(self) -> DataFrame:
        """The records with their ``status``, in output file order."""
        return checkpoint(
            _build_sorted_records(self._run, self._selection, self._lookups)
        )

    @cached_property
    def warnings(self) -> DataFrame:
        """Warnings for sex and area values that do not map to a term."""
        annotated = annotate(self._selection.branch_rows(), F.lit(self._run.year))
        return checkpoint(term_warnings(annotated, self._lookups.constructs))

    @cached_property
    def archive(self) -> DataFrame:
        """The audit archive, in output file order."""
        return self._selection.archive_rows(F.lit(self._run.year))


def curate_dataset(
    run: Run,
    images: DataFrame,
    lookups: Lookups,
    folder: str,
    bad_files: DataFrame | None = None,
    results: DatasetResults | None = None,
) -> Curated:
    """Write a dataset's accepted records, quarantine, archive and warnings, followed by its manifest.

    Runs that share ``results`` each write all their outputs, but only the first run computes them.
    """
    results = results or DatasetResults(run, images, lookups)
    if not results.are_for(run, images, lookups):
        raise ValueError(
            "the results were made for other DOIs, another year or other inputs"
        )
    outputs = RunOutputs(images.sparkSession, folder, run)
    with outputs.new_edition():
        _, warnings, *_ = run_concurrently(
            outputs.spark,
            lambda: outputs.write_records(results.records, RECORD_FIELDS),
            lambda: outputs.write_warnings(results.warnings),
            lambda: outputs.write(results.archive, vocabulary.ARCHIVE_NAME),
            lambda: outputs.write_if_any(bad_files, vocabulary.BAD_FILES_NAME),
        )
    return Curated(results.records, *warnings)


def load_inputs(
    spark: SparkSession,
    images: str,
    reporters: str,
    denylist: str,
    constructs: str,
    run: Run | None = None,
) -> tuple[DataFrame, Lookups, DataFrame | None]:
    """Load the images and lookups from table or raw file paths, and return them with the bad file report.

    If ``run`` is given, images from other publications may be filtered out.
    """
    catalogue, *tables = inputs = run_concurrently(
        spark,
        lambda: open_images(spark, images, is_chosen(run.doi_pattern) if run else None),
        lambda: open_delimited(spark, reporters, REPORTERS),
        lambda: open_delimited(spark, denylist, DENYLIST),
        lambda: open_delimited(spark, constructs, CONSTRUCTS),
    )
    return (
        catalogue.rows,
        Lookups.of(*(table.rows for table in tables)),
        union_bad_files(inputs),
    )


def curate_from_paths(
    spark: SparkSession,
    run: Run,
    images: str,
    reporters: str,
    denylist: str,
    constructs: str,
    folder: str,
) -> Curated:
    """Run ``curate_dataset`` on table or raw file paths. Bad files are reported and skipped."""
    catalogue, lookups, bad_files = load_inputs(
        spark, images, reporters, denylist, constructs, run
    )
    return curate_dataset(run, catalogue, lookups, folder, bad_files)


def archive_dataset(
    run: Run, images: DataFrame, lookups: Lookups, folder: str
) -> DataFrame:
    """Write only a dataset's audit archive, and return its rows."""
    archive = _build_selection(run, images, lookups).archive_rows(F.lit(run.year))
    RunOutputs(images.sparkSession, folder, run).write(archive, vocabulary.ARCHIVE_NAME)
    return archive


def export_records(
    run: Run, images: DataFrame, lookups: Lookups, folder: str
) -> DataFrame:
    """Write only the accepted and quarantine outputs, and return their numbered lines (the header is line 0)."""
    outputs = RunOutputs(images.sparkSession, folder, run)
    selection = _build_selection(run, images, lookups, for_archive=False)
    numbered, n_records = number_sections(
        _build_sorted_records(run, selection, lookups), "status", "line_no", start=1
    )
    outputs.write_records(numbered, RECORD_FIELDS)

    file_names = [
        outputs.name(vocabulary.ACCEPTED_NAME),
        outputs.name(vocabulary.QUARANTINE_NAME),
    ]
    headers = outputs.spark.range(1, numPartitions=1).select(
        F.explode(
            F.lit(file_names if n_records[vocabulary.QUARANTINED] else file_names[:1])
        ).alias("file_name"),
        F.expr("0L AS line_no"),
        F.lit(header_line(RECORD_FIELDS)).alias("line_text"),
    )
    lines = numbered.select(
        F.when(F.col("status") == vocabulary.ACCEPTED, file_names[0])
        .otherwise(file_names[1])
        .alias("file_name"),
        "line_no",
        format_tsv_line(RECORD_FIELDS).alias("line_text"),
    )
    return headers.unionByName(lines)
