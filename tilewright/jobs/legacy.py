"""Run the legacy curation job for a single dataset."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilewright import vocabulary
from tilewright.functions.predicates import is_chosen
from tilewright.jobs.outputs import Curated, Run, RunOutputs
from tilewright.plans.curation import (
    select_construct_columns,
    term_warnings,
    filter_by_status,
)
from tilewright.plans.legacy import find_unrecognised, make_legacy_records, label_files
from tilewright.schema import LEGACY_RECORD_FIELDS
from tilewright.session import run_concurrently
from tilewright.sources.delimited import CONSTRUCTS, KNOWN_CONSTRUCTS, LISTING
from tilewright.sources.inputs import union_bad_files, open_delimited
from tilewright.sources.scratch import checkpoint


def _run(
    outputs: RunOutputs,
    listing: DataFrame,
    constructs: DataFrame,
    bad_files: DataFrame | None,
    write_records: Callable[[DataFrame], DataFrame],
) -> Curated:
    """Write a new version of the outputs. ``write_records`` writes the sorted records and returns the result rows."""
    constructs = select_construct_columns(constructs)
    labelled_files = label_files(listing, outputs.run.doi_pattern, outputs.run.year)

    def build_and_write_records() -> DataFrame:
        records = make_legacy_records(labelled_files, constructs)
        return write_records(
            checkpoint(records.orderBy("status", "seq", *LEGACY_RECORD_FIELDS))
        )

    with outputs.new_edition():
        records, warnings, _ = run_concurrently(
            outputs.spark,
            build_and_write_records,
            lambda: outputs.write_warnings(
                checkpoint(term_warnings(labelled_files, constructs))
            ),
            lambda: outputs.write_if_any(bad_files, vocabulary.BAD_FILES_NAME),
        )
    return Curated(records, *warnings)


def curate_legacy(
    run: Run,
    listing: DataFrame,
    constructs: DataFrame,
    folder: str,
    bad_files: DataFrame | None = None,
) -> Curated:
    """Write a listing's accepted records, quarantine and warnings, followed by the manifest."""
    outputs = RunOutputs(listing.sparkSession, folder, run)

    def write_records(records: DataFrame) -> DataFrame:
        outputs.write_records(records, LEGACY_RECORD_FIELDS)
        return records.drop("publishing_name")

    return _run(outputs, listing, constructs, bad_files, write_records)


def curate_legacy_holding_unrecognised(
    run: Run,
    listing: DataFrame,
    constructs: DataFrame,
    folder: str,
    known_constructs: DataFrame | None = None,
    bad_files: DataFrame | None = None,
) -> Curated:
    """Like ``curate_legacy``, but write complete records the knowledge base cannot yet accept to a separate output.

    Returns the complete records, each marked ``ready`` or ``unrecognised``; see ``find_unrecognised`` for the reasons.
    """
    outputs = RunOutputs(listing.sparkSession, folder, run)

    def write_records(records: DataFrame) -> DataFrame:
        classified = find_unrecognised(records, constructs, known_constructs)
        ordered = checkpoint(classified.orderBy("seq", *LEGACY_RECORD_FIELDS))
        ready, unrecognised, quarantined = (
            filter_by_status(df, status).select(*LEGACY_RECORD_FIELDS)
            for df, status in (
                (ordered, "ready"),
                (ordered, "unrecognised"),
                (records, vocabulary.QUARANTINED),
            )
        )
        run_concurrently(
            outputs.spark,
            lambda: outputs.write(ready, vocabulary.ACCEPTED_NAME),
            lambda: outputs.write_if_any(unrecognised, vocabulary.UNRECOGNISED_NAME),
            lambda: outputs.write_if_any(quarantined, vocabulary.QUARANTINE_NAME),
        )
        return ordered

    return _run(outputs, listing, constructs, bad_files, write_records)


def curate_legacy_from_paths(
    spark: SparkSession,
    run: Run,
    listing: str,
    constructs: str,
    folder: str,
    known_constructs: str | None = None,
) -> Curated:
    """Run ``curate_legacy`` on table or raw file paths.

    Uses ``curate_legacy_holding_unrecognised`` if ``known_constructs`` is given. Bad files are reported and skipped.
    """
    files, lookup = inputs = run_concurrently(
        spark,
        lambda: open_delimited(spark, listing, LISTING, is_chosen(run.doi_pattern)),
        lambda: open_delimited(spark, constructs, CONSTRUCTS),
    )
    if known_constructs is None:
        return curate_legacy(
            run, files.rows, lookup.rows, folder, union_bad_files(inputs)
        )
    known = open_delimited(spark, known_constructs, KNOWN_CONSTRUCTS)
    return curate_legacy_holding_unrecognised(
        run,
        files.rows,
        lookup.rows,
        folder,
        known.rows,
        union_bad_files([*inputs, known]),
    )
