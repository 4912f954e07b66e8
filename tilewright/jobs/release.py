"""Release a run's quarantined records once their constructs have been fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright import vocabulary
from tilewright.functions.predicates import has_both_constructs
from tilewright.jobs.outputs import Run, RunOutputs
from tilewright.operators.joins import enrich, join_on
from tilewright.plans.constructs import apply_fixes
from tilewright.plans.curation import (
    Lookups,
    Selection,
    make_sorted_records,
    select_publications,
    filter_by_status,
)
from tilewright.schema import CONSTRUCT_FIELDS, RECORD_FIELDS
from tilewright.session import run_concurrently
from tilewright.sources.scratch import checkpoint, tabulate
from tilewright.sources.tsv import write_tsv

# Record fields derived from the image, which construct fixes never change.
_IMAGE_FIELDS = tuple(field for field in RECORD_FIELDS if field not in CONSTRUCT_FIELDS)


def _summarize_original_acceptance(constructs: DataFrame) -> DataFrame:
    """Flag, for each line in ``constructs``, whether the original run accepted any and all of its records."""
    is_accepted = has_both_constructs()
    return constructs.groupBy("symbol").agg(
        F.bool_or(is_accepted).alias("any_accepted"),
        F.bool_and(is_accepted).alias("all_accepted"),
    )


def _resolve_quarantine_constructs(
    constructs: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Return fixed constructs for held lines, plus the incomplete rows of other lines, whose records are unchanged."""
    accepted = _summarize_original_acceptance(constructs).filter("any_accepted")
    fixed = join_on(
        apply_fixes(constructs, fixes).drop("fix_id"), accepted, ["symbol"], "left_anti"
    )
    return fixed.unionByName(
        join_on(
            constructs.filter(~has_both_constructs()), accepted, ["symbol"], "left_semi"
        )
    )


def _rebuild_quarantined_records(
    run: Run, images: DataFrame, lookups: Lookups, fixes: DataFrame
) -> DataFrame:
    """Rebuild the run's quarantined records in output file order, flagging those of held lines with ``is_held``."""
    selection, constructs = run_concurrently(
        images.sparkSession,
        lambda: Selection(
            select_publications(images, run.doi_pattern), lookups, for_archive=False
        ),
        lambda: tabulate(_resolve_quarantine_constructs(lookups.constructs, fixes)),
    )
    outcomes = _summarize_original_acceptance(lookups.constructs).withColumnRenamed(
        "symbol", "publishing_name"
    )
    quarantined = enrich(selection.branch_rows(), outcomes, ["publishing_name"]).filter(
        "all_accepted IS NOT TRUE"
    )
    return make_sorted_records(quarantined, constructs, F.lit(run.year)).selectExpr(
        "publishing_name",
        *RECORD_FIELDS,
        "status",
        "any_accepted IS NOT TRUE AS is_held",
    )


def _validate_no_records_lost(outputs: RunOutputs, records: DataFrame) -> None:
    quarantined = filter_by_status(
        outputs.read_records(RECORD_FIELDS), vocabulary.QUARANTINED
    )
    if not quarantined.join(records, list(_IMAGE_FIELDS), "left_anti").isEmpty():
        raise ValueError(
            "the quarantine holds records that these inputs do not give; pass the inputs of its run"
        )


def release_quarantined_records(
    run: Run,
    images: DataFrame,
    lookups: Lookups,
    fixes: DataFrame,
    folder: str,
    bad_files: DataFrame | None = None,
) -> DataFrame:
    """Release quarantined records that ``fixes`` make loadable. The other arguments come from the original run.

    A line is held if none of its records were accepted. Newly released records are written to a numbered release file,
    then logged, and only then removed from the quarantine. The log prevents later calls from releasing or quarantining
    them again, regardless of later fixes. Raises ``ValueError`` if the inputs no longer yield all quarantined records.
    Returns the records of all held lines, each marked ``released`` or ``held``.
    """
    outputs = RunOutputs(images.sparkSession, folder, run)
    outputs.write_if_any(bad_files, vocabulary.RELEASE_BAD_FILES_NAME)
    log = outputs.release_log()
    records = checkpoint(
        _rebuild_quarantined_records(run, images, lookups, fixes).withColumn(
            "order", F.monotonically_increasing_id()
        )
    )
    _validate_no_records_lost(outputs, records)
    pending = join_on(
        records, log.read(), ["publishing_name", *_IMAGE_FIELDS], "left_anti"
    )
    pending = checkpoint(pending.orderBy("order"))
    releasable = filter_by_status(pending, vocabulary.ACCEPTED).select(
        "publishing_name", *RECORD_FIELDS
    )
    if not releasable.isEmpty():
        release_number = log.next_number()
        write_tsv(
            releasable.drop("publishing_name"),
            outputs.path(vocabulary.RELEASE_NAME, number=release_number),
        )
        log.write(releasable, release_number)
    remaining = filter_by_status(pending, vocabulary.QUARANTINED).select(*RECORD_FIELDS)
    outputs.write_if_any(remaining, vocabulary.QUARANTINE_NAME)
    status_expr = f"if(status = '{vocabulary.ACCEPTED}', 'released', 'held') AS status"
    return records.filter("is_held").selectExpr(
        "publishing_name", *RECORD_FIELDS, status_expr
    )
