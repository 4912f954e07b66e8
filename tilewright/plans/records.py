"""Validate accepted records before loading and keep the knowledge base in sync with them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright import vocabulary
from tilewright.functions.text import contains, concat_matching_names, split_on_literal
from tilewright.operators.groups import first_per_key
from tilewright.operators.joins import enrich
from tilewright.plans.constructs import apply_fixes
from tilewright.plans.curation import (
    Lookups,
    Selection,
    make_records,
    select_publications,
    filter_by_status,
)
from tilewright.plans.snapshots import union_snapshots
from tilewright.schema import CATALOGUE_FIELDS, CONSTRUCT_FIELDS, RECORD_FIELDS

_CONTENT_FIELDS = RECORD_FIELDS[1:]
_NAME_KEYS = ("name_kind", "record_name")


def find_name_collisions(accepted_records: DataFrame) -> DataFrame:
    """Return file names and labels shared by distinct records, with the fields in which those records differ."""
    unpivot_expr = (
        "stack(2, 'filename', filename, 'label', label) AS (name_kind, record_name)"
    )
    differing_fields = concat_matching_names(
        {field: F.expr(f"min({field}) <> max({field})") for field in RECORD_FIELDS}
    )
    records_by_name = accepted_records.selectExpr("*", unpivot_expr).filter(
        "record_name <> ''"
    )
    # Most names are unique. Find the duplicates first to avoid aggregating the long fields of every record.
    duplicate_names = (
        records_by_name.groupBy(*_NAME_KEYS).count().filter("count > 1").drop("count")
    )
    return (
        enrich(records_by_name, duplicate_names, _NAME_KEYS, "inner")
        .groupBy(*_NAME_KEYS, *RECORD_FIELDS)
        .agg(F.expr("count(*) AS n_records"))
        .groupBy(*_NAME_KEYS)
        .agg(
            F.expr("sum(n_records) AS n_records"),
            F.expr("count(*) AS n_variants"),
            differing_fields.alias("differing_fields"),
        )
        .filter("n_variants > 1")
    )


def find_flawed_records(accepted_records: DataFrame) -> DataFrame:
    """Return distinct records left blank or incomplete by missing or unexpected source values, with their ``flaws``."""
    comment_prefix = vocabulary.COMMENT_FORMAT.partition("{tile}")[0]
    violations = {
        field: F.expr(f"{field} = ''")
        for field in ("filename", "label", "template", "comment")
    } | {
        "sex": ~contains("part_of", vocabulary.TERM_SEPARATOR),
        "synonyms": F.col("synonyms") == vocabulary.STANDARD_PREFIX,
        "tile": F.startswith(
            "comment", F.lit(comment_prefix + vocabulary.STITCHED_TILE)
        ),
    }
    flawed_records = accepted_records.withColumn(
        "flaws", concat_matching_names(violations)
    ).filter("flaws <> ''")
    return flawed_records.groupBy(*RECORD_FIELDS, "flaws").agg(
        F.expr("count(*) AS n_records")
    )


def extract_record_terms(accepted_records: DataFrame) -> DataFrame:
    """Return one ``(filename, relation, term)`` triple per construct, template, anatomy term and synonym."""
    term_arrays = {field: F.array(field) for field in (*CONSTRUCT_FIELDS, "template")}
    term_arrays |= {
        field: split_on_literal(field, vocabulary.TERM_SEPARATOR)
        for field in ("part_of", "synonyms")
    }
    unpivoted = (
        accepted_records.filter("filename <> ''")
        .withColumns(term_arrays)
        .unpivot("filename", list(term_arrays), "relation", "terms")
    )
    return (
        unpivoted.selectExpr("filename", "relation", "explode(terms) AS term")
        .filter("term <> ''")
        .distinct()
    )


def curate_both_snapshots(
    current: DataFrame,
    previous: DataFrame,
    lookups: Lookups,
    doi_pattern: str,
    year: str,
) -> DataFrame:
    """Curate two snapshots in one pass. ``is_current`` identifies each accepted record's source snapshot."""
    selections = (
        select_publications(snapshot, doi_pattern) for snapshot in (current, previous)
    )
    combined = Selection(
        union_snapshots(*selections, ["seq", *CATALOGUE_FIELDS]),
        lookups,
        scope=["is_current"],
    )
    records = make_records(combined.branch_rows(), lookups.constructs, F.lit(year))
    return filter_by_status(records, vocabulary.ACCEPTED).selectExpr(
        "is_current", *RECORD_FIELDS
    )


def curate_before_and_after_fixes(
    images: DataFrame, lookups: Lookups, fixes: DataFrame, doi_pattern: str, year: str
) -> DataFrame:
    """Return accepted records for lines with fixes, both before and after (``is_current``) applying them."""
    fixed_lines = fixes.select("symbol").dropna().distinct()
    original_constructs = lookups.constructs.join(fixed_lines, "symbol", "left_semi")
    constructs = union_snapshots(
        apply_fixes(original_constructs, fixes),
        original_constructs,
        ["symbol", *CONSTRUCT_FIELDS],
    )
    branch_rows = Selection(
        select_publications(images, doi_pattern), lookups
    ).branch_rows()
    records = make_records(branch_rows, constructs, F.lit(year))
    return filter_by_status(records, vocabulary.ACCEPTED).selectExpr(
        "is_current", *RECORD_FIELDS
    )


def compute_record_delta(accepted_records: DataFrame) -> DataFrame:
    """Diff previous and current records into ``load`` and ``retract`` rows. A changed record yields one of each."""
    return (
        accepted_records.groupBy(*RECORD_FIELDS)
        .agg(
            F.expr("bool_or(is_current) AS is_now"),
            F.expr("bool_or(NOT is_current) AS was_before"),
        )
        .filter("is_now <> was_before")
        .selectExpr(*RECORD_FIELDS, "if(is_now, 'load', 'retract') AS change_kind")
    )


def upsert_records(stored_records: DataFrame, accepted_records: DataFrame) -> DataFrame:
    """Upsert a run's records into a store by file name, and soft-delete (retire) stored records absent from the run.

    Incoming records are deduplicated by file name, keeping the one whose content sorts first. ``outcome`` holds the
    merge result for each file name.
    """
    content_struct = f"struct({', '.join(_CONTENT_FIELDS)})"
    keyed_records = accepted_records.filter("filename <> ''").selectExpr(
        "filename", f"{content_struct} AS new"
    )
    incoming = first_per_key(keyed_records, ["filename"], ["new"])
    existing = stored_records.selectExpr(
        "filename", f"{content_struct} AS old", "outcome = 'retired' AS was_retired"
    )
    outcome = """CASE WHEN new IS NULL THEN 'retired' WHEN old IS NULL OR was_retired THEN 'inserted'
                      WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    merged = existing.join(incoming, "filename", "full")
    latest = merged.selectExpr(
        "filename", "coalesce(new, old) AS content", f"{outcome} AS outcome"
    )
    return latest.select("filename", "content.*", "outcome")
