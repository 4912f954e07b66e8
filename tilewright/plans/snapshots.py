"""Inspect, deduplicate and diff catalogue snapshots."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.operators.groups import repartition_and_aggregate
from tilewright.operators.ordering import number_rows
from tilewright.schema import CATALOGUE_FIELDS, IMAGE_FIELDS, IMAGE_KEY_FIELDS
from tilewright.session import run_concurrently
from tilewright.sources.scratch import checkpoint

# A top-k collects k rows from every partition into a single task, so it only suits small offsets.
_MAX_TOP_K = 100


def union_snapshots(
    current: DataFrame, previous: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union two snapshots, tagging rows with ``is_current`` so they can be compared in a single shuffle."""
    return current.selectExpr("true AS is_current", *columns).union(
        previous.selectExpr("false", *columns)
    )


def distinct_values(snapshot: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values, including null, with row count ``n`` and first-seen rank ``place``."""
    value_counts = snapshot.groupBy(column).agg(
        F.expr("count(*) AS n"), F.expr("min(seq) AS seq")
    )
    return number_rows(value_counts, ["seq"], "place", start=1).drop("seq")


def compare_values(
    current: DataFrame, previous: DataFrame, column: str = "doi"
) -> DataFrame:
    """Compare each value's row count and first-seen rank across snapshots, and mark it added, removed or kept."""
    value_counts = run_concurrently(
        current.sparkSession,
        *(
            partial(distinct_values, snapshot, column)
            for snapshot in (current, previous)
        ),
    )
    compared = (
        union_snapshots(*value_counts, [column, "n", "place"])
        .groupBy(column)
        .agg(
            F.expr("sum(if(is_current, n, 0)) AS n_current"),
            F.expr("sum(if(is_current, 0, n)) AS n_previous"),
            F.expr("max(place) FILTER (WHERE is_current) AS place_current"),
            F.expr("max(place) FILTER (WHERE NOT is_current) AS place_previous"),
        )
    )
    status = "CASE WHEN n_previous = 0 THEN 'added' WHEN n_current = 0 THEN 'removed' ELSE 'kept' END"
    return compared.withColumn("status", F.expr(status))


def get_nth_record(snapshot: DataFrame, index: int) -> DataFrame:
    """Return the record at a zero-based index in source order, or no rows if the snapshot is too short.

    The index is resolved from ``seq`` alone, so the other columns are only scanned where that record is stored.
    """
    seq_values = snapshot.select("seq")
    if index < _MAX_TOP_K:
        target_seq = seq_values.orderBy("seq").offset(index).limit(1)
    else:
        target_seq = (
            number_rows(seq_values, ["seq"], "place")
            .filter(f"place = {index}")
            .drop("place")
        )
    return snapshot.filter(F.col("seq") == target_seq.scalar())


def compare_nth_records(
    current: DataFrame, previous: DataFrame, index: int
) -> DataFrame:
    """Compare the types and values of the records at ``index``, with one row per key in either snapshot's ``members``.

    The type is ``absent`` if the key only occurs in the snapshot's other records, and null if it occurs in none.
    """

    def extract_members(snapshot: DataFrame) -> DataFrame:
        keys = snapshot.selectExpr("explode(members.json_key) AS json_key")
        return (
            get_nth_record(snapshot, index)
            .selectExpr("inline(members)")
            .unionByName(keys, allowMissingColumns=True)
        )

    combined = union_snapshots(
        extract_members(current),
        extract_members(previous),
        ["json_key", "value_type", "value"],
    )
    agg_exprs = []
    for side, predicate in (("current", "is_current"), ("previous", "NOT is_current")):
        fallback_type = f"if(bool_or({predicate}), 'absent', NULL)"
        agg_exprs.append(
            f"coalesce(max(value_type) FILTER (WHERE {predicate}), {fallback_type}) AS {side}_type"
        )
        agg_exprs.append(f"max(value) FILTER (WHERE {predicate}) AS {side}_value")
    return combined.distinct().groupBy("json_key").agg(*map(F.expr, agg_exprs))


def deduplicate_images(images: DataFrame) -> DataFrame:
    """Keep each image's first occurrence, adding a consecutive ``place`` and its row and distinct DOI counts."""
    deduplicated = repartition_and_aggregate(
        images.select("seq", *CATALOGUE_FIELDS),
        IMAGE_FIELDS,
        F.expr("min(seq) AS first_seq"),
        F.expr("min_by(doi, seq) AS doi"),
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT doi) AS n_dois"),
        # Partition by specimen, since its images share most field values.
        shuffle_by=["slide_code", "sample_id"],
    )
    # A sort reads its input twice, first to sample it. Checkpoint to avoid repeating the shuffle read and aggregation.
    numbered = number_rows(checkpoint(deduplicated), ["first_seq"], "place")
    return numbered.selectExpr(
        "first_seq", "place", *CATALOGUE_FIELDS, "n_rows", "n_dois"
    )


def diff_images(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the rows that were added or removed between snapshots, or whose occurrence count changed."""
    change_kind = "CASE WHEN n_previous = 0 THEN 'added' WHEN n_current = 0 THEN 'removed' ELSE 'recounted' END"
    return (
        union_snapshots(current, previous, CATALOGUE_FIELDS)
        .groupBy(*CATALOGUE_FIELDS)
        .agg(
            F.expr("count_if(NOT is_current) AS n_previous"),
            F.expr("count_if(is_current) AS n_current"),
        )
        .filter("n_previous <> n_current")
        .withColumn("change_kind", F.expr(change_kind))
    )


def diff_fields(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return one row per changed column of each image in both snapshots, comparing the image's first row in each."""
    value_columns = [
        column for column in CATALOGUE_FIELDS if column not in IMAGE_KEY_FIELDS
    ]
    value_struct = f"struct({', '.join(value_columns)})"
    versions = (
        union_snapshots(current, previous, ["seq", *CATALOGUE_FIELDS])
        .filter("sample_id IS NOT NULL")
        .groupBy(*IMAGE_KEY_FIELDS)
        .agg(
            F.expr(f"min_by({value_struct}, seq) FILTER (WHERE NOT is_current) AS old"),
            F.expr(f"min_by({value_struct}, seq) FILTER (WHERE is_current) AS new"),
        )
    )
    stack_args = ", ".join(
        f"'{column}', old.{column}, new.{column}" for column in value_columns
    )
    return (
        versions.filter("old <> new")
        .selectExpr(
            *IMAGE_KEY_FIELDS,
            f"stack({len(value_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
