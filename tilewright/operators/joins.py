"""Null-safe, skew-resistant joins that keep a hot key from being processed in a single task."""

import math
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tilewright.session import run_concurrently
from tilewright.sources.scratch import tabulate

# Keys outside the top 64 each hold under 1/64 of the rows; adaptive query execution (AQE) splits them if needed.
_MAX_SALTED_KEYS = 64
_SPLITS_PER_PARTITION = 4
_MIN_SPLIT_ROWS = 50
# Memory overhead per hash table entry and per row field, excluding the data itself.
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[\s:+-]*(Join|Aggregate|Window|Sort|Repartition|\w*(Arrow|Python|Pandas))",
    re.MULTILINE,
)


def join_on(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join on columns of the same name. Duplicate keys produce one row per match.

    Null-safe keys also force a separate shuffle on each side, even one already grouped by the join keys. This plan
    shape lets AQE split a skewed partition, or broadcast a side that turns out to be small at runtime.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_broadcastable(table: DataFrame) -> bool:
    """Check whether the planner's size estimate (the compressed size for Parquet) is within the broadcast threshold."""
    return int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(table)


def _is_broadcastable(table: DataFrame) -> bool:
    """Whether the rows, counted and measured unpacked, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    if not _is_estimated_broadcastable(table):
        return False
    size_exprs = [str(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns))]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0L)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"{_BYTES_PER_FIELD} * coalesce(octet_length(string(`{field.name}`)), 0L)"
            )
    ((n_bytes,),) = (
        table.coalesce(1)
        .selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
        .collect()
    )
    return n_bytes <= _get_broadcast_threshold(table)


def _materialise_if_expensive(table: DataFrame) -> DataFrame:
    """Materialise the table unless recomputing it costs only a scan."""
    return (
        tabulate(table)
        if _EXPENSIVE_OPERATOR_PATTERN.search(
            table._jdf.queryExecution().optimizedPlan().toString()
        )
        else table
    )


def _content_hash(table: DataFrame) -> Column:
    return F.xxhash64(
        *(
            f"`{column}`"
            for column, dtype in table.dtypes
            if not re.search("map<|variant", dtype)
        )
    )


def _n_splits_per_key(table: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of splits each key needs so that no split exceeds a fraction of a shuffle partition."""
    # xxhash64 ignores nulls, so include a null indicator for each key.
    key_hash = F.xxhash64(*keys, *map(F.isnull, keys))
    counts_df = (
        table.select(key_hash.alias("key")).rollup("key").agg(F.expr("count(*) AS n"))
    )
    # The first row is the rollup's grand total.
    top_counts = (
        counts_df.orderBy(F.desc("n"), F.asc_nulls_first("key"))
        .limit(_MAX_SALTED_KEYS + 1)
        .collect()
    )
    n_splits = _SPLITS_PER_PARTITION * int(
        table.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    split_size = max(top_counts[0].n / n_splits if top_counts else 0, _MIN_SPLIT_ROWS)
    hot_key_splits = [
        F.when(key_hash == row.key, math.ceil(row.n / split_size))
        for row in top_counts[1:]
        if row.n > split_size
    ]
    return F.coalesce(*hot_key_splits, F.lit(1))


def _explode_salts(n_splits: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_splits - 1))


def enrich(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table on null-safe keys, handling skew on either side.

    The lookup is broadcast only if its measured size is within the broadcast threshold. Otherwise, keys are counted
    on both sides, each hot key is salted across several tasks, and only that key's rows on the other side are
    replicated. ``how`` must be ``left`` or ``inner``.
    """
    if _is_broadcastable(lookup_df):
        return join_on(df, F.broadcast(lookup_df), keys, how)
    # The planner overestimates filtered or derived tables. Materialising gives a true size and avoids recomputation.
    lookup_df = tabulate(lookup_df)
    if _is_broadcastable(lookup_df):
        return join_on(df, F.broadcast(lookup_df), keys, how)
    df = _materialise_if_expensive(df)
    count_jobs = (
        partial(_n_splits_per_key, side_df, keys) for side_df in (df, lookup_df)
    )
    row_splits, lookup_splits = run_concurrently(df.sparkSession, *count_jobs)
    # Unlike random salts, these are deterministic across task retries: they depend on an input row's content and
    # source partition, and on a lookup row's position in the materialised table.
    left_df = df.withColumn(
        "_row_piece",
        F.pmod(_content_hash(df).bitwiseXOR(F.spark_partition_id()), row_splits),
    )
    right_df = lookup_df.withColumn(
        "_lookup_piece", F.pmod(F.hash(F.monotonically_increasing_id()), lookup_splits)
    )
    left_df = left_df.withColumn("_lookup_piece", _explode_salts(lookup_splits))
    right_df = right_df.withColumn("_row_piece", _explode_salts(row_splits))
    # Force a sort-merge join; otherwise the planner would broadcast either side based on its compressed size.
    right_df = right_df.withColumn("_found", F.lit(True)).hint("merge")
    joined_df = join_on(left_df, right_df, [*keys, "_row_piece", "_lookup_piece"], how)
    # A key salted on the lookup side always has matches, so drop unmatched replicas: they only hit an empty split.
    return joined_df.where(F.col("_found") | (lookup_splits == 1)).drop(
        "_row_piece", "_lookup_piece", "_found"
    )


def flag_matches(df: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null ``flag_col`` that is true if the row has a null-safe match on all columns of ``lookup_df``."""
    flags_df = lookup_df.withColumn(flag_col, F.lit(True))
    if _is_broadcastable(flags_df):
        # Coalesce to one partition to deduplicate without a shuffle.
        flagged_df = join_on(
            df, F.broadcast(flags_df.coalesce(1).distinct()), lookup_df.columns
        )
    else:
        flagged_df = enrich(df, flags_df.distinct(), lookup_df.columns)
    return flagged_df.withColumn(flag_col, F.isnotnull(flag_col))


def band_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    tolerance: int,
) -> DataFrame:
    """Join rows with equal keys whose integer columns ``left_col`` and ``right_col`` differ by at most ``tolerance``.

    Values are bucketed into bands that extend the join key, so a row is compared with nearby rows, not its whole group.
    """
    band_width = max(2 * tolerance, 1)
    nearby_bands = f"sequence((`{left_col}` - {tolerance}) DIV {band_width}, (`{left_col}` + {tolerance}) DIV {band_width})"
    probes_df = left_df.withColumn("_band", F.expr(f"explode({nearby_bands})"))
    targets_df = right_df.withColumn("_band", F.expr(f"`{right_col}` DIV {band_width}"))
    candidates_df = join_on(probes_df, targets_df, [*keys, "_band"], "inner")
    return candidates_df.where(
        f"abs(`{left_col}` - `{right_col}`) <= {tolerance}"
    ).drop("_band")
