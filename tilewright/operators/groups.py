"""Grouped reductions. All are aggregations, so Spark can partially aggregate before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.predicates import null_as_false
from tilewright.functions.text import contains, concat_matching_names
from tilewright.operators.joins import enrich, join_on
from tilewright.sources.scratch import tabulate

# With up to this many salts, a group's salts are tracked as a bitmask in a single long.
_MIN_SALTS = 64
# Groups with more rows than this are treated as skewed and are not collected in a single task.
_MAX_COLLECTED_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames with ``union_all``, recording each one's name in ``tag_col``."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values_sql = ", ".join(f"`{column}`" for column in df.columns if column not in keys)
    order_sql = ", ".join(f"`{column}`" for column in order_by)
    agg_df = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({values_sql}), struct({order_sql})) AS _row"),
        *extra_aggs,
    )
    original_cols = [
        f"`{column}`" if column in keys else f"_row.`{column}`" for column in df.columns
    ]
    return agg_df.selectExpr(*original_cols, *agg_df.columns[len(keys) + 1 :])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls first), followed by any extra aggregates."""
    return _select_one_per_key(df, keys, order_by, "min_by", extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (ascending, nulls first), followed by any extra aggregates."""
    return _select_one_per_key(df, keys, order_by, "max_by", extra_aggs)


def mode_per_key(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, tie: str | None = None
) -> DataFrame:
    """Return the value with the highest ``count`` per key. The lowest ``tie`` (default ``value_col``) breaks ties.

    Adds ``total``, the sum of the key's counts, and ``n_values``, its number of values.
    """
    ranked_df = counts_df.withColumn("_rarity", F.expr("-count"))
    totals = F.expr("sum(count) AS total"), F.expr("count(*) AS n_values")
    return first_per_key(ranked_df, keys, ["_rarity", tie or value_col], *totals).drop(
        "_rarity"
    )


def deduplicate_keep_first(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on every column except ``order_col``, keeping its minimum. Nulls compare as equal."""
    return df.groupBy(*(column for column in df.columns if column != order_col)).agg(
        F.min(order_col).alias(order_col)
    )


def repartition_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    shuffle_by: Sequence[str],
    max_gathered_rows: int = _MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Aggregate by wide, high-cardinality keys that gain little from partial aggregation.

    Rows are shuffled once, on the ``shuffle_by`` keys only, so similar rows are colocated and compress well. Those
    keys are counted first to detect skew: rows with a hot key are instead partially aggregated and shuffled on all keys.
    """
    hot_keys_df = (
        df.groupBy(*shuffle_by)
        .agg(F.expr(f"count(*) > {max_gathered_rows} AS _crowded"))
        .filter("_crowded")
    )
    if hot_keys_df.isEmpty():
        subsets = [df.repartition(*shuffle_by)]
    else:
        # Materialise the lookup; otherwise measuring its size could run the final count of all keys in one task.
        flagged_df = enrich(df, tabulate(hot_keys_df), shuffle_by)
        subsets = [
            flagged_df.filter("_crowded IS NULL").repartition(*shuffle_by),
            flagged_df.filter("_crowded"),
        ]
    return union_all(subset_df.groupBy(*keys).agg(*aggregates) for subset_df in subsets)


def has_token(part_col: Column | str, token: str) -> Column:
    """Build an aggregate that checks whether any ``part_col`` value in the group contains ``token``."""
    return null_as_false(F.bool_or(contains(part_col, token)))


def has_all_tokens(part_col: Column | str, tokens: Sequence[str]) -> Column:
    """Build an aggregate that checks whether every token occurs in some ``part_col`` value in the group."""
    return reduce(and_, (has_token(part_col, token) for token in tokens))


def summarise_tokens(part_col: Column | str, tokens: Sequence[str]) -> Column:
    """Build an aggregate that concatenates the tokens found in a group's parts, to replace them in token checks."""
    return concat_matching_names(
        {token: has_token(part_col, token) for token in tokens}, separator="\n"
    )


def _n_salts(df: DataFrame) -> int:
    """Return a salt count large enough to spread a single group across the whole cluster."""
    return max(
        _MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _add_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    columns_sql = ", ".join(f"`{column}`" for column in spread_by)
    return df.withColumn(
        "_salt", F.expr(f"int(pmod(xxhash64({columns_sql}), {_n_salts(df)}))")
    )


def _replicate_summary_per_salt(
    salted_df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], having: str
) -> DataFrame:
    """Aggregate each group and replicate the result for only the salts present in that group."""
    if _n_salts(salted_df) > _MIN_SALTS:
        summary_df = salted_df.groupBy(*keys).agg(*aggregates).filter(having)
        return join_on(
            salted_df.select(*keys, "_salt").distinct(), summary_df, keys, "inner"
        )
    summary_df = (
        salted_df.groupBy(*keys)
        .agg(*aggregates, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"))
        .filter(having)
    )
    replicated_df = summary_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {_MIN_SALTS - 1}))")
    )
    return replicated_df.filter("getbit(_salts, _salt) = 1").drop("_salts")


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups whose aggregates satisfy ``having``.

    A window function would move each group into a single task. Instead, rows are salted on the ``spread_by``
    columns, which should vary within a group, and the group's summary is joined back on key and salt.
    """
    salted_df = _add_salt(df, spread_by)
    return join_on(
        salted_df,
        _replicate_summary_per_salt(salted_df, keys, aggregates, having),
        [*keys, "_salt"],
        "inner",
    ).drop("_salt")


def filter_complete_groups(
    df: DataFrame, keys: Sequence[str], part_col: str, required_tokens: Sequence[str]
) -> DataFrame:
    """Keep the groups in which every required token occurs in some ``part_col`` value. Expects distinct rows."""
    is_complete = has_all_tokens(part_col, required_tokens).alias("_complete")
    return with_group_summary(
        df, keys, is_complete, spread_by=df.columns, having="_complete"
    ).drop("_complete")


def get_complete_group_variants(
    df: DataFrame, keys: Sequence[str], part_col: str, required_tokens: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of complete groups without ``part_col``: ``assemble_groups`` minus the part lists."""
    variants_df = df.groupBy(*df.drop(part_col).columns).agg(
        summarise_tokens(part_col, required_tokens).alias(part_col)
    )
    return filter_complete_groups(variants_df, keys, part_col, required_tokens).drop(
        part_col
    )


def collect_sorted_list(value_col: str, order_col: str) -> Column:
    """Collect a group's values into an array sorted by ``order_col``. Use only when the array itself is the output."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _assemble_colocated_groups(
    df: DataFrame,
    keys: Sequence[str],
    part_col: str,
    required_tokens: Sequence[str],
    order_col: str,
    separator: str,
) -> DataFrame:
    """Implement ``assemble_groups`` without a shuffle, for bounded groups that are each already in one partition."""
    attribute_cols = [
        column for column in df.columns if column not in (part_col, order_col)
    ]
    variants_df = (
        deduplicate_keep_first(df, order_col)
        .groupBy(*attribute_cols)
        .agg(
            F.expr(f"min(`{order_col}`) AS `{order_col}`"),
            F.expr(f"collect_list(struct(`{order_col}`, `{part_col}`)) AS _parts"),
        )
    )
    groups_df = variants_df.groupBy(*keys).agg(
        F.expr(
            f"collect_list(struct({', '.join(f'`{column}`' for column in (*attribute_cols, order_col))})) AS _variants"
        ),
        F.expr(
            f"sort_array(flatten(collect_list(_parts))).`{part_col}` AS `{part_col}`"
        ),
    )
    is_complete = reduce(
        and_,
        (contains(F.array_join(part_col, "\n"), token) for token in required_tokens),
    )
    complete_df = groups_df.filter(is_complete).withColumn(
        part_col, F.array_join(part_col, separator)
    )
    return complete_df.select(F.inline("_variants"), part_col)


def _assemble_distributed_groups(
    df: DataFrame,
    keys: Sequence[str],
    part_col: str,
    required_tokens: Sequence[str],
    order_col: str,
    separator: str,
) -> DataFrame:
    """Implement ``assemble_groups`` for groups of any size.

    Duplicates and incomplete groups are removed before collecting, so tasks only hold lists that appear in the
    output. The lists are built from a narrow projection that represents each variant by a 128-bit hash.
    """
    attribute_cols = [
        column for column in df.columns if column not in (part_col, order_col)
    ]
    # xxhash64 ignores nulls, so include a null indicator for each column.
    hash_args = ", ".join(
        f"`{column}`, isnull(`{column}`)" for column in attribute_cols
    )
    variant_hashes = [
        f"xxhash64({seed}, {hash_args}) AS _variant_{seed}" for seed in (0, 1)
    ]
    # Keep the variant's salt on each part so the final list is replicated only to the salts that need it.
    narrow_df = _add_salt(df, attribute_cols).selectExpr(
        *keys, part_col, order_col, "_salt AS _variant_salt", *variant_hashes
    )
    complete_df = filter_complete_groups(
        deduplicate_keep_first(narrow_df, order_col), keys, part_col, required_tokens
    )
    part_list = F.array_join(collect_sorted_list(part_col, order_col), separator).alias(
        part_col
    )
    part_lists_df = _replicate_summary_per_salt(
        complete_df.withColumnRenamed("_variant_salt", "_salt"),
        keys,
        [part_list],
        "true",
    )
    variants_df = _add_salt(
        deduplicate_keep_first(df.drop(part_col), order_col), attribute_cols
    )
    return join_on(variants_df, part_lists_df, [*keys, "_salt"], "inner").drop("_salt")


def assemble_groups(
    df: DataFrame,
    keys: Sequence[str],
    part_col: str,
    required_tokens: Sequence[str],
    order_col: str,
    separator: str,
    max_gathered_rows: int = _MAX_COLLECTED_ROWS,
    shuffle_by: Sequence[str] = (),
) -> DataFrame:
    """Concatenate the parts of each complete group, dropping groups that are missing a required token.

    Duplicate rows count once. A group whose rows differ in other columns produces one row per variant, each with
    the group's full part list in ``part_col`` and the variant's minimum ``order_col``.

    Keys are counted first to detect skew. Regular groups then need a single shuffle, and only skewed ones are salted.
    ``shuffle_by`` limits that shuffle to a subset of the keys, so similar groups are colocated and compress well.
    """
    shuffle_by = shuffle_by or keys
    assemble_args = keys, part_col, required_tokens, order_col, separator
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(F.expr(f"count(*) > {max_gathered_rows} AS _crowded"))
        .filter("_crowded")
    )
    if hot_keys_df.isEmpty():
        return _assemble_colocated_groups(df.repartition(*shuffle_by), *assemble_args)
    flagged_df = enrich(df, hot_keys_df, keys)
    regular_df, skewed_df = (
        flagged_df.filter(condition).drop("_crowded")
        for condition in ("_crowded IS NULL", "_crowded")
    )
    return _assemble_colocated_groups(
        regular_df.repartition(*shuffle_by), *assemble_args
    ).unionByName(_assemble_distributed_groups(skewed_df, *assemble_args))
