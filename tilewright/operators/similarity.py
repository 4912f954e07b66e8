"""Fuzzy string matching and set overlap counts without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.operators.groups import with_group_summary
from tilewright.sources.scratch import checkpoint

_OWNERS_PER_BLOCK = 256


def _generate_deletion_variants(
    df: DataFrame, text_col: str, beyond_end: int = 0
) -> DataFrame:
    """Emit one row per character ``_position``, with ``_rest`` holding the hash of the text without that character.

    Position 0 and the ``beyond_end`` extra positions past the end of the text delete nothing.
    """
    positions_df = df.withColumn(
        "_position",
        F.expr(f"explode(sequence(0, length(`{text_col}`) + {beyond_end}))"),
    )
    variant_sql = f"concat(left(`{text_col}`, _position - 1), substr(`{text_col}`, _position + 1))"
    return positions_df.withColumn("_rest", F.expr(f"xxhash64({variant_sql})"))


def join_within_one_edit(
    probes_df: DataFrame, probe_col: str, targets_df: DataFrame, target_col: str
) -> DataFrame:
    """Return the distinct row pairs whose strings are within Levenshtein distance 1, adding a ``distance`` column.

    Each target is indexed by its full string (position 0) and by each single-character deletion (that character's
    position). A probe looks up only the index entries reachable by one edit, so every candidate is a true match
    and strings that merely share a long prefix are never compared.
    """
    substitution = "_position, _rest"
    deletion = "0, _rest"
    insertion = f"_position, xxhash64(`{probe_col}`)"
    probe_keys_df = _generate_deletion_variants(
        probes_df, probe_col, beyond_end=1
    ).selectExpr(
        "* EXCEPT (_position, _rest)",
        f"stack(3, {substitution}, {deletion}, {insertion}) AS (_position, _rest)",
    )
    join_keys = ["_position", "_rest"]
    # Force a sort-merge join: the planner uses each side's pre-explode size and would broadcast all the variants.
    candidates_df = (
        probe_keys_df.join(
            _generate_deletion_variants(targets_df, target_col).hint("merge"), join_keys
        )
        .drop(*join_keys)
        .distinct()
    )
    # levenshtein returns -1 above the threshold, which can only happen here on a hash collision.
    distance = F.levenshtein(probe_col, target_col, 1).cast("bigint")
    return candidates_df.withColumn("distance", distance).filter("distance >= 0")


def count_shared_items(
    ownership_df: DataFrame, kind_col: str, item_col: str, owner_col: str
) -> DataFrame:
    """Count the shared items of each kind for every pair of owners with an item in common.

    ``ownership_df`` maps owners to items. The result has the columns ``first``, ``second``, ``kind_col`` and
    ``n_shared``, where ``first < second``.

    To avoid a row-level self-join, each item's owners are hashed into small blocks before being collected, and the
    blocks are paired across tasks. Identical block pairs, such as from items with the same owners, are merged first.
    """
    distinct_df = ownership_df.select(kind_col, item_col, owner_col).distinct()
    shared_df = with_group_summary(
        distinct_df,
        [kind_col, item_col],
        F.expr("count(*) AS n"),
        spread_by=[owner_col],
        having="n > 1",
    )
    n_blocks = f"ceil(n / {_OWNERS_PER_BLOCK})"
    hashed_df = shared_df.selectExpr(
        "*",
        f"{n_blocks} AS n_blocks",
        f"pmod(xxhash64(`{owner_col}`), {n_blocks}) AS block",
    )
    owners_agg = F.expr(f"sort_array(collect_list(`{owner_col}`)) AS owners")
    blocks_df = checkpoint(
        hashed_df.groupBy(kind_col, item_col, "n_blocks", "block").agg(owners_agg)
    )
    left_df = blocks_df.filter("block + 1 < n_blocks").selectExpr(
        kind_col,
        item_col,
        "block AS i",
        "explode(sequence(block + 1, n_blocks - 1)) AS j",
        "owners AS ones",
    )
    right_df = blocks_df.filter("block > 0").selectExpr(
        kind_col,
        item_col,
        "explode(sequence(0, block - 1)) AS i",
        "block AS j",
        "owners AS others",
    )
    cross_block_df = left_df.join(right_df, [kind_col, item_col, "i", "j"]).selectExpr(
        kind_col, "ones", "others", "true AS is_across"
    )
    return (
        cross_block_df.union(
            blocks_df.selectExpr(kind_col, "owners", "owners", "false")
        )
        .groupBy(kind_col, "ones", "others", "is_across")
        .count()
        .selectExpr(kind_col, "count", "is_across", "explode(ones) AS one", "others")
        .selectExpr(kind_col, "count", "is_across", "one", "explode(others) AS other")
        .filter("is_across OR one < other")
        .groupBy(
            F.expr("least(one, other) AS first"),
            F.expr("greatest(one, other) AS second"),
            kind_col,
        )
        .agg(F.expr("sum(count) AS n_shared"))
    )
