"""Order-dependent operators for tables and groups too large for a single task.

A plain window function moves a whole group into one task. These operators instead range-partition the rows into
evenly sized, sorted blocks, splitting large groups as needed. Each block is processed independently, and the small
amount of state it needs from preceding blocks is carried over separately.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tilewright.operators.joins import join_on
from tilewright.sources.scratch import checkpoint

# The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def _checkpoint_blocks(sorted_df: DataFrame) -> DataFrame:
    """Add ``_block`` (partition ID) and ``_row`` (index within it), and checkpoint because range bounds are sampled."""
    return checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _block", f"{_ROW_IN_PARTITION} AS _row"
        )
    )


def _preceding_window(keys: Sequence[str], order_expr: str) -> WindowSpec:
    """Return a window over all preceding rows with the same keys, ordered by ``order_expr``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.expr(order_expr))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_block_carries(
    blocks_df: DataFrame,
    keys: Sequence[str],
    block_agg: Column,
    combine: Callable[[str], Column],
    direction: int = 1,
) -> DataFrame:
    """Compute ``_carry`` per group and block: ``block_agg`` combined over earlier blocks (later if ``direction=-1``).

    Only the group of a block's first row can span the boundary with the previous block, so both broadcasts have at
    most one row per shuffle partition.
    """
    if keys:
        blocks_df = join_on(
            blocks_df,
            F.broadcast(blocks_df.filter("_row = 0 AND _block > 0").select(*keys)),
            keys,
            "left_semi",
        )
    summaries_df = blocks_df.groupBy(*keys, "_block").agg(block_agg.alias("_carry"))
    carries_df = summaries_df.withColumn(
        "_carry",
        combine("_carry").over(_preceding_window(keys, f"{direction} * _block")),
    )
    return F.broadcast(carries_df.filter("_carry IS NOT NULL"))


def _add_row_numbers_from_blocks(
    blocks_df: DataFrame, sizes: Mapping[int, int], output_col: str, start: int
) -> DataFrame:
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=start
    )
    row_number_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_block] + _row"
    )
    return blocks_df.selectExpr(
        "* EXCEPT (_block, _row)", f"{row_number_sql} AS `{output_col}`"
    )


def number_sorted_rows(
    sorted_df: DataFrame, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers to an already sorted DataFrame. The result is checkpointed and keeps its order."""
    blocks_df = _checkpoint_blocks(sorted_df)
    # Collects only one count per shuffle partition.
    return _add_row_numbers_from_blocks(
        blocks_df,
        dict(blocks_df.groupBy("_block").count().collect()),
        output_col,
        start,
    )


def number_sections(
    sorted_df: DataFrame, section_col: str, output_col: str, start: int = 0
) -> tuple[DataFrame, Counter]:
    """Number sorted rows per value of ``section_col``, the leading sort column, and also return each value's row count.

    Intended for a small, fixed set of sections, such as output files. Use ``number_rows`` for any number of groups.
    """
    blocks_df = _checkpoint_blocks(sorted_df)
    # Collects only one count per shuffle partition, plus one per section.
    segments_df = blocks_df.groupBy("_block", section_col).agg(
        F.expr("min(_row) AS _first"), F.expr("count(*) AS _n")
    )
    block_sizes, section_sizes = Counter(), Counter()
    for block, _, section, n_rows in sorted(
        segments_df.select("_block", "_first", section_col, "_n").collect()
    ):
        block_sizes[block] += n_rows
        section_sizes[section] += n_rows
    offsets = zip(section_sizes, accumulate(section_sizes.values(), initial=0))
    offset = F.coalesce(
        *(
            F.when(F.col(section_col).eqNullSafe(section), n_rows)
            for section, n_rows in offsets
        ),
        F.lit(0),
    )
    return (
        _add_row_numbers_from_blocks(
            blocks_df, block_sizes, output_col, start
        ).withColumn(output_col, F.col(output_col) - offset),
        section_sizes,
    )


def number_sorted_groups(
    sorted_df: DataFrame, within: Sequence[str], output_col: str
) -> DataFrame:
    """Number sorted rows ``within`` each group. A group's rows must be contiguous in each partition.

    Broadcasts one offset per group and partition instead of shuffling rows, so the number of groups must be bounded,
    as with the runs in a wave.
    """
    blocks_df = _checkpoint_blocks(sorted_df)
    segment_keys = [*within, "_block"]
    segments_df = blocks_df.groupBy(*segment_keys).agg(
        F.expr("min(_row) AS _first"), F.expr("count(*) AS _n")
    )
    offset = F.coalesce(F.sum("_n").over(_preceding_window(within, "_block")), F.lit(0))
    joined_df = join_on(
        blocks_df,
        F.broadcast(
            segments_df.select(
                *segment_keys, (offset - F.col("_first")).alias("_shift")
            )
        ),
        segment_keys,
    )
    return joined_df.selectExpr(
        "* EXCEPT (_block, _row, _shift)", f"_row + _shift AS `{output_col}`"
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers in the given order, either globally or ``within`` each group."""
    sorted_df = df.orderBy(*within, *order_by)
    if not within:
        return number_sorted_rows(sorted_df, output_col, start)
    blocks_df = _checkpoint_blocks(sorted_df)
    joined_df = join_on(
        blocks_df,
        _compute_block_carries(blocks_df, within, F.count("*"), F.sum),
        [*within, "_block"],
    )
    row_number = F.expr(f"coalesce(_carry, 0) + {start}") + F.count("*").over(
        _preceding_window([*within, "_block"], "_row")
    )
    return joined_df.withColumn(output_col, row_number).drop("_block", "_row", "_carry")


def with_lead_lag(
    numbered_df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    offset: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``values`` from the row at ``offset`` in the group (positive: lead, negative: lag) via a skew-free self-join."""
    shifted_df = numbered_df.select(
        *keys,
        (F.col(index_col) - offset).alias(index_col),
        *(expr.alias(name) for name, expr in values.items()),
    )
    return join_on(numbered_df, shifted_df, [*keys, index_col])


def with_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    before: str,
    after: str | None = None,
) -> DataFrame:
    """Add the previous non-null ``value_col`` in each row's group as ``before``, and optionally the next as ``after``."""
    blocks_df = joined_df = _checkpoint_blocks(df.orderBy(*keys, *order_by))
    last_non_null = partial(F.last, ignorenulls=True)
    directions = {before: 1, after: -1} if after else {before: 1}
    for output_col, direction in directions.items():
        boundary_value = F.expr(
            f"max_by(`{value_col}`, {direction} * _row) FILTER (WHERE `{value_col}` IS NOT NULL)"
        )
        carries_df = _compute_block_carries(
            blocks_df, keys, boundary_value, last_non_null, direction
        )
        joined_df = join_on(joined_df, carries_df, [*keys, "_block"]).withColumnRenamed(
            "_carry", output_col
        )
    nearest_values = {
        output_col: F.coalesce(
            last_non_null(value_col).over(
                _preceding_window([*keys, "_block"], f"{direction} * _row")
            ),
            output_col,
        )
        for output_col, direction in directions.items()
    }
    return joined_df.withColumns(nearest_values).drop("_block", "_row")


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each probe to the latest event for its key at or before ``time_col``, or to nulls if there is none.

    ``order_by`` lists the event time column followed by any tie-breakers. Probes and events are unioned into
    one timeline, so the cost scales with the sum of their row counts rather than the product.
    """
    event_struct = F.struct(
        *order_by,
        *(column for column in events_df.columns if column not in (*keys, *order_by)),
    )
    timeline_df = probes_df.withColumn("_time", F.col(time_col)).unionByName(
        events_df.select(
            *keys, F.col(order_by[0]).alias("_time"), event_struct.alias("_event")
        ),
        allowMissingColumns=True,
    )
    # The hash allows probes with the same key and time to be split across blocks.
    sort_cols = ["_time", F.asc_nulls_last("_event"), F.xxhash64(*probes_df.columns)]
    filled_df = with_nearest_non_null(
        timeline_df, keys, sort_cols, "_event", before="_in_force"
    )
    return filled_df.filter("_event IS NULL").select(*probes_df.columns, "_in_force.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1,000 (by default) per partition before the shuffle, so a large group costs no more
    than a small one. Higher limits fall back to the block-based ``number_rows``.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, order_by, rank_col, within=keys, start=1).filter(
            f"`{rank_col}` <= {limit}"
        )
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"`{rank_col}` <= {limit}").withColumn(
        rank_col, F.expr(f"bigint(`{rank_col}`)")
    )
