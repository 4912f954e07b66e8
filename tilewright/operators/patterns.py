"""Match a column against a table of regular expressions without a nested-loop join."""

import math
import re
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.predicates import null_as_false, is_valid_regex
from tilewright.operators.joins import enrich
from tilewright.sources.scratch import tabulate

# Patterns made only of these characters are literals, so they can use a much faster substring search.
_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ -]+")
_VALUES_PER_BLOCK = 10_000


def _matches_any(column: str, patterns: Sequence[str]) -> Column:
    literal_checks = [
        f"contains(`{column}`, '{pattern}')"
        for pattern in patterns
        if _PLAIN_TEXT.fullmatch(pattern)
    ]
    regex_checks = [
        F.rlike(column, F.lit(pattern))
        for pattern in patterns
        if not _PLAIN_TEXT.fullmatch(pattern)
    ]
    return null_as_false(
        reduce(or_, regex_checks, F.expr(" OR ".join(literal_checks) or "false"))
    )


def _explode_matches(
    values_df: DataFrame, column: str, patterns: Sequence[str]
) -> DataFrame:
    matches = F.array(
        *(F.when(F.rlike(column, F.lit(pattern)), pattern) for pattern in patterns)
    )
    return values_df.withColumn(
        "pattern", F.explode(matches.cast("array<string>"))
    ).filter("pattern IS NOT NULL")


def _hash_into_blocks(
    df: DataFrame, block_size: int, prefix: str
) -> tuple[DataFrame, int]:
    """Hash rows into ``{prefix}s`` arrays of about ``block_size``, keyed by ``{prefix}_block``.

    Returns the blocks and the block count.
    """
    materialised_df = tabulate(df)
    n_blocks = max(1, math.ceil(materialised_df.count() / block_size))
    hashed_df = materialised_df.selectExpr(
        f"pmod(xxhash64(*), {n_blocks}) AS {prefix}_block", f"struct(*) AS {prefix}"
    )
    return (
        hashed_df.groupBy(f"{prefix}_block").agg(
            F.collect_list(prefix).alias(f"{prefix}s")
        ),
        n_blocks,
    )


def _match_in_blocks(
    values_df: DataFrame, column: str, patterns_df: DataFrame, page_size: int
) -> DataFrame:
    """Match every pattern block against every value block in parallel, since any pattern may match any value."""
    pattern_blocks_df, n_pattern_blocks = _hash_into_blocks(
        patterns_df, page_size, "pattern"
    )
    value_blocks_df, n_value_blocks = _hash_into_blocks(
        values_df, _VALUES_PER_BLOCK, "row"
    )
    join_keys = ["pattern_block", "row_block"]
    n_partitions = min(
        n_pattern_blocks * n_value_blocks,
        int(values_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    pattern_blocks_df = pattern_blocks_df.withColumn(
        "row_block", F.expr(f"explode(sequence(0L, {n_value_blocks - 1}))")
    )
    value_blocks_df = value_blocks_df.withColumn(
        "pattern_block", F.expr(f"explode(sequence(0L, {n_pattern_blocks - 1}))")
    )
    block_pairs_df = pattern_blocks_df.repartition(n_partitions, *join_keys).join(
        value_blocks_df.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    # Unlike rlike, regexp_instr caches the last compiled pattern, and the pattern changes only in the outer loop.
    candidates_df = block_pairs_df.selectExpr("inline(patterns)", "rows").selectExpr(
        "inline(rows)", "pattern"
    )
    return candidates_df.filter(F.regexp_instr(column, F.col("pattern")) > 0)


class PatternList:
    """Regular expressions read from a DataFrame column. Null, invalid and duplicate entries are ignored.

    Matching is unanchored and case-sensitive, and null never matches. Up to ``page_size`` patterns are inlined in
    the query as literals. Longer lists stay in a DataFrame and are joined to the distinct values block by block.
    """

    def __init__(self, df: DataFrame, column: str, page_size: int = 200):
        self._entries = df.selectExpr(f"`{column}` AS pattern").filter(
            is_valid_regex("pattern")
        )
        self._page_size = page_size

    @cached_property
    def _only_page(self) -> list[str] | None:
        """The sorted, distinct patterns, or ``None`` if there are more than ``page_size``."""
        head = self._entries.take(self._page_size + 1)
        if len(head) > self._page_size:
            head = self.patterns().take(self._page_size + 1)
        return (
            sorted({row.pattern for row in head})
            if len(head) <= self._page_size
            else None
        )

    def patterns(self) -> DataFrame:
        """Return the distinct valid patterns in a ``pattern`` column."""
        return self._entries.distinct()

    def match_values(self, values_df: DataFrame, column: str) -> DataFrame:
        """Return one row per input row and matching ``pattern``. Expects the values in ``column`` to be distinct."""
        if self._only_page is not None:
            return _explode_matches(values_df, column, self._only_page)
        return _match_in_blocks(values_df, column, self.patterns(), self._page_size)

    def match_rows(self, df: DataFrame, column: str) -> DataFrame:
        """Return one row per input row and matching ``pattern``, testing each distinct value only once."""
        matches_df = tabulate(self.match_values(df.select(column).distinct(), column))
        return enrich(df, matches_df, [column], "inner")

    def flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a non-null ``flag_col`` that is true if any pattern matches."""
        if self._only_page is not None:
            return df.withColumn(flag_col, _matches_any(column, self._only_page))
        matches_df = self.match_values(df.select(column).distinct(), column).select(
            column, F.lit(True).alias(flag_col)
        )
        return enrich(df, tabulate(matches_df.distinct()), [column]).withColumn(
            flag_col, null_as_false(flag_col)
        )

    def exclude(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows that match any pattern. An empty pattern list drops nothing."""
        return self.flag(df, column, "_matched").filter("NOT _matched").drop("_matched")
