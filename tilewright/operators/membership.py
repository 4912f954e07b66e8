"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a value fall in one 64-bit word.
Building it takes one aggregation by word, and probing it takes one evenly distributed join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_SCHEMA = "word bigint, bits bigint, n_words bigint"

# Two bytes per value with six bits set gives a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def _hash_to_word_and_mask(column: str, n_words: int) -> dict[str, Column]:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, `{column}`), {6 * i}) & 63))"
        for i in range(_BITS_PER_VALUE)
    )
    return {
        "word": F.expr(f"pmod(xxhash64(`{column}`), {n_words}L)"),
        "mask": F.expr(" | ".join(bit_exprs)),
    }


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column's non-null values, sized by their approximate distinct count."""
    values_df = df.select(column).dropna()
    n_words = (
        values_df.agg(F.approx_count_distinct(column)).first()[0] // _VALUES_PER_WORD
        + 1
    )
    grouped_by_word = values_df.withColumns(
        _hash_to_word_and_mask(column, n_words)
    ).groupBy("word")
    return grouped_by_word.agg(
        F.expr("bit_or(mask) AS bits"), F.expr(f"{n_words}L AS n_words")
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if the value might be in the Bloom filter, false if it is definitely absent."""
    first_row = bloom_df.first()
    hashed_df = df.withColumns(
        _hash_to_word_and_mask(column, first_row.n_words if first_row else 1)
    )
    return (
        hashed_df.join(bloom_df.select("word", "bits"), "word", "left")
        .withColumn(flag_col, F.expr("(coalesce(bits, 0L) & mask) = mask"))
        .drop("word", "mask", "bits")
    )
