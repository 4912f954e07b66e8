"""Deterministic, size-bounded sampling for model fitting, independent of row order, partitioning and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.frames import materialize
from tilewright.operators.joins import enrich
from tilewright.operators.ordering import top_per_key


def hash_sample(df: DataFrame, n_rows: int, per: Sequence[str] = ()) -> DataFrame:
    """Return up to ``n_rows`` distinct rows with the smallest hashes, overall or for each group of the ``per`` columns.

    A plain top-k would send ``n_rows`` from every partition to one task. Instead, rows are prefiltered by a hash
    threshold derived from an approximate distinct count, so only slightly more rows than the sample are shuffled.
    """
    hashed = df.withColumn(
        "_draw", F.xxhash64(*(column for column in df.columns if column not in per))
    )
    counts = hashed.groupBy(*per).agg(F.approx_count_distinct("_draw").alias("_size"))
    with_counts = (
        enrich(hashed, materialize(counts), per, "inner")
        if per
        else hashed.withColumn("_size", F.lit(counts.first()[0]))
    )
    candidates = with_counts.filter(
        f"(_draw / pow(2, 64) + 0.5) * _size < {1.25 * n_rows + 30}"
    ).distinct()
    return materialize(
        top_per_key(candidates, per, ["_draw"], n_rows, "_place").select(*df.columns)
    )
