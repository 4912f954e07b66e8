"""Shared DataFrame helpers for materializing stages, building row keys and tiling large groups."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tilewright.llm.arrays import find_run_boundaries
from tilewright.operators.joins import enrich
from tilewright.sources.scratch import tabulate

_NESTED_TYPES = ArrayType | MapType | StructType | VariantType
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def stage_settings(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size and enable eager shuffle file cleanup while a stage is written."""
    original_conf = {key: spark.conf.get(key) for key in _STAGE_SETTINGS}
    for key, value in _STAGE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch directory."""
    with stage_settings(df.sparkSession):
        return tabulate(df)


def row_key(doc_id: Column, *content: Column) -> Column:
    """Build a non-null document key that sorts by ``doc_id``, nulls last, and then by content hash."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(*content).alias("content"),
    )


def whole_row_key(docs: DataFrame) -> Column:
    """Build a ``row_key`` from all columns of ``docs``, so that only exact duplicates share a key."""
    hash_inputs = []
    for field in docs.schema:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        # Maps cannot be hashed, so serialize nested types. The hash skips nulls, so add a null flag per column.
        hash_inputs += [
            F.to_json(column) if isinstance(field.dataType, _NESTED_TYPES) else column,
            column.isNull(),
        ]
    return row_key(F.col("doc_id"), *hash_inputs)


def join_source_rows(
    results: DataFrame, docs: DataFrame, has_skew: bool = False
) -> DataFrame:
    """Add a ``row`` struct to each result, holding the row of ``docs`` whose ``whole_row_key`` equals its ``key``.

    Set ``has_skew`` if a key may have more results than one task should process; such keys are then salted.
    """
    # Identical join key types avoid a cast in the join, which would shuffle the rows a second time.
    key = whole_row_key(docs).cast(results.schema["key"].dataType)
    source_rows = docs.select(
        key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return (
        enrich(results, source_rows, ["key"], "inner")
        if has_skew
        else source_rows.join(results, "key")
    )


def assign_pair_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, bucket_rows: int
) -> DataFrame:
    """Assign rows to tiles of bounded size so that each pair within a group is compared in exactly one ``tile``.

    Each group is hashed into buckets of about ``bucket_rows`` rows. There is one tile per bucket and one per pair of
    buckets, where ``second`` flags the rows of the second bucket. Single-row groups are dropped. Rows must be distinct.
    """
    sizes = df.groupBy(*keys).count().filter("count > 1")
    with_counts = enrich(
        df,
        materialize(sizes.selectExpr(*keys, f"ceil(count / {bucket_rows}) AS _pieces")),
        keys,
        "inner",
    )
    bucket_pairs = with_counts.selectExpr(
        "*",
        f"pmod(xxhash64(_pieces, `{id_col}`), _pieces) AS _own",
        "explode(sequence(0, _pieces - 1)) AS _other",
    )
    tile_expr = "least(_own, _other) * _pieces + greatest(_own, _other) AS tile"
    return bucket_pairs.selectExpr(
        "* EXCEPT (_pieces, _own, _other)", tile_expr, "_own > _other AS second"
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches. Groups must be small."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_boundaries(
            *(combined[key].to_numpy() for key in keys)
        )[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
