"""Shuffle large numbers of small records by packing them into one compressed row (a parcel) per batch and bucket."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.llm.arrays import lengths_to_offsets, find_run_boundaries, mix64
from tilewright.llm.frames import materialize

_PARCEL_SCHEMA = "bucket bigint, n_bytes bigint, parcel binary"
# A key is heavy if it would fill this fraction of a bucket; such a key is sampled this many times on average.
_HEAVY_KEY_FRACTION = 1 / 8
_HEAVY_KEY_SAMPLE_COUNT = 32
_MAX_HEAVY_KEYS = 2**24


def compute_bucket_count(
    spark: SparkSession, n_records: int, records_per_bucket: int
) -> int:
    """Return the number of buckets needed for about ``records_per_bucket`` records each, with at least one per core."""
    return max(
        math.ceil(n_records / records_per_bucket), spark.sparkContext.defaultParallelism
    )


def pack_by_bucket(
    records: np.ndarray, keys: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition ``records`` by their 64-bit ``keys`` and emit one compressed row per non-empty bucket."""
    if len(records):
        bucket_ids = (mix64(keys) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bounds = find_run_boundaries(bucket_ids[order])
        codec = pa.Codec("zstd")
        payloads = [
            codec.compress(records.take(order[a:b]).view(np.uint8), asbytes=True)
            for a, b in pairwise(bounds)
        ]
        target_buckets = bucket_ids[order[bounds[:-1]]].astype(np.int64)
        yield pa.record_batch(
            {
                "bucket": target_buckets,
                "n_bytes": np.diff(bounds) * records.itemsize,
                "parcel": payloads,
            }
        )


def shuffle_packed_records(
    df: DataFrame,
    pack_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    record_dtype: np.dtype,
    reduce_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Pack ``df`` with ``pack_fn``, shuffle by bucket, and apply ``reduce_fn`` to each bucket's unpacked records."""

    # Python workers are reused across tasks, so release memory or Arrow's allocator would retain the peak allocation.
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_fn(batches)
        pa.default_memory_pool().release_unused()

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        offsets = lengths_to_offsets(bucket["n_bytes"].to_numpy())
        data = np.empty(offsets[-1], np.uint8)
        for payload, (start, stop) in zip(bucket["parcel"], pairwise(offsets)):
            data[start:stop] = np.frombuffer(
                codec.decompress(payload.as_buffer(), stop - start), np.uint8
            )
        result = reduce_fn(data.view(record_dtype))
        pa.default_memory_pool().release_unused()
        return result

    return (
        df.mapInArrow(pack_partition, _PARCEL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def in_skew_sample(positions: np.ndarray, records_per_bucket: int) -> np.ndarray:
    """Return a boolean mask of the records to sample for ``find_heavy_keys``."""
    return (
        mix64(positions)
        % np.uint64(
            max(
                1,
                int(records_per_bucket * _HEAVY_KEY_FRACTION / _HEAVY_KEY_SAMPLE_COUNT),
            )
        )
        == 0
    )


def find_heavy_keys(sample: DataFrame) -> Broadcast:
    """Broadcast the sorted ``key`` values that are frequent enough to skew a bucket.

    Heavy keys affect load balancing only, never results. If there are more than ``_MAX_HEAVY_KEYS``, the count
    threshold is raised until the most frequent keys fit within the limit, at the cost of larger buckets.
    """
    heavy_counts = materialize(
        sample.groupBy("key").count().filter(F.col("count") >= _HEAVY_KEY_SAMPLE_COUNT)
    )
    threshold = _HEAVY_KEY_SAMPLE_COUNT
    while heavy_counts.count() > _MAX_HEAVY_KEYS:
        threshold *= 2
        heavy_counts = heavy_counts.filter(F.col("count") >= threshold)
    keys = heavy_counts.select("key").toArrow()["key"].to_numpy()
    return sample.sparkSession.sparkContext.broadcast(np.sort(keys.view(np.uint64)))
