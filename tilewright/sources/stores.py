"""Mutable tables stored as directories of immutable Parquet writes.

A write is committed once Spark creates its ``_SUCCESS`` marker, and is never modified afterwards. A job that fails
mid-write therefore leaves the table unchanged, and readers never see a partial write.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.operators.groups import last_per_key
from tilewright.operators.joins import enrich
from tilewright.sources import filesystem
from tilewright.sources.tables import empty_table

_MAX_KEY_RANGES = 64
# Keep pages small, since a page is the smallest unit a Parquet reader can skip.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "parquet.page.row.count.limit": 2000,
}


class WriteLog:
    """A log of numbered writes in one directory: batches of an append-only table, or snapshots of an overwritten one.

    If a number is written twice, as when a stream replays a batch after a restart, only one of the writes is read.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def _finished(self, prefix: str = "") -> dict[int, str]:
        markers = filesystem.glob(self._spark, f"{self._folder}/{prefix}*/_SUCCESS")
        dir_names = sorted(marker.split("/")[-2] for marker in markers)
        return {
            int(name.partition("-")[0]): f"{self._folder}/{name}" for name in dir_names
        }

    def find(self, number: int) -> str | None:
        """Return the path of a committed write, or None, without inspecting the other writes."""
        return self._finished(f"{number:012d}-").get(number)

    def last_number(self, before: int | None = None) -> int | None:
        """Return the latest committed write number, optionally the latest below ``before``."""
        if before is not None and (before <= 0 or self.find(before - 1)):
            return before - 1 if before > 0 else None
        return max(self.numbers(before), default=None)

    def load(self, paths: Sequence[str]) -> DataFrame:
        """Load the data at paths returned by ``find``."""
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed write numbers in ascending order, optionally only those below ``before``."""
        return [
            number for number in self._finished() if before is None or number < before
        ]

    def next_number(self) -> int:
        """Return the next write number, starting from 1."""
        return max(self.numbers(), default=0) + 1

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``df`` under ``number`` (the next one by default) and return it read back from storage."""
        number = self.next_number() if number is None else number
        path = f"{self._folder}/{number:012d}-{uuid4().hex}"
        df.write.options(**_WRITE_OPTIONS).parquet(path)
        if not filesystem.exists(self._spark, f"{path}/_SUCCESS"):
            raise OSError(
                f"the output committer left no _SUCCESS in {path}, so the write would never be read"
            )
        return self.load([path])

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the union of the given writes, or of all committed writes by default."""
        committed = self._finished()
        return self.load(
            [
                committed[number]
                for number in (committed if numbers is None else numbers)
            ]
        )

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest write, optionally the latest below ``before``. The result is empty if there is none."""
        number = self.last_number(before)
        return self.load([] if number is None else [self.find(number)])


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate that matches every value of ``column`` in ``df`` and can be pushed down to Parquet."""
    partitioned_df = (
        df.select(column)
        .dropna()
        .distinct()
        .repartitionByRange(_MAX_KEY_RANGES, column)
    )
    bounds = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        or_,
        (F.col(column).between(low, high) for _, low, high in bounds),
        F.isnull(column),
    )


class BatchStore:
    """A store of numbered batches with tiered compaction, so small appends and key lookups avoid a full scan.

    Every ``fan_in`` batches are also compacted into one run, every ``fan_in`` runs into a larger one, and so on. Write
    amplification and the number of runs opened per read are thus logarithmic in the batch count. Rows are sorted by
    ``cluster_by``, so a filter on it skips most of a run. ``merge_fn`` may reduce the rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        cluster_by: str,
        fan_in: int = 8,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        if fan_in < 2:
            raise ValueError("a run merges at least two batches")
        self._batches = WriteLog(spark, f"{folder}/changes", schema)
        self._runs = WriteLog(spark, f"{folder}/compacted", schema)
        self._cluster_by = cluster_by
        self._fan_in = fan_in
        self._merge = merge_fn

    def _span(self, last_id: int) -> int:
        """Return the number of batch IDs covered by the run ending at ``last_id``."""
        span = 1
        while (last_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _cover(self, before: int | None, first: int = 0) -> list[str]:
        """Return the fewest paths covering the batches from ``first`` up to but excluding ``before``.

        If an interrupted compaction left a run missing, fall back to its underlying batches.
        """
        paths = []
        while (
            last_id := self._batches.last_number(before)
        ) is not None and last_id >= first:
            run_path = self._runs.find(last_id) if self._span(last_id) > 1 else None
            paths.append(run_path or self._batches.find(last_id))
            before = last_id + 1 - self._span(last_id) if run_path else last_id
        return paths

    def next_number(self) -> int:
        """Return the next batch ID, starting from 1."""
        return self._batches.next_number()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, compact if due, and return the batch read back from storage."""
        stored_df = self._batches.write(
            df.sortWithinPartitions(self._cluster_by), batch_id
        )
        if self._span(batch_id) > 1 and not self._runs.find(batch_id):
            run_df = self._batches.load(
                self._cover(batch_id + 1, first=batch_id + 1 - self._span(batch_id))
            )
            self._runs.write(self._merge(run_df).orderBy(self._cluster_by), batch_id)
        return stored_df

    def read(
        self,
        before: int | None = None,
        select: Callable[[DataFrame], DataFrame] | None = None,
        plus_batch: int | None = None,
    ) -> DataFrame:
        """Read and merge all batches, or those below ``before``. ``select`` filters the rows ahead of the merge.

        ``plus_batch`` is the ID of an extra stored batch, at or after ``before``, that is merged in unfiltered.
        """
        paths = self._cover(before)
        df = self._batches.load(paths)
        df = select(df) if select and paths else df
        if plus_batch is not None:
            paths.append(self._batches.find(plus_batch))
            df = df.unionByName(self._batches.load(paths[-1:]))
        return self._merge(df) if len(paths) > 1 else df


class UpsertTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    An upsert writes only the incoming rows, to a ``BatchStore`` sorted by the first key and compacted every
    ``compact_every`` batches. Reads return the latest row per key, ordered by ``newest_by`` and then by batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_every: int = 8,
    ):
        def deduplicate(df: DataFrame) -> DataFrame:
            return last_per_key(df, keys, [*newest_by, "_batch"])

        self._first_key = keys[0]
        self._history = BatchStore(
            spark,
            folder,
            f"{schema}, _batch bigint",
            keys[0],
            compact_every,
            deduplicate,
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return it read back from storage."""
        batch_id = self._history.next_number() if batch_id is None else batch_id
        return self._history.append(
            df.withColumn("_batch", F.expr(f"{batch_id}L")), batch_id
        ).drop("_batch")

    def read(
        self,
        only: DataFrame | None = None,
        before: int | None = None,
        plus_batch: int | None = None,
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ``before``.

        ``only`` holds the distinct key values to look up. Other rows are not merged, and if ``only`` includes the first
        key, most are skipped at scan time. All rows of the later batch ``plus_batch`` are then upserted into the result.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            pruned_df = (
                df.filter(build_range_filter(only, self._first_key))
                if self._first_key in only.columns
                else df
            )
            return enrich(pruned_df, only, only.columns, "inner")

        return self._history.read(
            before, None if only is None else filter_by_keys, plus_batch
        ).drop("_batch")
