"""Parse raw files of any size into records, for formats where a file can only be validated as a whole.

An uncompressed file is divided into byte ranges that tasks stream and parse in parallel. A task cannot see what
precedes its range, so it speculatively starts at the first apparent record boundary. The preceding task confirms that
boundary by ending exactly there. If it does not, for example inside a quoted field, the two splits are merged and
reparsed. A compressed file is always a single split.

Each split produces its records and a summary. Spark uses the summaries to compute each file's status and each split's
record offset within the file, then keeps only the records from valid files.
"""

import gzip
import io
import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilewright.operators.groups import union_all
from tilewright.operators.joins import enrich
from tilewright.session import register_pickle_by_value
from tilewright.sources.raw_files import resolve_filesystem
from tilewright.sources.scratch import tabulate

register_pickle_by_value(__name__)

UNREADABLE = "unreadable"
WRONG_SHAPE = "wrong_shape"
SKIPPED = "skipped"
REPORT_SCHEMA = "kind string, file_name string, status string, n_records bigint"

# Session config key for the number of bytes of an uncompressed file that a task parses at a time.
RANGE_BYTES_SETTING = "spark.tilewright.rangeBytes"

_RANGE_BYTES = 2**25
_PACKED_BYTES_PER_TASK = 2**23
_IS_BAD = f"status IN ('{UNREADABLE}', '{WRONG_SHAPE}')"
_SPLIT_KEY = ("file_name", "start", "stop")
_SUMMARY_SCHEMA = (
    "struct<path: string, size: bigint, n_read: bigint, n_stored: bigint, first_kept: bigint, last_misfit: bigint, "
    "is_broken: boolean, is_unfinished: boolean>"
)
_ROWS_PER_BATCH = 4096
_READ_BYTES = 2**20
_MAX_BOUNDARY_BYTES = 1024


class IncompleteSplitError(ValueError):
    """Raised when a split ends while the parser still expects input."""


class ReaderMarker(Enum):
    """Markers a reader can yield: ``BEGIN`` at the start of a file's records, ``MISFIT`` for a malformed record."""

    BEGIN = 1
    MISFIT = 2


@dataclass(frozen=True)
class FileSplit:
    """A byte range of an open file, aligned to record boundaries."""

    file: pa.NativeFile
    is_compressed: bool
    start: int
    stop: int | None

    def text(self, encoding: str = "utf-8") -> io.TextIOWrapper:
        """Open the split as a text stream with LF as the line terminator."""
        n_bytes = (self.file.size() if self.stop is None else self.stop) - self.start
        stream = io.BufferedReader(
            self.file.get_stream(self.start, n_bytes), min(n_bytes + 1, _READ_BYTES)
        )
        return io.TextIOWrapper(
            gzip.GzipFile(fileobj=stream) if self.is_compressed else stream,
            encoding,
            newline="\n",
        )


class FileFormat(NamedTuple):
    """Parser spec. A record may start after a ``border`` match; ``to_columns`` converts records to ``schema``."""

    kind: str
    border: re.Pattern[bytes]
    read: Callable[[FileSplit], Iterator]
    to_columns: Callable[[list], list[pa.Array]]
    schema: str


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed files of one kind: one row per record, plus one status row per file with a null ``place``."""

    kind: str
    rows: DataFrame

    def records(self) -> DataFrame:
        """Return the records with their ``file_name`` and ``place``, the zero-based index within that file."""
        return self.rows.where("place IS NOT NULL").drop("status", "n_records")

    def in_source_order(self) -> DataFrame:
        """Return the records with the ``seq`` sort key that the plans expect: file name, then record index."""
        return self.records().withColumn("seq", F.struct("file_name", "place"))

    def report(self) -> DataFrame:
        """Return one row per file with its status (ok, empty, wrong_shape or unreadable) and record count."""
        status_rows = self.rows.where("status IS NOT NULL AND coalesce(place, 0) = 0")
        return status_rows.selectExpr(
            f"'{self.kind}' AS kind", "file_name", "status", "n_records"
        )

    def good_files(self) -> DataFrame:
        """Return the report rows for files that loaded successfully, including those with no records."""
        return self.report().where(f"NOT {_IS_BAD}")

    def bad_files(self) -> DataFrame:
        """Return the report rows for files that failed to load."""
        return self.report().where(_IS_BAD)


def _find_next_boundary(
    file: pa.NativeFile, pattern: re.Pattern[bytes], start: int, stop: int
) -> int | None:
    """Return the end offset of the first boundary match that starts in ``[start, stop)``, or None."""
    for offset in range(start, stop, _READ_BYTES):
        n_bytes = min(_READ_BYTES, stop - offset)
        match = pattern.search(
            file.read_at(
                min(n_bytes + _MAX_BOUNDARY_BYTES, file.size() - offset), offset
            )
        )
        if match and match.start() < n_bytes:
            return offset + match.end()
    return None


def _read_range(form: FileFormat, task: dict) -> Iterator:
    """Yield the records and markers between the first boundary in a byte range and the first boundary after it."""
    if task["path"] is None:
        file = pa.BufferReader(task["content"])
    else:
        fs, path = resolve_filesystem(task["path"])
        file = fs.open_input_file(path)
    with file:
        start = task["start"] and _find_next_boundary(
            file, form.border, task["start"], task["stop"]
        )
        if start is not None:
            stop = _find_next_boundary(file, form.border, task["stop"], task["size"])
            yield from form.read(
                FileSplit(file, task["file_name"].endswith(".gz"), start, stop)
            )


@dataclass
class _SplitSummary:
    """Parse statistics for a split. ``first_kept`` and ``last_misfit`` are indexes into its ``n_read`` records."""

    path: str | None
    size: int
    n_read: int = 0
    n_stored: int = 0
    first_kept: int | None = None
    last_misfit: int | None = None
    is_broken: bool = False
    is_unfinished: bool = False


def _read_indexed_batches(
    form: FileFormat, task: dict, summary: _SplitSummary
) -> Iterator[list[tuple]]:
    """Yield a range's indexed records in batches and update ``summary``. A bad file under one batch yields none."""
    split_key = [task[key] for key in _SPLIT_KEY]
    batch = []
    try:
        for item in _read_range(form, task):
            if item is ReaderMarker.BEGIN:
                summary.first_kept, summary.last_misfit = summary.n_read, None
                continue
            if item is ReaderMarker.MISFIT:
                summary.last_misfit = summary.n_read
            else:
                batch.append((*split_key, summary.n_read, item))
            summary.n_read += 1
            if len(batch) == _ROWS_PER_BATCH:
                yield batch
                batch = []
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        summary.is_unfinished = (
            isinstance(error, IncompleteSplitError) and task["stop"] < task["size"]
        )
        summary.is_broken = not summary.is_unfinished
    else:
        yield batch if summary.last_misfit is None else []


def _iter_ranges(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the rows of a batch as dicts. A packed file's ``content`` is a zero-copy view of the batch's memory."""
    is_packed = "content" in batch.schema.names
    for index, task in enumerate(
        (batch.drop_columns("content") if is_packed else batch).to_pylist()
    ):
        yield (
            task | {"content": batch["content"][index].as_buffer()}
            if is_packed
            else task
        )


def _parse_ranges(
    form: FileFormat, schema: pa.Schema, tasks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        *position_columns, records = zip(*rows)
        return pa.record_batch(
            [*position_columns, [None] * len(rows), *form.to_columns(records)],
            schema=schema,
        )

    for batch in tasks:
        rows, summaries = [], []
        for task in _iter_ranges(batch):
            summary = _SplitSummary(task["path"], task["size"])
            for indexed_rows in _read_indexed_batches(form, task, summary):
                summary.n_stored += len(indexed_rows)
                rows += indexed_rows
                if len(rows) >= _ROWS_PER_BATCH:
                    yield to_record_batch(rows)
                    rows = []
            summaries.append(
                {key: task[key] for key in _SPLIT_KEY} | {"summary": vars(summary)}
            )
        if rows:
            yield to_record_batch(rows)
        yield pa.RecordBatch.from_pylist(summaries, schema)


def _plan_ranges(files: DataFrame) -> DataFrame:
    """Return one row per byte range to parse. Compressed and packed files are not split."""
    if "content" in files.columns:
        full_range_exprs = (
            "0L AS start",
            "bigint(length(content)) AS stop",
            "bigint(length(content)) AS size",
        )
        return files.selectExpr(
            "file_name", "string(NULL) AS path", "content", *full_range_exprs
        )
    range_bytes = int(
        files.sparkSession.conf.get(RANGE_BYTES_SETTING, str(_RANGE_BYTES))
    )
    step = f"if(endswith(file_name, '.gz'), greatest(size, 1), {range_bytes}L)"
    starts = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, greatest(size - 1, 0), {step}))")
    )
    return starts.withColumn("stop", F.expr(f"least(start + {step}, size)"))


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition ranges across all cores. Packed files are sent to Python in bulk, so limit their bytes per task."""
    n_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    if "content" in ranges.columns:
        (n_bytes,) = ranges.selectExpr("coalesce(sum(size), 0)").first()
        n_partitions = max(n_partitions, math.ceil(n_bytes / _PACKED_BYTES_PER_TASK))
    return ranges.repartition(n_partitions)


def _parse(
    ranges: DataFrame, form: FileFormat, keep: Column | None
) -> tuple[DataFrame, DataFrame, Row]:
    """Parse ranges into records, split summaries, and counts of ``unfinished`` and ``unsettled`` splits."""
    schema = f"file_name string, start bigint, stop bigint, place bigint, summary {_SUMMARY_SCHEMA}, {form.schema}"
    parse = partial(_parse_ranges, form, to_arrow_schema(StructType.fromDDL(schema)))
    parsed = _repartition_ranges(ranges).mapInArrow(parse, schema)
    materialized = tabulate(
        parsed if keep is None else parsed.where(F.isnotnull("summary") | keep)
    )
    splits = materialized.where("place IS NULL").select(*_SPLIT_KEY, "summary.*")
    # A split is final (settled) if it covers its whole file and its stored records need no filtering or reindexing.
    is_final = "start = 0 AND stop = size AND (n_stored = 0 OR first_kept = 0 AND last_misfit IS NULL AND NOT is_broken)"
    counts = splits.selectExpr(
        "count_if(is_unfinished) AS unfinished",
        f"count(*) - count_if({is_final}) AS unsettled",
    )
    return (
        materialized.where("place IS NOT NULL").drop("summary"),
        splits,
        counts.first(),
    )


def _merge_incomplete_splits(
    splits: DataFrame, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Merge each incomplete split with the next ``reach`` splits. Return the unchanged splits and ranges to reparse."""
    file_window = Window.partitionBy("file_name").orderBy("start")
    merges_with_previous = (
        F.max("is_unfinished")
        .over(file_window.rowsBetween(-reach, -1))
        .eqNullSafe(True)
    )
    flagged = splits.withColumn("is_swallowed", merges_with_previous)
    runs = flagged.withColumn(
        "run", F.count_if(~F.col("is_swallowed")).over(file_window)
    )
    merge_groups = runs.where("is_swallowed OR is_unfinished").groupBy(
        "file_name", "path", "size", "run"
    )
    unchanged_splits = flagged.where("NOT (is_swallowed OR is_unfinished)").drop(
        "is_swallowed"
    )
    return unchanged_splits, merge_groups.agg(
        F.expr("min(start) AS start"), F.expr("max(stop) AS stop")
    )


def _with_file_status(splits: DataFrame, are_whole_files: bool) -> DataFrame:
    """Return each split with its file's ``status`` and ``n_records``, and its record index offset (``shift``)."""

    def aggregate_by_file(aggregate: str, expr: str) -> str:
        return (
            expr
            if are_whole_files
            else f"{aggregate}({expr}) OVER (PARTITION BY file_name)"
        )

    offset_expr = (
        "0"
        if are_whole_files
        else "sum(n_read) OVER (PARTITION BY file_name ORDER BY start) - n_read"
    )
    totals = splits.withColumn("before", F.expr(offset_expr)).selectExpr(
        *_SPLIT_KEY,
        "before",
        f"{aggregate_by_file('max', 'is_broken')} AS is_broken",
        f"{aggregate_by_file('max', 'before + first_kept')} AS first_kept",
        f"{aggregate_by_file('max', 'before + last_misfit')} AS last_misfit",
        f"{aggregate_by_file('sum', 'n_read')} AS n_read",
    )
    status = f"""CASE WHEN is_broken THEN '{UNREADABLE}'
                      WHEN first_kept IS NULL OR last_misfit >= first_kept THEN '{WRONG_SHAPE}'
                      WHEN n_read = first_kept THEN 'empty' ELSE 'ok' END"""
    return totals.withColumn("status", F.expr(status)).selectExpr(
        *_SPLIT_KEY,
        "status",
        "if(status = 'ok', n_read - first_kept, 0) AS n_records",
        "before - first_kept AS shift",
    )


def parse_files(
    files: DataFrame, form: FileFormat, keep: Column | None = None
) -> ParsedFiles:
    """Parse files and materialize the result in the shared folder. Records failing ``keep`` are counted, not stored."""
    records, splits, counts = _parse(_plan_ranges(files), form, keep)
    all_splits_final = not counts.unsettled
    for attempt in count():
        if not counts.unfinished:
            break
        unchanged_splits, merged_ranges = _merge_incomplete_splits(
            splits, reach=4**attempt
        )
        reparsed_records, reparsed_splits, counts = _parse(merged_ranges, form, keep)
        records = records.union(reparsed_records)
        splits = tabulate(unchanged_splits.union(reparsed_splits))
    statuses = _with_file_status(splits, all_splits_final)
    if not all_splits_final:
        valid_records = enrich(
            records,
            statuses.where("status = 'ok'").select(*_SPLIT_KEY, "shift"),
            _SPLIT_KEY,
            "inner",
        )
        records = (
            valid_records.withColumn("place", F.expr("place + shift"))
            .where("place >= 0")
            .drop("shift")
        )
    report = statuses.where("start = 0").select("file_name", "status", "n_records")
    return ParsedFiles(form.kind, union_all([report, records.drop("start", "stop")]))
