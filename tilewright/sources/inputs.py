"""Open job inputs stored as either Parquet tables or raw files.

The format is inferred from the file names unless the path has a ``parquet::`` or ``raw::`` prefix.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tilewright.operators.groups import union_all
from tilewright.schema import CATALOGUE_FIELDS, string_schema
from tilewright.sources.catalogue_json import (
    CATALOGUE,
    parse_catalogues,
    parse_members,
    with_members,
)
from tilewright.sources.delimited import Layout, parse_delimited
from tilewright.sources.parsing import ParsedFiles
from tilewright.sources.raw_files import list_files
from tilewright.sources.stores import WriteLog
from tilewright.sources.tables import is_table


class Input(NamedTuple):
    """An input's rows and, for raw inputs, a report of the files that failed to load."""

    rows: DataFrame
    bad_files: DataFrame | None = None


def open_catalogue_log(spark: SparkSession, folder: str) -> WriteLog:
    """Open the table of ingested catalogues. Each load is a single write containing its parsed files in full."""
    schema = f"file_name string, status string, n_records bigint, place bigint, {string_schema(CATALOGUE_FIELDS)}"
    return WriteLog(spark, f"{folder}/images", schema)


def _open(
    spark: SparkSession, path: str, parse: Callable[[DataFrame], ParsedFiles]
) -> Input:
    location = path.removeprefix("parquet::").removeprefix("raw::")
    if path.startswith("parquet::") or location == path and is_table(spark, path):
        return Input(spark.read.parquet(location))
    parsed = parse(list_files(spark, location))
    return Input(parsed.in_source_order(), parsed.bad_files())


def _open_snapshot(
    spark: SparkSession, path: str, parse: Callable[[DataFrame], ParsedFiles]
) -> Input:
    log = open_catalogue_log(spark, path)
    if "::" in path or not log.numbers():
        return _open(spark, path, parse)
    loaded = ParsedFiles(CATALOGUE, log.read())
    unresolved_bad_files = (
        loaded.bad_files()
        .distinct()
        .join(loaded.good_files(), ["kind", "file_name"], "left_anti")
    )
    return Input(loaded.in_source_order(), unresolved_bad_files)


def open_images(
    spark: SparkSession, path: str, pushdown_filter: Column | None = None
) -> Input:
    """Open a snapshot from a Parquet table, a folder of ingested catalogues, or plain or gzipped JSON.

    ``pushdown_filter`` is best-effort: non-matching images may be dropped to avoid storing them after parsing.
    """
    return _open_snapshot(spark, path, partial(parse_catalogues, keep=pushdown_filter))


def open_whole_images(spark: SparkSession, path: str) -> Input:
    """Open a snapshot with its ``seq``, ``doi`` and ``members`` columns, including the keys that curation ignores."""
    snapshot = _open_snapshot(spark, path, parse_members)
    return (
        snapshot
        if "members" in snapshot.rows.columns
        else snapshot._replace(rows=with_members(snapshot.rows))
    )


def open_delimited(
    spark: SparkSession,
    path: str,
    layout: Layout,
    pushdown_filter: Column | None = None,
) -> Input:
    """Open a listing or lookup from a Parquet table, or from CSV or TSV files with the given layout."""
    return _open(
        spark, path, partial(parse_delimited, layout=layout, keep=pushdown_filter)
    )


def union_bad_files(inputs: Iterable[Input]) -> DataFrame | None:
    """Union the bad-file reports of several inputs. Return None if all inputs are tables."""
    reports = [source.bad_files for source in inputs if source.bad_files is not None]
    return union_all(reports) if reports else None
