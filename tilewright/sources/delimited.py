"""Reader for CSV and TSV inputs that resolves columns from each file's own header.

Spark's CSV source maps the columns of all files by position and does not expose a record's index within its file.
These files differ in column order, and their record order affects the results.
"""

import csv
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tilewright.schema import LISTING_FIELDS, string_schema
from tilewright.session import register_pickle_by_value
from tilewright.sources.parsing import (
    FileFormat,
    ReaderMarker,
    ParsedFiles,
    FileSplit,
    IncompleteSplitError,
    parse_files,
)
from tilewright.vocabulary import MISSING_FIELDS

register_pickle_by_value(__name__)


class Layout(NamedTuple):
    """Layout of a delimited file type. ``columns`` maps each required header name to its output column."""

    kind: str
    separator: str
    columns: Mapping[str, str]
    padded_header: bool = False


# Header names as they appear in the delivered files.
LISTING = Layout(
    "listing", ",", {name: name for name in LISTING_FIELDS}, padded_header=True
)
REPORTERS = Layout(
    "reporters", ",", {"Reporter Code": "reporter_code", "JRC Genotype": "genotype"}
)
DENYLIST = Layout("denylist", "\t", {"Effector": "effector_pattern"})
CONSTRUCTS = Layout(
    "constructs",
    "\t",
    {
        "#FL combination symbol": "symbol",
        "AD:construct": "ad_construct",
        "DBD:construct": "dbd_construct",
    },
)
LAYOUTS = {layout.kind: layout for layout in (LISTING, REPORTERS, DENYLIST, CONSTRUCTS)}
# Sourced from the knowledge base, not from a delivery.
KNOWN_CONSTRUCTS = Layout("known_constructs", "\t", {"construct": "construct"})

_MAX_FIELD_LENGTH = 2**31 - 1
_LINE_END = re.compile(rb"\n")
_LONE_CR = re.compile(r"\r(?!\n)")

# A lone surrogate is a safe placeholder because it cannot occur in decoded text.
_LONE_CR_PLACEHOLDER = "\ud800"


def _lines(piece: FileSplit, separator: str) -> Iterator[list[str]]:
    """Yield the fields of each non-empty line. Only LF and CRLF end a line, so lone CRs are masked while parsing."""
    has_masked_cr = is_exhausted = False

    def iter_masked_lines() -> Iterator[str]:
        nonlocal has_masked_cr, is_exhausted
        for line in piece.text("utf-8" if piece.start else "utf-8-sig"):
            if line.count("\r") > line.endswith("\r\n"):
                line, has_masked_cr = _LONE_CR.sub(_LONE_CR_PLACEHOLDER, line), True
            yield line
        is_exhausted = True

    csv.field_size_limit(_MAX_FIELD_LENGTH)
    for fields in filter(None, csv.reader(iter_masked_lines(), delimiter=separator)):
        # csv.reader only reads past the end of a line when it is inside a quoted field.
        if is_exhausted and piece.stop is not None:
            raise IncompleteSplitError("a quoted field goes on")
        yield (
            [field.replace(_LONE_CR_PLACEHOLDER, "\r") for field in fields]
            if has_masked_cr
            else fields
        )


def _read_records(
    layout: Layout, piece: FileSplit
) -> Iterator[list[str] | ReaderMarker]:
    rows = _lines(piece, layout.separator)
    header = next(
        (
            _lines(replace(piece, start=0, stop=None), layout.separator)
            if piece.start
            else rows
        ),
        [],
    )
    if not header and not piece.start and piece.stop is not None:
        raise IncompleteSplitError("the header is still to come")
    names = [name.strip() if layout.padded_header else name for name in header]
    if set(layout.columns) <= set(names):
        if not piece.start:
            yield ReaderMarker.BEGIN
        positions = [names.index(name) for name in layout.columns]
        yield from (
            [row[position] if position < len(row) else "" for position in positions]
            for row in rows
        )
    else:
        yield from (ReaderMarker.MISFIT for _ in rows)


def _to_columns(records: Sequence[list[str]]) -> list[pa.Array]:
    columns = (pa.array(values, pa.string()) for values in zip(*records))
    return [
        pc.if_else(pc.is_in(column, pa.array(MISSING_FIELDS)), None, column)
        for column in columns
    ]


def parse_delimited(
    files: DataFrame, layout: Layout, keep: Column | None = None
) -> ParsedFiles:
    """Parse the layout's columns from each file, matching them by header name.

    Empty lines are skipped and values are never trimmed. Short records are padded with nulls, extra fields are
    ignored, and values in ``MISSING_FIELDS`` become null. A file missing a required column yields no records.
    """
    schema = string_schema(list(layout.columns.values()))
    return parse_files(
        files,
        FileFormat(
            layout.kind, _LINE_END, partial(_read_records, layout), _to_columns, schema
        ),
        keep,
    )
