"""Reader for JSON catalogues: plain or gzip-compressed documents with an ``images`` array of records.

Spark's JSON source is not used because it accepts trailing garbage after the first value, fails the whole job on one
corrupt gzip file, and loads each document as a single row in a single task.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.schema import CATALOGUE_FIELDS, string_schema
from tilewright.session import register_pickle_by_value
from tilewright.sources.json_stream import Cursor, Literal, to_canonical_json
from tilewright.sources.parsing import (
    FileFormat,
    ReaderMarker,
    ParsedFiles,
    FileSplit,
    parse_files,
)
from tilewright.vocabulary import JSON_KEYS

register_pickle_by_value(__name__)

CATALOGUE = "catalogue"

_JSON_KEY_BY_COLUMN = {
    column: JSON_KEYS.get(column, column) for column in CATALOGUE_FIELDS
}
_IMAGE_BOUNDARY = re.compile(rb"\}\s{0,256},(?=\s{0,256}\{)")
_JSON_TYPES = {
    str: "string",
    Literal: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_MEMBERS_SCHEMA = (
    "members array<struct<json_key: string, value_type: string, value: string>>"
)


def _read_images(piece: FileSplit) -> Iterator[dict | ReaderMarker]:
    """Yield the image records and markers of a split. Boundaries between splits lie inside the ``images`` array."""
    cursor = Cursor(piece.text())
    in_images_array = piece.start > 0
    if in_images_array or cursor.accept("{"):
        in_document = in_images_array or not cursor.accept("}")
    else:
        cursor.walk(keep=False)
        in_document = False
    while in_document:
        if not in_images_array:
            if cursor.key() != "images":
                cursor.walk(keep=False)
            elif cursor.accept("["):
                yield ReaderMarker.BEGIN
                in_images_array = not cursor.accept("]")
            else:
                cursor.walk(keep=False)
                yield from (ReaderMarker.BEGIN, ReaderMarker.MISFIT)
        while in_images_array:
            image = cursor.value()
            yield image if isinstance(image, dict) else ReaderMarker.MISFIT
            in_images_array = cursor.goes_on("]")
            if in_images_array and piece.stop is not None and not cursor.peek():
                return
        in_document = cursor.goes_on("}")
    cursor.expect("")


def _to_string_array(values: list) -> pa.Array:
    """Build an Arrow string array, serializing all but strings and nulls as JSON. Lone surrogates become '?'."""
    try:
        return pa.array(values, pa.string())
    except (pa.ArrowTypeError, UnicodeEncodeError):
        texts = (
            (
                value
                if value is None or isinstance(value, str)
                else to_canonical_json(value)
            )
            for value in values
        )
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )


def _to_declared_columns(images: Sequence[dict]) -> list[pa.Array]:
    return [
        _to_string_array([image.get(key) for image in images])
        for key in _JSON_KEY_BY_COLUMN.values()
    ]


def _to_member_columns(images: Sequence[dict]) -> list[pa.Array]:
    keys = [key for image in images for key in image]
    values = [value for image in images for value in image.values()]
    fields = map(
        _to_string_array, (keys, [_JSON_TYPES[type(value)] for value in values], values)
    )
    members = pa.StructArray.from_arrays(
        list(fields), ["json_key", "value_type", "value"]
    )
    dois = _to_string_array([image.get("doi") for image in images])
    return [dois, pa.ListArray.from_arrays(np.cumsum([0, *map(len, images)]), members)]


def parse_catalogues(files: DataFrame, keep: Column | None = None) -> ParsedFiles:
    """Parse each catalogue's images with the declared schema. A bad file yields no records, even if some are valid.

    Missing keys become null, unknown keys are ignored, and duplicate keys use the last value. Non-string values are
    serialized as JSON, with numbers in their original notation.
    """
    file_format = FileFormat(
        CATALOGUE,
        _IMAGE_BOUNDARY,
        _read_images,
        _to_declared_columns,
        string_schema(CATALOGUE_FIELDS),
    )
    return parse_files(files, file_format, keep)


def parse_members(files: DataFrame) -> ParsedFiles:
    """Parse each image's ``doi`` and all its ``members``, declared or not, as ``(json_key, value_type, value)``."""
    return parse_files(
        files,
        FileFormat(
            CATALOGUE,
            _IMAGE_BOUNDARY,
            _read_images,
            _to_member_columns,
            f"doi string, {_MEMBERS_SCHEMA}",
        ),
    )


def with_members(images: DataFrame) -> DataFrame:
    """Add a ``members`` column built from the table's catalogue columns, in the format of ``parse_members``."""
    member_exprs = (
        f"struct('{key}' AS json_key, nvl2({column}, 'string', 'null') AS value_type, {column} AS value)"
        for column, key in _JSON_KEY_BY_COLUMN.items()
        if column in images.columns
    )
    return images.withColumn("members", F.expr(f"array({', '.join(member_exprs)})"))


def profile_json_keys(files: DataFrame) -> DataFrame:
    """Count images and files per JSON key and value type, and flag the keys that curation reads."""
    return (
        parse_members(files)
        .records()
        .selectExpr(
            "file_name",
            "inline(arrays_zip(members.json_key, members.value_type)) AS (json_key, value_type)",
        )
        .groupBy("json_key", "value_type", "file_name")
        .count()
        .groupBy("json_key", "value_type")
        .agg(
            F.expr("sum(count) AS n_records"),
            F.expr("count(*) AS n_files"),
            F.expr("min(file_name) AS first_file"),
        )
        .withColumn("is_read", F.col("json_key").isin(*_JSON_KEY_BY_COLUMN.values()))
    )
