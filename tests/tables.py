"""Helpers to build small input DataFrames and to read outputs without Spark. All test data is synthetic."""

import csv
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilewright.plans.curation import Lookups
from tilewright.schema import CATALOGUE_FIELDS, LISTING_FIELDS, string_schema

IMAGE_SCHEMA = f"seq bigint, {string_schema(CATALOGUE_FIELDS)}, captured_at timestamp"
CONSTRUCT_SCHEMA = "symbol string, ad_construct string, dbd_construct string"
FIX_SCHEMA = f"fix_id bigint, {CONSTRUCT_SCHEMA}, withdrawn boolean, fixed_at timestamp"
REQUEST_SCHEMA = "request_id bigint, dataset string, doi_pattern string, batch_year string, curator string, requested_at timestamp"

DEFAULT_IMAGE = {
    "doi": "d.1",
    "publishing_name": "A1",
    "ad": "stock_a",
    "dbd": "stock_d",
    "gender": "Female",
    "area": "Brain",
    "slide_code": "s1",
    "objective": "20x",
    "sample_id": "1",
    "tile": "whole",
    "age": "3 days",
    "published_externally": "1",
    "effector": "glow",
    "line": "GMR_A1",
    "objective_name": "lens",
    "mounting_protocol": "resin",
}
FULL_TILE_SET = ("ventral", "left_dorsal", None, "right_dorsal")


def create_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples in schema order or dicts keyed by column name."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(struct_type.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def images(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create an images DataFrame with one row per dict of ``DEFAULT_IMAGE`` overrides, in argument order."""
    return create_df(
        spark,
        IMAGE_SCHEMA,
        [
            {"seq": 10 * seq, **DEFAULT_IMAGE, **override}
            for seq, override in enumerate(overrides)
        ],
    )


def listing(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a file listing DataFrame with one row per dict of ``DEFAULT_IMAGE`` overrides, in argument order."""
    files = [
        {"seq": 10 * seq, "filename": f"file{seq}", **DEFAULT_IMAGE, **override}
        for seq, override in enumerate(overrides)
    ]
    return create_df(spark, f"seq bigint, {string_schema(LISTING_FIELDS)}", files)


def make_tile_overrides(
    slide_code: str | None,
    tile_names: Iterable[str | None] = FULL_TILE_SET,
    **overrides,
) -> list[dict]:
    """Return ``DEFAULT_IMAGE`` overrides for the high-magnification tiles of one slide."""
    return [
        {"slide_code": slide_code, "objective": "63x", "tile": name, **overrides}
        for name in tile_names
    ]


def make_lookups(
    spark: SparkSession,
    reporters=(("glow", "g1"),),
    denylist=("flip",),
    constructs=(("A1", "P{a}", "P{d}"),),
):
    """Build lookup tables whose defaults accept ``DEFAULT_IMAGE``."""
    return Lookups.of(
        create_df(spark, "reporter_code string, genotype string", reporters),
        create_df(
            spark, "effector_pattern string", [(pattern,) for pattern in denylist]
        ),
        create_df(spark, CONSTRUCT_SCHEMA, constructs),
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_output(output_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read TSV part files in file name order and return their shared header and combined records."""
    headers, records = set(), []
    for part_path in sorted(output_dir.glob("part-*")):
        with part_path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file, delimiter="\t")
        headers.add(tuple(header))
        records += data_rows
    (header,) = headers
    return list(header), records
