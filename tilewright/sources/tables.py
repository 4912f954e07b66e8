"""Batch and streaming I/O for Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilewright.session import run_concurrently
from tilewright.sources import filesystem

# Prevents a stream that starts with a large backlog from processing all of it in one micro-batch.
MAX_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, listing their files and fetching their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table to ``data_dir``, archiving any previous version."""
    filesystem.archive_existing_output(df.sparkSession, table_path(data_dir, name))
    df.write.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so joins and unions with it are optimised away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet table, based on file names. Parquet files among raw files do not count."""
    parquet_glob = f"{path}/{{*.parquet,*=*/*.parquet,*=*/*=*}}"
    raw_glob = f"{path}/[^._]*.{{json,gz,csv,tsv}}"
    if path.rstrip("/").endswith(".parquet"):
        return True
    return filesystem.glob_exists(spark, parquet_glob) and not filesystem.glob_exists(
        spark, raw_glob
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the file source option that limits micro-batch size, by file count if given and otherwise by bytes."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )


def stream_table(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they are added."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).options(
        **batch_limit_options(files_per_batch)
    )
    if filesystem.is_folder(spark, path):
        return reader.parquet(path)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    parent_dir, separator, name = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")
