"""Read and write the TSV dialect used by the knowledge base loader.

Each output is a directory of UTF-8 part files. Every part file starts with the header, and reading the files in name
order preserves the original row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tilewright.sources import filesystem
from tilewright.sources.tables import empty_table
from tilewright.vocabulary import OUTPUT_HEADERS

_DIALECT = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Spark would otherwise trim values, write empty strings as "" and quote a leading '#'.
_VERBATIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "nullValue": "",
    "comment": "\0",
}


def header_line(columns: Sequence[str]) -> str:
    """Return the header line that ``write_tsv`` writes for ``columns``."""
    return "\t".join(OUTPUT_HEADERS.get(column, column) for column in columns)


def _build_writer(df: DataFrame) -> DataFrameWriter:
    return df.withColumnsRenamed(OUTPUT_HEADERS).write.options(
        extension="tsv", **_DIALECT, **_VERBATIM_OPTIONS
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as TSV, archiving any previous output. An empty DataFrame produces only the header."""
    filesystem.archive_existing_output(df.sparkSession, path)
    _build_writer(df).csv(path)


def write_header(spark: SparkSession, columns: Sequence[str], path: str) -> None:
    """Write a new header-only output without starting a Spark job."""
    filesystem.write_text(spark, f"{path}/part-00000.tsv", f"{header_line(columns)}\n")


def add_tsv_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append ``df`` to ``path`` as TSV partitioned by ``partition_by``, keeping existing partitions.

    Row order is preserved only if ``df`` is sorted by the partition columns first.
    """
    # Spark would otherwise commit the completed part files of a killed write along with those of this one.
    filesystem.archive_existing_output(df.sparkSession, f"{path}/_temporary")
    _build_writer(df).partitionBy(*partition_by).mode("append").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a TSV output using the column names in ``schema``. Empty fields become ''; a missing path yields no rows."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_DIALECT)
        .csv(path)
        .fillna("")
    )
