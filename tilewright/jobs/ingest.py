"""Ingest raw files into tables. Bad files are reported under ``bad_files`` and never fail the load."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.operators.groups import union_all
from tilewright.session import run_concurrently
from tilewright.sources.catalogue_json import CATALOGUE, parse_catalogues
from tilewright.sources.delimited import LAYOUTS, parse_delimited
from tilewright.sources.inputs import open_catalogue_log
from tilewright.sources.parsing import WRONG_SHAPE, ParsedFiles
from tilewright.sources.raw_files import list_files
from tilewright.sources.tables import write_table
from tilewright.sources.tsv import write_tsv


def load_catalogues(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Append the JSON catalogues at ``path`` to the image table in ``folder``, and return the full table.

    Files are tracked by name. Previously loaded files are skipped, and previously failed files are retried.
    """
    log = open_catalogue_log(spark, folder)
    loaded_files = ParsedFiles(CATALOGUE, log.read()).good_files()
    new_rows = log.write(
        parse_catalogues(
            list_files(spark, path).join(loaded_files, "file_name", "left_anti")
        ).rows
    )
    write_tsv(
        ParsedFiles(CATALOGUE, new_rows).bad_files(), f"{folder}/bad_files/{CATALOGUE}"
    )
    return ParsedFiles(CATALOGUE, log.read()).records()


def load_delimited(
    spark: SparkSession, paths: Mapping[str, str], folder: str
) -> dict[str, DataFrame]:
    """Load the CSV or TSV files for each kind in ``paths`` into a table of the same name in ``folder``."""

    def load_table(kind: str, path: str) -> DataFrame:
        parsed = parse_delimited(list_files(spark, path), LAYOUTS[kind])
        run_concurrently(
            spark,
            lambda: write_table(parsed.records(), folder, kind),
            lambda: write_tsv(parsed.bad_files(), f"{folder}/bad_files/{kind}"),
        )
        return parsed.records()

    return dict(
        zip(
            paths,
            run_concurrently(
                spark,
                *(partial(load_table, kind, path) for kind, path in paths.items()),
            ),
        )
    )


def validate_input_files(catalogues: DataFrame, delimited: DataFrame) -> DataFrame:
    """Report each file's parse status and record count without loading any records.

    Both DataFrames must have ``file_name`` and ``content`` columns; ``delimited`` also needs ``kind``.
    """
    no_records = F.lit(False)
    parsed = run_concurrently(
        catalogues.sparkSession,
        partial(parse_catalogues, catalogues, no_records),
        *(
            partial(
                parse_delimited,
                delimited.filter(f"kind = '{kind}'"),
                LAYOUTS[kind],
                no_records,
            )
            for kind in LAYOUTS
        ),
    )
    reports = [files.report() for files in parsed]
    unsupported_files = delimited.filter(~F.col("kind").isin(*LAYOUTS))
    reports.append(
        unsupported_files.selectExpr(
            "kind", "file_name", f"'{WRONG_SHAPE}' AS status", "0L AS n_records"
        )
    )
    return union_all(reports)
