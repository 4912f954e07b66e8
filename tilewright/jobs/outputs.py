"""Run configuration and the output files consumed by the knowledge base loader."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tilewright import vocabulary
from tilewright.operators.groups import union_tagged
from tilewright.plans.curation import filter_by_status
from tilewright.schema import RECORD_FIELDS, string_schema
from tilewright.session import run_concurrently
from tilewright.sources import filesystem
from tilewright.sources.stores import WriteLog
from tilewright.sources.tsv import read_tsv, write_tsv

_RUN_OUTPUTS = (
    vocabulary.MANIFEST_NAME,
    vocabulary.ACCEPTED_NAME,
    vocabulary.QUARANTINE_NAME,
    vocabulary.ARCHIVE_NAME,
    vocabulary.UNRECOGNISED_NAME,
    vocabulary.BAD_FILES_NAME,
    vocabulary.RELEASE_BAD_FILES_NAME,
    vocabulary.WARNINGS_NAME,
)


@dataclass(frozen=True)
class Run:
    """Configuration for one curation run of a dataset, selected by a DOI regex or a tuple of exact DOIs.

    ``template`` is used by the legacy job, which sets it per run rather than per record.
    """

    doi_pattern: str | tuple[str, ...]
    dataset: str
    year: str
    curator: str | None
    run_date: date
    template: str | None = None

    def manifest(self) -> str:
        """Render the YAML manifest that gives the loader the run's metadata."""
        entries = {
            "Curator": self.curator,
            "DataSet": self.dataset,
            "Imaging_type": vocabulary.IMAGING_TYPE,
        }
        if self.template is not None:
            entries["Template"] = self.template
        # JSON scalars are valid YAML, and their quoting keeps dataset names like "2020" or "no" as strings.
        return "".join(
            f"{key}: {json.dumps(value, ensure_ascii=False)}\n"
            for key, value in entries.items()
        )


class Curated(NamedTuple):
    """The records from a completed run, and its warnings for unmapped sex and area values."""

    records: DataFrame
    warnings: DataFrame
    n_warnings: int


@dataclass(frozen=True)
class RunOutputs:
    """A run's output files. Names include the dataset and run date, so a rerun replaces only its own outputs."""

    spark: SparkSession
    folder: str
    run: Run

    def name(self, name_format: str, **format_args: object) -> str:
        """Return the file name of an output."""
        dataset = filesystem.escape_name(self.run.dataset)
        return name_format.format(
            dataset=dataset, date_stamp=f"{self.run.run_date:%y%m%d}", **format_args
        )

    def path(self, name_format: str, **format_args: object) -> str:
        """Return the full path of an output."""
        return f"{self.folder}/{self.name(name_format, **format_args)}"

    def release_log(self) -> WriteLog:
        """Return the log of records released from the current quarantine, keyed by release file number."""
        schema = string_schema(["publishing_name", *RECORD_FIELDS])
        return WriteLog(self.spark, self.path(vocabulary.RELEASE_LOG_NAME), schema)

    @contextmanager
    def new_edition(self) -> Iterator[None]:
        """Archive existing outputs for the same run date, and write the manifest once the block succeeds.

        The manifest is archived first and written last, so it acts as a success marker. Releases are archived with
        their source quarantine because the new quarantine contains their records again.
        """
        for name_format in _RUN_OUTPUTS:
            filesystem.archive_existing_output(self.spark, self.path(name_format))
        # An interrupted release may have written one extra file that is not in the log.
        for number in range(1, self.release_log().next_number() + 1):
            filesystem.archive_existing_output(
                self.spark, self.path(vocabulary.RELEASE_NAME, number=number)
            )
        filesystem.archive_existing_output(
            self.spark, self.path(vocabulary.RELEASE_LOG_NAME)
        )
        yield
        filesystem.write_text(
            self.spark, self.path(vocabulary.MANIFEST_NAME), self.run.manifest()
        )

    def write(self, rows: DataFrame, name_format: str) -> None:
        """Write an output as TSV. An empty DataFrame produces only the header."""
        write_tsv(rows, self.path(name_format))

    def write_if_any(self, rows: DataFrame | None, name_format: str) -> None:
        """Write an output only if it has rows. Any previous version is superseded either way."""
        if rows is None or rows.isEmpty():
            filesystem.archive_existing_output(self.spark, self.path(name_format))
        else:
            self.write(rows, name_format)

    def write_warnings(self, warnings: DataFrame) -> tuple[DataFrame, int]:
        """Write any checkpointed warnings within a ``new_edition`` block, and return them with their count."""
        if n_warnings := warnings.count():
            self.write(warnings, vocabulary.WARNINGS_NAME)
        return warnings, n_warnings

    def write_records(self, sorted_records: DataFrame, fields: Sequence[str]) -> None:
        """Write the accepted and quarantined records. The caller must sort and checkpoint them first."""
        records = sorted_records.selectExpr(*fields, "status")
        run_concurrently(
            self.spark,
            lambda: self.write(
                filter_by_status(records, vocabulary.ACCEPTED), vocabulary.ACCEPTED_NAME
            ),
            lambda: self.write_if_any(
                filter_by_status(records, vocabulary.QUARANTINED),
                vocabulary.QUARANTINE_NAME,
            ),
        )

    def read_records(self, fields: Sequence[str]) -> DataFrame:
        """Read the accepted and quarantine outputs, tagging each record with the corresponding ``status``."""
        names = {
            vocabulary.ACCEPTED: vocabulary.ACCEPTED_NAME,
            vocabulary.QUARANTINED: vocabulary.QUARANTINE_NAME,
        }
        stored = {
            status: read_tsv(self.spark, self.path(name), string_schema(fields))
            for status, name in names.items()
        }
        return union_tagged(stored, "status").selectExpr(*fields, "status")
