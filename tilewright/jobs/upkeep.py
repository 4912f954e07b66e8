"""Incrementally update curated data as construct fixes and new snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.plans import constructs as construct_plans
from tilewright.plans.records import upsert_records
from tilewright.schema import CONSTRUCT_FIELDS, RECORD_FIELDS, string_schema
from tilewright.session import run_concurrently
from tilewright.sources.scratch import checkpoint
from tilewright.sources.stores import WriteLog
from tilewright.sources.tsv import write_tsv


class ConstructStore:
    """A versioned construct table. An interrupted merge leaves the previous version current."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{string_schema(['symbol', *CONSTRUCT_FIELDS])}, fix_id bigint, fixed_at timestamp, withdrawn boolean"
        self._versions = WriteLog(spark, folder, schema)

    def fill(self, constructs: DataFrame) -> None:
        """Initialise or reset the store from a construct table with no fixes applied."""
        self._versions.write(construct_plans.init_construct_state(constructs))

    def merge(self, fixes: DataFrame) -> None:
        """Apply a batch of fixes. Batches may be replayed, overlap or arrive out of order."""
        self._versions.write(
            construct_plans.merge_fixes(self._versions.read_latest(), fixes)
        )

    def read(self) -> DataFrame:
        """Return the current construct table."""
        return construct_plans.get_current_constructs(self._versions.read_latest())


class RecordStore:
    """A dataset's records, keyed by file name and versioned by run number."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = WriteLog(
            spark, folder, string_schema([*RECORD_FIELDS, "outcome"])
        )

    def merge(self, accepted: DataFrame, run_number: int) -> None:
        """Upsert a run's accepted records into the latest version before ``run_number``. This is idempotent."""
        self._versions.write(
            upsert_records(self._versions.read_latest(before=run_number), accepted),
            run_number,
        )

    def read(self) -> DataFrame:
        """Return every record ever stored, with its ``outcome`` from the latest run."""
        return self._versions.read_latest()


def write_history(fixes: DataFrame, folder: str) -> DataFrame:
    """Write the dated change history of every fixed line as a new version of the history table, and return it."""
    history = construct_plans.build_version_history(fixes)
    return WriteLog(
        fixes.sparkSession, folder, history.schema.toNullable().toDDL()
    ).write(history)


def write_delta(delta: DataFrame, folder: str) -> DataFrame:
    """Split the delta by ``change_kind`` into ``load.tsv`` and ``retract.tsv``, and return the full delta."""
    changes = checkpoint(delta)
    run_concurrently(
        delta.sparkSession,
        lambda: write_tsv(
            changes.filter("change_kind = 'load'").drop("change_kind"),
            f"{folder}/load.tsv",
        ),
        lambda: write_tsv(
            changes.filter("change_kind = 'retract'").drop("change_kind"),
            f"{folder}/retract.tsv",
        ),
    )
    return changes
