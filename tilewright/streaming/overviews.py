"""Curate overview images as they arrive. Unlike tiles, each produces a record independently of other images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.operators.groups import union_tagged
from tilewright.plans import curation
from tilewright.plans.curation import Lookups
from tilewright.schema import RECORD_FIELDS, string_schema
from tilewright.sources.stores import WriteLog
from tilewright.streaming.sink import start_foreach_batch
from tilewright.vocabulary import STATUSES


class OverviewRecords:
    """Build the records of the two 20x branches and append them to one output per status."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"seq bigint, {string_schema(RECORD_FIELDS)}"
        self._folder = folder
        self._outputs = {
            status: WriteLog(spark, f"{folder}/{status}", schema) for status in STATUSES
        }

    def start(
        self,
        images: DataFrame,
        lookups: Lookups,
        doi_pattern: str,
        year: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start curating an image stream against static lookup tables."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            overviews = curation.select_overview_rows(
                curation.filter_eligible_images(
                    batch_df, lookups.reporters, lookups.denylist
                )
            )
            curated_df = curation.make_records(
                overviews, lookups.constructs, F.lit(year)
            )
            records = curated_df.selectExpr("seq", *RECORD_FIELDS, "status").persist()
            try:
                for status, output in self._outputs.items():
                    output.write(curation.filter_by_status(records, status), batch_id)
            finally:
                records.unpersist()

        return start_foreach_batch(
            curation.select_publications(images, doi_pattern),
            self._folder,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        """Return all records written so far, each with its source image's ``seq`` and its ``status``."""
        records_by_status = {
            status: output.read() for status, output in self._outputs.items()
        }
        return union_tagged(records_by_status, "status").selectExpr(
            "seq", *RECORD_FIELDS, "status"
        )
