"""Maintain a deduplicated catalogue from the image feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilewright.operators.groups import last_per_key
from tilewright.schema import CATALOGUE_FIELDS, IMAGE_KEY_FIELDS, string_schema
from tilewright.sources.stores import UpsertTable
from tilewright.streaming.sink import start_foreach_batch

# A null captured_at sorts as the oldest; ties go to the later row in the source.
_VERSION_COLUMNS = ("captured_at", "seq")


class LatestImages:
    """Keep the latest version of each image. A late-arriving row never overwrites one with a later capture time."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"seq bigint, {string_schema(CATALOGUE_FIELDS)}, captured_at timestamp"
        self._folder = folder
        self._images = UpsertTable(
            spark,
            f"{folder}/images",
            schema,
            IMAGE_KEY_FIELDS,
            newest_by=_VERSION_COLUMNS,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._images.upsert(
            last_per_key(batch_df, IMAGE_KEY_FIELDS, _VERSION_COLUMNS), batch_id
        )

    def start(self, images: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on an image stream. The table handles deduplication, so no streaming state is needed."""
        valid_images = images.filter("sample_id IS NOT NULL").selectExpr(
            "seq", *CATALOGUE_FIELDS, "captured_at"
        )
        return start_foreach_batch(valid_images, self._folder, self._store, interval)

    def read(self) -> DataFrame:
        """Return the latest row per sample, area, objective and tile."""
        return self._images.read()
