"""Emit high-magnification slides as soon as their last required tile arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.text import contains
from tilewright.operators.groups import filter_complete_groups, collect_sorted_list
from tilewright.plans.curation import select_brain_tiles
from tilewright.sources.stores import UpsertTable
from tilewright.streaming.sink import start_foreach_batch
from tilewright.vocabulary import REQUIRED_TILES

_TILE_SCHEMA = "slide_code string, tile string, seq bigint, n_images bigint"
_SLIDE_SCHEMA = "slide_code string, first_seq bigint, completed_seq bigint, tiles array<string>, n_images bigint"


def _get_complete_slides(tiles: DataFrame) -> DataFrame:
    first_seen = [
        F.min(F.when(contains("tile", token), F.expr("seq")))
        for token in REQUIRED_TILES
    ]
    return (
        filter_complete_groups(tiles, ["slide_code"], "tile", REQUIRED_TILES)
        .groupBy("slide_code")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.greatest(*first_seen).alias("completed_seq"),
            collect_sorted_list("tile", "seq").alias("tiles"),
            F.expr("sum(n_images) AS n_images"),
        )
    )


class CompleteTileSets:
    """Track the slides that have all required tiles.

    The streaming state is two numbers per slide and tile, regardless of how often the tile was imaged. There is no
    watermark, because late-arriving tiles must always be counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._tiles = UpsertTable(
            spark, f"{folder}/tiles", _TILE_SCHEMA, ["slide_code", "tile"]
        )
        self._slides = UpsertTable(
            spark, f"{folder}/slides", _SLIDE_SCHEMA, ["slide_code"]
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_slides = (
            self._tiles.upsert(batch_df, batch_id).select("slide_code").distinct()
        )
        # Every tile in this batch belongs to an updated slide, so only earlier batches need the key lookup.
        tiles = self._tiles.read(
            only=updated_slides, before=batch_id, plus_batch=batch_id
        )
        self._slides.upsert(_get_complete_slides(tiles), batch_id)

    def start(self, images: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on an image stream, re-evaluating only the slides updated by each batch."""
        grouped_tiles = select_brain_tiles(images).groupBy("slide_code", "tile")
        tile_stats = grouped_tiles.agg(
            F.expr("min(seq) AS seq"), F.expr("count(*) AS n_images")
        )
        return start_foreach_batch(tile_stats, self._folder, self._store, interval)

    def read(self) -> DataFrame:
        """Return each complete slide with its tiles in source order, its first ``seq`` and its completion ``seq``."""
        return self._slides.read()
