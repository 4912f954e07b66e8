"""Incrementally join each specimen's brain overviews with its nerve cord overviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, whole_seconds
from tilewright.operators.joins import band_join
from tilewright.sources.stores import BatchStore, WriteLog, build_range_filter
from tilewright.streaming.sink import start_foreach_batch
from tilewright.vocabulary import AREAS, BRAIN, BRAIN_OVERVIEW, CORD

_MAX_GAP_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND
_OVERVIEW_SCHEMA = (
    "seq bigint, sample_id string, area string, micros bigint, day bigint"
)
_PAIR_SCHEMA = "brain_seq bigint, cord_seq bigint, sample_id string, gap_seconds bigint"


def _select_brains(overviews: DataFrame) -> DataFrame:
    return overviews.filter(f"area = '{BRAIN}'").selectExpr(
        "sample_id", "seq AS brain_seq", "micros AS brain_at"
    )


def _select_cords(overviews: DataFrame) -> DataFrame:
    return overviews.filter(f"area = '{CORD}'").selectExpr(
        "sample_id", "seq AS cord_seq", "micros AS cord_at"
    )


def _join_pairs(brains: DataFrame, cords: DataFrame) -> DataFrame:
    joined_df = band_join(
        brains, cords, ["sample_id"], "brain_at", "cord_at", _MAX_GAP_MICROS
    )
    gap = whole_seconds(F.expr("cord_at - brain_at"))
    return joined_df.select(
        "brain_seq", "cord_seq", "sample_id", gap.alias("gap_seconds")
    )


class BrainCordPairs:
    """Pair brain and cord overviews of the same specimen captured at most one day apart.

    A match may arrive arbitrarily late, so a stream-stream join could never evict its state. Each batch is instead
    joined with a narrow table of earlier overviews, reading only the batch's capture days and the adjacent days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._overviews = BatchStore(
            spark, f"{folder}/overviews", _OVERVIEW_SCHEMA, cluster_by="day"
        )
        self._pairs = WriteLog(spark, f"{folder}/pairs", _PAIR_SCHEMA)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._overviews.append(
            batch_df.withColumn("day", F.expr(f"micros DIV {_MAX_GAP_MICROS}")),
            batch_id,
        )
        lookup_days = new_df.selectExpr("explode(sequence(day - 1, day + 1)) AS day")
        history_df = self._overviews.read(
            batch_id,
            select=lambda df: df.filter(build_range_filter(lookup_days, "day")),
        )
        new_pairs = _join_pairs(
            _select_brains(new_df), _select_cords(history_df.union(new_df))
        ).union(_join_pairs(_select_brains(history_df), _select_cords(new_df)))
        self._pairs.write(new_pairs, batch_id)

    def start(self, images: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on an image stream, writing each pair in the batch in which its second image arrives."""
        overviews = (
            images.filter(
                F.col("area").isin(*AREAS)
                & (F.col("objective") == BRAIN_OVERVIEW.objective)
            )
            .selectExpr(
                "seq", "sample_id", "area", "unix_micros(captured_at) AS micros"
            )
            .dropna()
        )
        return start_foreach_batch(overviews, self._folder, self._store, interval)

    def read(self) -> DataFrame:
        """Return the pairs found so far, plus one row with a null ``cord_seq`` for each unmatched brain."""
        pairs = self._pairs.read()
        unmatched_brains = _select_brains(self._overviews.read()).join(
            pairs.select("brain_seq").distinct(), "brain_seq", "left_anti"
        )
        return pairs.unionByName(
            unmatched_brains.drop("brain_at"), allowMissingColumns=True
        )
