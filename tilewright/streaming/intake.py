"""Monitor the image feed by capture date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.dates import utc_date
from tilewright.functions.predicates import null_as_false, matches_doi
from tilewright.functions.text import recode
from tilewright.sources.stores import UpsertTable
from tilewright.streaming.sink import start_foreach_batch
from tilewright.vocabulary import AREAS, SEXES

_DAILY_METRICS_SCHEMA = "capture_date date, area_class string, n_images bigint, n_published bigint, n_no_doi bigint, n_bad_gender bigint"


class DailyIngestionMetrics:
    """Count images per UTC day and area.

    The state is only three rows per day, so no watermark is needed and late images are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._days = UpsertTable(
            spark,
            f"{folder}/days",
            _DAILY_METRICS_SCHEMA,
            ["capture_date", "area_class"],
        )

    def start(self, images: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on an image stream. Images with a null ``captured_at`` are excluded."""
        area_class = recode("area", {area: area for area in AREAS}, default="other")
        daily_metrics = (
            images.filter("captured_at IS NOT NULL")
            .groupBy(
                utc_date("captured_at").alias("capture_date"),
                area_class.alias("area_class"),
            )
            .agg(
                F.expr("count(*) AS n_images"),
                F.count_if(matches_doi()).alias("n_published"),
                F.expr("count_if(doi IS NULL) AS n_no_doi"),
                F.count_if(~null_as_false(F.col("gender").isin(*SEXES))).alias(
                    "n_bad_gender"
                ),
            )
        )
        return start_foreach_batch(
            daily_metrics, self._folder, self._days.upsert, interval
        )

    def read(self) -> DataFrame:
        """Return image counts per day and area: total, public, missing a DOI, and with a missing or invalid sex."""
        return self._days.read()
