"""Track the lines held for missing constructs, using the image and fix streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.predicates import matches_doi
from tilewright.plans.constructs import flag_loadable_fixes, get_loadable_names
from tilewright.sources.stores import UpsertTable
from tilewright.streaming.sink import start_foreach_batch

_LINE_SCHEMA = "publishing_name string, n_images bigint, first_seq bigint, fix_id bigint, is_held boolean"


class HeldBacklog:
    """Track the lines that have public images but cannot be loaded.

    The two streams are unioned and aggregated by name rather than joined, so the state is one small row per line
    and a fix applies to both earlier and later images.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._lines = UpsertTable(
            spark, f"{folder}/lines", _LINE_SCHEMA, ["publishing_name"]
        )

    def start(
        self,
        images: DataFrame,
        fixes: DataFrame,
        constructs: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the image and fix streams. Lines without a fix use the static ``constructs`` lookup."""
        public_images = (
            images.filter(matches_doi()).select("publishing_name", "seq").dropna()
        )
        flagged_fixes = flag_loadable_fixes(fixes).selectExpr(
            "publishing_name", "struct(fixed_at, fix_id, is_loadable) AS fix"
        )
        lines = (
            public_images.unionByName(flagged_fixes, allowMissingColumns=True)
            .groupBy("publishing_name")
            .agg(
                F.expr("count(seq) AS n_images"),
                F.expr("min(seq) AS first_seq"),
                F.expr("max(fix) AS fix"),
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_held = "n_images > 0 AND NOT coalesce(fix.is_loadable, is_listed, false) AS is_held"
            enriched_lines = batch_df.join(
                get_loadable_names(constructs), "publishing_name", "left"
            )
            flagged_lines = enriched_lines.selectExpr(
                "publishing_name", "n_images", "first_seq", "fix.fix_id", is_held
            )
            self._lines.upsert(flagged_lines, batch_id)

        return start_foreach_batch(lines, self._folder, process_batch, interval)

    def read(self) -> DataFrame:
        """Return each held line with its image count, its first image's ``seq`` and its latest fix, if any."""
        return self._lines.read().filter("is_held").drop("is_held")
