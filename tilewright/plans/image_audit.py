"""Data quality reports on images that curation silently drops or cannot annotate."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright import vocabulary
from tilewright.functions.naming import tile_name
from tilewright.functions.predicates import null_as_false, in_branch, matches_doi
from tilewright.functions.text import contains, concat_matching_names
from tilewright.operators.groups import (
    mode_per_key,
    first_per_key,
    has_all_tokens,
    has_token,
    filter_complete_groups,
    last_per_key,
    union_tagged,
    summarise_tokens,
    with_group_summary,
)
from tilewright.operators.joins import join_on
from tilewright.operators.patterns import PatternList
from tilewright.plans.curation import select_brain_tiles
from tilewright.schema import CATALOGUE_FIELDS
from tilewright.vocabulary import BRAIN_TILES, KNOWN_VALUES, REQUIRED_TILES

# Columns that should match across all images of a slide, since they show the same specimen.
SPECIMEN_FIELDS = (
    "publishing_name",
    "ad",
    "dbd",
    "gender",
    "sample_id",
    "age",
    "effector",
    "line",
    "mounting_protocol",
)


def find_vocabulary_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's sex and area values with no term, including null, with their count and first ``seq``."""
    combined = union_tagged(
        {name: table.select("seq", *KNOWN_VALUES) for name, table in tables.items()},
        "source_table",
    )
    values = combined.unpivot(
        ["source_table", "seq"], list(KNOWN_VALUES), "column_name", "bad_value"
    )
    for column, known_values in KNOWN_VALUES.items():
        values = values.filter(
            F.expr(f"column_name <> '{column}'")
            | ~null_as_false(F.col("bad_value").isin(*known_values))
        )
    return values.groupBy("source_table", "column_name", "bad_value").agg(
        F.expr("count(*) AS n_rows"), F.expr("min(seq) AS first_seq")
    )


def build_selection_funnel(images: DataFrame, denylist: PatternList) -> DataFrame:
    """Count each publication's images by their outcome in the main job. Every image is counted once."""
    # Null for tiles, whose outcome depends on aggregating the whole slide.
    outcome = (
        F.when(F.isnull("doi"), "no_doi")
        .when(~null_as_false(matches_doi()), "unpublished")
        .when(F.col("is_denied"), "denylisted")
        .when(in_branch(*vocabulary.OVERVIEW_BRANCHES), "kept_20x")
        .when(~null_as_false(in_branch(BRAIN_TILES)), "unrouted")
        .when(F.isnull("slide_code"), "no_slide")
    )
    # An image kept as an overview can also be a tile, in which case it counts towards its slide's completeness.
    is_tile = F.expr("outcome IS NULL OR outcome = 'kept_20x'") & in_branch(BRAIN_TILES)
    classified = denylist.flag(images, "effector", "is_denied").withColumn(
        "outcome", outcome
    )
    per_slide = (
        classified.withColumn("slide", F.when(is_tile, F.col("slide_code")))
        .groupBy("doi", "slide", F.expr("coalesce(outcome, 'kept_20x') AS settled"))
        .agg(
            F.expr("count(outcome) AS n_settled"),
            F.expr("count_if(outcome IS NULL) AS n_tiles"),
            has_all_tokens(tile_name(), REQUIRED_TILES).alias("is_complete"),
        )
    )
    unpivot_expr = "stack(2, settled, n_settled, if(is_complete, 'kept_63x', 'incomplete'), n_tiles) AS (outcome, n)"
    counts = per_slide.selectExpr("doi", unpivot_expr).filter("n > 0")
    return counts.groupBy("doi", "outcome").agg(F.expr("sum(n) AS n_images"))


def count_unrouted_images(images: DataFrame) -> DataFrame:
    """Count the public images that match no branch, and their slides that have no routed image."""
    published = images.filter(matches_doi()).withColumn(
        "is_routed", null_as_false(in_branch(*vocabulary.BRANCHES))
    )
    routed_slides = (
        published.filter("is_routed").select("slide_code", "is_routed").distinct()
    )
    unrouted_counts = (
        published.filter("NOT is_routed")
        .groupBy("doi", "area", "objective", "slide_code")
        .count()
    )
    return (
        join_on(unrouted_counts, routed_slides, ["slide_code"])
        .groupBy("doi", "area", "objective")
        .agg(
            F.expr("sum(count) AS n_images"),
            F.expr("count(slide_code) AS n_slides"),
            F.expr(
                "count_if(slide_code IS NOT NULL AND is_routed IS NULL) AS n_lost_slides"
            ),
        )
    )


def select_preferred_cord_images(images: DataFrame) -> DataFrame:
    """Return the last public nerve cord image per line and slide, ordered by ``objective`` and then ``seq``."""
    cord_images = images.filter(
        contains("area", vocabulary.CORD) & matches_doi()
    ).dropna(subset=["slide_code", "objective"])
    candidates = cord_images.select(
        "publishing_name", "slide_code", "seq", "objective", "sample_id", "tile"
    )
    n_candidates = F.expr("count(*) AS n_candidates")
    return last_per_key(
        candidates,
        ["publishing_name", "slide_code"],
        ["objective", "seq"],
        n_candidates,
    )


def _missing_tiles(tile_column: str) -> Column:
    """Build an aggregate that lists the required tiles missing from ``tile_column`` as a delimited string."""
    return concat_matching_names(
        {token: ~has_token(tile_column, token) for token in REQUIRED_TILES},
        vocabulary.TILE_SEPARATOR,
    )


def find_incomplete_tile_sets(images: DataFrame) -> DataFrame:
    """Return the slides with incomplete brain tile sets, along with their missing tiles."""
    tiles = select_brain_tiles(images).select(
        "slide_code", "tile", "publishing_name", "seq"
    )
    return (
        first_per_key(tiles, ["slide_code", "tile"], ["seq"], F.expr("count(*) AS n"))
        .groupBy("slide_code")
        .agg(
            F.expr("min_by(publishing_name, seq) AS publishing_name"),
            _missing_tiles("tile").alias("missing_tiles"),
            F.expr("sum(n) AS n_images"),
            F.expr("count(*) AS n_tiles"),
        )
        .filter("missing_tiles <> ''")
    )


def find_recoverable_tile_sets(images: DataFrame) -> DataFrame:
    """Return the slides that are incomplete within a publication but complete across the catalogue.

    Their ``missing_tiles`` are unpublished or under another DOI, so they need a metadata fix rather than new imaging.
    """
    tiles = select_brain_tiles(images).withColumn(
        "public_tile", F.when(matches_doi(), F.col("tile"))
    )
    per_doi = tiles.groupBy("doi", "slide_code").agg(
        _missing_tiles("public_tile").alias("missing_tiles"),
        F.expr("count(public_tile) AS n_images"),
        summarise_tokens("tile", REQUIRED_TILES).alias("held"),
    )
    complete_slides = filter_complete_groups(
        per_doi, ["slide_code"], "held", REQUIRED_TILES
    )
    return complete_slides.filter(
        "doi IS NOT NULL AND n_images > 0 AND missing_tiles <> ''"
    ).drop("held")


def find_slide_conflicts(images: DataFrame) -> DataFrame:
    """Return one row per slide and specimen column with conflicting values, including the most frequent value."""
    aggregates = F.expr("sum(count) AS count"), F.expr("min(seq) AS seq")
    slide_images = images.filter("slide_code IS NOT NULL").withColumn("count", F.lit(1))
    variants = slide_images.groupBy("slide_code", *SPECIMEN_FIELDS).agg(*aggregates)
    # Most slides have one variant; filter them out early to avoid unpivoting each into nine rows.
    n_variants = F.expr("count(*) AS n")
    value_counts = (
        with_group_summary(
            variants,
            ["slide_code"],
            n_variants,
            spread_by=["count", "seq"],
            having="n > 1",
        )
        .unpivot(
            ["slide_code", "count", "seq"],
            list(SPECIMEN_FIELDS),
            "column_name",
            "usual_value",
        )
        .groupBy("slide_code", "column_name", "usual_value")
        .agg(*aggregates)
    )
    modes = mode_per_key(
        value_counts, ["slide_code", "column_name"], "usual_value", tie="seq"
    ).filter("n_values > 1")
    return modes.selectExpr(
        "slide_code",
        "column_name",
        "n_values",
        "usual_value",
        "total - count AS n_deviating",
    )


def _select_weighted_text_columns(snapshot: DataFrame) -> DataFrame:
    """Select the text columns with weight ``n`` = 1, adding a zero-weight row so empty tables are still profiled."""
    sentinel_row = snapshot.sparkSession.sql("SELECT 0 AS n")
    return snapshot.selectExpr("1 AS n", *CATALOGUE_FIELDS).unionByName(
        sentinel_row, allowMissingColumns=True
    )


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.expr("n")).otherwise(0))


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, empty, placeholder, padded and distinct values in each text column of the given snapshots."""
    value_counts = (
        union_tagged(
            {
                name: _select_weighted_text_columns(table)
                for name, table in tables.items()
            },
            "source_table",
        )
        .unpivot(["source_table", "n"], list(CATALOGUE_FIELDS), "column_name", "value")
        .groupBy("source_table", "column_name", "value")
        .agg(F.expr("sum(n) AS n"))
    )
    return value_counts.groupBy("source_table", "column_name").agg(
        F.expr("sum(n) AS n_rows"),
        _weighted_count_if(F.isnull("value")).alias("n_null"),
        _weighted_count_if(F.expr("value = ''")).alias("n_empty"),
        _weighted_count_if(F.col("value").isin(*vocabulary.PLACEHOLDERS)).alias(
            "n_placeholder"
        ),
        _weighted_count_if(F.rlike("value", F.lit(r"\A[ \t]|[ \t]\z"))).alias(
            "n_padded"
        ),
        F.expr("count(value) AS n_distinct"),
        F.expr("bigint(max(length(value))) AS max_length"),
    )
