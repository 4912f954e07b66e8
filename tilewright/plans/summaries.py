"""Catalogue summary reports for planning curation and manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.dates import utc_date
from tilewright.functions.naming import tile_name
from tilewright.functions.predicates import null_as_false, in_branch, matches_doi
from tilewright.operators.groups import has_all_tokens, union_all
from tilewright.operators.ordering import top_per_key
from tilewright.operators.similarity import count_shared_items
from tilewright.vocabulary import (
    BRAIN_OVERVIEW,
    BRAIN_TILES,
    CORD_OVERVIEW,
    REQUIRED_TILES,
    SEXES,
)


def _count_distinct_for_rollup(
    images: DataFrame, levels: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Compute additive distinct counts of ``column`` that can be summed into the rollup subtotals of ``levels``.

    The leaf groups containing each value are sorted. In each group, the value is counted at ``from_depth`` and deeper,
    where ``from_depth`` is the first depth at which the grouping key differs from the previous group's. Each value is
    therefore counted exactly once in every subtotal it belongs to.
    """
    value_groups = images.filter(F.isnotnull(column)).select(column, *levels).distinct()
    window = Window.partitionBy(column).orderBy(*levels)
    from_depth = F.when(F.lag(column).over(window).isNull(), 0)
    for depth, level in enumerate(levels, 1):
        from_depth = from_depth.when(
            ~F.lag(level).over(window).eqNullSafe(F.col(level)), depth
        )
    return (
        value_groups.withColumn("from_depth", from_depth)
        .groupBy(*levels, "from_depth")
        .agg(F.count("*").alias(alias))
    )


def build_catalogue_rollup(images: DataFrame) -> DataFrame:
    """Roll up image, slide and line counts by publication, area and objective, with ``depth`` as the subtotal level.

    Only the pre-aggregated leaf counts are exploded across subtotal levels, never the individual slides and names.
    """
    levels = ("doi", "area", "objective")
    image_counts = images.groupBy(*levels).agg(
        F.expr("count(*) AS n_images"), F.count_if(matches_doi()).alias("n_published")
    )
    slide_counts = _count_distinct_for_rollup(images, levels, "slide_code", "n_slides")
    name_counts = _count_distinct_for_rollup(
        images, levels, "publishing_name", "n_names"
    )
    counts = union_all(
        [image_counts.withColumn("from_depth", F.lit(0)), slide_counts, name_counts]
    )
    exploded = counts.withColumn(
        "depth", F.expr(f"explode(sequence(bigint(from_depth), {len(levels)}))")
    )
    # A placeholder row guarantees a grand total even when the catalogue is empty.
    placeholder = images.sparkSession.sql("SELECT 0L AS depth")
    group_keys = [
        F.when(F.col("depth") > index, F.col(level)).alias(level)
        for index, level in enumerate(levels)
    ]
    totals = [
        F.expr(f"coalesce(sum({n}), 0) AS {n}")
        for n in ("n_images", "n_published", "n_slides", "n_names")
    ]
    return union_all([exploded, placeholder]).groupBy("depth", *group_keys).agg(*totals)


def compute_line_coverage(images: DataFrame) -> DataFrame:
    """Count each line's published slides by image type, and flag whether both sexes were imaged."""
    kind_flags = {
        branch.name: F.bool_or(in_branch(branch))
        for branch in (BRAIN_OVERVIEW, CORD_OVERVIEW, BRAIN_TILES)
    }
    kind_flags["complete_63x"] = has_all_tokens("brain_tile", REQUIRED_TILES)
    sex_flags = {sex: F.expr(f"bool_or(gender = '{sex}')") for sex in SEXES}
    slides = (
        images.filter(matches_doi())
        .dropna(subset=["publishing_name", "slide_code"])
        .withColumn("brain_tile", F.when(in_branch(BRAIN_TILES), tile_name()))
        .groupBy("publishing_name", "slide_code")
        .agg(*(flag.alias(name) for name, flag in (kind_flags | sex_flags).items()))
    )
    return slides.groupBy("publishing_name").agg(
        F.expr("count(*) AS n_slides"),
        *(F.expr(f"count_if({kind}) AS n_{kind}") for kind in kind_flags),
        null_as_false(F.expr(" AND ".join(f"bool_or({sex})" for sex in SEXES))).alias(
            "both_sexes"
        ),
    )


def compute_publication_overlap(images: DataFrame) -> DataFrame:
    """Return publication pairs that share published lines or specimens; ``name_overlap`` is a Jaccard index."""
    published = images.filter(matches_doi()).filter("doi IS NOT NULL")
    items = published.unpivot(
        "doi", ["publishing_name", "sample_id"], "kind", "item"
    ).dropna()
    shared_counts = (
        count_shared_items(items, "kind", "item", "doi")
        .groupBy(F.expr("first AS doi_a"), F.expr("second AS doi_b"))
        .agg(
            F.expr("sum(if(kind = 'publishing_name', n_shared, 0)) AS n_shared_names"),
            F.expr("sum(if(kind = 'sample_id', n_shared, 0)) AS n_shared_samples"),
        )
    )
    name_counts = published.groupBy("doi").agg(F.count_distinct("publishing_name"))
    pairs = shared_counts.join(name_counts.toDF("doi_a", "n_a"), "doi_a").join(
        name_counts.toDF("doi_b", "n_b"), "doi_b"
    )
    overlap = "coalesce(try_divide(n_shared_names, n_a + n_b - n_shared_names), 0) AS name_overlap"
    return pairs.selectExpr(
        "doi_a", "doi_b", "n_shared_names", "n_shared_samples", overlap
    )


def get_top_lines(images: DataFrame, limit: int = 5) -> DataFrame:
    """Return each publication's top lines by published slide count, with their share of its images."""
    published = images.filter(matches_doi()).dropna(subset=["doi", "publishing_name"])
    line_counts = published.groupBy("doi", "publishing_name").agg(
        F.expr("count(DISTINCT slide_code) AS n_slides"), F.expr("count(*) AS n_images")
    )
    top_lines = top_per_key(
        line_counts,
        ["doi"],
        [F.desc("n_slides"), F.desc("n_images"), "publishing_name"],
        limit,
        "place",
    )
    return top_lines.join(published.groupBy("doi").count(), "doi").selectExpr(
        "doi",
        "place",
        "publishing_name",
        "n_slides",
        "n_images",
        "n_images / count AS image_share",
    )


def compute_catalogue_growth(images: DataFrame) -> DataFrame:
    """Count new and cumulative slides per publication and month, filling in months with no new slides."""
    monthly_counts = (
        images.dropna(subset=["doi", "slide_code", "captured_at"])
        .groupBy("doi", "slide_code")
        .agg(F.trunc(utc_date(F.min("captured_at")), "month").alias("month"))
        .groupBy("doi", "month")
        .count()
    )
    # Each publication has at most one row per calendar month here, so window partitions stay small.
    window = Window.partitionBy("doi").orderBy("month")
    running_totals = monthly_counts.withColumns(
        {
            "n_slides_so_far": F.sum("count").over(window),
            "next_month": F.lead("month").over(window),
        }
    )
    month_offsets = "explode(sequence(0, coalesce(int(months_between(next_month, month)) - 1, 0))) AS later"
    return running_totals.selectExpr("*", month_offsets).selectExpr(
        "doi",
        "add_months(month, later) AS month_start",
        "if(later = 0, count, 0) AS n_new_slides",
        "n_slides_so_far",
    )


def sample_slides(images: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``sample_size`` published slides per publication. Deterministic for a given seed."""
    slides = (
        images.filter(matches_doi()).select("doi", "slide_code").dropna().distinct()
    )
    hashed = slides.withColumn("lot", F.xxhash64(F.lit(seed), "doi", "slide_code"))
    sampled = top_per_key(
        hashed, ["doi"], ["lot", "slide_code"], sample_size, "pick_no"
    )
    slide_counts = slides.groupBy("doi").agg(F.expr("count(*) AS n_slides"))
    return sampled.join(slide_counts, "doi").select(
        "doi", "pick_no", "slide_code", "n_slides"
    )
