"""Synonym reports and alias resolution for fly line names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions import naming
from tilewright.functions.text import strip_tokens
from tilewright.operators.graphs import connected_components, find_nearest_source
from tilewright.plans.constructs import get_loadable_names
from tilewright.vocabulary import LINE_PREFIXES


def _count_images_per_line(images: DataFrame) -> DataFrame:
    return images.groupBy("line").agg(F.expr("count(*) AS n_images"))


def get_line_synonyms(images: DataFrame) -> DataFrame:
    """Return each distinct stock name with its synonyms and image count."""
    return _count_images_per_line(images).select(
        "line", naming.format_synonyms().alias("synonyms"), "n_images"
    )


def find_unknown_prefixes(images: DataFrame) -> DataFrame:
    """Summarise stock names that contain no known prefix, grouped by their text up to the first underscore."""
    unmatched_lines = _count_images_per_line(images).filter(
        strip_tokens(F.col("line"), LINE_PREFIXES) == F.col("line")
    )
    return unmatched_lines.groupBy(
        F.expr("left(line, instr(line, '_')) AS prefix")
    ).agg(
        F.expr("count(*) AS n_lines"),
        F.expr("sum(n_images) AS n_images"),
        F.expr("min(line) AS example_line"),
    )


def find_ambiguous_synonyms(images: DataFrame) -> DataFrame:
    """Return the synonyms that map to more than one published name."""
    line_names = (
        images.filter("line <> '' AND publishing_name <> ''")
        .select("line", "publishing_name")
        .distinct()
    )
    return (
        line_names.withColumn("synonym", F.explode(naming.build_synonym_list()))
        .groupBy("synonym")
        .agg(
            F.expr("count(DISTINCT publishing_name) AS n_names"),
            F.expr("count(DISTINCT line) AS n_lines"),
            F.expr("min(publishing_name) AS first_name"),
            F.expr("max(publishing_name) AS last_name"),
        )
        .filter("n_names > 1")
    )


def _build_name_stock_edges(images: DataFrame) -> DataFrame:
    return images.filter("publishing_name <> ''").selectExpr(
        "publishing_name AS node", "nullif(line, '') AS link"
    )


def find_alias_groups(images: DataFrame) -> DataFrame:
    """Group published names that are connected by a shared stock, directly or transitively."""
    return connected_components(_build_name_stock_edges(images)).toDF(
        "publishing_name", "group_name", "group_size"
    )


def find_nearest_resolved_alias(images: DataFrame, constructs: DataFrame) -> DataFrame:
    """For each name without constructs, find the nearest alias by hop count that has them, if any."""
    resolved_names = get_loadable_names(constructs).selectExpr(
        "publishing_name AS node"
    )
    return find_nearest_source(_build_name_stock_edges(images), resolved_names).toDF(
        "publishing_name", "resolved_name", "n_links"
    )
