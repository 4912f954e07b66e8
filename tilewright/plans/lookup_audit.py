"""Reports on missing and duplicate lookup table entries, weighted by the number of affected images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.predicates import (
    has_both_constructs,
    matches_doi,
    is_valid_construct,
)
from tilewright.functions.text import ascii_lower
from tilewright.operators.groups import union_tagged, with_group_summary
from tilewright.operators.joins import join_on
from tilewright.operators.ordering import number_rows
from tilewright.operators.patterns import PatternList
from tilewright.schema import CONSTRUCT_FIELDS


def build_missing_construct_worklist(
    images: DataFrame, constructs: DataFrame
) -> DataFrame:
    """List the lines that cannot be loaded and what each is missing, ranked by the number of public images blocked."""
    image_counts = (
        images.filter(matches_doi())
        .dropna(subset=["doi", "publishing_name"])
        .groupBy("publishing_name")
        .agg(F.expr("count(*) AS n_images"), F.expr("count(DISTINCT doi) AS n_dois"))
    )
    construct_coverage = constructs.groupBy(F.expr("symbol AS publishing_name")).agg(
        F.bool_or(is_valid_construct("ad_construct")).alias("has_ad"),
        F.bool_or(is_valid_construct("dbd_construct")).alias("has_dbd"),
        F.bool_or(has_both_constructs()).alias("has_both"),
    )
    reason = """CASE WHEN has_both IS NULL THEN 'no_row' WHEN has_ad AND has_dbd THEN 'split'
                     WHEN has_ad THEN 'dbd' WHEN has_dbd THEN 'ad' ELSE 'both' END"""
    blocked_lines = image_counts.join(
        construct_coverage, "publishing_name", "left"
    ).filter("has_both IS NOT TRUE")
    worklist = blocked_lines.selectExpr(
        "publishing_name", f"{reason} AS reason", "n_images", "n_dois"
    )
    return number_rows(
        worklist, [F.desc("n_images"), "publishing_name"], "priority", start=1
    )


def _find_duplicate_keys(
    lookup: DataFrame,
    lookup_key: str,
    value_columns: list[str],
    images: DataFrame,
    image_key: str,
) -> DataFrame:
    duplicate_keys = (
        lookup.groupBy(F.expr(f"{lookup_key} AS lookup_key"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.count_distinct(F.struct(*value_columns)).alias("n_variants"),
        )
        .filter("n_rows > 1")
    )
    image_counts = images.groupBy(F.expr(f"{image_key} AS lookup_key")).agg(
        F.expr("count(*) AS n_images")
    )
    return join_on(duplicate_keys, image_counts, ["lookup_key"]).fillna(0)


def find_key_conflicts(
    images: DataFrame, reporters: DataFrame, constructs: DataFrame
) -> DataFrame:
    """Return duplicate lookup keys and the number of extra rows each produces when joined to the images."""
    duplicates_by_lookup = {
        "reporters": _find_duplicate_keys(
            reporters, "reporter_code", ["genotype"], images, "effector"
        ),
        "constructs": _find_duplicate_keys(
            constructs, "symbol", list(CONSTRUCT_FIELDS), images, "publishing_name"
        ),
    }
    return union_tagged(duplicates_by_lookup, "lookup").withColumn(
        "n_extra_rows", F.expr("n_images * (n_rows - 1)")
    )


def find_unmapped_effectors(
    images: DataFrame, reporters: DataFrame, denylist: PatternList
) -> DataFrame:
    """Return allowed effectors with no genotype, suggesting a code that differs only in case or padding, if any."""
    published = images.filter(matches_doi()).dropna(subset=["effector"])
    effector_counts = published.groupBy("effector").agg(F.expr("count(*) AS n_images"))
    genotype_counts = reporters.groupBy(F.expr("reporter_code AS effector")).agg(
        F.expr("count(genotype) AS n_genotypes")
    )
    normalised_codes = (
        reporters.filter("genotype IS NOT NULL")
        .groupBy(ascii_lower(F.trim("reporter_code")).alias("folded"))
        .agg(F.expr("min(reporter_code) AS near_code"))
    )
    return (
        denylist.exclude(effector_counts, "effector")
        .join(genotype_counts, "effector", "left")
        .filter("coalesce(n_genotypes, 0) = 0")
        .join(
            normalised_codes, ascii_lower(F.trim("effector")) == F.col("folded"), "left"
        )
        .selectExpr(
            "effector",
            "if(n_genotypes IS NULL, 'no_row', 'no_genotype') AS reason",
            "n_images",
            "near_code",
        )
    )


def measure_denylist_impact(images: DataFrame, denylist: PatternList) -> DataFrame:
    """Count the effectors and images each denylist entry matches. ``n_sole`` counts images no other entry matches."""
    effector_counts = images.groupBy("effector").agg(
        F.expr("count(*) AS n"), F.count_if(matches_doi()).alias("n_public")
    )
    matches = denylist.match_values(effector_counts, "effector")
    impact = (
        with_group_summary(
            matches,
            ["effector"],
            F.expr("count(*) AS n_entries"),
            spread_by=matches.columns,
        )
        .groupBy("pattern")
        .agg(
            F.expr("count(*) AS n_effectors"),
            F.expr("sum(n) AS n_images"),
            F.expr("sum(n_public) AS n_published"),
            F.expr("sum(if(n_entries = 1, n, 0)) AS n_sole"),
        )
    )
    all_patterns = denylist.patterns().join(impact, "pattern", "left").fillna(0)
    return all_patterns.withColumnRenamed("pattern", "effector_pattern")
