"""Column predicates for classifying images and constructs during curation."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilewright.functions.text import contains
from tilewright.vocabulary import MISSING_CONSTRUCTS, PUBLISHED_FLAG, Branch


def null_as_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def matches_doi() -> Column:
    """Check whether an image is public. The flag is matched as a substring, so ``10`` also passes."""
    return contains("published_externally", PUBLISHED_FLAG)


def is_chosen(dois: str | tuple[str, ...]) -> Column:
    """Check whether an image's DOI matches an unanchored regex or equals one of a tuple of DOIs."""
    return (
        F.rlike("doi", F.lit(dois))
        if isinstance(dois, str)
        else F.col("doi").isin(*dois)
    )


@cache
def in_branch(*branches: Branch) -> Column:
    """Check whether an image belongs to any of the branches. Matching is by substring, so branches can overlap."""
    return reduce(
        or_,
        (
            contains("area", branch.area) & contains("objective", branch.objective)
            for branch in branches
        ),
    )


def is_valid_construct(construct: Column | str) -> Column:
    """Check whether a construct is populated. Never returns null."""
    return ~F.coalesce(construct, F.lit("")).isin(*MISSING_CONSTRUCTS)


@cache
def has_both_constructs() -> Column:
    """Check whether a row has both the AD and DBD constructs required for loading. Never returns null."""
    return is_valid_construct("ad_construct") & is_valid_construct("dbd_construct")


def is_valid_regex(pattern: Column | str) -> Column:
    """Check whether Spark can compile a string as a regex. Returns false for null."""
    return F.isnotnull(
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    )
