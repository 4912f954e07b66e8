"""Column expressions that derive a record's names, terms and descriptions from its image.

Functions without arguments are cached because each expression takes many JVM calls to build and is reused often.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilewright import vocabulary
from tilewright.functions.text import fill_template, recode, strip_tokens, unique_words


@cache
def tile_name() -> Column:
    """Return the tile name, replacing null with the stitched-image name so it can be listed and searched."""
    return F.coalesce("tile", F.lit(vocabulary.STITCHED_TILE))


def build_label(year: Column) -> Column:
    """Build the record's display name. ``year`` identifies the curation batch."""
    return fill_template(vocabulary.LABEL_FORMAT, year=year)


@cache
def filename() -> Column:
    """Build the file name the loader uses to find the aligned image."""
    return fill_template(vocabulary.FILENAME_FORMAT)


@cache
def comment() -> Column:
    """Build a free-text description of how the image was produced."""
    return fill_template(vocabulary.COMMENT_FORMAT)


@cache
def template() -> Column:
    """Return the anatomical template the image is aligned to, or '' for an unknown area."""
    return recode("area", vocabulary.TEMPLATES)


@cache
def part_of() -> Column:
    """Concatenate the image's sex and area terms, omitting an unknown sex or area."""
    return F.concat(
        recode("gender", vocabulary.SEX_TERMS), recode("area", vocabulary.AREA_TERMS)
    )


@cache
def legacy_part_of() -> Column:
    """Concatenate the sex and area terms in the legacy job's format."""
    sex = recode("gender", vocabulary.SEX_TERMS, default=vocabulary.LEGACY_UNKNOWN_SEX)
    return F.concat(sex, recode("area", vocabulary.LEGACY_AREA_TERMS))


def build_synonym_list(line: Column | str = "line") -> Column:
    """Build a stock's distinct search synonyms: its unprefixed, original and standard-prefixed names."""
    original = F.coalesce(line, F.lit(""))
    unprefixed = strip_tokens(original, vocabulary.LINE_PREFIXES)
    standard = F.concat(
        F.lit(vocabulary.STANDARD_PREFIX),
        strip_tokens(original, vocabulary.INTERCHANGEABLE_PREFIXES),
    )
    return unique_words(F.concat_ws(" ", unprefixed, original, standard))


def format_synonyms(line: Column | str = "line") -> Column:
    """Join a stock's synonyms into the single delimited field the loader expects."""
    return F.array_join(build_synonym_list(line), vocabulary.TERM_SEPARATOR)
