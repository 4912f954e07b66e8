"""General-purpose string column expressions."""

import re
from collections.abc import Mapping, Sequence
from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = r"\p{IsWhite_Space}+"


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with the given value, falling back to the column of that name.

    Any null value makes the result null, so a partially filled name is never mistaken for a valid one.
    """
    parts: list[Column | str] = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(values.get(name, name))
    return F.concat(*parts)


def recode(
    column: Column | str, mapping: Mapping[str, str], default: str = ""
) -> Column:
    """Look up values in ``mapping`` by exact match, returning ``default`` for null or unmapped values."""
    lookup = F.create_map(*(F.lit(text) for entry in mapping.items() for text in entry))
    return F.coalesce(F.try_element_at(lookup, column), F.lit(default))


def contains(column: Column | str, substring: str) -> Column:
    """Check whether the column contains ``substring`` (case-sensitive). Returns null for null input."""
    return F.contains(column, F.lit(substring))


def extract(column: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if it is empty or there is no match."""
    return F.nullif(F.regexp_extract(column, pattern, group), F.lit(""))


def strip_tokens(column: Column, tokens: Sequence[str]) -> Column:
    """Remove all occurrences of each token, in the given order."""
    for token in tokens:
        column = F.replace(column, F.lit(token))
    return column


def unique_words(column: Column | str) -> Column:
    """Split on Unicode whitespace and return the distinct words in first-seen order."""
    return F.array_distinct(F.array_remove(F.split(column, _WHITE_SPACE), ""))


def split_on_literal(column: Column | str, separator: str) -> Column:
    """Split on a literal ``separator``, keeping empty strings."""
    return F.split(column, re.escape(separator))


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def normalize_alphanumeric(column: Column | str) -> Column:
    """Keep only ASCII letters and digits, and uppercase the result."""
    return F.translate(
        F.regexp_replace(column, "[^A-Za-z0-9]+", ""), ascii_lowercase, ascii_uppercase
    )


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names whose condition is true, in the given order. Returns '' if none match."""
    return F.concat_ws(
        separator, *(F.when(condition, name) for name, condition in conditions.items())
    )


def format_tsv_line(columns: Sequence[str]) -> Column:
    """Format a row like the TSV writer: quote only fields with a tab, quote or line break, and write null as empty."""
    field = r"""if(`{0}` RLIKE '[\t"\r\n]', concat('"', replace(`{0}`, '"', '""'), '"'), coalesce(`{0}`, ''))"""
    return F.concat_ws("\t", *(F.expr(field.format(column)) for column in columns))
