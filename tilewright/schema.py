"""Column definitions for the jobs' input and output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Image metadata columns in the catalogue, excluding the publication DOI.
IMAGE_FIELDS = (
    "publishing_name",
    "ad",
    "dbd",
    "gender",
    "area",
    "slide_code",
    "objective",
    "sample_id",
    "tile",
    "age",
    "published_externally",
    "effector",
    "line",
    "objective_name",
    "mounting_protocol",
)
CATALOGUE_FIELDS = ("doi", *IMAGE_FIELDS)

# Natural key: catalogue rows that match on these columns are versions of the same image.
IMAGE_KEY_FIELDS = ("sample_id", "area", "objective", "tile")

LISTING_FIELDS = ("doi", "filename", "publishing_name", "ad", "dbd", "gender", "area")
CONSTRUCT_FIELDS = ("ad_construct", "dbd_construct")
LEGACY_RECORD_FIELDS = ("filename", "label", *CONSTRUCT_FIELDS, "part_of")
RECORD_FIELDS = (*LEGACY_RECORD_FIELDS, "template", "synonyms", "comment")
WARNING_FIELDS = (
    "column_name",
    "bad_value",
    "filename",
    "label",
    "part_of",
    "is_accepted",
)
ARCHIVE_FIELDS = (
    "row_index",
    *IMAGE_FIELDS,
    "reporter_code",
    "genotype",
    "label",
    "filename",
    "part_of",
    "template",
    "comment",
)


def select_required(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Select the required ``columns`` from ``df``, or raise a ``ValueError`` listing all that are missing."""
    available_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in available_columns]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df.drop(*available_columns.difference(columns))


def string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{column}` string" for column in columns)
