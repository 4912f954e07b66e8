"""Legacy curation job for listings of aligned image files, and the mapping from legacy to current records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright import vocabulary
from tilewright.functions import naming
from tilewright.functions.predicates import has_both_constructs, is_chosen
from tilewright.functions.text import extract, fill_template, concat_matching_names
from tilewright.operators.groups import first_per_key
from tilewright.operators.joins import enrich, join_on
from tilewright.operators.ordering import number_rows
from tilewright.plans.curation import (
    attach_constructs,
    select_construct_columns,
    filter_by_status,
)
from tilewright.schema import (
    CONSTRUCT_FIELDS,
    LEGACY_RECORD_FIELDS,
    LISTING_FIELDS,
    select_required,
)

# Listed file names start with the sample, area and objective.
_FILENAME_PATTERN = r"\AStack-([0-9]+)-([^-]+)-([^_]+)_"
FILE_KEYS = ("file_sample", "file_area", "file_objective")

# A construct is written as its vector followed by its contents in braces.
_CONSTRUCT_PATTERN = r"\A[A-Za-z]+\{[^{}]+\}\S*\z"


def number_labels(listing: DataFrame, year: str) -> DataFrame:
    """Add a ``label`` that disambiguates files of the same line and area by numbering them in source order."""
    with_stems = listing.withColumn(
        "stem", fill_template(vocabulary.LEGACY_STEM_FORMAT, year=F.lit(year))
    )
    numbered = number_rows(with_stems, ["seq"], "number", within=["stem"], start=1)
    label = fill_template(
        vocabulary.LEGACY_LABEL_FORMAT, number=F.expr("string(number)")
    )
    return numbered.withColumn("label", label).drop("stem", "number")


def label_files(
    listing: DataFrame, doi_pattern: str | tuple[str, ...], year: str
) -> DataFrame:
    """Filter the listing by ``doi_pattern`` and add ``label`` and ``part_of``."""
    selected_files = select_required(
        listing, "listing", ["seq", *LISTING_FIELDS]
    ).filter(is_chosen(doi_pattern))
    return number_labels(selected_files.drop("doi", "ad", "dbd"), year).withColumn(
        "part_of", naming.legacy_part_of()
    )


def make_legacy_records(labelled_files: DataFrame, constructs: DataFrame) -> DataFrame:
    """Build legacy records from labelled files, including ``seq``, line name and ``status``."""
    records = attach_constructs(
        labelled_files, select_construct_columns(constructs)
    ).fillna("", subset=list(LEGACY_RECORD_FIELDS))
    return records.selectExpr("seq", "publishing_name", *LEGACY_RECORD_FIELDS, "status")


def curate_listing(
    listing: DataFrame, constructs: DataFrame, doi_pattern: str, year: str
) -> DataFrame:
    """Return the records for listed files matching ``doi_pattern``."""
    return make_legacy_records(label_files(listing, doi_pattern, year), constructs)


def find_unrecognised(
    records: DataFrame, constructs: DataFrame, known_constructs: DataFrame | None = None
) -> DataFrame:
    """Classify each accepted record as ``ready`` to load or ``unrecognised``, and list the failure ``reasons``.

    The knowledge base rejects records with an empty ``filename`` or ``label``, an unknown ``ad_construct`` or
    ``dbd_construct``, a ``part_of`` that is not one sex term and one area term, or an ``ambiguous_line`` that maps
    to multiple construct pairs. Constructs are validated against the ``construct`` column of ``known_constructs``;
    if it is omitted, every well-formed construct is treated as known.
    """
    ambiguous_lines = (
        select_construct_columns(constructs)
        .filter(has_both_constructs())
        .distinct()
        .groupBy(F.expr("symbol AS publishing_name"))
        .agg(F.expr("count(*) > 1 AS is_ambiguous"))
        .filter("is_ambiguous")
    )
    enriched = enrich(
        filter_by_status(records, vocabulary.ACCEPTED),
        ambiguous_lines,
        ["publishing_name"],
    )
    violations = {field: F.expr(f"{field} = ''") for field in ("filename", "label")}
    for field in CONSTRUCT_FIELDS:
        if known_constructs is None:
            violations[field] = ~F.rlike(field, F.lit(_CONSTRUCT_PATTERN))
        else:
            construct_lookup = known_constructs.selectExpr(
                f"construct AS {field}", f"true AS knows_{field}"
            ).distinct()
            enriched = enrich(enriched, construct_lookup, [field])
            violations[field] = F.isnull(f"knows_{field}")
    valid_terms = [
        sex + area
        for sex in vocabulary.SEX_TERMS.values()
        for area in vocabulary.LEGACY_AREA_TERMS.values()
    ]
    violations |= {
        "part_of": ~F.col("part_of").isin(valid_terms),
        "ambiguous_line": F.col("is_ambiguous"),
    }
    return enriched.withColumn("reasons", concat_matching_names(violations)).selectExpr(
        "seq",
        *LEGACY_RECORD_FIELDS,
        "if(reasons = '', 'ready', 'unrecognised') AS status",
        "reasons",
    )


def match_files_to_images(listing: DataFrame, images: DataFrame) -> DataFrame:
    """Match each listed file to the first catalogue image with the sample, area and objective parsed from its name.

    Adds the ``FILE_KEYS``, the ``new_filename`` that the main job assigns to that image, its ``image_seq`` and its
    ``current_name``. ``status`` is ``matched`` if the image has the file's line name, ``renamed`` if only images with
    other line names match, ``missing`` if no image matches, and ``unparsed`` if the file name is malformed.
    """
    image_keys = ("sample_id", "area", "objective")
    first_per_name = (
        images.select(*image_keys, "publishing_name", "seq")
        .toDF(*FILE_KEYS, "publishing_name", "seq")
        .dropna(subset=list(FILE_KEYS))
        .groupBy(*FILE_KEYS, "publishing_name")
        .agg(F.expr("min(seq) AS same_name_seq"))
    )
    first_per_file_key = first_per_key(
        first_per_name, FILE_KEYS, ["same_name_seq"]
    ).toDF(*FILE_KEYS, "first_name", "first_seq")
    files = listing.withColumns(
        {
            key: extract("filename", _FILENAME_PATTERN, group_index)
            for group_index, key in enumerate(FILE_KEYS, 1)
        }
    )
    joined = join_on(
        join_on(files, first_per_name, [*FILE_KEYS, "publishing_name"]),
        first_per_file_key,
        FILE_KEYS,
    )
    status = """CASE WHEN file_sample IS NULL THEN 'unparsed' WHEN same_name_seq IS NOT NULL THEN 'matched'
                     WHEN first_seq IS NOT NULL THEN 'renamed' ELSE 'missing' END"""
    return joined.withColumns(
        {
            "new_filename": fill_template(
                vocabulary.FILENAME_FORMAT,
                **dict(zip(image_keys, map(F.col, FILE_KEYS))),
            ),
            "status": F.expr(status),
            "image_seq": F.coalesce("same_name_seq", "first_seq"),
            "current_name": F.expr(
                "if(same_name_seq IS NULL, first_name, publishing_name)"
            ),
        }
    ).drop("same_name_seq", "first_seq", "first_name")
