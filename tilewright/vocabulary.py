"""Constants, controlled vocabulary and formats used by the catalogue and expected by the knowledge base loader."""

from typing import NamedTuple

# Imaged areas: the brain and the ventral nerve cord.
BRAIN = "Brain"
CORD = "VNC"
AREAS = (BRAIN, CORD)
SEXES = ("Female", "Male")
KNOWN_VALUES = {"gender": SEXES, "area": AREAS}

# Flag value that marks an image as public.
PUBLISHED_FLAG = "1"


class Branch(NamedTuple):
    """An image category retained by curation. ``rank`` is the sort order of its records in the output files."""

    rank: int
    name: str
    area: str
    objective: str


BRAIN_OVERVIEW = Branch(1, "brain_20x", BRAIN, "20x")
BRAIN_TILES = Branch(2, "brain_63x", BRAIN, "63x")
CORD_OVERVIEW = Branch(3, "vnc_20x", CORD, "20x")
BRANCHES = (BRAIN_OVERVIEW, BRAIN_TILES, CORD_OVERVIEW)
OVERVIEW_BRANCHES = (BRAIN_OVERVIEW, CORD_OVERVIEW)

# Tiles of a complete high-magnification brain. The stitched image has no tile name and uses the string "null".
STITCHED_TILE = "null"
REQUIRED_TILES = ("left_dorsal", "right_dorsal", "ventral", STITCHED_TILE)
TILE_SEPARATOR = ", "

# Stock name prefixes. All are stripped for the unprefixed synonym; the first three normalise to the standard prefix.
LINE_PREFIXES = ("GMR_", "JRC_", "BJD_", "JHS_")
INTERCHANGEABLE_PREFIXES = LINE_PREFIXES[:3]
STANDARD_PREFIX = "JRC_"

# Missing-value markers for constructs, CSV or TSV fields, and the catalogue's free text, respectively.
MISSING_CONSTRUCTS = ("", "NOT_IN_FB")
MISSING_FIELDS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")
PLACEHOLDERS = ("NA", "N/A", "NaN", "nan", "NULL", "null", "NOT_IN_FB")

# Knowledge base terms. Each sex term includes the separator that joins it to the area term.
TERM_SEPARATOR = "|"
TEMPLATES = {BRAIN: "JRC2018Unisex_c", CORD: "JRC2018UnisexVNC_c"}
SEX_TERMS = {"Female": "female organism|", "Male": "male organism|"}
AREA_TERMS = {BRAIN: "adult brain", CORD: "adult ventral nerve cord"}
LEGACY_AREA_TERMS = {BRAIN: "adult brain", CORD: "thoracico-abdominal ganglion"}
LEGACY_UNKNOWN_SEX = "nan"
IMAGING_TYPE = "confocal microscopy"

# Format strings for a record's text fields.
LABEL_FORMAT = "JRC_{publishing_name}_{area}_{year}_{slide_code}_{objective}"
LEGACY_STEM_FORMAT = "JRC_{publishing_name}_{area}_{year}_"
LEGACY_LABEL_FORMAT = "{stem}_{number}"
FILENAME_FORMAT = "{objective}-{area}-{sample_id}"
COMMENT_FORMAT = (
    "tile(s): '{tile}', effector genotype: '{genotype}', objective: '{objective_name}', "
    "mounting protocol: '{mounting_protocol}', slide_code: '{slide_code}', age: '{age}'"
)

# Output name templates; date_stamp is the run date as yyMMdd.
ACCEPTED_NAME = "split_{dataset}_{date_stamp}.tsv"
QUARANTINE_NAME = "split_missing_hemis_{dataset}_{date_stamp}.tsv"
ARCHIVE_NAME = "allsplit_{dataset}_{date_stamp}.tsv"
MANIFEST_NAME = "split_{dataset}_{date_stamp}.yaml"
UNRECOGNISED_NAME = "split_{dataset}_unrec_{date_stamp}.tsv"
RELEASE_NAME = "split_{dataset}_release{number}_{date_stamp}.tsv"
RELEASE_LOG_NAME = "releases_{dataset}_{date_stamp}"
BAD_FILES_NAME = "bad_files_{dataset}_{date_stamp}.tsv"
RELEASE_BAD_FILES_NAME = "release_bad_files_{dataset}_{date_stamp}.tsv"
WARNINGS_NAME = "warnings_{dataset}_{date_stamp}.tsv"

# Mappings from column names to JSON catalogue keys and output file headers.
JSON_KEYS = {"sample_id": "sampleId", "objective_name": "objectiveName"}
OUTPUT_HEADERS = {
    "row_index": "index",
    **JSON_KEYS,
    "reporter_code": "Reporter Code",
    "genotype": "JRC Genotype",
    "ad_construct": "AD",
    "dbd_construct": "DBD",
    "template": "Template",
}

# Record statuses.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
STATUSES = (ACCEPTED, QUARANTINED)
