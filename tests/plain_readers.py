"""Reference readers that parse a data directory's raw files with the Python standard library."""

import csv
import gzip
import io
import json

from tests.tables import read_table_rows

JSON_KEYS = (
    "doi publishing_name ad dbd gender area slide_code objective sampleId tile age published_externally effector line "
    "objectiveName mounting_protocol"
).split()
HEADERS = {
    "listing": ["doi", "filename", "publishing_name", "ad", "dbd", "gender", "area"],
    "reporters": ["Reporter Code", "JRC Genotype"],
    "denylist": ["Effector"],
    "constructs": ["#FL combination symbol", "AD:construct", "DBD:construct"],
}
NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null"}

ParseResult = tuple[str, list]


def _parse_catalogue(file_name: str, content: bytes) -> ParseResult:
    try:
        document = json.loads(
            (
                gzip.decompress(content) if file_name.endswith(".gz") else content
            ).decode()
        )
    except (ValueError, OSError, EOFError):
        return "unreadable", []
    elements = document.get("images") if isinstance(document, dict) else None
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return "wrong_shape", []
    return "ok" if elements else "empty", elements


def _parse_delimited(kind: str, text: str) -> ParseResult:
    separator = "," if kind in ("listing", "reporters") else "\t"
    header, *data_rows = [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if row
    ] or [[]]
    header = [name.strip() for name in header] if kind == "listing" else header
    if kind not in HEADERS or not set(HEADERS[kind]) <= set(header):
        return "wrong_shape", []
    records = [
        {name: value for name, value in zip(header, row) if value not in NULL_MARKERS}
        for row in data_rows
    ]
    return "ok" if data_rows else "empty", [
        tuple(record.get(name) for name in HEADERS[kind]) for record in records
    ]


def catalogues(data_dir: str) -> dict[str, ParseResult]:
    """Return the parse status and image elements of each JSON file, keyed by file name."""
    return {
        file["file_name"]: _parse_catalogue(file["file_name"], file["file_bytes"])
        for file in read_table_rows(data_dir, "catalogue_files")
    }


def parse_delimited_files(data_dir: str) -> dict[tuple[str, str], ParseResult]:
    """Return the parse status and records of each CSV or TSV file, keyed by kind and file name."""
    files = read_table_rows(data_dir, "delimited_files")
    return {
        (file["kind"], file["file_name"]): _parse_delimited(
            file["kind"], file["file_text"]
        )
        for file in files
    }


def read_catalogue_rows(data_dir: str) -> list[tuple]:
    """Return the file name, position and 16 string fields of each image, in source order."""

    def to_string(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    return [
        (file_name, position, *(to_string(element.get(key)) for key in JSON_KEYS))
        for file_name, (_, elements) in sorted(catalogues(data_dir).items())
        for position, element in enumerate(elements)
    ]


def read_delimited_rows(data_dir: str, target_kind: str) -> list[tuple]:
    """Return the file name, position and values of each record in files of ``target_kind``, in source order."""
    return [
        (file_name, position, *record)
        for (kind, file_name), (_, records) in sorted(
            parse_delimited_files(data_dir).items()
        )
        if kind == target_kind
        for position, record in enumerate(records)
    ]
