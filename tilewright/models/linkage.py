"""Record linkage between listed files with unparseable names and their most likely catalogue images.

The listing and the catalogue were both appended to as specimens were imaged, so a file's neighbours in the listing give
its expected position in the catalogue. Each *blocking rule* (the ``clue`` column) selects the images that match the
file on certain columns and proposes the one nearest to that position. A rule's confidence is estimated by linking the
files with valid names as if their names were unknown, and measuring how often the rule finds the correct image.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.text import extract
from tilewright.operators.groups import last_per_key, union_all
from tilewright.operators.joins import join_on
from tilewright.operators.ordering import with_nearest_non_null
from tilewright.plans.legacy import FILE_KEYS, match_files_to_images
from tilewright.sources.scratch import checkpoint

BLOCKING_RULES = {
    "line_and_objective": ("publishing_name", "doi", "gender", "area", "objective"),
    "line": ("publishing_name", "area"),
    "stocks": ("ad", "dbd", "area"),
}

# A malformed name may still contain a sample ID or objective. A sample ID match is near-certain and needs no training.
_SAMPLE_RULE = "sample"
_PARTIAL_FILENAME_PATTERNS = {
    "sample_id": r"\AStack-([0-9]+)-",
    "objective": r"\AStack-[0-9]*-[^-]*-([^_]+)_",
}


def _add_expected_positions(files: DataFrame) -> DataFrame:
    """Add each file's ``expected`` catalogue position, taken from the previous or next matched file.

    A neighbour from the same line (``is_sibling``) is preferred because it often shows the same specimen.
    """
    anchor_sql = "if(image_seq IS NULL, NULL, struct(publishing_name, image_seq))"
    candidate_exprs = [
        f"struct({side} IS NOT NULL AND {side}.publishing_name <=> publishing_name AS is_sibling, "
        f"{side}.image_seq AS expected)"
        for side in ("before", "after")
    ]
    with_neighbours = with_nearest_non_null(
        files.withColumn("anchor", F.expr(anchor_sql)),
        [],
        ["seq"],
        "anchor",
        "before",
        "after",
    )
    return with_neighbours.withColumn(
        "best", F.expr(f"greatest({', '.join(candidate_exprs)})")
    ).select(*files.columns, "best.*")


def _blocking_keys(rules: dict[str, tuple[str, ...]]) -> Column:
    """Generate one ``(clue, block)`` row per blocking rule, where ``block`` is a hash of the rule's column values.

    ``block`` is null if the rule's first column is null.
    """
    stack_args = []
    for rule_name, columns in rules.items():
        # xxhash64 skips nulls, so include null indicators to preserve their positions.
        hash_args = ", ".join(f"{column}, isnull({column})" for column in columns)
        stack_args.append(
            f"'{rule_name}', if({columns[0]} IS NULL, NULL, xxhash64('{rule_name}', {hash_args}))"
        )
    return F.expr(f"stack({len(rules)}, {', '.join(stack_args)}) AS (clue, block)")


def _find_candidate_matches(files: DataFrame, images: DataFrame) -> DataFrame:
    """For each file and blocking rule, find the image in the same block nearest to the file's expected position."""
    rules = {**BLOCKING_RULES, _SAMPLE_RULE: ("sample_id", "area")}
    blocking_columns = sorted(
        {column for columns in rules.values() for column in columns}
    )
    first_images = images.groupBy(*blocking_columns).agg(F.expr("min(seq) AS at"))
    image_struct = F.expr(
        "struct(at, xxhash64(sample_id, area, objective) AS identity) AS image"
    )
    probes = files.select(
        "seq", "is_sibling", "truth", F.expr("expected AS at"), _blocking_keys(rules)
    )
    combined = union_all(
        [probes, first_images.select("at", image_struct, _blocking_keys(rules))]
    ).filter("block IS NOT NULL")
    with_neighbours = with_nearest_non_null(
        combined, ["block"], ["at", "seq"], "image", "before", "after"
    )
    nearest_sql = "if(before IS NULL OR double(after.at) - at < double(at) - before.at, after, before)"
    matches = (
        with_neighbours.filter("image IS NULL")
        .withColumn("found", F.expr(nearest_sql))
        .filter("found IS NOT NULL")
    )
    return matches.selectExpr(
        "seq",
        "clue",
        "is_sibling",
        "found.at AS image_seq",
        "truth = found.identity AS is_right",
    )


def link_unparsed_files(listing: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per file with a malformed name, with its most likely ``image_seq`` and ``sample_id``.

    ``clue`` is the blocking rule that produced the match, and ``confidence`` is the estimated probability that it is
    correct. All four columns are null if no rule matches the file to an image.
    """
    files = checkpoint(
        match_files_to_images(listing, images).filter("status <> 'missing'")
    )
    partial_keys = {
        column: extract("filename", pattern)
        for column, pattern in _PARTIAL_FILENAME_PATTERNS.items()
    }
    partial_keys["sample_id"] = F.when(F.isnull("image_seq"), partial_keys["sample_id"])
    ground_truth = F.when(F.isnotnull("image_seq"), F.xxhash64(*FILE_KEYS))
    candidates = checkpoint(
        _find_candidate_matches(
            _add_expected_positions(files).withColumns(
                {**partial_keys, "truth": ground_truth}
            ),
            images,
        )
    )

    confidence_sql = f"if(clue = '{_SAMPLE_RULE}', 1, (count_if(is_right) + 1) / (count(is_right) + 2)) AS confidence"
    # Safe to broadcast: at most two rows per blocking rule.
    rule_confidence = F.broadcast(
        candidates.groupBy("clue", "is_sibling").agg(F.expr(confidence_sql))
    )
    scored = candidates.filter("is_right IS NULL").join(
        rule_confidence, ["clue", "is_sibling"]
    )
    best_matches = last_per_key(
        scored.select("seq", "image_seq", "clue", "confidence"),
        ["seq"],
        ["confidence", "clue"],
    )
    sample_ids = images.selectExpr("seq AS image_seq", "sample_id")
    unparsed = files.filter("status = 'unparsed'").select("seq", "filename")
    linked = unparsed.join(
        join_on(best_matches, sample_ids, ["image_seq"], "inner"), "seq", "left"
    )
    return linked.select(
        "seq", "filename", "image_seq", "sample_id", "clue", "confidence"
    )
