"""Cluster free-text lens, mounting and age values into a small set of imaging protocols.

Each spelling is first harmonised to a similar, much more frequent spelling, if one exists. The combinations of
harmonised values are then clustered by mode seeking, which does not require choosing the number of clusters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.operators.graphs import connected_components
from tilewright.operators.groups import mode_per_key, last_per_key, with_group_summary
from tilewright.operators.joins import enrich, join_on
from tilewright.sources.scratch import checkpoint
from tilewright.vocabulary import PLACEHOLDERS

PROTOCOL_FIELDS = ("objective_name", "mounting_protocol", "age")
_HARMONISED_COLUMNS = tuple(f"harmonised_{field}" for field in PROTOCOL_FIELDS)

# Tokens are words, numbers and comparison operators. Case, punctuation and trailing decimal zeros are ignored.
_TOKEN_PATTERN = r"[0-9]+(?:\.[0-9]+)?|\p{L}+|[<>≤≥]"
_TRAILING_ZEROS = r"(\.[0-9]*[1-9])0+(?![0-9])"
_MIN_SIMILARITY = 0.5


def _tokenise(column: str) -> Column:
    normalised = F.when(~F.trim(column).isin(*PLACEHOLDERS), F.lower(column)).otherwise(
        ""
    )
    return F.regexp_extract_all(
        F.regexp_replace(normalised, _TRAILING_ZEROS, "$1"), F.lit(_TOKEN_PATTERN), 0
    )


def _find_similar_forms(forms: DataFrame, min_count_ratio: int) -> DataFrame:
    """Pair each form with similar forms at least ``min_count_ratio`` times as frequent (the ``major_*`` columns).

    Candidate pairs must share one of their rarest tokens (prefix filtering), which avoids joining on common tokens.
    """
    numbers_sql = r"filter(tokens, token -> token NOT RLIKE r'\p{L}') AS numbers"
    form_tokens = forms.selectExpr(
        "field",
        "tokens",
        "value",
        "total",
        numbers_sql,
        "explode(array_distinct(tokens)) AS token",
    )
    join_keys = ["field", "numbers", "token"]
    token_counts = with_group_summary(
        form_tokens, join_keys, F.expr("count(*) AS n_forms"), spread_by=["value"]
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("field", "tokens").orderBy("n_forms", "token")
    )
    prefix_filter = f"rarity <= 1 + size(array_distinct(tokens)) * (1 - {_MIN_SIMILARITY}) AND n_forms > 1"
    prefix_index = checkpoint(
        token_counts.withColumn("rarity", rarity_rank)
        .filter(prefix_filter)
        .drop("rarity", "n_forms")
    )
    frequent_forms = prefix_index.filter(
        f"total >= {min_count_ratio}"
    ).withColumnsRenamed(
        {name: f"major_{name}" for name in ("tokens", "value", "total")}
    )
    pairs = enrich(prefix_index, frequent_forms, join_keys, "inner").filter(
        f"major_total >= {min_count_ratio} * total AND major_total > total"
    )
    jaccard_sql = "size(array_intersect(tokens, major_tokens)) / size(array_union(tokens, major_tokens))"
    return pairs.withColumn("similarity", F.expr(jaccard_sql)).filter(
        f"similarity >= {_MIN_SIMILARITY}"
    )


def harmonise_spellings(counts: DataFrame, min_count_ratio: int = 10) -> DataFrame:
    """Map each ``(field, value, count)`` to its ``harmonised`` spelling, excluding missing-value placeholders.

    Values with the same tokens make up one *form*, represented by its most frequent spelling. Two forms are similar if
    their tokens have a Jaccard similarity of at least 0.5 and their numbers match. A form maps to the most similar form
    that is at least ``min_count_ratio`` times as frequent and is not itself dominated by another. Only the counts of
    those two forms are compared, so unrelated values never affect the result.
    """
    spellings = checkpoint(
        counts.withColumn("tokens", _tokenise("value")).filter("size(tokens) > 0")
    )
    forms = checkpoint(mode_per_key(spellings, ["field", "tokens"], "value"))
    pairs = checkpoint(_find_similar_forms(forms, min_count_ratio))
    dominated_forms = pairs.selectExpr("field", "tokens AS major_tokens").distinct()
    candidates = join_on(pairs, dominated_forms, ["field", "major_tokens"], "left_anti")
    best_matches = last_per_key(
        candidates, ["field", "tokens"], ["similarity", "major_total", "major_value"]
    )
    with_matches = join_on(
        forms,
        best_matches.select("field", "tokens", "major_value"),
        ["field", "tokens"],
    )
    canonical_spellings = with_matches.selectExpr(
        "field", "tokens", "coalesce(major_value, value) AS harmonised"
    )
    return join_on(spellings, canonical_spellings, ["field", "tokens"]).select(
        "field", "value", "harmonised"
    )


def _cluster_by_mode_seeking(settings: DataFrame) -> DataFrame:
    """Assign each ``node`` the ``component`` of the mode reached by repeatedly moving to the most frequent neighbour.

    Neighbours differ in one field. If that field is the lens, the magnification must still match.
    """
    lens, mounting, age = _HARMONISED_COLUMNS
    neighbourhoods_sql = f"""stack(3, 'lens', array(regexp_extract(lower({lens}), '([0-9]+) ?[x×]'), {mounting}, {age}),
                                  'mounting', array({lens}, {age}),
                                  'age', array({lens}, {mounting})) AS (changed, kept)"""
    memberships = settings.selectExpr("node", "n_images", neighbourhoods_sql)
    local_modes = last_per_key(
        memberships, ["changed", "kept"], ["n_images", "node"]
    ).withColumnRenamed("node", "leader")
    candidates = join_on(memberships.drop("n_images"), local_modes, ["changed", "kept"])
    best_neighbours = last_per_key(candidates, ["node"], ["n_images", "leader"])
    return connected_components(
        best_neighbours.selectExpr("node", "explode(array(node, leader)) AS link")
    ).drop("size")


def cluster_protocols(images: DataFrame, min_count_ratio: int = 10) -> DataFrame:
    """Return one row per raw combination of lens, mounting and age, with its harmonised values and protocol.

    A spelling is replaced by a similar one that appears in at least ``min_count_ratio`` times as many images.
    ``protocol`` labels a cluster with its most frequent harmonised values; ``n_protocol_images`` is its image count.
    """
    raw_combinations = checkpoint(
        images.groupBy(*PROTOCOL_FIELDS).agg(F.expr("count(*) AS n_images"))
    )
    field_values = raw_combinations.unpivot(
        "n_images", list(PROTOCOL_FIELDS), "field", "value"
    )
    counts = field_values.groupBy("field", "value").agg(
        F.expr("sum(n_images) AS count")
    )
    spellings = checkpoint(harmonise_spellings(counts, min_count_ratio))
    for field, harmonised_col in zip(PROTOCOL_FIELDS, _HARMONISED_COLUMNS):
        raw_combinations = join_on(
            raw_combinations,
            spellings.filter(f"field = '{field}'")
            .drop("field")
            .toDF(field, harmonised_col),
            [field],
        )
    combinations = checkpoint(
        raw_combinations.withColumn("node", F.to_json(F.array(*_HARMONISED_COLUMNS)))
    )

    settings = checkpoint(
        combinations.groupBy("node", *_HARMONISED_COLUMNS).agg(
            F.expr("sum(n_images) AS n_images")
        )
    )
    clustered = checkpoint(settings.join(_cluster_by_mode_seeking(settings), "node"))
    cluster_modes = last_per_key(
        clustered,
        ["component"],
        ["n_images", "node"],
        F.expr("sum(n_images) AS n_protocol_images"),
    )
    protocol_name = F.array_join(F.array(*_HARMONISED_COLUMNS), " | ", "unknown").alias(
        "protocol"
    )
    cluster_labels = cluster_modes.select(
        "component", protocol_name, "n_protocol_images"
    )
    protocols = join_on(
        clustered.select("node", "component"), cluster_labels, ["component"]
    )
    return join_on(combinations, protocols, ["node"]).drop("node", "component")
