"""Tests comparing DataFrame operators with brute-force results, using skewed keys and large-table code paths."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows, values
from tests.sessions import settings
from tests.tables import create_df
from tilewright.operators.graphs import connected_components, find_nearest_source
from tilewright.operators.groups import assemble_groups, with_group_summary
from tilewright.operators.joins import band_join, enrich, flag_matches
from tilewright.operators.membership import build_bloom_filter, probe_bloom_filter
from tilewright.operators.ordering import (
    as_of_join,
    number_rows,
    number_sections,
    top_per_key,
    with_nearest_non_null,
)
from tilewright.operators.patterns import PatternList
from tilewright.operators.similarity import count_shared_items, join_within_one_edit
from tilewright.plans.snapshots import get_nth_record

pytestmark = pytest.mark.usefixtures("as_at_scale")

KEYS = ["hot"] * 6 + ["a", "b", "", None]


def generate_skewed_rows(n: int, seed: int = 0) -> list[tuple[str | None, int]]:
    """Generate ``(key, at)`` rows skewed towards one key, with distinct random ``at`` values that may be negative."""
    rng = random.Random(seed)
    return [(rng.choice(KEYS), pos) for pos in rng.sample(range(-1000, 1000), n)]


def test_rows_are_numbered_without_gaps(spark):
    data = generate_skewed_rows(300)
    numbered_df = number_rows(
        create_df(spark, "key string, at bigint", data), [F.desc("at")], "n", start=5
    )
    assert rows(numbered_df) == Counter(
        (*row, n) for n, row in enumerate(sorted(data, key=lambda row: -row[1]), 5)
    )


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    data = generate_skewed_rows(300)
    numbered_df = number_rows(
        create_df(spark, "key string, at bigint", data),
        ["at"],
        "n",
        within=["key"],
        start=1,
    )
    assert rows(numbered_df) == Counter(
        (key, pos, sum(k == key and p <= pos for k, p in data)) for key, pos in data
    )


@pytest.mark.parametrize("n_rows", [0, 300])
def test_sections_are_numbered_independently_and_counted(spark, n_rows):
    data = generate_skewed_rows(n_rows)
    numbered_df, sizes = number_sections(
        create_df(spark, "key string, at bigint", data).orderBy("key", "at"),
        "key",
        "n",
        1,
    )
    assert rows(numbered_df) == Counter(
        (key, pos, sum(k == key and p <= pos for k, p in data)) for key, pos in data
    )
    assert sizes == Counter(key for key, _ in data)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_flag_matches_does_not_fan_out_on_duplicate_lookup_keys(
    spark, tmp_path, capsys, broadcast_limit
):
    data = generate_skewed_rows(300)
    lookup_keys = ["hot"] * 200 + [None, None, "unused"]
    create_df(spark, "key string", [(key,) for key in lookup_keys]).repartition(
        3
    ).write.parquet(path := str(tmp_path / "list"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        flagged_df = flag_matches(
            create_df(spark, "key string, at bigint", data),
            spark.read.parquet(path),
            "is_listed",
        )
        assert rows(flagged_df) == Counter(
            (key, pos, key in lookup_keys) for key, pos in data
        )
        flagged_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (broadcast_limit == "-1")


@pytest.mark.parametrize("limit", [3, 1001])
def test_top_per_key_ranks_and_limits_rows(spark, limit):
    data = generate_skewed_rows(1900)
    by_key = {key: sorted(pos for k, pos in data if k == key) for key in set(KEYS)}
    top_df = top_per_key(
        create_df(spark, "key string, at bigint", data), ["key"], ["at"], limit, "place"
    )
    assert rows(top_df) == Counter(
        (key, pos, n)
        for key, positions in by_key.items()
        for n, pos in enumerate(positions[:limit], 1)
    )


@pytest.mark.parametrize("place", [0, 150, 300])
def test_get_nth_record_handles_small_large_and_out_of_range_offsets(spark, place):
    data = generate_skewed_rows(300)
    result_df = get_nth_record(create_df(spark, "key string, seq bigint", data), place)
    assert rows(result_df) == Counter(
        sorted(data, key=lambda row: row[1])[place : place + 1]
    )


def test_finds_nearest_non_null_across_all_null_partitions(spark):
    data = [
        (key, pos, pos if pos % 37 == 0 else None)
        for key, pos in generate_skewed_rows(400)
    ]
    result_df = with_nearest_non_null(
        create_df(spark, "key string, at bigint, mark bigint", data),
        ["key"],
        ["at"],
        "mark",
        "before",
        "after",
    )
    expected = Counter()
    for key, pos, value in data:
        non_null_values = [v for k, _, v in data if k == key and v is not None]
        prev_value = max((v for v in non_null_values if v < pos), default=None)
        next_value = min((v for v in non_null_values if v > pos), default=None)
        expected[key, pos, value, prev_value, next_value] += 1
    assert rows(result_df) == expected


def test_as_of_join_matches_latest_event_at_or_before_probe(spark):
    probes = [(key, pos // 100) for key, pos in generate_skewed_rows(200)]
    events = [(key, pos // 100, pos) for key, pos in generate_skewed_rows(25, seed=1)]
    joined_df = as_of_join(
        create_df(spark, "key string, asked bigint", probes),
        create_df(spark, "key string, happened bigint, id bigint", events),
        ["key"],
        "asked",
        ["happened", "id"],
    )
    assert rows(joined_df) == Counter(
        (
            key,
            as_of,
            *max(
                ((ts, id_) for k, ts, id_ in events if k == key and ts <= as_of),
                default=(None, None),
            ),
        )
        for key, as_of in probes
    )


@pytest.mark.parametrize(("how", "miss"), [("left", [None]), ("inner", [])])
def test_salted_lookup_is_null_safe_and_fans_out_on_duplicate_keys(spark, how, miss):
    data = generate_skewed_rows(300)
    lookup_rows = [
        (None, 3),
        ("unused", 5),
        *((key, n % 50) for key in ("hot", "a") for n in range(160)),
    ]
    joined_df = enrich(
        create_df(spark, "key string, at bigint", data).repartition(5),
        create_df(spark, "key string, value int", lookup_rows).repartition(3),
        ["key"],
        how,
    )
    assert rows(joined_df) == Counter(
        (key, pos, value)
        for key, pos in data
        for value in [v for k, v in lookup_rows if k == key] or miss
    )


def test_composite_key_does_not_match_hot_key_with_null_in_different_column(spark):
    lookup_df = create_df(
        spark, "a string, b string, value int", [("x", None, n) for n in range(200)]
    )
    joined_df = enrich(
        create_df(spark, "a string, b string", [(None, "x")]), lookup_df, ["a", "b"]
    )
    assert rows(joined_df) == {(None, "x", None): 1}


@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, hot_side):
    skewed_df = spark.range(0, 24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id AS a"
    )
    uniform_df = spark.range(-1, 24_000, 2).selectExpr("id AS key", "id AS b")
    joined_df = (
        enrich(skewed_df, uniform_df, ["key"])
        if hot_side == "rows"
        else enrich(uniform_df, skewed_df, ["key"])
    )
    partition_sizes = values(
        joined_df.selectExpr("if(a + b IS NULL, -1, spark_partition_id()) AS task"),
        "task",
    )
    assert partition_sizes.total() == 24_000 and -1 not in partition_sizes
    assert max(partition_sizes.values()) < 6_000


def test_salted_lookup_distributes_hot_key_from_single_input_partition(spark):
    clustered_df = spark.range(0, 24_000, numPartitions=2).selectExpr(
        "if(id < 12000, -1, id) AS key", "id AS a"
    )
    joined_df = enrich(
        clustered_df,
        spark.range(-1, 24_000).selectExpr("id AS key", "id AS b"),
        ["key"],
    )
    assert (
        max(
            values(
                joined_df.selectExpr("b * 0 + spark_partition_id() AS task"), "task"
            ).values()
        )
        < 8_000
    )


def test_large_highly_compressed_lookup_is_not_broadcast(spark, tmp_path, capsys):
    spark.range(300_000).selectExpr(
        "'k' AS key", "repeat('v', 100) AS value"
    ).write.parquet(str(tmp_path / "lookup"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = enrich(
            create_df(spark, "key string", [("k",)]),
            spark.read.parquet(str(tmp_path / "lookup")),
            ["key"],
        )
        joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_large_group_parallelism_scales_with_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "160"}):
        large_group_df = spark.range(0, 5_000, numPartitions=1).selectExpr(
            "id", "id DIV 5000 AS key"
        )
        result_df = with_group_summary(
            large_group_df, ["key"], F.expr("count(*) AS n"), spread_by=["id"]
        )
        partition_sizes = rows(result_df.selectExpr("n", "spark_partition_id()"))
    assert (
        partition_sizes.total() == 5_000
        and {n for n, _ in partition_sizes} == {5_000}
        and len(partition_sizes) > 64
    )


def test_group_summary_is_added_to_every_row_without_partition_skew(spark):
    skewed_df = spark.range(24_000).selectExpr(
        "id", "CASE WHEN id % 2 = 1 THEN least(id, 23997) END AS key"
    )
    result_df = with_group_summary(
        skewed_df, ["key"], F.expr("count(*) AS n"), spread_by=["id"], having="n > 1"
    )
    assert rows(result_df, "key", "n") == {(None, 12_000): 12_000, (23_997, 2): 2}
    assert (
        max(
            values(
                result_df.selectExpr("spark_partition_id() AS task"), "task"
            ).values()
        )
        < 4_000
    )


@pytest.mark.parametrize("max_gathered_rows", [20, 1000])
def test_assemble_groups_is_consistent_for_normal_and_oversized_groups(
    spark, max_gathered_rows
):
    rng = random.Random(0)
    group_keys = (
        ["hot"] * 100
        + ["lacking"] * 40
        + [None] * 15
        + [str(rng.randrange(30)) for _ in range(120)]
    )
    data = [
        (
            key,
            *rng.choice([("x", None), (None, "x")]),
            rng.choice("ac" if key == "lacking" else "abc"),
            pos,
        )
        for key, pos in zip(group_keys, rng.sample(range(1000), len(group_keys)))
    ]
    first_seen = {}
    for *row, pos in sorted(data, key=lambda row: row[-1]):
        first_seen.setdefault(tuple(row), pos)
    parts_by_key = {
        key: "+".join(row[-1] for row in first_seen if row[0] == key)
        for key in group_keys
    }
    variants = {
        row[:3]: pos
        for row, pos in reversed(first_seen.items())
        if {"a", "b"} <= set(parts_by_key[row[0]])
    }
    input_df = create_df(
        spark, "key string, p string, q string, part string, at bigint", data
    )
    assembled_df = assemble_groups(
        input_df, ["key"], "part", ["a", "b"], "at", "+", max_gathered_rows
    )
    assert rows(assembled_df) == Counter(
        (*variant, pos, parts_by_key[variant[0]]) for variant, pos in variants.items()
    )


@pytest.mark.parametrize("reach", [0, 7])
def test_band_join_returns_exactly_the_pairs_within_tolerance(spark, reach):
    left, right = (
        [(key, pos // 10) for key, pos in generate_skewed_rows(150, seed)]
        for seed in (0, 1)
    )
    joined_df = band_join(
        create_df(spark, "key string, a bigint", left),
        create_df(spark, "key string, b bigint", right),
        ["key"],
        "a",
        "b",
        reach,
    )
    assert rows(joined_df) == Counter(
        (key, a, b)
        for (key, a), (right_key, b) in product(left, right)
        if key == right_key and abs(a - b) <= reach
    )


@pytest.mark.parametrize("page_size", [200, 2])
def test_pattern_matching_is_independent_of_page_size(spark, page_size):
    valid_patterns = ["flip", "^a.c$", r"(x)\1", "it's", "(?i)LOUD"]
    texts = [
        "a flip",
        "FLIP",
        "abc",
        "abcd",
        "xx flip",
        "xx flip",
        "it's",
        "loud",
        "",
        None,
    ]
    patterns_df = create_df(
        spark,
        "entry string",
        [(entry,) for entry in (*valid_patterns, "flip", "(", "{", None)],
    )
    patterns = PatternList(patterns_df, "entry", page_size)
    texts_df = create_df(spark, "text string", [(text,) for text in texts])
    expected = Counter(
        (text, pattern)
        for text in texts[:-1]
        for pattern in valid_patterns
        if re.search(pattern, text)
    )
    assert rows(patterns.match_rows(texts_df, "text")) == expected
    assert values(patterns.exclude(texts_df, "text"), "text") == Counter(
        ["FLIP", "abcd", "", None]
    )


def test_job_count_does_not_grow_with_pattern_count(spark):
    texts_df = spark.range(500).selectExpr("string(id) AS text")
    job_counts = []
    for n_patterns in (201, 2000):
        spark.sparkContext.setJobGroup(f"patterns-{n_patterns}", "")
        patterns = PatternList(
            spark.range(n_patterns).selectExpr("concat('^', id, '$') AS entry"), "entry"
        )
        assert len(patterns.match_values(texts_df, "text").collect()) == min(
            n_patterns, 500
        )
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"patterns-{n_patterns}"
                )
            )
        )
    assert job_counts[1] <= job_counts[0]


def test_empty_pattern_list_matches_nothing(spark):
    patterns = PatternList(create_df(spark, "entry string", []), "entry")
    texts_df = create_df(spark, "text string", [("a",), (None,)])
    assert patterns.exclude(texts_df, "text").count() == 2
    assert patterns.match_values(texts_df, "text").isEmpty()


def test_every_pair_within_one_edit_is_found_once(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("AB1", repeat=length)
    ]

    def generate_edit_variants(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + letter + tail[skip:]
            for head, tail in splits
            for letter in ("", *"AB1")
            for skip in (0, 1)
        }

    probes_df, targets_df = (
        create_df(spark, f"{name} string", [(word,) for word in words])
        for name in ("probe", "target")
    )
    assert rows(
        join_within_one_edit(probes_df, "probe", targets_df, "target")
    ) == Counter(
        (word, other, int(word != other))
        for word in words
        for other in generate_edit_variants(word) & set(words)
    )


def test_count_shared_items_handles_item_shared_by_all_owners(spark):
    rng = random.Random(0)
    owners = [f"o{n}" for n in range(300)]
    memberships = [("name", "everywhere", owner) for owner in owners]
    memberships += [
        (rng.choice(["name", "sample"]), str(rng.randrange(40)), rng.choice(owners[:6]))
        for _ in range(200)
    ]
    owners_by_item = defaultdict(set)
    for kind, item, owner in memberships:
        owners_by_item[kind, item].add(owner)
    expected = Counter(
        (*pair, kind)
        for (kind, _), group in owners_by_item.items()
        for pair in combinations(sorted(group), 2)
    )
    counts_df = count_shared_items(
        create_df(spark, "kind string, item string, owner string", memberships),
        "kind",
        "item",
        "owner",
    )
    assert rows(counts_df) == Counter((*key, n) for key, n in expected.items())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(40_000).selectExpr(
        "string(7000000000000000000 + id) AS value", "id % 2 = 0 AS is_stored"
    )
    probed_df = probe_bloom_filter(
        ids_df,
        "value",
        build_bloom_filter(ids_df.filter("is_stored"), "value"),
        "found",
    )
    confusion_matrix = {
        (row.is_stored, row.found): row["count"]
        for row in probed_df.groupBy("is_stored", "found").count().collect()
    }
    assert confusion_matrix[True, True] == 20_000
    assert confusion_matrix.get((False, True), 0) < 200


def generate_graph_memberships() -> list[tuple[str, str | None]]:
    """Generate ``(node, link)`` pairs with a long sorted chain, a hot link, a random mesh and isolated nodes."""
    rng = random.Random(0)
    chain = [(f"chain{n + step:03}", f"c{n}") for n in range(60) for step in (0, 1)]
    clique = [(f"crowd{n}", "hot") for n in range(150)]
    mesh = [(f"mesh{rng.randrange(40)}", f"m{rng.randrange(40)}") for _ in range(60)]
    return [
        *chain,
        *clique,
        *mesh,
        *clique[:5],
        ("alone", None),
        ("single", "own"),
        ("\uff5e", "u"),
        ("\U0001f41d", "u"),
    ]


def compute_shortest_distances(
    start: str, memberships: list[tuple[str, str | None]]
) -> dict[str, int]:
    distances, frontier = {start: 0}, {start}
    while frontier:
        links = {
            link for node, link in memberships if node in frontier and link is not None
        }
        distance = max(distances.values()) + 1
        frontier = {node for node, link in memberships if link in links} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_finds_connected_components_across_partitions(spark):
    memberships = generate_graph_memberships()
    reachable = {
        node: compute_shortest_distances(node, memberships) for node, _ in memberships
    }
    result_df = connected_components(
        create_df(spark, "node string, link string", memberships)
    )
    assert rows(result_df) == Counter(
        (node, min(component), len(component)) for node, component in reachable.items()
    )


def test_finds_nearest_source_across_partitions(spark):
    memberships = generate_graph_memberships()
    sources = {
        "chain000",
        "chain012",
        "chain024",
        "chain040",
        "chain055",
        "crowd7",
        "crowd70",
        "mesh1",
        "mesh2",
        "absent",
    }
    expected = Counter()
    for node in {node for node, _ in memberships} - sources:
        candidates = [
            (distance, other)
            for other, distance in compute_shortest_distances(node, memberships).items()
            if other in sources
        ]
        distance, source = min(candidates, default=(None, None))
        expected[node, source, distance] += 1
    result_df = find_nearest_source(
        create_df(spark, "node string, link string", memberships),
        create_df(spark, "node string", [(s,) for s in sources]),
    )
    assert rows(result_df) == expected
