"""Compare SimHash fingerprints, vantage-point search and connected components with pure-Python references."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.llm.graphs import find_connected_components, get_min_id
from tests.tables import read_table_rows, create_df
from tilewright.llm import queries
from tilewright.llm.components import find_component_roots
from tilewright.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tilewright.llm.vantage_trees import find_close_pairs


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(records: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(text) for _, text in records]
    indices = range(len(records))
    groups = find_connected_components(
        indices,
        (
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )
    return [
        (records[i][0], fingerprints[i], get_min_id(records[j][0] for j in groups[i]))
        for i in indices
    ]


def generate_near_duplicates() -> list[tuple]:
    rng = random.Random(0)
    words = generate_text(rng, 400).split()
    texts = [generate_text(rng, 60) for _ in range(40)]
    for _ in range(60):
        words[rng.randrange(400)] = generate_text(rng, 1).upper()
        texts.append(" ".join(words))
    records = list(
        enumerate(
            [*texts, *[texts[0]] * 50, *EDGE_CASE_TEXTS, generate_text(rng, 140_000)]
        )
    )
    return [
        *records,
        records[0],
        records[1],
        (2, "the same id, another text"),
        (None, texts[5]),
        (None, "nameless"),
    ]


@pytest.mark.parametrize("radius", [0, 4, 7])
def test_close_pairs_match_brute_force_on_sparse_and_dense_clusters(spark, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(150)] + [0] * 100
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(1000)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    pairs_df = find_close_pairs(
        create_df(
            spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
        ),
        radius,
        200,
    )
    expected_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    )
    assert rows(pairs_df) == Counter(
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    )


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark):
    edges = [
        *pairwise(range(400)),
        *((-1, -leaf) for leaf in range(2, 200)),
        (1000, 1001),
        (1001, 1000),
    ]
    nodes_by_root = defaultdict(set)
    for node, root in find_component_roots(
        create_df(spark, "a bigint, b bigint", edges), links_per_task=150
    ).collect():
        nodes_by_root[root].add(node)
    assert set(map(frozenset, nodes_by_root.values())) == set(
        find_connected_components({a for a, _ in edges}, edges).values()
    )


def test_groups_and_drops_near_duplicates_with_edge_cases(spark, as_at_scale, capsys):
    records = generate_near_duplicates()
    docs_df = create_documents_df(spark, records)
    expected = compute_reference_groups(records)
    groups_df = find_near_duplicate_groups(docs_df, shard_rows=32)
    assert rows(groups_df) == Counter(
        (doc_id, signed(value), min_id) for doc_id, value, min_id in expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == Counter(
        [(2,), *{(min_id,) for *_, min_id in expected}]
    )
    deduplicated_df.select("*").explain()
    # Expect one shuffle for the texts and one for the keys of the retained documents.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?key", capsys.readouterr().out
            )
        )
        == 2
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, small_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = Counter(
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in compute_reference_groups(records)
    )
    assert rows(queries.simhash_groups(spark, small_dir)) == expected
