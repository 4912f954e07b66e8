"""Test nearest-neighbour search and near-duplicate vector detection against brute-force inner products."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpora import create_embeddings_df, make_invalid_vectors
from tests.llm.graphs import find_connected_components, get_min_id
from tests.sessions import settings
from tests.tables import read_table_rows
from tilewright.llm import queries
from tilewright.llm.cap_filters import ProductCode, find_near_duplicate_vectors
from tilewright.llm.multi_index import build_index, traverse_cells


def dot(a: list[float], b: list[float]) -> float:
    total = 0.0
    for x, y in zip(a, b):
        total += x * y
    return total


def assert_neighbour_recall(
    results: list, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> None:
    neighbours_by_query = defaultdict(list)
    for row in sorted(results):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == query_ids
    n_hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        exact = sorted(
            (-dot(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        actual = [(-row.score, row.vec_id) for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert actual == sorted(set(actual) & set(exact))
        n_hits += len(set(actual) & set(exact[:k]))
    assert n_hits >= 0.9 * k * len(query_ids)


def test_cells_are_visited_by_summed_distance():
    first_distances = np.random.default_rng(0).normal(size=7)
    second_distances = np.array([2.0, 0.5, 0.5, -1.0])
    visited = list(traverse_cells(first_distances, second_distances))
    assert sorted(visited) == list(range(28))
    assert (
        np.diff(np.add.outer(first_distances, second_distances).ravel()[visited]) >= 0
    ).all()


def test_recall_with_varying_norms_cell_skew_and_edge_cases(spark, as_at_scale):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(900, 15)) * rng.uniform(0.3, 2, size=(900, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0] * 3
    vectors = dict(enumerate(matrix.tolist()))
    invalid_records = [
        (1000 + 10 * i, vector)
        for i, vector in enumerate([*make_invalid_vectors(15), [9.0, 9.0]])
    ]
    df = create_embeddings_df(
        spark, [*vectors.items(), *invalid_records, (None, [50.0] * 15)]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = (
            build_index(df, shard_rows=100)
            .search(df.filter("vec_id % 10 = 0"), 5, n_trials=60)
            .collect()
        )
    assert_neighbour_recall(actual, vectors, list(range(0, 900, 10)), 5)
    assert [row.vec_id for row in sorted(actual) if row.query_id == 30] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_search_with_fewer_than_k_candidates_and_duplicate_rows(spark):
    df = create_embeddings_df(
        spark, [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [-1.0])]
    )
    result_df = build_index(df).search(df.filter("vec_id = 0"), 20)
    assert rows(result_df) == Counter([(0, 1, 1, 2.0), (0, 2, 1, 2.0), (0, 3, 2, -1.0)])


def test_recall_on_stored_vectors(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_dir, "embeddings")
    }
    result_df = queries.nearest_neighbours(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_neighbour_recall(
        result_df.collect(),
        vectors,
        sorted(vec_id for vec_id in vectors if vec_id % 20 == 0),
        20,
    )


def test_list_decoding_matches_brute_force():
    rng = np.random.default_rng(2)
    code = ProductCode.draw(64, 2000, 0.98, rng)
    unit_vectors = rng.normal(size=(50, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    directions = np.array(
        [np.concatenate([a, b]) for a in code.books[0] for b in code.books[1]]
    )
    scores = unit_vectors @ code.rotation @ directions.T
    meets_threshold = scores >= np.minimum(
        code.height, scores.max(axis=1, keepdims=True) - code.slack
    )
    assert np.array_equal(code.decode(unit_vectors), np.nonzero(meets_threshold))


def compute_reference_groups(records: list[tuple]) -> Counter:
    ids, vectors, labels = zip(*records)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    groups = find_connected_components(range(len(ids)), np.argwhere(adjacency).tolist())
    min_ids = {
        group: get_min_id(ids[i] for i in group) for group in set(groups.values())
    }
    return Counter(
        (
            vec_id,
            int(adjacency[i].sum()),
            min_ids[groups[i]],
            vec_id is not None and vec_id == min_ids[groups[i]],
        )
        for i, vec_id in enumerate(ids)
    )


@pytest.mark.parametrize("dimension", [3, 64])
def test_grouping_near_threshold_with_skew_duplicates_and_edge_cases(
    spark, as_at_scale, dimension
):
    rng = np.random.default_rng(dimension)
    centres = rng.normal(size=(100, dimension))[
        np.maximum(rng.integers(-50, 100, 600), 0)
    ]
    matrix = (centres + 0.14 * rng.normal(size=centres.shape)) * rng.uniform(
        0.5, 2, size=(600, 1)
    )
    records = [
        (i, vector, i % 2)
        for i, vector in enumerate(matrix.astype(np.float32).tolist())
    ]
    records += [(600 + i, *records[5][1:]) for i in range(80)] + [
        records[7],
        (None, *records[8][1:]),
    ]
    singletons = [
        (vector, 0) for vector in make_invalid_vectors(dimension) * 2 + [[1.0] * 70]
    ] + [(records[0][1], None)] * 2
    df = create_embeddings_df(
        spark, [*records, *((1000 + i, *fields) for i, fields in enumerate(singletons))]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        actual = rows(find_near_duplicate_vectors(df, tile_rows=30))
    assert actual == compute_reference_groups(records) + Counter(
        (1000 + i, 0, 1000 + i, True) for i in range(len(singletons))
    )


def test_stored_vector_groups_match_reference(spark, small_dir):
    records = [tuple(row.values()) for row in read_table_rows(small_dir, "embeddings")]
    assert rows(queries.embedding_groups(spark, small_dir)) == compute_reference_groups(
        records
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    assert (
        build_index(empty_df)
        .search(create_embeddings_df(spark, [(0, [1.0])]), 3)
        .collect()
        == []
    )
    assert find_near_duplicate_vectors(empty_df).collect() == []
