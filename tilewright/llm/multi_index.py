"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each quantised with its own codebook. The pair of centroids identifies the
vector's cell. A query probes cells in ascending order of summed centroid distance (negative inner product), using a
heap to avoid scoring every cell. Candidates from the probed cells are reranked using their original vectors.

Cells are concatenated and partitioned into equal-sized shards, so a large cell spans several shards. Each query is
routed only to the shards containing its cells. The candidate budget is calibrated against an exact scan for a sample
of queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    mix64,
    split_batches,
)
from tilewright.llm.frames import materialize
from tilewright.llm.sampling import hash_sample
from tilewright.llm.vectors import (
    deterministic_dot_products,
    is_valid_vector,
    to_matrix,
)
from tilewright.operators.ordering import top_per_key

MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 24
_K_MEANS_ITERATIONS = 10
_MIN_SHARD_ROWS = 256
_QUERIES_PER_BATCH = 256
_PAIRS_PER_CHUNK = 2**14
_NEIGHBOUR_SCHEMA = (
    "query_id bigint, query_hash bigint, vec_id bigint, cell bigint, score double"
)

Codebooks = list[np.ndarray]


def _split_subvectors(vectors: pa.Array, dimension: int) -> list[np.ndarray]:
    return np.array_split(to_matrix(vectors, dimension), 2, axis=1)


def _get_dimension(books: Codebooks) -> int:
    return sum(codebook.shape[1] for codebook in books)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first ``k`` of the hash-ordered points."""
    centroids = points[:k].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _assign_cells(vectors: pa.Array, books: Codebooks) -> np.ndarray:
    first_codes, second_codes = map(
        _nearest_centroids, _split_subvectors(vectors, _get_dimension(books)), books
    )
    return first_codes * len(books[1]) + second_codes


def _compute_centroid_distances(
    queries: pa.Array, books: Codebooks
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(
        *(
            -subvectors @ codebook.T
            for subvectors, codebook in zip(
                _split_subvectors(queries, _get_dimension(books)), books
            )
        )
    )


def traverse_cells(dist_a: np.ndarray, dist_b: np.ndarray) -> Iterator[int]:
    """Yield cell ids ``i * len(dist_b) + j`` by ascending ``dist_a[i] + dist_b[j]`` (the multi-sequence algorithm)."""
    rows, columns = np.argsort(dist_a, kind="stable"), np.argsort(dist_b, kind="stable")
    dist_a, dist_b, rows, columns = (
        a.tolist() for a in (dist_a[rows], dist_b[columns], rows * len(dist_b), columns)
    )
    frontier = [(dist_a[0] + dist_b[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] + columns[j]
        if j + 1 < len(dist_b):
            heapq.heappush(frontier, (dist_a[i] + dist_b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(dist_a):
            heapq.heappush(frontier, (dist_a[i + 1] + dist_b[0], i + 1, 0))


def _emit_cell_ids(
    batches: Iterator[pa.RecordBatch], books: Codebooks
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"cell": _assign_cells(batch["vector"], books)})
        for batch in batches
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch],
    books: Codebooks,
    sizes: Broadcast,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(sizes.value)
    for batch in batches:
        cells = _assign_cells(batch["vector"], books)
        salt = mix64(batch["vec_id"].to_numpy() + np.arange(len(batch))).view(np.int64)
        shards = (
            offsets[cells] + salt % np.maximum(sizes.value[cells], 1)
        ) // shard_rows
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "shard", pa.array(shards)
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    books: Codebooks,
    sizes: Broadcast,
    shard_rows: int,
    budget: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, listing the cells to probe in that shard."""
    offsets = lengths_to_offsets(sizes.value)
    cell_sizes = sizes.value.tolist()
    for batch in split_batches(batches, _QUERIES_PER_BATCH):
        probed_cells, end_offsets = [], []
        for dist_a, dist_b in _compute_centroid_distances(batch["vector"], books):
            remaining = budget
            for cell in traverse_cells(dist_a, dist_b):
                if cell_sizes[cell]:
                    probed_cells.append(cell)
                    if (remaining := remaining - cell_sizes[cell]) <= 0:
                        break
            end_offsets.append(len(probed_cells))
        cells = np.array(probed_cells, np.int32)
        first_shard = offsets[cells] // shard_rows
        last_shard = (offsets[cells + 1] - 1) // shard_rows
        query_idx = np.repeat(
            np.repeat(np.arange(len(batch)), np.diff(end_offsets, prepend=0)),
            last_shard - first_shard + 1,
        )
        cells = np.repeat(cells, last_shard - first_shard + 1)
        shards = concat_ranges(first_shard, last_shard - first_shard + 1)
        order = np.lexsort([shards, query_idx])
        bounds = find_run_boundaries(query_idx[order], shards[order])
        probes = batch.take(query_idx[order[bounds[:-1]]]).append_column(
            "shard", pa.array(shards[order[bounds[:-1]]])
        )
        yield probes.append_column(
            "cells", pa.ListArray.from_arrays(bounds, cells[order])
        )


class _IndexEntries:
    """A batch of index entries held in task memory for scoring against queries."""

    def __init__(self, rows: pa.RecordBatch, dimension: int):
        self.ids = rows["vec_id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = to_matrix(rows["vector"], dimension)

    def score_cells(self, queries: np.ndarray, cells: pa.Array) -> np.ndarray:
        """Return inner products with the entries in each query's probed cells, and ``-inf`` elsewhere.

        Entries must be sorted by cell.
        """
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        cell_ids = cells.flatten().to_numpy()
        order = np.argsort(cell_ids)
        query_idx = np.repeat(np.arange(len(queries)), list_lengths(cells))[order]
        bounds = find_run_boundaries(cell_ids[order])
        entry_bounds = (
            np.searchsorted(self.cells, cell_ids[order[bounds[:-1]]], side)
            for side in ("left", "right")
        )
        for (a, b), low, high in zip(pairwise(bounds), *entry_bounds):
            scores[query_idx[a:b], low:high] = (
                queries[query_idx[a:b]] @ self.vectors[low:high].T
            )
        return scores

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` entries by exact score, restricted to its ``cells`` if that column exists."""
        ids = queries["vec_id"].to_numpy()
        vectors = to_matrix(queries["vector"], self.vectors.shape[1])
        has_cells = "cells" in queries.column_names
        scores = (
            self.score_cells(vectors, queries["cells"])
            if has_cells
            else vectors @ self.vectors.T
        )
        scores[ids[:, None] == self.ids] = -np.inf
        # Also rescore any candidate that floating-point error could have pushed out of the top k.
        tolerance = 1e-12 * np.abs(vectors) @ np.abs(self.vectors).max(axis=0)
        kth = max(len(self.ids) - k, 0)
        threshold = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth] - tolerance,
            np.finfo(np.float64).min,
        )
        query_idx, entry_idx = np.nonzero(scores >= threshold[:, None])
        chunks = np.array_split(
            np.arange(len(query_idx)), len(query_idx) // _PAIRS_PER_CHUNK + 1
        )
        exact_scores = np.concatenate(
            [
                deterministic_dot_products(
                    vectors[query_idx[chunk]], self.vectors[entry_idx[chunk]]
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort([self.ids[entry_idx], -exact_scores, query_idx])
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        query_idx, entry_idx = query_idx[top_k], entry_idx[top_k]
        columns = [
            ids[query_idx],
            queries["query_hash"].take(query_idx),
            self.ids[entry_idx],
            self.cells[entry_idx],
            exact_scores[top_k],
        ]
        return pa.record_batch(
            columns, ["query_id", "query_hash", "vec_id", "cell", "score"]
        )


def _scan_entries(
    batches: Iterator[pa.RecordBatch], queries: pa.RecordBatch, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    return (_IndexEntries(batch, dimension).nearest(queries, k) for batch in batches)


def _rerank(
    batches: Iterator[pa.RecordBatch], dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's entries, which must arrive first, then score its queries in streaming batches."""
    entry_batches, current_shard = [], None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["cell"].is_null().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(find_run_boundaries(shards, is_query).tolist()):
            if shards[start] != current_shard:
                entry_batches, current_shard = [], shards[start]
            if not is_query[start]:
                entry_batches.append(batch[start:stop])
            elif entry_batches:
                entries = _IndexEntries(pa.concat_batches(entry_batches), dimension)
                for queries in split_batches([batch[start:stop]], _QUERIES_PER_BATCH):
                    yield entries.nearest(queries, k)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        candidates, ["query_id", "query_hash"], [F.desc("score"), "vec_id"], k, "rank"
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: valid vectors with their cell and shard, the codebooks, and the size of each cell."""

    entries: DataFrame
    dimension: int
    books: Codebooks
    sizes: Broadcast
    shard_rows: int

    def _budget(self, queries: DataFrame, k: int, recall: float, n_trials: int) -> int:
        """Return the minimum number of candidates to scan for a sample of queries to reach the target ``recall``."""
        sample = hash_sample(queries, n_trials).toArrow()
        if not len(sample):
            return k + 1
        (sample,) = sample.combine_chunks().to_batches()
        scan_fn = partial(_scan_entries, queries=sample, dimension=self.dimension, k=k)
        ground_truth = _top_k_per_query(
            self.entries.mapInArrow(scan_fn, _NEIGHBOUR_SCHEMA), k
        ).toArrow()
        hashes = ground_truth["query_hash"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        scan_depths = [[0]]
        distances = _compute_centroid_distances(sample["vector"], self.books)
        for query_hash, (dist_a, dist_b) in dict(
            zip(sample["query_hash"].to_pylist(), distances)
        ).items():
            cell_dists = np.add.outer(dist_a, dist_b).ravel()
            order = np.argsort(cell_dists)
            cell_ranks = (
                np.searchsorted(
                    cell_dists[order], cell_dists[cells[hashes == query_hash]], "right"
                )
                - 1
            )
            scan_depths.append(lengths_to_offsets(self.sizes.value[order])[cell_ranks])
        return (
            max(
                k,
                int(np.quantile(np.concatenate(scan_depths), recall, method="higher")),
            )
            + 1
        )

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.96, n_trials: int = 200
    ) -> DataFrame:
        """Return each query's approximate top ``k`` entries by inner product as ``(query_id, rank, vec_id, score)``.

        Queries need ``vec_id`` and ``embedding`` columns and are filtered by the same rules as index entries. Entries
        with the query's own id are excluded. Scores are exact, ranks start at 1, and ties go to the smaller id.
        Identical queries are deduplicated; distinct queries sharing an id are searched separately. ``recall`` is a
        target, calibrated on a hash sample of ``n_trials`` queries.
        """
        valid_queries = (
            _select_valid_vectors(queries)
            .filter(F.size("vector") == self.dimension)
            .distinct()
        )
        valid_queries = materialize(
            valid_queries.withColumn("query_hash", F.xxhash64("vector"))
        )
        budget = self._budget(valid_queries, k, recall, n_trials)
        route_fn = partial(
            _route_queries,
            books=self.books,
            sizes=self.sizes,
            shard_rows=self.shard_rows,
            budget=budget,
        )
        probes = valid_queries.repartition(
            valid_queries.sparkSession.sparkContext.defaultParallelism
        ).mapInArrow(
            route_fn,
            "vec_id bigint, vector array<double>, query_hash bigint, shard bigint, cells array<int>",
        )
        partitioned = self.entries.unionByName(
            probes, allowMissingColumns=True
        ).repartition("shard")
        sorted_rows = partitioned.sortWithinPartitions(
            "shard", F.asc_nulls_last("cell")
        )
        candidates = sorted_rows.mapInArrow(
            partial(_rerank, dimension=self.dimension, k=k), _NEIGHBOUR_SCHEMA
        )
        return _top_k_per_query(candidates, k).selectExpr(
            "query_id", "int(rank) AS rank", "vec_id", "score"
        )


def build_index(
    vectors: DataFrame, sample_rows: int = 16_384, shard_rows: int = 8192
) -> MultiIndex:
    """Index ``(vec_id, embedding)`` rows, fitting the codebooks on a hash sample of at most ``sample_rows`` rows.

    Rows are dropped if the id is null, or if the vector is null, zero, not of the most common dimension, or has a null
    or non-finite component. Duplicate rows are indexed separately, and other columns are ignored. Searching an empty
    index returns no rows.
    """
    valid_vectors = _select_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, n_rows = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("vector") == dimension)
    sample = (
        hash_sample(valid_vectors.select("vector"), sample_rows)
        .withColumn("draw", F.xxhash64("vector"))
        .toArrow()
    )
    subvectors = _split_subvectors(sample.sort_by("draw")["vector"], dimension)
    n_centroids = min(math.ceil(math.sqrt(n_rows / _ENTRIES_PER_CELL)), MAX_CENTROIDS)
    books = [
        _fit_k_means(points, n_centroids) if n_rows else points for points in subvectors
    ]
    cells = valid_vectors.mapInArrow(
        partial(_emit_cell_ids, books=books), "cell bigint"
    )
    # Collects at most MAX_CENTROIDS squared rows to the driver.
    counts = cells.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    sc = vectors.sparkSession.sparkContext
    broadcast_sizes = sc.broadcast(sizes)
    # Use smaller shards for a small index so that every core gets work.
    shard_rows = min(
        shard_rows, max(_MIN_SHARD_ROWS, n_rows // (3 * sc.defaultParallelism))
    )
    shard_fn = partial(
        _assign_shards, books=books, sizes=broadcast_sizes, shard_rows=shard_rows
    )
    entries = materialize(
        valid_vectors.mapInArrow(
            shard_fn, "vec_id bigint, vector array<double>, cell bigint, shard bigint"
        )
    )
    return MultiIndex(entries, dimension, books, broadcast_sizes, shard_rows)
