"""Near-duplicate embedding detection with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches the unit vectors whose inner product with it exceeds a threshold, the cap height.
The directions form a random product code: after a random rotation, each consists of one codeword per coordinate block.
A vector's matching filters can then be enumerated block by block, without scanning the rest. Vectors are joined on
filter id, and each candidate pair is verified by its exact cosine similarity.

The rotation makes a pair's collision probability depend only on its angle. That probability is estimated from random
pairs at the similarity threshold, and enough independent codes are used to bring the miss rate below the target.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    find_run_boundaries,
    mix64,
    split_batches,
)
from tilewright.llm.components import find_component_roots, union_sets
from tilewright.llm.frames import assign_pair_tiles, materialize, rebatch_by_group
from tilewright.llm.vectors import (
    deterministic_dot_products,
    is_valid_vector,
    to_matrix,
)
from tilewright.operators.groups import with_group_summary
from tilewright.operators.joins import enrich
from tilewright.operators.ordering import number_rows

MIN_COSINE = 0.98
_FILTERS_PER_VECTOR = 48
_MIN_CODEWORDS, _MAX_CODEWORDS = 32, 1024
# Shorter vectors are rotated into this many dimensions, where equally weighted blocks cover the sphere well.
_MIN_COORDINATES = 64
_MEAN_PASSES = 2
_TRIAL_PAIRS = 1024
_VECTORS_PER_BATCH = 1024


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the inner-product threshold of the cap that covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 4001)
    areas = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(np.interp(area_fraction, areas / areas[-1], heights))


@dataclass(frozen=True)
class ProductCode:
    """A random product code that defines a set of spherical-cap filters.

    Filter id ``sum(c[b] * n_codewords ** (n_blocks - 1 - b))`` consists of the codewords ``books[b, c[b]]``.
    A vector whose best score is below ``height + slack`` also matches the filters within ``slack`` of that score,
    because a nearby vector's best filter is likely among them.
    """

    rotation: np.ndarray
    books: np.ndarray
    height: float
    slack: float

    @classmethod
    def draw(
        cls, dimension: int, n_filters: int, min_cosine: float, rng: np.random.Generator
    ) -> "ProductCode":
        """Sample a random code with at least ``n_filters`` unit directions."""
        n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
        n_codewords = max(_MIN_CODEWORDS, math.ceil(n_filters ** (1 / n_blocks)))
        block_dim = math.ceil(max(dimension, _MIN_COORDINATES) / n_blocks)
        rotation = np.linalg.qr(rng.normal(size=(n_blocks * block_dim, dimension))).Q.T
        codebooks = _l2_normalize(
            rng.normal(size=(n_blocks, n_codewords, block_dim))
        ) / math.sqrt(n_blocks)
        height = _cap_height(n_blocks * block_dim, _MEAN_PASSES / n_codewords**n_blocks)
        return cls(
            rotation,
            codebooks,
            height,
            math.sqrt((1 - min_cosine**2) / (n_blocks * block_dim)) + 1e-9,
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode all matching (row, filter) pairs, pruning codeword prefixes that cannot reach the threshold."""
        blocks = np.split(unit_vectors @ self.rotation, len(self.books), axis=1)
        scores = [block @ codebook.T for block, codebook in zip(blocks, self.books)]
        max_scores = [score.max(axis=1) for score in scores]
        # How far a filter may score below the vector's best filter and still match.
        margin = np.maximum(sum(max_scores) - self.height, self.slack)
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        for score, max_score in zip(scores, max_scores):
            gaps = max_score[rows, None] - score[rows]
            idx, codeword = np.nonzero(gaps <= margin[:, None])
            rows = rows[idx]
            filters = filters[idx] * score.shape[1] + codeword
            margin = margin[idx] - gaps[idx, codeword]
        return rows, filters


def sample_product_codes(
    dimension: int, n_filters: int, min_cosine: float, miss_rate: float, seed: int
) -> list[ProductCode]:
    """Sample enough codes that a pair at ``min_cosine`` is missed by all with probability about ``miss_rate``."""
    rng = np.random.default_rng([seed, dimension])
    trial_code = ProductCode.draw(
        max(dimension, _MIN_COORDINATES), n_filters, min_cosine, rng
    )
    a, noise = _l2_normalize(
        rng.normal(size=(2, _TRIAL_PAIRS, len(trial_code.rotation)))
    )
    b = min_cosine * a + math.sqrt(1 - min_cosine**2) * _l2_normalize(
        noise - a * deterministic_dot_products(a, noise)[:, None]
    )
    collisions = np.intersect1d(
        *(
            filters * _TRIAL_PAIRS + rows
            for rows, filters in map(trial_code.decode, (a, b))
        )
    )
    miss_rate_per_code = 1 - (len(np.unique(collisions % _TRIAL_PAIRS)) + 1) / (
        _TRIAL_PAIRS + 2
    )
    n_codes = math.ceil(math.log(miss_rate, miss_rate_per_code))
    return [
        ProductCode.draw(dimension, n_filters, min_cosine, rng) for _ in range(n_codes)
    ]


def _assign_filters(
    batches: Iterator[pa.RecordBatch], **code_parameters
) -> Iterator[pa.RecordBatch]:
    # Every task samples identical codes from the shared seed.
    codes_by_dim: dict[int, list[ProductCode]] = {}
    for batch in split_batches(batches, _VECTORS_PER_BATCH):
        dimensions = list_lengths(batch["vector"])
        for dimension in np.unique(dimensions).tolist():
            dim_batch = batch.filter(dimensions == dimension)
            unit_vectors = _l2_normalize(to_matrix(dim_batch["vector"], dimension))
            if dimension not in codes_by_dim:
                codes_by_dim[dimension] = sample_product_codes(
                    dimension, **code_parameters
                )
            for code_idx, code in enumerate(codes_by_dim[dimension]):
                rows, filters = code.decode(unit_vectors)
                filter_ids = mix64(
                    filters * len(codes_by_dim[dimension]) + code_idx
                ).view(np.int64)
                yield dim_batch.select(["scope", "node"]).take(rows).append_column(
                    "filter", pa.array(filter_ids)
                )


def _similar_pair_mask(
    vectors: np.ndarray, is_second: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of a tile's pairs with cosine at least ``min_cosine``, marking each unordered pair once."""
    unit_vectors = _l2_normalize(vectors)
    is_candidate = (
        is_second[:, None] < is_second
        if is_second.any()
        else ~np.tri(len(unit_vectors), dtype=bool)
    )
    cosines = np.where(is_candidate, unit_vectors @ unit_vectors.T, -np.inf)
    a, b = np.nonzero(np.abs(cosines - min_cosine) < 1e-12)
    if len(a):
        # Scaling by a power of two prevents overflow without affecting rounding.
        a_scaled, b_scaled = (
            np.ldexp(v, -np.frexp(np.abs(v).max(axis=1))[1][:, None])
            for v in (vectors[a], vectors[b])
        )
        norms = np.sqrt(deterministic_dot_products(a_scaled, a_scaled)) * np.sqrt(
            deterministic_dot_products(b_scaled, b_scaled)
        )
        cosines[a, b] = deterministic_dot_products(a_scaled, b_scaled) / norms
    return cosines >= min_cosine


def _share_earlier_filter(filters: pa.Array, current_filter: int) -> np.ndarray:
    filter_ids = filters.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(filters)), list_lengths(filters))
    earlier_filters, columns = np.unique(
        filter_ids[filter_ids < current_filter], return_inverse=True
    )
    incidence = np.zeros((len(filters), len(earlier_filters)), np.float32)
    incidence[row_indices[filter_ids < current_filter], columns] = 1
    return incidence @ incidence.T > 0


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each tile and matched node, yield its number of matching rows in the tile and its local component ``root``.

    Each pair is counted once, under the smallest filter id it shares. The pairs themselves are never emitted.
    """
    keys = ["scope", "filter", "tile"]
    for batch in rebatch_by_group(batches, keys):
        nodes, copies, filters = (
            batch[name].to_numpy() for name in ("node", "copies", "filter")
        )
        values = batch["vector"].flatten().to_numpy().astype(np.float64)
        offsets = lengths_to_offsets(list_lengths(batch["vector"]))
        is_second = batch["second"].to_numpy(zero_copy_only=False)
        results = []
        for lo, hi in pairwise(
            find_run_boundaries(*(batch[key].to_numpy() for key in keys)).tolist()
        ):
            adjacency = _similar_pair_mask(
                values[offsets[lo] : offsets[hi]].reshape(hi - lo, -1),
                is_second[lo:hi],
                min_cosine,
            )
            if adjacency.any():
                adjacency &= ~_share_earlier_filter(
                    batch["filters"][lo:hi], filters[lo]
                )
                degrees = (adjacency | adjacency.T) @ copies[lo:hi]
                roots = union_sets(np.arange(hi - lo), *np.nonzero(adjacency))
                results.append(
                    np.stack([nodes[lo:hi], nodes[lo + roots], degrees])[:, degrees > 0]
                )
        if results:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["node", "root", "n_links"]
            )


def _build_similarity_edges(
    nodes: DataFrame, min_cosine: float, miss_rate: float, tile_rows: int, seed: int
) -> DataFrame:
    (max_scope_size,) = nodes.groupBy("scope").count().agg(F.max("count")).first()
    n_filters = _FILTERS_PER_VECTOR * (max_scope_size or 1)
    assign_filters = partial(
        _assign_filters,
        n_filters=n_filters,
        min_cosine=min_cosine,
        miss_rate=miss_rate,
        seed=seed,
    )
    vectors = nodes.select("scope", "node", "vector")
    filter_matches = materialize(
        vectors.mapInArrow(assign_filters, "scope bigint, node bigint, filter bigint")
    )
    # Most filters match only one vector. Drop them while the rows are still narrow, before joining the vectors back.
    assignments = assign_pair_tiles(
        filter_matches, ["scope", "filter"], "node", tile_rows
    )
    tiles_by_node = assignments.groupBy("node").agg(
        F.collect_list(F.struct("filter", "tile", "second")).alias("seats")
    )
    with_vectors = tiles_by_node.withColumn(
        "filters", F.expr("array_distinct(seats.filter)")
    ).join(nodes, "node")
    exploded = with_vectors.selectExpr(
        "scope", "inline(seats)", "node", "copies", "vector", "filters"
    )
    sorted_tiles = exploded.repartition("scope", "filter", "tile").sortWithinPartitions(
        "scope", "filter", "tile", "node"
    )
    verify = partial(_verify_candidate_pairs, min_cosine=min_cosine)
    return materialize(
        sorted_tiles.mapInArrow(verify, "node bigint, root bigint, n_links bigint")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = 1e-6,
    tile_rows: int = 768,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding, label)`` row.

    Rows match if their labels are equal and their cosine similarity is at least ``min_cosine``. There are no false
    positives. A pair at the threshold is missed with probability about ``miss_rate``, and closer pairs less often.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``vec_id``.

    A row has no matches if its label is null, or its vector is null, zero or has a null or non-finite element.
    Vectors of different lengths never match. Duplicate rows match each other. A row with a null id is matched normally
    but is never kept. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("the least cosine must lie strictly between 0 and 1")
    # Deduplicate identical vectors with the same label into one node, keyed by a 128-bit hash.
    digest = F.struct(
        F.xxhash64("label", "embedding").alias("a"),
        F.xxhash64("embedding", "label").alias("b"),
    )
    is_eligible = F.col("label").isNotNull() & is_valid_vector("embedding")
    scope = F.xxhash64("label", F.size("embedding"))
    hashed = vectors.select(
        "vec_id",
        F.when(is_eligible, digest).alias("digest"),
        scope.alias("scope"),
        "embedding",
    )
    vector_counts = (
        hashed.dropna(subset="digest")
        .groupBy("digest", "scope", F.col("embedding").alias("vector"))
        .count()
    )
    nodes = materialize(
        number_rows(
            vector_counts.withColumnRenamed("count", "copies"), ["digest"], "node"
        )
    )

    edges = _build_similarity_edges(nodes, min_cosine, miss_rate, tile_rows, seed)
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = find_component_roots(edges.selectExpr("node AS a", "root AS b"))
    node_stats = nodes.join(degrees.join(roots, "node"), "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(root, node) AS root",
    )
    enriched = materialize(
        enrich(
            hashed.select("vec_id", "digest"),
            node_stats.filter("n_links > 0"),
            ["digest"],
        ).drop("digest")
    )
    component_id = F.min("vec_id").alias("component_id")
    matched = with_group_summary(
        enriched.filter("root IS NOT NULL"),
        ["root"],
        component_id,
        spread_by=["vec_id"],
    )
    unmatched = enriched.filter("root IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return unmatched.unionByName(matched.drop("root")).withColumn(
        "kept", F.expr("(vec_id = component_id) IS TRUE")
    )
