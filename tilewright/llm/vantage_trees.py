"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

The top levels of each tree shard the fingerprints: a node routes a fingerprint to its inner or outer child based on the
distance to the node's vantage point, or to both if it lies on the boundary. The triangle inequality guarantees that
every close pair shares a shard. Each task builds and searches the rest of the tree for its shard.

Distances between 64-bit values concentrate around 32, so a boundary as wide as the full radius would replicate over a
third of the fingerprints at every level. The top levels therefore measure distance on a slice of the bits, with one
tree per slice. With more than radius / 2 slices, a close pair differs by at most one bit on some slice, so the boundary
only needs to be one bit wide.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewright.llm.components import union_sets
from tilewright.llm.frames import assign_pair_tiles

SHARD_ROWS = 8192
_LEAF_ROWS = 96
_MAX_RADIUS = 31

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _build_bit_masks(radius: int) -> list[int]:
    """Return disjoint bit masks as signed integers. Each has an even bit count so its median distance is an integer."""
    n_trees = radius // 2 + 1
    masks = [
        sum(3 << 2 * bit_pair for bit_pair in range(tree, 32, n_trees))
        for tree in range(n_trees)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_tree_depth(n_fingerprints: int, n_trees: int, shard_rows: int) -> int:
    """Return the depth at which uniformly distributed fingerprints fill each shard to about half capacity."""
    slice_bits = 2 * (32 // n_trees)
    child_fraction = (1 + math.comb(slice_bits, slice_bits // 2) / 2**slice_bits) / 2
    levels = math.log(max(1, 2 * n_fingerprints / shard_rows), 1 / child_fraction)
    # Cap the depth because the slice width limits how many shards can be distinguished.
    return min(math.ceil(levels), 3 * slice_bits // 2, 56)


def _assign_shards(fingerprints: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """Return ``(shard, fingerprint)`` rows. Vantage points are hashes of node IDs, so the trees need no storage."""
    masks = _build_bit_masks(radius)
    roots_sql = ", ".join(
        f"struct({len(masks) + tree}L AS shard, {mask}L AS mask)"
        for tree, mask in enumerate(masks)
    )
    nodes = fingerprints.selectExpr("fingerprint", f"inline(array({roots_sql}))")
    # The median distance from a random vantage point is half the number of bits in the mask.
    margin_sql = (
        "2 * bit_count((fingerprint ^ xxhash64(shard)) & mask) - bit_count(mask)"
    )
    children_sql = f"explode(sequence(2 * shard + int({margin_sql} > 0), 2 * shard + int({margin_sql} >= 0))) AS shard"
    for _ in range(_compute_tree_depth(fingerprints.count(), len(masks), shard_rows)):
        nodes = nodes.selectExpr("fingerprint", "mask", children_sql)
    return nodes.select("shard", "fingerprint")


def search(
    values: np.ndarray, points: np.ndarray, queries: np.ndarray, radius: int
) -> Pairs:
    """Yield index pairs ``query < point`` whose ``values`` are within ``radius`` of each other, one batch per leaf.

    Points are split at their median distance from a vantage point. A query descends into a half only if its own
    distance from the vantage point is within ``radius`` of that half's distance range.
    """
    if not len(queries):
        return
    if len(points) <= _LEAF_ROWS:
        matches = np.flatnonzero(
            np.bitwise_count(values[points, None] ^ values[queries]) <= radius
        )
        point = points[matches // len(queries)]
        query = queries[matches % len(queries)]
        yield query[query < point], point[query < point]
        return
    vantage_point = values[points[-1]]
    distances = np.bitwise_count(values[points] ^ vantage_point).astype(np.int16)
    query_distances = np.bitwise_count(values[queries] ^ vantage_point)
    for half in np.array_split(np.argsort(distances, kind="stable"), 2):
        may_match = (query_distances >= distances[half[0]] - radius) & (
            query_distances <= distances[half[-1]] + radius
        )
        yield from search(values, points[half], queries[may_match], radius)


def _search_tile(tile: pa.Table, radius: int) -> tuple[np.ndarray, Pairs]:
    tile = tile.sort_by([("second", "ascending"), ("fingerprint", "ascending")])
    values = tile["fingerprint"].to_numpy()
    is_second = tile["second"].to_numpy()
    queries = np.flatnonzero(~is_second)
    return values, search(
        values.view(np.uint64),
        np.flatnonzero(is_second) if is_second.any() else queries,
        queries,
        radius,
    )


def _find_tile_pairs(tile: pa.Table, radius: int) -> pa.Table:
    values, pairs = _search_tile(tile, radius)
    a, b = values[
        np.concatenate([np.empty((2, 0), np.int64), *map(np.stack, pairs)], axis=1)
    ]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _find_tile_spanning_edges(tile: pa.Table, radius: int) -> pa.Table:
    values, pairs = _search_tile(tile, radius)
    roots = np.arange(len(values))
    for a, b in pairs:
        roots = union_sets(roots, a, b)
    is_non_root = roots != np.arange(len(values))
    return pa.table({"a": values[roots[is_non_root]], "b": values[is_non_root]})


def _apply_per_tile(
    fingerprints: DataFrame,
    radius: int,
    shard_rows: int,
    tile_fn: Callable[[pa.Table, int], pa.Table],
) -> DataFrame:
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"the bit distance must be between 0 and {_MAX_RADIUS}")
    tiles = assign_pair_tiles(
        _assign_shards(fingerprints, radius, shard_rows),
        ["shard"],
        "fingerprint",
        shard_rows,
    )
    return tiles.groupBy("shard", "tile").applyInArrow(
        lambda tile: tile_fn(tile, radius), "a bigint, b bigint"
    )


def find_close_pairs(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return every pair ``a < b`` of the distinct ``fingerprint`` values that differ in at most ``radius`` bits."""
    return _apply_per_tile(
        fingerprints, radius, shard_rows, _find_tile_pairs
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as ``find_close_pairs``.

    Each tile of a shard emits a spanning forest, so it produces fewer edges than it has fingerprints.
    """
    return _apply_per_tile(fingerprints, radius, shard_rows, _find_tile_spanning_edges)
