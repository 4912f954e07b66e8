"""Connected components over edges between 64-bit ids, used by the near-duplicate operators."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import mix64
from tilewright.llm.frames import materialize
from tilewright.operators.joins import enrich

EDGES_PER_TASK = 250_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``a[i]`` and ``b[i]`` with a vectorized union-find.

    Both ``roots`` and the returned array map each index to the smallest index in its set.
    """
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the lowest pseudo-random priority in its local component."""
    if edges := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        endpoints = np.concatenate(edges, axis=1).ravel()
        hashes = mix64(mix64(endpoints) + np.uint64(level)).view(np.int64)
        priorities, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = union_sets(np.arange(len(first_idx)), *np.split(inverse, 2))
        yield pa.record_batch(
            {
                "node": endpoints[first_idx],
                "root": endpoints[first_idx[roots]],
                "priority": priorities[roots],
            }
        )


def find_component_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to the ``root`` node that represents its connected component.

    Each task contracts about ``links_per_task`` edges locally. The edges remaining between the local components form
    a graph that is smaller by a constant factor on average, and is solved recursively.
    """
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    find_roots = partial(_find_local_roots, level=level)
    local_roots = edges.repartition(n_partitions).mapInArrow(
        find_roots, "node bigint, root bigint, priority bigint"
    )
    if n_partitions == 1:
        return materialize(local_roots.drop("priority"))
    parents = materialize(
        local_roots.groupBy("node").agg(F.min_by("root", "priority").alias("root"))
    )
    for endpoint in ("a", "b"):
        edges = enrich(edges, parents.toDF(endpoint, f"{endpoint}_root"), [endpoint])
    roots = find_component_roots(
        edges.selectExpr("a_root AS a", "b_root AS b"), links_per_task, level + 1
    )
    return materialize(
        enrich(parents, roots.toDF("root", "top"), ["root"]).selectExpr(
            "node", "coalesce(top, root) AS root"
        )
    )
