"""Exact graph algorithms on a ``(node, link)`` membership table, where nodes that share a link are neighbours.

Neighbour pairs are never materialised, so a link with a million nodes takes only a million rows. In each iteration,
tasks first solve the problem locally on their own edges, as in a partial aggregation, and Spark merges the results.
Long chains therefore converge in a few iterations, and no task has to hold an entire component.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.operators.groups import first_per_key, with_group_summary
from tilewright.operators.joins import enrich, join_on
from tilewright.session import register_pickle_by_value
from tilewright.sources.scratch import checkpoint, tabulate

register_pickle_by_value(__name__)

# Limits task memory: a chunk holds half a million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 50
_UNREACHED = np.iinfo(np.int64).max


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK))


def _find_local_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the lowest-priority node in its local connected component."""
    for edges in _chunk_batches(batches):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[node_indices] = np.concatenate(
            [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
        )
        priority_order = np.argsort(priority)
        a, b = np.split(np.argsort(priority_order)[node_indices], 2)
        root = np.arange(len(priority))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(priority_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(root),
                "priority": priority[priority_order][root],
            }
        )


def _find_roots(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Map each node in the edges ``(a, b)`` to the ``root`` of its connected component.

    Nodes are merged into nearby nodes by pseudo-random priority, which shrinks any graph by a constant factor on
    average (randomised contraction; Bögeholz, Brand and Todor, 2020). The contracted graph is solved recursively.
    """
    with_priorities = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({depth}, a) AS a_priority",
        f"xxhash64({depth}, b) AS b_priority",
    )
    local_parents = with_priorities.mapInArrow(
        _find_local_parents, "node string, root string, priority bigint"
    )
    parents = tabulate(
        first_per_key(local_parents, ["node"], ["priority", "root"]).drop("priority")
    )
    for endpoint in ("a", "b"):
        edges = enrich(edges, parents.toDF(endpoint, f"{endpoint}_root"), [endpoint])
    cross_edges = edges.filter("a_root <> b_root").selectExpr(
        "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
    )
    contracted = checkpoint(cross_edges.distinct())
    if contracted.isEmpty():
        return parents
    contracted_roots = _find_roots(contracted, depth + 1).toDF("root", "top")
    return tabulate(
        enrich(parents, contracted_roots, ["root"]).selectExpr(
            "node", "coalesce(top, root) AS root"
        )
    )


def _assign_component_ids(memberships: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node with at least one neighbour."""
    hub_aggs = F.expr("min(node) AS hub"), F.expr("count(*) AS n")
    star_edges = with_group_summary(
        memberships.filter("link IS NOT NULL"),
        ["link"],
        *hub_aggs,
        spread_by=["node"],
        having="n > 1",
    )
    return _find_roots(
        checkpoint(star_edges.filter("node <> hub").selectExpr("node AS a", "hub AS b"))
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` (identified by its smallest node) and the component ``size``.

    A row with a null link adds its node to the graph without creating any edges.
    """
    memberships = checkpoint(memberships.select("node", "link").distinct())
    nodes = join_on(
        memberships.select("node").distinct(),
        _assign_component_ids(memberships),
        ["node"],
    )
    node_roots = nodes.selectExpr("node", "coalesce(root, node) AS root")
    component_aggs = F.expr("min(node) AS component"), F.expr("count(*) AS size")
    return with_group_summary(
        node_roots, ["root"], *component_aggs, spread_by=["node"]
    ).drop("root")


def _relax_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate known ``(hops, source)`` labels within each chunk of edges and yield vertices whose path improved."""
    for edges in _chunk_batches(batches):
        endpoints, hops, sources = (
            pa.concat_arrays(edges[f"a{suffix}"].chunks + edges[f"b{suffix}"].chunks)
            for suffix in ("", "_hops", "_source")
        )
        vertices = endpoints.dictionary_encode()
        source_ids = sources.unique().drop_null().sort()
        tails = vertices.indices.to_numpy()
        tail_order = np.argsort(tails)
        heads = np.roll(tails, len(edges))[tail_order]
        degrees = np.bincount(tails)
        edge_offsets = np.cumsum(degrees) - degrees
        # Encode each path as a single integer cost that sorts by hop count, then by source.
        initial_costs = np.full(len(degrees), _UNREACHED)
        initial_costs[tails] = pc.add(
            pc.multiply(hops, len(source_ids)), pc.index_in(sources, source_ids)
        ).fill_null(_UNREACHED)
        costs = initial_costs.copy()
        frontier = np.flatnonzero(initial_costs != _UNREACHED)
        while len(frontier):
            fanout = degrees[frontier]
            neighbours = heads[
                np.repeat(edge_offsets[frontier] - np.cumsum(fanout) + fanout, fanout)
                + np.arange(fanout.sum())
            ]
            candidate_costs = np.repeat(costs[frontier] + len(source_ids), fanout)
            frontier = np.unique(neighbours[candidate_costs < costs[neighbours]])
            np.minimum.at(costs, neighbours, candidate_costs)
        if len(improved := np.flatnonzero(costs < initial_costs)):
            roots = (
                edges["root"]
                .combine_chunks()
                .take(tail_order[edge_offsets[improved]] % len(edges))
            )
            n_hops, source_indices = np.divmod(costs[improved], len(source_ids))
            columns = (
                vertices.dictionary.take(improved),
                n_hops,
                source_ids.take(source_indices),
                roots,
            )
            yield pa.record_batch(list(columns), ["vertex", "hops", "source", "root"])


def _propagate_shortest_paths(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend one-hop paths ``(vertex, hops, source)`` along the edges ``(a, b, root)`` until convergence.

    Sorting by component colocates a small component in one task and splits a large one evenly. A component is pruned as
    soon as an iteration improves none of its paths, and an edge is pruned once it has propagated a finalised path.
    """
    # Each iteration finalises the paths for at least one more hop.
    for finalised_hops in count(1):
        labelled_edges = edges
        for endpoint in ("a", "b"):
            labelled_edges = enrich(
                labelled_edges,
                paths.toDF(endpoint, f"{endpoint}_hops", f"{endpoint}_source"),
                [endpoint],
            )
        schema = "vertex string, hops bigint, source string, root string"
        improved_paths = checkpoint(
            labelled_edges.orderBy("root", "a", "b").mapInArrow(_relax_edges, schema)
        )
        if improved_paths.isEmpty():
            break
        paths = tabulate(
            first_per_key(
                paths.unionByName(improved_paths.drop("root")),
                ["vertex"],
                ["hops", "source"],
            )
        )
        active_edges = labelled_edges.filter(
            f"(least(a_hops, b_hops) <= {finalised_hops}) IS NOT TRUE"
        ).select("a", "b", "root")
        edges = checkpoint(
            enrich(
                active_edges,
                improved_paths.select("root").distinct(),
                ["root"],
                "inner",
            )
        )
    return paths


def find_nearest_source(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` in links for each ``node`` that is not in ``sources``.

    Ties are broken by the smallest source. Both columns are null if no source is reachable. Null links create no edges.
    """
    source_flags = sources.selectExpr("node", "true AS is_source").distinct()
    flagged = checkpoint(
        enrich(memberships.select("node", "link").distinct(), source_flags, ["node"])
    )
    non_sources = flagged.filter("is_source IS NULL").drop("is_source")

    # Build a bipartite graph of nodes (prefix 'n') and links (prefix 'l'), so traversing one link takes two hops.
    edges = enrich(
        non_sources.filter("link IS NOT NULL"),
        _assign_component_ids(non_sources),
        ["node"],
    ).selectExpr(
        "concat('n', node) AS a",
        "concat('l', link) AS b",
        "coalesce(root, node) AS root",
    )
    initial_paths = (
        flagged.filter("is_source AND link IS NOT NULL")
        .groupBy(F.expr("concat('l', link) AS vertex"))
        .agg(F.expr("1L AS hops"), F.expr("min(node) AS source"))
    )
    node_paths = _propagate_shortest_paths(
        checkpoint(edges), tabulate(initial_paths)
    ).filter("startswith(vertex, 'n')")
    nearest_sources = node_paths.selectExpr(
        "substr(vertex, 2) AS node", "source", "hops DIV 2 AS distance"
    )
    return non_sources.select("node").distinct().join(nearest_sources, "node", "left")
