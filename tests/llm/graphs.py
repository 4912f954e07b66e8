"""Reference implementation of connected components using breadth-first search."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes reachable from it, including itself."""
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        if node not in components:
            visited, frontier = {node}, {node}
            while (
                frontier := set().union(*(neighbours[current] for current in frontier))
                - visited
            ):
                visited |= frontier
            components |= dict.fromkeys(visited, frozenset(visited))
    return components


def get_min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
