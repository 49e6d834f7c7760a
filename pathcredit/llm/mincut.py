"""Label the nodes of a small graph by a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of source-side nodes for the minimum cut with the smallest source side.

    A positive terminal capacity is an edge from the source to that node, and a negative one is an
    edge from the node to the sink. ``edges`` are undirected (node, node, capacity) tuples.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Nodes reachable from the source that cannot reach the sink; later flow never enters them.
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            end, parents = _find_augmenting_path(start, excess, residual, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual capacity to the sink (or None) and the BFS tree."""
    parents, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return node, parents
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    return None, parents
