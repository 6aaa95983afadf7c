"""Minimum-cost binary labelling of graph nodes, solved as a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Label each node true or false to minimize the sum of node costs and cut edge capacities.

    A positive gain is the cost of labelling the node false (its capacity from the source). The
    magnitude of a negative gain is the cost of labelling it true (its capacity to the sink). An
    edge `(node, node, capacity)` is cut if its endpoints have different labels. Ties go to the
    labelling with the fewest true nodes.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        parents = _shortest_paths(excess, residual)
        sinks = [node for node in parents if excess[node] < 0]
        if not sinks:
            return [node in parents for node in range(len(gains))]
        for sink in sinks:
            _augment(sink, parents, excess, residual)


def _shortest_paths(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int | None]:
    """Return the BFS parent of each node reachable from the source, without expanding sinks."""
    queue = [node for node, capacity in enumerate(excess) if capacity > 0]
    parents = dict.fromkeys(queue)
    for node in queue:
        if excess[node] < 0:
            continue
        for neighbour, capacity in residual[node].items():
            if capacity > 0 and neighbour not in parents:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents


def _augment(
    sink: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push the bottleneck flow along the augmenting path to a node connected to the sink."""
    path, node = [], sink
    while parents[node] is not None:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[node], -excess[sink], *(residual[tail][head] for tail, head in path)
    )
    excess[node] -= flow
    excess[sink] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
