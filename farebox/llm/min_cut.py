"""Binary labelling of graph nodes by minimum s-t cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest True labels.

    A positive score is a node's capacity from the source, i.e. the cost of labelling it False. A
    negative score gives its capacity to the sink, i.e. the cost of labelling it True. An edge
    (u, v, capacity) costs its capacity if the two labels differ. Flow is pushed along shortest
    augmenting paths until none remain, and nodes still reachable from the source in the residual
    graph are labelled True.
    """
    excess = list(unary_scores)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        parents = {node: None for node, amount in enumerate(excess) if amount > 0}
        queue, sinks = list(parents), []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (sinks if excess[neighbour] < 0 else queue).append(neighbour)
        if not sinks:
            return [node in parents for node in range(len(excess))]
        for sink in sinks:
            path, source = [], sink
            while parents[source] is not None:
                path.append((parents[source], source))
                source = parents[source]
            flow = min(
                excess[source], -excess[sink], *(residual[a][b] for a, b in path)
            )
            excess[source] -= flow
            excess[sink] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
