"""Min-cost flow solver for filling the quotas of sources that share documents.

Operates on one row per source and per membership pattern, never on individual documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping

Source = Hashable
# The sources that a document belongs to.
Pattern = tuple[Source, ...]

# Number of times the repetition cost increases per epoch over a pattern's documents.
STEPS_PER_EPOCH = 16


def min_cost_flow(
    sizes: Mapping[Pattern, int], demands: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, Counter]:
    """Return the number of words each pattern allocates to each of its sources.

    Words flow from a pattern to its sources, and on to their demands. Each pattern has parallel
    incoming edges of increasing cost, each with a fraction of its size as capacity, which makes the
    repetition cost convex. Only these edges have a cost, so the shortest augmenting path always
    uses the cheapest one that can still reach an unmet demand. The result is the minimum-cost
    maximum flow subject to ``demands`` and ``max_epochs``.
    """
    unmet_demand = Counter(demands)
    flow = {pattern: Counter() for pattern in sizes}
    patterns_by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    active_patterns = list(sizes)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        next_active = []
        for pattern in active_patterns:
            residual = sizes[pattern] * step // STEPS_PER_EPOCH - flow[pattern].total()
            while residual and (
                path := _find_augmenting_path(
                    pattern, flow, patterns_by_source, unmet_demand
                )
            ):
                reverse_edges = [
                    (nxt, source) for (_, source), (nxt, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    residual,
                    unmet_demand[path[-1][1]],
                    *(flow[p][s] for p, s in reverse_edges),
                )
                for supplier, source in path:
                    flow[supplier][source] += bottleneck
                for supplier, source in reverse_edges:
                    flow[supplier][source] -= bottleneck
                unmet_demand[path[-1][1]] -= bottleneck
                residual -= bottleneck
            if not residual:
                next_active.append(pattern)
        active_patterns = next_active
    return flow


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Pattern, Counter],
    patterns_by_source: Mapping[Source, list[Pattern]],
    unmet_demand: Counter,
) -> list[tuple[Pattern, Source]]:
    """Find a path from ``start`` to a source with unmet demand, using breadth-first search.

    Each ``(pattern, source)`` edge replaces flow that the next edge's pattern sends to that source.
    """
    queue = deque([(start, [])])
    seen_patterns = {start}
    seen_sources = set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if unmet_demand[source] > 0:
                return [*path, (pattern, source)]
        for source in (source for source in pattern if source not in seen_sources):
            seen_sources.add(source)
            for neighbour in patterns_by_source[source]:
                if neighbour not in seen_patterns and flow[neighbour][source] > 0:
                    seen_patterns.add(neighbour)
                    queue.append((neighbour, [*path, (pattern, source)]))
    return []
