"""Per-source targets for a data mix, and a min-cost flow solver to meet them.

The network has one node per membership pattern (the set of sources a document belongs to) and one node
per source. A pattern supplies words to any of its sources, and a source's capacity is its quota. The
only cost is repetition: the cost per word increases with how often its pattern has already been sampled.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None
Pattern = tuple[Source, ...]

# The convex repetition cost is piecewise linear, with this many segments per pass over a pattern.
STEPS_PER_PASS = 8


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, cap each source at ``max_repeats`` times its size and redistribute the excess."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    words_left = Fraction(total)
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            words_left * shares[source] / weight_left, max_repeats * sizes[source]
        )
        targets[source], words_left, weight_left = (
            float(target),
            words_left - target,
            weight_left - shares[source],
        )
    return targets


def _find_augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Counter],
    deficits: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find an augmenting path from ``start`` to a source with unmet quota, using breadth-first search.

    Each pattern after the first redirects flow away from the preceding source. A source with no augmenting
    path can never regain one, so a failed search adds all sources it visited to ``saturated``.
    """
    queue = deque([(start, [])])
    seen_sources = set()
    seen_patterns = {start}
    while queue:
        pattern, path_prefix = queue.popleft()
        for source in pattern:
            if source in seen_sources or source in saturated:
                continue
            seen_sources.add(source)
            path = [*path_prefix, (pattern, source)]
            if deficits[source]:
                return path
            suppliers = [
                supplier
                for supplier, flow in flows[source].items()
                if flow and supplier not in seen_patterns
            ]
            seen_patterns.update(suppliers)
            queue.extend((supplier, path) for supplier in suppliers)
    saturated.update(seen_sources)
    return []


def route_quotas(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[tuple[Pattern, Source], int]:
    """Return the word count per (pattern, source), filling the quotas as far as possible with minimal repetition.

    Uses successive shortest paths. A path's cost equals that of its first edge, so the shortest paths are found
    by exhausting one step of every pattern's supply before moving to the next step.
    """
    flows = {source: Counter() for source in quotas}
    deficits = dict(quotas)
    used = Counter()
    saturated = set()
    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            supply = size * step // STEPS_PER_PASS
            while used[pattern] < supply and (
                path := _find_augmenting_path(pattern, flows, deficits, saturated)
            ):
                reverse_edges = [
                    (supplier, source) for (_, source), (supplier, _) in pairwise(path)
                ]
                end_source = path[-1][1]
                bottleneck = min(
                    supply - used[pattern],
                    deficits[end_source],
                    *(flows[s][p] for p, s in reverse_edges),
                )
                for supplier, source in path:
                    flows[source][supplier] += bottleneck
                for supplier, source in reverse_edges:
                    flows[source][supplier] -= bottleneck
                used[pattern] += bottleneck
                deficits[end_source] -= bottleneck
    return {
        (pattern, source): flow
        for source in flows
        for pattern, flow in flows[source].items()
        if flow
    }
