"""Compute source quotas and fill them from shared document pools using minimum-cost flow.

The network has one node per source and one per membership pattern, so its size is independent of
the number of documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

# Each epoch over a pool is divided into this many steps of increasing cost.
_STEPS_PER_EPOCH = 8


def compute_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, int], budget: Fraction
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit."""
    targets = dict.fromkeys(weights, Fraction(0))
    active_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        targets[source] = min(
            Fraction(limits[source]), budget * active_weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, Counter]:
    """Return the number of tokens allocated from each pattern's pool to each of its sources.

    A pool supplies at most ``max_repeats`` times its size, and each additional step of capacity
    costs more than the last. Only these steps have a cost, so the shortest augmenting paths are
    exactly those through the cheapest step with residual capacity. Adding the steps in order and
    augmenting until no path remains therefore yields a minimum-cost maximum flow for any convex
    repetition cost.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(1, max_repeats * _STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            network.spare[pattern] = (
                size * step // _STEPS_PER_EPOCH - network.flow[pattern].total()
            )
        network.saturate()
    return {pattern: +allocation for pattern, allocation in network.flow.items()}


class _FlowNetwork:
    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pattern: Counter() for pattern in sizes}
        self.spare = dict.fromkeys(sizes, 0)
        self.unmet = dict(quotas)
        self.pools = defaultdict(list)
        # Try pools shared by fewer sources first to reduce rerouting.
        for pattern in sorted(sizes, key=len):
            for source in pattern:
                self.pools[source].append(pattern)

    def saturate(self) -> None:
        for source in self.unmet:
            for pattern in self.pools[source]:
                self._push([(source, pattern)])
        exhausted = set()
        for source in self.unmet:
            while self.unmet[source] and (
                path := self._path_to_spare(source, exhausted)
            ):
                self._push(path)

    def _push(self, path: list[tuple[Source, Pattern]]) -> None:
        """Augment along ``path``: each source takes over flow in its pool from the next source."""
        reverse_edges = [
            (source, pattern) for (_, pattern), (source, _) in zip(path, path[1:])
        ]
        first_source, last_pool = path[0][0], path[-1][1]
        reverse_capacities = (
            self.flow[pattern][source] for source, pattern in reverse_edges
        )
        bottleneck = min(
            self.unmet[first_source], self.spare[last_pool], *reverse_capacities
        )
        self.unmet[first_source] -= bottleneck
        self.spare[last_pool] -= bottleneck
        for source, pattern in path:
            self.flow[pattern][source] += bottleneck
        for source, pattern in reverse_edges:
            self.flow[pattern][source] -= bottleneck

    def _path_to_spare(
        self, start: Source, exhausted: set
    ) -> list[tuple[Source, Pattern]]:
        """Find an augmenting path by BFS. If none exists, add visited sources to ``exhausted``."""
        queue, visited = deque([(start, [])]), {start}
        while queue:
            source, path = queue.popleft()
            if source in exhausted:
                continue
            for pattern in self.pools[source]:
                extended_path = [*path, (source, pattern)]
                if self.spare[pattern]:
                    return extended_path
                for neighbor, amount in self.flow[pattern].items():
                    if amount and neighbor not in visited:
                        visited.add(neighbor)
                        queue.append((neighbor, extended_path))
        exhausted |= visited
        return []
