"""Allocate token quotas to sources and fill them using a min-cost flow.

The network has one node per membership pattern and per source, rather than per document. Tokens
enter at a pattern, with a unit cost that increases with the pattern's usage, and can flow to any
of its sources. Each source's outflow is capped at its quota.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

Source = str | None
MembershipPattern = tuple[Source, ...]

# Number of times a pattern's per-token cost increases within each pass.
COST_STEPS_PER_PASS = 8
# Competing sources whose quotas cannot all be met end up within about one step of each other.
_QUOTA_STEPS = 32


def allocate_capped_targets(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            total * positive_weights[source] / remaining_weight, Fraction(caps[source])
        )
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def route_tokens(
    pattern_sizes: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_passes: int,
) -> dict[MembershipPattern, Counter[Source]]:
    """Return the token count routed from each pattern to each source in a min-cost maximum flow.

    Only arcs into the patterns have a cost, so the successive shortest path algorithm reduces to
    raising their capacities in steps, cheapest first, and maximising the flow after each step. This
    fixes each pattern's supply. A second phase redistributes that supply at the same cost, raising
    the quotas in steps so that sources competing for too few tokens share the shortfall.
    """
    patterns_by_source = defaultdict(list)
    for pattern in pattern_sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    capacities = {pattern: size * max_passes for pattern, size in pattern_sizes.items()}
    min_cost_network = _FlowNetwork(
        {pattern: pattern for pattern in pattern_sizes}, quotas
    )
    pattern_supplies = min_cost_network.fill(
        capacities, max_passes * COST_STEPS_PER_PASS
    )
    fair_share_network = _FlowNetwork(patterns_by_source, pattern_supplies)
    fair_share_network.fill(
        {source: quotas[source] for source in patterns_by_source}, _QUOTA_STEPS
    )
    return {pattern: fair_share_network.received[pattern] for pattern in pattern_sizes}


class _FlowNetwork:
    """A bipartite flow network with uncapacitated arcs from senders to capacity-limited receivers."""

    def __init__(
        self,
        arcs: Mapping[Hashable, Sequence[Hashable]],
        capacities: Mapping[Hashable, int],
    ):
        self.received: dict[Hashable, Counter] = defaultdict(Counter)
        self._arcs, self._room = arcs, dict(capacities)
        self._maybe_open = {
            sender: deque(receivers) for sender, receivers in arcs.items()
        }
        self._stuck: set[Hashable] = set()

    def fill(
        self, supplies: Mapping[Hashable, int], num_steps: int
    ) -> dict[Hashable, int]:
        """Release supplies in equal steps, maximising flow at each; return the total per sender."""
        sent = dict.fromkeys(supplies, 0)
        for step in range(1, num_steps + 1):
            for sender, supply in supplies.items():
                released = supply * step // num_steps
                while sent[sender] < released and sender not in self._stuck:
                    sent[sender] += self._augment(sender, released - sent[sender])
        return sent

    def _augment(self, start: Hashable, amount: int) -> int:
        """Push flow along a shortest augmenting path, rerouting other senders' flow as needed."""
        paths = {start: []}
        queue = deque([start])
        visited = set()
        while queue:
            sender = queue.popleft()
            receivers = self._maybe_open[sender]
            while receivers and not self._room[receivers[0]]:
                receivers.popleft()
            if receivers:
                return self._send(paths[sender], sender, receivers[0], amount)
            for receiver in (
                node for node in self._arcs[sender] if node not in visited
            ):
                visited.add(receiver)
                for displaced in self.received[receiver]:
                    if displaced not in paths and displaced not in self._stuck:
                        paths[displaced] = [
                            *paths[sender],
                            (sender, receiver, displaced),
                        ]
                        queue.append(displaced)
        self._stuck.update(paths)
        return 0

    def _send(
        self,
        path: list[tuple],
        last_sender: Hashable,
        last_receiver: Hashable,
        amount: int,
    ) -> int:
        residual_capacities = (
            self.received[receiver][displaced] for _, receiver, displaced in path
        )
        amount = min(amount, self._room[last_receiver], *residual_capacities)
        for sender, receiver, displaced in path:
            flows = self.received[receiver]
            flows.update({sender: amount, displaced: -amount})
            if not flows[displaced]:
                del flows[displaced]
        self.received[last_receiver][last_sender] += amount
        self._room[last_receiver] -= amount
        return amount
