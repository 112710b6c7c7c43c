"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed over accepted paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """Stores each state's arcs by input symbol and its final weight. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    final: list[float]

    @classmethod
    def from_rule(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer by applying ``transition`` to every state reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def get_or_assign_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        while len(arcs) < len(states):
            outgoing = (
                (symbol, transition(states[len(arcs)], symbol)) for symbol in alphabet
            )
            arcs.append(
                {
                    input_symbol: [
                        (get_or_assign_id(next_state), *rest)
                        for next_state, *rest in symbol_arcs
                    ]
                    for input_symbol, symbol_arcs in outgoing
                }
            )
        return cls(arcs, [final(state) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for left_state, intermediate_symbol, left_weight in self.arcs[state[0]][
                symbol
            ]:
                for right_state, output_symbol, right_weight in other.arcs[state[1]][
                    intermediate_symbol
                ]:
                    yield (
                        left_state,
                        right_state,
                    ), output_symbol, left_weight * right_weight

        def final(state: tuple[int, int]) -> float:
            return self.final[state[0]] * other.final[state[1]]

        return self.from_rule(list(self.arcs[0]), (0, 0), transition, final)

    def weight(self, lattice: Iterable[Sequence[tuple[str, float]]]) -> float:
        """Return the total weight of an input with one or more weighted symbols per position."""
        state_weights = {0: 1.0}
        for alternatives in lattice:
            previous_weights, state_weights = state_weights, defaultdict(float)
            for state, total in previous_weights.items():
                for symbol, symbol_weight in alternatives:
                    for next_state, _, arc_weight in self.arcs[state][symbol]:
                        state_weights[next_state] += total * symbol_weight * arc_weight
        return sum(total * self.final[state] for state, total in state_weights.items())
