"""Deterministic weighted finite-state transducers that emit one symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with a target state, an output symbol and a multiplicative weight."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state id and input symbol. State 0 is the start state."""

    arcs: tuple[dict[Hashable, Arc], ...]

    @classmethod
    def compile(
        cls,
        transition: Callable[[Hashable, Hashable], Arc],
        start: Hashable,
        alphabet: Iterable,
    ) -> "Transducer":
        """Compile a transition function into a table of the states reachable from ``start``."""
        symbols = list(alphabet)
        states = [start]
        state_ids = {start: 0}
        arcs = []
        for state in states:
            outgoing = {symbol: transition(state, symbol) for symbol in symbols}
            for arc in outgoing.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in outgoing.items()
                }
            )
        return cls(tuple(arcs))

    @property
    def outputs(self) -> list[Hashable]:
        """The output alphabet."""
        return list(
            dict.fromkeys(
                arc.output for outgoing in self.arcs for arc in outgoing.values()
            )
        )

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Hashable) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.compile(transition, (0, 0), self.arcs[0])
