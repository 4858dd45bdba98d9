"""Probabilistic automaton inference from example strings using ALERGIA (Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END_SYMBOL = ""
SIGNIFICANCE = 0.001
PSEUDO_COUNT = 0.01


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state, with its outgoing symbol counts (including the end symbol) and transition targets."""

    counts: Counter[str] = field(default_factory=Counter)
    targets: dict[str, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.targets:
                state.targets[symbol] = _State()
            state = state.targets[symbol]
        state.counts[END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Return whether symbol frequencies agree within the Hoeffding bound for both states and all shared suffixes."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        diff = max(
            abs(left.counts[symbol] / n - right.counts[symbol] / m)
            for symbol in {*left.counts, *right.counts}
        )
        if diff > scale * (n**-0.5 + m**-0.5):
            return False
        stack += [
            (left.targets[symbol], child)
            for symbol, child in right.targets.items()
            if symbol in left.targets
        ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    """Merge a detached subtree's counts and transitions into the corresponding states reachable from `state`."""
    stack = [(state, subtree)]
    while stack:
        dest, source = stack.pop()
        dest.counts.update(source.counts)
        for symbol, child in source.targets.items():
            if dest.targets.setdefault(symbol, child) is not child:
                stack.append((dest.targets[symbol], child))


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with initial state 0. `steps[state][symbol]` is (log probability, next state)."""

    steps: list[dict[str, tuple[float, int]]]

    @classmethod
    def infer(
        cls, examples: Iterable[str], alphabet: str, significance: float = SIGNIFICANCE
    ) -> "Automaton":
        """Merge each prefix tree state, most frequent first, into the first compatible state retained so far.

        Unseen symbols get a self-loop with a small smoothed probability, so every string has a nonzero likelihood.
        With no examples, the symbol distribution is uniform.
        """
        states = {_build_prefix_tree(sorted(examples)): 0}
        while edges := [
            (state, s)
            for state in states
            for s, child in state.targets.items()
            if child not in states
        ]:
            parent, symbol = max(edges, key=lambda edge: edge[0].counts[edge[1]])
            subtree = parent.targets[symbol]
            merge_target = next(
                (
                    state
                    for state in states
                    if _are_compatible(state, subtree, significance)
                ),
                None,
            )
            if merge_target is None:
                states[subtree] = len(states)
            else:
                parent.targets[symbol] = merge_target
                _merge_subtree(merge_target, subtree)

        def get_transition(state: _State, symbol: str) -> tuple[float, int]:
            total = state.counts.total() + PSEUDO_COUNT * (len(alphabet) + 1)
            return (
                math.log((state.counts[symbol] + PSEUDO_COUNT) / total),
                states[state.targets.get(symbol, state)],
            )

        return cls(
            [
                {
                    symbol: get_transition(state, symbol)
                    for symbol in (*alphabet, END_SYMBOL)
                }
                for state in states
            ]
        )

    def log_likelihood(self, string: str) -> float:
        total, state = 0.0, 0
        for symbol in string:
            log_prob, state = self.steps[state][symbol]
            total += log_prob
        return total + self.steps[state][END_SYMBOL][0]
