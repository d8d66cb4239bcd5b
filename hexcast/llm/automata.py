"""Probabilistic automata for the formats of credentials.

A prefix tree counts how often the samples take each step.  Its states are merged, from the
root on, wherever their steps and ends are statistically alike (Hoeffding's bound), which
leaves a small automaton that also accepts strings it hasn't seen.
"""

from __future__ import annotations

from collections import defaultdict
from math import log, sqrt

ALPHA = 0.01


def symbol(c: str) -> str:
    """The class of a character: digit, a-f, other small letter, A-F, other capital, or itself."""
    if c.isdigit():
        return "0"
    if "a" <= c <= "z":
        return "a" if c <= "f" else "z"
    return ("A" if c <= "F" else "Z") if "A" <= c <= "Z" else c


class Automaton:
    """``steps[state][symbol]`` is the next state; counts give the probabilities."""

    def __init__(self, samples: list[str]):
        self.steps: dict[int, dict[str, int]] = defaultdict(dict)
        self.counts: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        self.ends: dict[int, int] = defaultdict(int)
        states = 1
        for sample in samples:
            state = 0
            for c in map(symbol, sample):
                self.counts[state][c] += 1
                if c not in self.steps[state]:
                    self.steps[state][c] = states
                    states += 1
                state = self.steps[state][c]
            self.ends[state] += 1
        self._merge_states()

    def total(self, state: int) -> int:
        return self.ends[state] + sum(self.counts[state].values())

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.total(a), self.total(b)
            bound = sqrt(0.5 * log(2 / ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in {*self.counts[a], *self.counts[b]}:
                if abs(self.counts[a].get(c, 0) / n - self.counts[b].get(c, 0) / m) > bound:
                    return False
                if c in self.steps[a] and c in self.steps[b]:
                    pairs.append((self.steps[a][c], self.steps[b][c]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree's counts to the state it is merged into."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for c, n in self.counts[b].items():
                self.counts[a][c] += n
                if c in self.steps[a]:
                    pairs.append((self.steps[a][c], self.steps[b][c]))
                else:
                    self.steps[a][c] = self.steps[b][c]

    def _merge_states(self) -> None:
        kept, at = [0], 0
        while at < len(kept):
            # Steps from a kept state to one that isn't lead into a part that is still a tree.
            for state in list(kept):
                for c, child in sorted(self.steps[state].items()):
                    if child in kept:
                        continue
                    same = next((k for k in kept if self._alike(k, child)), None)
                    if same is None:
                        kept.append(child)
                    else:
                        self.steps[state][c] = same
                        self._fold(same, child)
            at = len(kept) if all(child in kept for k in kept for child in self.steps[k].values()) else at
        self.steps = {k: dict(self.steps[k]) for k in kept}
        self.counts = {k: dict(self.counts[k]) for k in kept}
        self.ends = {k: self.ends[k] for k in kept}

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a step, the end included; minus infinity if it can't occur."""
        state, sum_ = 0, 0.0
        for c in map(symbol, text):
            n = self.counts[state].get(c, 0)
            if not n:
                return float("-inf")
            sum_ += log(n / (self.ends[state] + sum(self.counts[state].values())))
            state = self.steps[state][c]
        n = self.ends[state]
        return (sum_ + log(n / (n + sum(self.counts[state].values())))) / (len(text) + 1) if n else float("-inf")
