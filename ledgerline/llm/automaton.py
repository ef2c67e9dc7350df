"""One deterministic automaton for many search patterns.

Patterns are turned into one nondeterministic automaton over bytes, made
deterministic by subset construction and minimised.  The result is an array of
transitions that finds whether any pattern occurs in a single pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """State 0 starts, the last state means that a pattern was found and is never left.

    ``classes`` maps each byte to a column of ``table``, which gives the next state.
    """

    classes: bytes
    table: np.ndarray

    def rows(self) -> tuple[list, list]:
        """The first and the last state, each a list of the states that follow."""
        states: list[list] = [[] for _ in self.table]
        for state, following in zip(states, self.table.tolist()):
            state.extend(states[i] for i in following)
        return states[0], states[-1]


class _Graph:
    """States with edges on sets of bytes, and edges that read nothing."""

    def __init__(self):
        self.reads: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def state(self) -> int:
        self.reads.append([])
        self.skips.append([])
        return len(self.reads) - 1

    def add(self, parsed, at: int) -> int:
        """Append a parsed pattern after state ``at``; returns its last state."""
        for op, value in parsed:
            if op in (ops.LITERAL, ops.IN):
                after = self.state()
                self.reads[at].append((_bytes(op, value), after))
                at = after
            elif op is ops.SUBPATTERN:
                at = self.add(value[3], at)
            elif op is ops.BRANCH:
                after = self.state()
                for choice in value[1]:
                    self.skips[self.add(choice, at)].append(after)
                at = after
            elif op is ops.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    at = self.add(body, at)
                if most is ops.MAXREPEAT:
                    loop = self.state()
                    self.skips[at].append(loop)
                    self.skips[self.add(body, loop)].append(loop)
                    at = loop
                else:
                    after = self.state()
                    for _ in range(most - least):
                        self.skips[at].append(after)
                        at = self.add(body, at)
                    self.skips[at].append(after)
                    at = after
            else:
                raise ValueError(f"unsupported in a search pattern: {op}")
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for after in self.skips[todo.pop()]:
                if after not in found:
                    found.add(after)
                    todo.append(after)
        return frozenset(found)


def _bytes(op, value) -> frozenset[int]:
    if op is ops.LITERAL:
        return frozenset([value])
    return frozenset(b for kind, v in value for b in ([v] if kind is ops.LITERAL else range(v[0], v[1] + 1)))


def compile_patterns(patterns: list[str]) -> Automaton:
    """Patterns may use literals, classes, groups, ``|`` and repeats, over ASCII characters."""
    graph = _Graph()
    start = graph.state()
    ends = {graph.add(parser.parse(p), start) for p in patterns}
    sets = sorted({s for edges in graph.reads for s, _ in edges}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    samples = [classes.index(k) for k in range(len(kinds))]

    first = graph.closure({start})
    known, order, table = {first: 0}, [first], []
    for states in order:  # grows as new sets of states are found
        following = []
        for byte in samples:
            reached = graph.closure({a for s in states for on, a in graph.reads[s] if byte in on} | {start})
            if reached & ends:
                following.append(-1)
                continue
            if reached not in known:
                known[reached] = len(order)
                order.append(reached)
            following.append(known[reached])
        table.append(following)
    found = len(table)
    whole = np.array([*table, [found] * len(samples)])
    whole[whole == -1] = found

    # States are alike until some byte leads them to states that aren't.
    group = (np.arange(len(whole)) == found).astype(np.int64)
    while True:
        _, finer = np.unique(np.column_stack([group, group[whole]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    member = {int(g): i for i, g in reversed(list(enumerate(group)))}
    names = sorted(member, key=lambda g: (g == group[found], g != group[0]))
    rename = np.argsort(np.array(names))
    return Automaton(classes, rename[group[whole[[member[g] for g in names]]]])


def any_case(word: str) -> str:
    """A pattern for ``word`` in which each ASCII letter may have either case."""
    return re.sub("[A-Za-z]", lambda m: f"[{m[0].upper()}{m[0].lower()}]", word)
