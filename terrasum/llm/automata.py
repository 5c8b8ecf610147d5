"""Combined deterministic automata: many patterns, one pass over the bytes.

Patterns are parsed to trees, joined into one nondeterministic automaton that may start anywhere, and
turned into transition arrays by subset construction and minimisation. Texts run through the arrays in
many lanes at once; a lane that began in a wrong state is run again until it meets its former course.
"""

from __future__ import annotations

import re._constants as kind
import re._parser as parser

import numpy as np

#: Never occurs in UTF-8; it stands between texts and leads back to the start.
BREAK = 0xFF
LANE = 512


class Automaton:
    """``table[state, byte]`` is the next state, ``accepts[state]`` a bit per pattern that ends there."""

    def __init__(self, patterns: list[str]):
        self.steps: list[tuple[frozenset[int], int]] = []  # byte set and next state, by state
        self.empty: list[list[int]] = []
        start = self._state()
        ends = {}
        for i, pattern in enumerate(patterns):
            first, last = self._build(parser.parse(pattern))
            self.empty[start].append(first)
            ends[last] = 1 << i
        self.table, self.accepts = self._minimise(*self._subsets(start, ends))

    def _state(self) -> int:
        self.steps.append((frozenset(), -1))
        self.empty.append([])
        return len(self.steps) - 1

    def _bytes(self, chars: set[int]) -> tuple[int, int]:
        a, b = self._state(), self._state()
        self.steps[a] = (frozenset(chars), b)
        return a, b

    def _build(self, tree) -> tuple[int, int]:
        first = last = self._state()
        for op, value in tree:
            if op is kind.LITERAL:
                a, b = self._bytes({value})
            elif op is kind.IN:
                chars: set[int] = set()
                for k, v in value:
                    if k not in (kind.LITERAL, kind.RANGE):
                        raise ValueError(f"unsupported in a set: {k}")
                    chars |= {v} if k is kind.LITERAL else set(range(v[0], v[1] + 1))
                a, b = self._bytes(chars)
            elif op is kind.SUBPATTERN:
                a, b = self._build(value[3])
            elif op is kind.BRANCH:
                a, b = self._state(), self._state()
                for x, y in (self._build(branch) for branch in value[1]):
                    self.empty[a].append(x)
                    self.empty[y].append(b)
            elif op is kind.MAX_REPEAT:
                least, most, inner = value
                a = b = self._state()
                for i in range(least if most is kind.MAXREPEAT else most):
                    x, y = self._build(inner)
                    self.empty[b].append(x)
                    if i >= least:
                        self.empty[x].append(y)
                    b = y
                if most is kind.MAXREPEAT:
                    x, y = self._build(inner)
                    end = self._state()
                    self.empty[b] += [x, end]
                    self.empty[y] += [x, end]
                    b = end
            else:
                raise ValueError(f"unsupported pattern part: {op}")
            self.empty[last].append(a)
            last = b
        return first, last

    def _closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if self.steps[s][1] >= 0 or not self.empty[s])

    def _subsets(self, start: int, ends: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        columns: dict[tuple, list[int]] = {}  # bytes that no pattern tells apart share a column
        sets = {chars for chars, to in self.steps if to >= 0}
        for byte in range(256):
            columns.setdefault(tuple(byte in s for s in sets), []).append(byte)
        begin = self._closure({start})
        number, order, rows = {begin: 0}, [begin], []
        for states in order:
            row = np.zeros(256, np.int64)
            for group in columns.values():
                to = self._closure({self.steps[s][1] for s in states if group[0] in self.steps[s][0]} | {start})
                if to not in number:
                    number[to] = len(order)
                    order.append(to)
                row[group] = number[to]
            row[BREAK] = 0
            rows.append(row)
        return np.stack(rows), np.array([sum(bit for s, bit in ends.items() if s in states) for states in order])

    @staticmethod
    def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Splits classes of states until all members of a class lead to the same classes."""
        group = np.unique(accepts, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        _, first = np.unique(group, return_index=True)
        order = np.argsort(first)  # the start stays 0
        rank = np.argsort(order)
        return rank[group[table[first[order]]]].astype(np.int32), accepts[first[order]]

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places after which the set of accepted patterns is not empty, and that set."""
        lanes = -(-len(data) // LANE)
        padded = np.full(lanes * LANE, BREAK, np.uint8)
        padded[: len(data)] = data
        columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T).astype(np.int32)
        flat = (self.table * 256).ravel()
        path = np.empty((LANE, lanes), np.int32)
        state = np.zeros(lanes, np.int32)
        for j in range(LANE):
            state = flat[state + columns[j]]
            path[j] = state
        began = np.zeros(lanes, np.int32)
        while True:
            ends = np.concatenate([[0], path[-1, :-1]]).astype(np.int32) if lanes else began
            again = np.flatnonzero(ends != began)
            if not len(again):
                break
            began[again] = ends[again]
            state = ends[again]
            for j in range(LANE):
                state = flat[state + columns[j, again]]
                differs = state != path[j, again]
                if not differs.any():
                    break
                again, state = again[differs], state[differs]
                path[j, again] = state
        found = self.accepts[path.T.ravel()[: len(data)] >> 8]
        at = np.flatnonzero(found)
        return at, found[at]
