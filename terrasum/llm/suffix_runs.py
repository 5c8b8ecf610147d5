"""Sorted runs of byte strings that know their common prefixes.

A run is front-coded: each string is stored as the length it shares with the one before it and the rest.
Runs are merged by a tree of losers. Every waiting string knows how much it shares with the last one put
out, so a longer share wins at once, and equal shares are compared only behind them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if a[low : low + 1] != b[low : low + 1] else high


def write_run(strings: list[bytes]) -> bytes:
    """Front-code sorted strings."""
    parts, before = [], b""
    for s in strings:
        shared = common_prefix(before, s)
        parts += [struct.pack("<II", shared, len(s) - shared), s[shared:]]
        before = s
    return b"".join(parts)


def read_run(run: bytes) -> Iterator[tuple[bytes, int]]:
    """(string, length shared with the one before) of a front-coded run."""
    at, before = 0, b""
    while at < len(run):
        shared, rest = struct.unpack_from("<II", run, at)
        before = before[:shared] + run[at + 8 : at + 8 + rest]
        at += 8 + rest
        yield before, shared


def merge_runs(runs: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """All strings of the runs in order, each with the length it shares with the one before it."""
    readers = [read_run(r) for r in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    now: list[bytes | None] = [None] * size
    share = [0] * size
    for i, reader in enumerate(readers):
        now[i], share[i] = next(reader, (None, 0))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs' waiting strings."""
        s, t = now[a], now[b]
        if s is None or t is None:
            return (b, a) if s is None else (a, b)
        if share[a] != share[b]:
            return (a, b) if share[a] > share[b] else (b, a)
        k = common_prefix(s, t, share[a])
        if s[k : k + 1] <= t[k : k + 1]:
            share[b] = k
            return a, b
        share[a] = k
        return b, a

    winners = list(range(size))
    level = size
    while level > 1:
        level //= 2
        games = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        losers[level : 2 * level] = [g[1] for g in games]
        winners = [g[0] for g in games]
    best = winners[0]
    while (string := now[best]) is not None:
        yield string, share[best]
        now[best], share[best] = next(readers[best], (None, 0))
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
