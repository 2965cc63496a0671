"""Sorted runs of strings: front coding, and merging that knows common prefixes.

A run stores each string as the length of the prefix it shares with the one
before, and the rest.  The merge keeps, for every run's next string, how many
bytes it shares with the last string put out.  Of two strings the one that
shares more comes first; only when they share equally much are they compared,
and then from that byte on, so no known prefix is read twice (Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting").
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

LENGTHS = struct.Struct("<III")
Entry = tuple[bytes, bytes]  # a string to sort by, and what belongs to it


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that agree before ``start``."""
    n = min(len(a), len(b))
    if a[start:n] == b[start:n]:
        return n
    differ = int.from_bytes(a[start:n], "big") ^ int.from_bytes(b[start:n], "big")
    return n - (differ.bit_length() + 7) // 8


def encode_run(entries: list[Entry]) -> bytes:
    """Front-code entries, which are sorted by string."""
    out, before = [], b""
    for key, payload in entries:
        shared = common_prefix(before, key)
        out += LENGTHS.pack(shared, len(key) - shared, len(payload)), key[shared:], payload
        before = key
    return b"".join(out)


def decode_run(data: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """Entries of a run with the prefix each shares with the one before."""
    at, key = 0, b""
    while at < len(data):
        shared, rest, extra = LENGTHS.unpack_from(data, at)
        at += LENGTHS.size
        key = key[:shared] + data[at : at + rest]
        at += rest
        yield shared, key, data[at : at + extra]
        at += extra


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """Merge runs with a loser tree; gives the prefix shared with the last entry, string and payload."""
    size = 1
    while size < len(runs):
        size *= 2
    streams = [decode_run(r) for r in runs]
    heads = [next(s, None) for s in streams] + [None] * (size - len(runs))
    shared = [0] * size  # with the last string put out

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser learns what it shares with the winner."""
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(x[1], y[1], shared[a])
        if x[1][n : n + 1] <= y[1][n : n + 1]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    losers = [0] * size

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while (head := heads[winner]) is not None:
        yield shared[winner], head[1], head[2]
        heads[winner] = following = next(streams[winner], None)
        shared[winner] = following[0] if following else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
