"""Sorted runs of byte strings, front-coded for exchange and merged without comparing known prefixes.

A front-coded run stores of every string only what differs from the string
before it. The merge is a tournament: each contender remembers how many leading
bytes it shares with the last winner. The one that shares more is smaller, so
bytes are compared only between contenders that share equally many, and only
after those.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes ``a`` and ``b`` share, given that they share ``known``."""
    end = min(len(a), len(b))
    x, y = a[known:end], b[known:end]
    if x == y:
        return end
    differing = int.from_bytes(x) ^ int.from_bytes(y)
    return end - (differing.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """For each of the sorted ``strings``: the bytes shared with the one before, and the rest."""
    shared, rests, last = [], [], b""
    for s in strings:
        n = shared_prefix(last, s)
        shared.append(n)
        rests.append(s[n:])
        last = s
    return shared, rests


def front_decode(shared: Sequence[int], rests: Sequence[bytes]) -> list[bytes]:
    out, last = [], b""
    for n, rest in zip(shared, rests):
        last = last[:n] + rest
        out.append(last)
    return out


def merge_runs(runs: Sequence[tuple[Sequence[bytes], Sequence[int]]]) -> Iterator[tuple[int, int, int]]:
    """``(run, index, shared)`` of all strings in order; ``shared`` is the prefix shared with the one before.

    Each run is its sorted strings with the prefix each shares with the one before it.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads = [0] * len(runs)
    strings: list[bytes] = [r[0][0] if r[0] else b"" for r in runs] + [b""] * (size - len(runs))
    # Bytes shared with the last winner; a finished run shares -1 and so always loses.
    shares = [0 if r[0] else -1 for r in runs] + [-1] * (size - len(runs))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, whose share becomes the one with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        known = shares[a]
        if known < 0:
            return a, b
        x, y = strings[a], strings[b]
        n = shared_prefix(x, y, known)
        win, lose = (a, b) if n == len(x) or (n < len(y) and x[n] < y[n]) else (b, a)
        shares[lose] = n
        return win, lose

    winners = list(range(size))
    while len(winners) > 1:
        first, half = len(winners) // 2, []
        for i in range(first):
            win, losers[first + i] = play(winners[2 * i], winners[2 * i + 1])
            half.append(win)
        winners = half
    top = winners[0]
    while shares[top] >= 0:
        at = heads[top]
        yield top, at, shares[top]
        own, lcps = runs[top]
        heads[top] = at = at + 1
        if at < len(own):
            strings[top], shares[top] = own[at], lcps[at]
        else:
            shares[top] = -1
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2
