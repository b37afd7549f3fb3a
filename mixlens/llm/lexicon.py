"""A lexicon of words and their token ids as one minimal acyclic transducer.

Words share their common beginnings and, by merging equal states, their common
endings. Each arc carries how many words sort before it, so the sum along a
word's path is the word's rank, and the rank gives its ids. The whole transducer
is one flat string of arrays that a process can map into memory and search in place.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Mapping, Sequence

import numpy as np


def _minimal_states(words: Sequence[bytes]) -> tuple[list, int]:
    """States of the minimal automaton of sorted ``words``, each ``(accepts, arcs)``, and the root."""
    states: list[tuple[bool, tuple]] = []
    known: dict[tuple, int] = {}

    def freeze(node: list) -> int:
        accepts, arcs = node
        state = (accepts, tuple(arcs))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    # The path of the previous word; nodes off the path are frozen and shared.
    path: list[list] = [[False, []]]
    last = b""
    for word in words:
        same = 0
        while same < min(len(last), len(word)) and last[same] == word[same]:
            same += 1
        for depth in range(len(last), same, -1):
            done = freeze(path.pop())
            path[-1][1].append((last[depth - 1], done))
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        last = word
    for depth in range(len(last), 0, -1):
        done = freeze(path.pop())
        path[-1][1].append((last[depth - 1], done))
    return states, freeze(path[0])


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """The transducer of ``entries`` (word to token ids) as one byte string."""
    words = sorted(entries)
    states, root = _minimal_states(words)
    reach = []
    for accepts, arcs in states:  # an arc leads to a state frozen earlier
        reach.append(accepts + sum(reach[to] for _, to in arcs))
    arcs_of, targets, before = [], [], []
    for state, (accepts, arcs) in enumerate(states):
        passed = int(accepts)
        for label, to in arcs:
            arcs_of.append(256 * state + label)
            targets.append(to)
            before.append(passed)
            passed += reach[to]
    ids = [i for w in words for i in entries[w]]
    starts = np.cumsum([0] + [len(entries[w]) for w in words])
    head = [len(words), len(states), len(arcs_of), len(ids), root]
    parts = [head, arcs_of, targets, before, starts, [a for a, _ in states], ids]
    return b"".join(np.asarray(p, "<u4").tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon mapped into memory; ``find`` walks it with many words at once."""

    def __init__(self, compiled: bytes):
        # The file has no name and goes with the process that maps it.
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n_words, n_states, n_arcs, n_ids, self._root = np.frombuffer(mapped, "<u4", 5).tolist()
        ends = 5 + np.cumsum([n_arcs, n_arcs, n_arcs, n_words + 1, n_states, n_ids])
        self._arcs, self._targets, self._before, self._starts, self._accepts, self._ids = np.split(
            np.frombuffer(mapped, "<u4")[5:], ends[:-1] - 5
        )

    def find(self, words: Sequence[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian unsigned 32-bit integers, or None if it is not listed."""
        out: list[bytes | None] = [None] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        at = np.cumsum(sizes) - sizes
        word = np.arange(len(words)) if len(self._arcs) else np.zeros(0, np.int64)
        state, rank, step = np.full(len(word), self._root, np.int64), np.zeros(len(word), np.int64), 0
        while len(word):
            done = sizes[word] == step
            for w, r, s in zip(word[done].tolist(), rank[done].tolist(), state[done].tolist()):
                if self._accepts[s]:
                    out[w] = self._ids[self._starts[r] : self._starts[r + 1]].tobytes()
            word, state, rank = word[~done], state[~done], rank[~done]
            wanted = (256 * state + letters[at[word] + step]).astype(np.uint32)
            arc = np.minimum(np.searchsorted(self._arcs, wanted), len(self._arcs) - 1)
            there = self._arcs[arc] == wanted
            word, arc = word[there], arc[there]
            state, rank, step = self._targets[arc].astype(np.int64), rank[there] + self._before[arc], step + 1
        return out
