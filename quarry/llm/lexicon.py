"""A word list as a minimal acyclic automaton in one memory-mapped file.

Words that share endings share states, so the automaton is far smaller than the
list.  Every arc carries a number; the numbers along a word's path add up to the
word's place in sorted order, which selects its token ids.  Lookups follow a
whole batch of words through the arcs at once.
"""

from __future__ import annotations

import numpy as np

HEADER = 4


def build(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Compile ``word -> ids`` into one array of 64-bit integers."""
    words = sorted(entries)
    # A state is (final, ((label, target), ...)); equal states are stored once.
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    sizes: list[int] = []

    def register(final: bool, arcs: list) -> int:
        state = (final, tuple(arcs))
        if state not in known:
            known[state] = len(states)
            states.append(state)
            sizes.append(final + sum(sizes[t] for _, t in arcs))
        return known[state]

    path: list[list] = [[False, []]]
    previous = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        while len(path) > shared + 1:
            done = register(*path.pop())
            path[-1][1].append((previous[len(path) - 1], done))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        previous = word
    while len(path) > 1:
        done = register(*path.pop())
        path[-1][1].append((previous[len(path) - 1], done))
    root = register(*path.pop())

    arcs, targets, skips = [], [], []
    for number, (final, out) in enumerate(states):
        skip = int(final)
        for label, target in out:
            arcs.append(number << 8 | label)
            targets.append(target)
            skips.append(skip)
            skip += sizes[target]
    finals = [int(final) for final, _ in states]
    bounds = np.cumsum([0] + [len(entries[w]) for w in words])
    ids = [i for w in words for i in entries[w]]
    parts = [[root, len(states), len(arcs), len(words)], arcs, targets, skips, finals, bounds, ids]
    return np.concatenate([np.asarray(p, np.int64) for p in parts])


class Lexicon:
    """Lookups in an array made by ``build``, usually a memory-mapped file."""

    def __init__(self, data: np.ndarray):
        self.root, n_states, n_arcs, n_words = (int(x) for x in data[:HEADER])
        cuts = np.cumsum([HEADER, n_arcs, n_arcs, n_arcs, n_states, n_words + 1])
        self.arcs, self.targets, self.skips, self.finals, self.bounds, self.ids = np.split(
            data, cuts)[1:]

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the list, or -1."""
        place = np.full(len(words), -1, np.int64)
        if not words or not len(self.arcs):
            return place
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root, np.int64)
        total = np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths)
        step = 0
        while alive.size:
            wanted = state[alive] << 8 | letters[starts[alive] + step]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            alive, arc = alive[found], arc[found]
            state[alive], total[alive] = self.targets[arc], total[alive] + self.skips[arc]
            step += 1
            ended = lengths[alive] == step
            done = alive[ended]
            final = self.finals[state[done]] == 1
            place[done[final]] = total[done[final]]
            alive = alive[~ended]
        return place

    def ids_at(self, place: int) -> np.ndarray:
        return self.ids[self.bounds[place]:self.bounds[place + 1]]
