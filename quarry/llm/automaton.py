"""Suffix automata of token sequences: where any run of their tokens first occurred.

The automaton of a text accepts every run of its tokens with a number of states and
arcs in proportion to the text's length.  Reading another text through it gives that
text's matching statistics: the longest run ending at each token that the first text
holds as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Built from token sequences that no match crosses."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.arcs: list[dict[int, int]] = [{}]
        self.links, self.lengths, self.firsts = [-1], [0], [-1]
        last, end = 0, 0
        for n, sequence in enumerate(sequences):
            for token in sequence:
                last = self._extend(last, token, end)
                end += 1
            # A mark of its own, which no text holds, ends each sequence.
            last = self._extend(last, ("end", n), end)
            end += 1

    def _state(self, arcs: dict, link: int, length: int, first: int) -> int:
        self.arcs.append(arcs)
        self.links.append(link)
        self.lengths.append(length)
        self.firsts.append(first)
        return len(self.arcs) - 1

    def _extend(self, last: int, token, end: int) -> int:
        new = self._state({}, 0, self.lengths[last] + 1, end)
        state = last
        while state >= 0 and token not in self.arcs[state]:
            self.arcs[state][token] = new
            state = self.links[state]
        if state < 0:
            return new
        target = self.arcs[state][token]
        if self.lengths[target] > self.lengths[state] + 1:
            # Only the shorter runs of the target also end here: they get a state of their own.
            copy = self._state(dict(self.arcs[target]), self.links[target],
                               self.lengths[state] + 1, self.firsts[target])
            while state >= 0 and self.arcs[state].get(token) == target:
                self.arcs[state][token] = copy
                state = self.links[state]
            self.links[target] = copy
            target = copy
        self.links[new] = target
        return new

    def first_ends(self, tokens: Iterable[int], length: int) -> list[int]:
        """For each token, where the run of ``length`` tokens ending there first ended; -1 if nowhere.

        Places count the tokens of all sequences and one mark after each.
        """
        arcs, links, lengths, firsts = self.arcs, self.links, self.lengths, self.firsts
        state, matched, out = 0, 0, []
        for token in tokens:
            while state and token not in arcs[state]:
                state = links[state]
                matched = lengths[state]
            if token in arcs[state]:
                state = arcs[state][token]
                matched += 1
            # Longer matches say no more than those of the length asked for.
            while lengths[links[state]] >= length and state:
                state = links[state]
                matched = lengths[state]
            out.append(firsts[state] if matched >= length else -1)
        return out
