"""Restores disguised words: "1d10t", "i d i o t" and "idiiiot" become "idiot".

The writer is taken as a noisy channel that swaps letters for look-alikes,
repeats letters and puts spaces between them.  A disguised word spans a lattice:
each position offers the letters it may stand for.  Viterbi decoding picks the
path that a model of letter pairs finds likeliest.  A look-alike may also be the
punctuation or number that it looks like, and letters set apart may form several
words.  Known words and word beginnings help to tell where a word begins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Letters that a look-alike may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# State 0 is the word's edge; letters outside a-z share the last state.
EDGE, OTHER = 0, len(LETTERS) + 1
STATES = len(LETTERS) + 2
# Longer ones hardly recur, so their decoding is not remembered.
REMEMBERED = 30
# A repeated letter is kept where it is likelier than a letter drawn at random.
SKIPPED = -math.log(STATES)

_MARKS = re.escape("".join(LOOKALIKES))
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*][^\W_]){3,}(?![^\W_])")
# Whole runs of letters and look-alikes that hold a letter, and a look-alike or a
# letter three times in a row.
DISGUISED = re.compile(rf"(?<![^\W\d_])(?<![{_MARKS}])(?=[{_MARKS}]*+[^\W\d_])(?:"
                       rf"[^\W\d_]*+[{_MARKS}](?:[^\W\d_]++|[{_MARKS}]++)*+"
                       r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*)")
# Quick tests that a text may hold anything to decode: a look-alike beside a
# letter, a character three times in a row, single characters set apart.
HINTS = (re.compile(rf"[{_MARKS}](?:(?=[^\W\d_])|(?<=[^\W\d_].))"), re.compile(r"(.)\1\1"),
         re.compile(r"[ .\-_*]\w[ .\-_*]\w[ .\-_*]"))


def state(letter: str) -> int:
    return LETTERS.find(letter) + 1 or OTHER


def pair_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each letter after each other, from (STATES, STATES) counts."""
    smoothed = counts + 0.5
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def count_pairs(words: dict[str, int], counts: np.ndarray) -> None:
    """Add the letter pairs of ``words`` (with their frequencies) to ``counts``."""
    for word, n in words.items():
        places = [EDGE, *map(state, word), EDGE]
        for a, b in zip(places, places[1:]):
            counts[a, b] += n


class Decoder:
    """Restores words by a pair model; ``words`` and ``beginnings`` are known ones."""

    def __init__(self, model: np.ndarray, words: Iterable[str] = (), beginnings: Iterable[str] = ()):
        self.model = model.tolist()
        self.words, self.beginnings = frozenset(words), frozenset(beginnings)
        known = self.words | self.beginnings
        self.prefixes = frozenset(w[:n] for w in known for n in range(1, len(w) + 1))
        self.known = -math.log(len(known) + 1)
        self.remembered = lru_cache(maxsize=100_000)(self._word)

    def word(self, token: str, apart: bool = False) -> str:
        return (self.remembered if len(token) <= REMEMBERED else self._word)(token, apart)

    def _known_from(self, lattice: list[tuple[str, ...]], start: int) -> Iterator[tuple[int, str]]:
        """(end, text) of the known words and beginnings that the lattice may spell from ``start``."""
        begun = {""}
        for place in range(start, len(lattice)):
            begun = {t for b in begun for c in lattice[place] if (t := b + c) in self.prefixes}
            if not begun:
                return
            for text in begun:
                if text in self.words or text in self.beginnings:
                    yield place + 1, text

    def _word(self, token: str, apart: bool) -> str:
        """The likeliest reading of a disguised token; of several words if its letters stood ``apart``."""
        # A letter written three times or more stands for one or two of it.
        lattice: list[tuple[str, ...]] = []
        marks: list[str] = []
        for run in re.finditer(r"(.)\1*", token):
            letters = tuple(LOOKALIKES.get(run[1], run[1]))
            n = len(run[0])
            lattice += [letters] * min(n, 2) if n < 3 else [letters, ("", *letters)]
            marks += [run[1] if run[1] in LOOKALIKES else ""] * min(n, 2)
        # For each place the best path to each state, as its score and linked pieces of text.
        best: list[dict[int, tuple[float, tuple | None]]] = [{} for _ in range(len(lattice) + 1)]
        best[0][EDGE] = (0.0, None)

        def reach(place: int, now: int, score: float, path: tuple | None) -> None:
            if now not in best[place] or score > best[place][now][0]:
                best[place][now] = (score, path)

        for place, choices in enumerate(lattice):
            if apart:
                for before, (score, path) in list(best[place].items()):
                    if before != EDGE:
                        reach(place, EDGE, score + self.model[before][EDGE], path)
            for before, (score, path) in best[place].items():
                ended = score + (self.model[before][EDGE] if before != EDGE else 0.0)
                if marks[place]:
                    reach(place + 1, EDGE, ended, (path, marks[place]))
                gap = " " if before == EDGE and path and path[1][-1].isalpha() else ""
                for letter in choices:
                    if letter:
                        now = state(letter)
                        reach(place + 1, now, score + self.model[before][now], (path, gap + letter))
                    else:
                        reach(place + 1, before, score + SKIPPED, path)
                if before == EDGE and self.prefixes:
                    for end, text in self._known_from(lattice, place):
                        if text in self.words and (apart or end == len(lattice) or marks[end]):
                            reach(end, EDGE, score + self.known, (path, gap + text))
                        if text in self.beginnings:
                            reach(end, state(text[-1]), score + self.known, (path, gap + text))
            best[place] = {}
        path = max(((score + (self.model[last][EDGE] if last != EDGE else 0.0), path)
                    for last, (score, path) in best[-1].items()), key=lambda x: x[0])[1]
        pieces = []
        while path:
            path, piece = path
            pieces.append(piece)
        return "".join(reversed(pieces))

    def text(self, lowered: str) -> str:
        """``lowered`` with its disguised words restored."""
        if not any(hint.search(lowered) for hint in HINTS):
            return lowered
        joined = SPACED.sub(lambda m: self.word(re.sub(r"[ .\-_*]", "", m[0]), True), lowered)
        return DISGUISED.sub(lambda m: self.word(m[0]), joined)
