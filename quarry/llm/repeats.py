"""Removal of passages that the corpus already holds in an earlier place.

A window is ``window`` consecutive words of one text.  Every word is removed that lies in
a window whose words also start earlier: in a document with a smaller id, or earlier in the
same one.  So the first copy of each passage stays.

Each window is named by its smallest k-gram, by hash.  Equal windows have equal names, and
neighbouring windows mostly share one, so a few names per text tell which windows can be
repeated at all.  The passages around the most frequent names are the reference: their suffix
automaton is broadcast, texts are read through it, and runs of at least ``window`` words that
match an earlier place are removed there and then.  Of the windows left over, each task keeps
the first copies it meets; those are dealt by hash and put in order.  So neither a passage that
many documents share nor a text that repeats itself fills one task.

Windows are compared by 64-bit hashes.  NULL texts count as empty.  A NULL id is smaller
than all others.  Rows that repeat an id are in order of a hash of their texts; rows that repeat
both count as one document and get the same result each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.automaton import SuffixAutomaton
from quarry.llm.bytewords import parts, texts
from quarry.session import checkpoint_root

# Words in a k-gram that can name a window; windows must be longer.
GRAM = 8
# Names whose passages go into the broadcast automaton: some 160,000 words at most.
FREQUENT = 5000
# Bytes of text that are worked on together.
BLOCK_BYTES = 1 << 22
# Low bits that hold a k-gram's place while the smallest is found.
PLACES = np.uint64((1 << 28) - 1)
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SPACES = b" \t\n\x0b\x0c\r"
BYTES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
BYTES[list(SPACES)] = 0


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2^64."""
    return tuple(np.multiply.accumulate(np.full(size, x, np.uint64))
                 for x in (int(FACTOR), pow(int(FACTOR), -1, 2**64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(32))) * MIX


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, part in parts(text):
        letters = BYTES[np.frombuffer(part, np.uint8)]
        edges = np.flatnonzero(np.diff(np.r_[False, letters != 0, False]))
        first, end = edges[::2], edges[1::2]
        powers, inverse = _powers(1 << len(part).bit_length())
        # A word's hash is a difference of sums over the text, moved back to the text's start.
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letters * powers[:len(part)], out=sums[1:])
        starts.append(first + at)
        hashes.append(_mixed((sums[end] - sums[first]) * inverse[first]))
    return np.concatenate(starts), np.concatenate(hashes)


def _rolled(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words."""
    size = max(len(hashes) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for i in range(n if size else 0):
        out *= FACTOR
        out += hashes[i:i + size]
    return out


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2]


class Block:
    """The windows of some texts, numbered by their first word.

    ``bounds`` are the texts' first words and ``text_of`` each word's text.  ``names[i]`` names
    the windows from ``starts[i]`` to the next start or the text's end.
    """

    def __init__(self, values: list[bytes], window: int):
        places, self.hashes = word_hashes(b"\n".join(values))
        self.bounds = np.searchsorted(places, np.cumsum([0] + [len(v) + 1 for v in values]))
        self.text_of = np.repeat(np.arange(len(values)), np.diff(self.bounds))
        size = max(len(self.hashes) - window + 1, 0)
        self.whole = self.text_of[:size] == self.text_of[len(self.text_of) - size:]
        grams = _mixed(_rolled(self.hashes, GRAM))
        placed = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)
        lowest = placed[:size].copy()
        for i in range(1, window - GRAM + 1):
            np.minimum(lowest, placed[i:i + size], out=lowest)
        changed = np.r_[True, (lowest[1:] != lowest[:-1]) | ~self.whole[:-1]][:size] & self.whole
        self.starts = np.flatnonzero(changed)
        self.names = grams[lowest[self.starts] & PLACES].view(np.int64)
        self.stretch = np.cumsum(changed) - 1

    def under(self, chosen: np.ndarray) -> np.ndarray:
        """Which windows have a name that ``chosen`` marks."""
        return self.whole & chosen[self.stretch] if len(chosen) else self.whole & False

    def under_starts(self, listed: pa.ListArray) -> np.ndarray:
        """Which windows have a name that starts at one of the places listed for each text."""
        marks = np.zeros(len(self.whole), bool)
        marks[listed.flatten().to_numpy() + np.repeat(self.bounds[:-1], listed.value_lengths())] = True
        return self.under(marks[self.starts])

    def places(self, windows: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Places within the documents of one id: the tie, then the window's number."""
        text = self.text_of[windows]
        return windows - self.bounds[text] | ties[text] << 32


class Reference:
    """Frequent passages in order of their places, and the automaton of their words."""

    def __init__(self, names: list[int], passages: list[tuple], window: int):
        """``passages`` are (document, start, word hashes); documents are comparable tuples."""
        passages = sorted(passages, key=lambda p: p[:2])
        self.window, self.names = window, np.sort(np.array(names, np.int64))
        self.documents = [p[0] for p in passages]
        self.starts = np.array([p[1] for p in passages], np.int64)
        # The automaton counts a mark after each passage.
        self.offsets = np.cumsum([0] + [len(p[2]) + 1 for p in passages])
        self.automaton = SuffixAutomaton(p[2] for p in passages)

    def repeated(self, block: Block, documents: list[tuple]) -> np.ndarray:
        """Which windows match a passage in an earlier place."""
        frequent = block.under(np.isin(block.names, self.names))
        if not frequent.any():
            return frequent
        ends = np.full(len(frequent), -1)
        # Passages before ``low`` are of earlier documents, those up to ``high`` of the same one.
        low, high = np.zeros((2, len(documents)), np.int64)
        for start, end in zip(*(x.tolist() for x in _runs(frequent))):
            tokens = block.hashes[start:end + self.window - 1].tolist()
            ends[start:end] = self.automaton.first_ends(tokens, self.window)[self.window - 1:]
            text = block.text_of[start]
            low[text] = bisect_left(self.documents, documents[text])
            high[text] = bisect_right(self.documents, documents[text])
        found = np.flatnonzero(ends >= 0)
        text, ends = block.text_of[found], ends[found]
        passage = np.searchsorted(self.offsets, ends, "right") - 1
        own = self.starts[passage] + ends - self.offsets[passage] - self.window + 1
        earlier = (passage < low[text]) | (passage < high[text]) & (own < found - block.bounds[text])
        frequent[:] = False
        frequent[found[earlier]] = True
        return frequent


def _numbered(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(text, doc, tie): ``tie`` tells apart rows that repeat an id."""
    return docs.select(F.col(text).alias("text"), F.col(key).alias("doc"),
                       F.xxhash64(text).bitwiseAND(F.lit(0x7FFFFFFF)).alias("tie"))


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """(rows, documents, ties, block) for texts of about ``BLOCK_BYTES``, in order of documents."""
    for batch in batches:
        documents = [(d is not None, d, t) for d, t in
                     zip(batch["doc"].to_pylist(), batch["tie"].to_pylist())]
        batch = batch.take(pa.array(sorted(range(len(documents)), key=documents.__getitem__), pa.int64()))
        documents.sort()
        start, size, values = 0, 0, []
        for i, value in enumerate(texts(batch["text"]), 1):
            values.append(value)
            size += len(value)
            if size >= BLOCK_BYTES or i == batch.num_rows:
                rows = batch.slice(start, i - start)
                yield rows, documents[start:i], rows["tie"].to_numpy(), Block(values, window)
                start, size, values = i, 0, []


def _each(rows: DataFrame, make: Callable, fields: str, window: int) -> DataFrame:
    """Long columns from ``make(rows, documents, ties, block)``, the first being the text's number.

    ``rows`` are (text, doc, tie) and perhaps a list of places for each text.  The result has
    ``doc`` in place of the text's number.
    """
    names = ["doc", *(f.split()[0] for f in fields.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _blocks(batches, window):
            text, *columns = make(*held)
            yield pa.record_batch([held[0]["doc"].take(pa.array(text)), *map(pa.array, columns)], names=names)

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, {fields}")


def _start() -> Column:
    """The window's number in a place."""
    return F.col("at").bitwiseAND(F.lit(0xFFFFFFFF))


def _with_places(docs: DataFrame, found: DataFrame, value: Column, how: str) -> DataFrame:
    """``docs`` with ``listed``: the ``value`` of every row of ``found`` (doc, at) of the document."""
    listed = (found.select(F.col("doc").alias("_doc"), F.shiftright("at", 32).alias("_tie"), value.alias("v"))
              .groupBy("_doc", "_tie").agg(F.collect_list("v").alias("listed")))
    same = docs["doc"].eqNullSafe(listed["_doc"]) & (docs["tie"] == listed["_tie"])
    return docs.join(listed, same, how).select("text", "doc", "tie", "listed")


def frequent_passages(docs: DataFrame, repeated: DataFrame, window: int) -> Reference:
    """The reference: where each of the most frequent names first occurs, with its words."""
    top = repeated.orderBy(F.desc("n"), "name").limit(FREQUENT).checkpoint()

    def words(rows, documents, ties, block):
        # With the windows up to the next name, as a text may repeat a few words over and over.
        chosen = block.under_starts(rows["listed"])
        start, end = _runs(chosen)
        end = np.minimum(end + window - 1 + GRAM, block.bounds[block.text_of[start] + 1])
        sizes = end - start
        at = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        text = block.text_of[at]
        return (text, block.hashes[at].view(np.int64), at - block.bounds[text],
                np.repeat(start, sizes) - block.bounds[text], ties[text])

    held = _with_places(docs, top.select("first.doc", "first.at"), _start(), "inner")
    rows = _each(held, words, "word bigint, at bigint, passage bigint, tie bigint", window)
    # Bounded by FREQUENT passages of fewer than two windows each.
    passages: dict[tuple, dict[int, int]] = {}
    for doc, word, at, passage, tie in rows.collect():
        passages.setdefault(((doc is not None, doc, tie), passage), {})[at] = word % 2**64
    return Reference([r["name"] for r in top.select("name").collect()],
                     [(*k, [w[at] for at in sorted(w)]) for k, w in passages.items()], window)


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, text): the kept words of every document, joined by one space."""
    if window <= GRAM:
        raise ValueError(f"windows need more than {GRAM} words")
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = _numbered(docs, key, text)

    def names(rows, documents, ties, block):
        return block.text_of[block.starts], block.names, block.places(block.starts, ties)

    named = _each(docs, names, "name bigint, at bigint", window)
    repeated = (named.groupBy("name").agg(F.count(F.lit(1)).alias("n"),
                                          F.min(F.struct("doc", "at")).alias("first"))
                .filter("n > 1").checkpoint())
    reference = spark.sparkContext.broadcast(frequent_passages(docs, repeated, window))

    def left_over(rows, documents, ties, block):
        """Windows to compare have ``n`` = 0; the others are runs of ``n`` known repeats."""
        known = reference.value.repeated(block, documents)
        asked = np.flatnonzero(block.under_starts(rows["listed"]) & ~known)
        # Rows that repeat a document add nothing.
        twins = np.array([False] + [a == b for a, b in zip(documents, documents[1:])])
        asked = asked[~twins[block.text_of[asked]]]
        hashes = _rolled(block.hashes, window)
        _, first = np.unique(hashes[asked], return_index=True)
        known[np.delete(asked, first)] = True
        # In text order, as neighbouring rows then compress well.
        asked = asked[np.sort(first)]
        start, end = _runs(known)
        at = np.r_[asked, start]
        # Known repeats are spread by their places.
        spread = np.r_[hashes[asked], _mixed(hashes[start] + start.astype(np.uint64) * FACTOR)]
        return (block.text_of[at], spread.view(np.int64), block.places(at, ties),
                np.r_[np.zeros(len(asked), np.int64), end - start])

    candidates = _with_places(docs, named.join(repeated.select("name"), "name"), _start(), "inner")
    place = F.struct("doc", "at")
    later = (_each(candidates, left_over, "hash bigint, at bigint, n bigint", window)
             .withColumn("first", F.first(place).over(Window.partitionBy("hash", "n").orderBy("doc", "at")))
             .filter((F.col("n") > 0) | ~place.eqNullSafe(F.col("first"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for value, listed in zip(texts(batch["text"]), batch["listed"]):
                words = value.split()
                sizes.append(len(words))
                if listed.is_valid:
                    runs = listed.values.to_numpy()
                    start = runs & 0xFFFFFFFF
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + np.maximum(runs >> 32, 1) + window - 1, -1)
                    words = list(compress(words, (np.cumsum(cover[:-1]) == 0).tolist()))
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch["doc"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc", "n_words", "n_removed", "text"])

    kind = docs.schema["doc"].dataType.simpleString()
    return _with_places(docs, later, _start().bitwiseOR(F.shiftleft("n", 32)), "left").mapInArrow(
        keep, f"doc {kind}, n_words bigint, n_removed bigint, text string").withColumnRenamed("doc", key)
