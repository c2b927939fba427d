"""Byte-level BPE encoding and decoding of whole columns of text.

A single space between two other characters always starts a new token, so a
text is encoded word by word.  The corpus' most frequent words are compiled,
with their token ids, into a memory-mapped automaton (``lexicon``); words that it
lacks are merged exactly, pair by pair in the order of the vocabulary.  Each task keeps a bounded
cache of the words it met.

NULL texts count as empty and have no ids.  A special token written out in a
text becomes that token's id, as the tokenizer does.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.lexicon import Lexicon, build
from quarry.llm.storage import open_folder
from quarry.session import checkpoint_root, fresh_folder

WORD_BREAK = r"(?<=\S) (?=\S)"
# Frequent words in the automaton, and the longest of them in characters.
LEXICON_WORDS = 10_000
# Words rarer than one in so many are not considered, which bounds what the driver receives.
RAREST_WORD = 100_000
LONGEST_WORD = 64
# Bounds of a task's memory: words cached, characters encoded at a time.
CACHED_WORDS = 150_000
GROUP_CHARS = 1_000_000
# How byte-level BPE cuts a text before merging.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_RUN},}}")
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def special_tokens(definition: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token id.

    Byte-level vocabularies write a byte as itself where it is printable and as
    the next free character from U+0100 on where it is not.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {i: t.encode() for t, i in special_tokens(definition).items()}
    table = {i: bytes(byte_of[c] for c in t)
             for t, i in json.loads(definition)["model"]["vocab"].items()
             if i not in special} | special
    return [table.get(i, b"") for i in range(max(table) + 1)]


@lru_cache(maxsize=2)
def merger(definition: str) -> tiktoken.Encoding:
    """Merges by the same vocabulary; kept by the worker process for its next tasks."""
    special = special_tokens(definition)
    ranks = {b: i for i, b in enumerate(token_bytes(definition)) if i not in special.values()}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks,
                             special_tokens=special)


def decoded(ids: bytes, table: list[bytes]) -> str:
    """The text of little-endian 32-bit ``ids``."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(
        "utf-8", "replace")


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The ``LEXICON_WORDS`` most frequent words of the corpus, the first by name on a tie.

    Words over ``LONGEST_WORD`` characters are left out, as they rarely repeat, and so are
    those that make up less than one in ``RAREST_WORD`` of all words.
    """
    checkpoint_root(docs.sparkSession)
    words = docs.select(F.explode(F.slice(
        F.split(text, WORD_BREAK), F.lit(2), F.lit(2**31 - 1))).alias("word"))
    counts = words.filter(F.length("word") <= LONGEST_WORD).groupBy("word").count().checkpoint()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    top = counts.filter(F.col("count") * RAREST_WORD >= total).orderBy(F.desc("count"), "word").limit(LEXICON_WORDS)
    return [row["word"] for row in top.collect()]


def compile_lexicon(spark: SparkSession, words: list[str], definition: str) -> str:
    """Write the automaton of ``words`` to the shared folder and send it to all executors."""
    merge = merger(definition)
    data = build({f" {w}".encode(): merge.encode(f" {w}", allowed_special="all") for w in words})
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    folder = fresh_folder(spark, "lexicon")
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        np.save(out, data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


class Encoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, definition: str, lexicon: Lexicon):
        self.merger, self.lexicon = merger(definition), lexicon
        self.special = tuple(special_tokens(definition))
        self.known: dict[str, bytes] = {}

    def _merge(self, text: str) -> bytes:
        """The ids of ``text``.

        A long run of white space is merged as the one piece that it is; finding it as part
        of ``PIECES`` would exhaust the pattern's stack.  The last character before a word
        belongs to what follows.
        """
        if len(text) < LONG_RUN:
            return np.array(self.merger.encode(text, allowed_special="all"), "<u4").tobytes()
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            ids += self.merger.encode(text[start:run.start()], allowed_special="all")
            ids += self.merger._encode_single_piece(text[run.start():end])
            start = end
        return np.array(ids + self.merger.encode(text[start:], allowed_special="all"), "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [re.split(WORD_BREAK, t) for t in texts]
        new = list(set().union(*(s[1:] for s in split)).difference(self.known))
        if new:
            spaced = [" " + w for w in new]
            places = self.lexicon.find([w.encode("utf-8", "surrogatepass") for w in spaced])
            for word, text, place in zip(new, spaced, places.tolist()):
                self.known[word] = (self._merge(text) if place < 0 else
                                    self.lexicon.ids_at(place).astype("<u4").tobytes())
        get = self.known.__getitem__
        out = [self._merge(s[0]) + b"".join(map(get, s[1:])) for s in split]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return out


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about GROUP_CHARS characters together, with the first one's place."""
    start, group, size = 0, [], 0
    for i, value in enumerate(column):
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield start, group
            start, group, size = i + 1, [], 0
    if group:
        yield start, group


def _encode_rows(docs: DataFrame, key: str, text: str, definition: str,
                 columns: dict[str, str]) -> DataFrame:
    """``key`` and those of n_tokens, ids and decoded that ``columns`` gives with their types."""
    name = compile_lexicon(docs.sparkSession, frequent_words(docs, text), definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))
        table = token_bytes(shared.value)
        make = {"n_tokens": lambda ids: pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids": lambda ids: pa.array(ids, pa.binary()),
                "decoded": lambda ids: pa.array([decoded(i, table) for i in ids], pa.string())}
        for batch in batches:
            for start, texts in _groups(batch.column(0)):
                ids = encoder.encode(texts)
                yield pa.record_batch([batch.column(1).slice(start, len(texts)),
                                       *(make[c](ids) for c in columns)], names=["_key", *columns])

    kind = docs.schema[key].dataType.simpleString()
    fields = ", ".join([f"_key {kind}", *(f"{c} {t}" for c, t in columns.items())])
    return (docs.select(F.col(text), F.col(key).alias("_key")).mapInArrow(run, fields)
            .withColumnRenamed("_key", key))


def encode(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
           with_decoded: bool = False) -> DataFrame:
    """(key, ids): the token ids of every text as little-endian unsigned 32-bit integers.

    ``definition`` is the JSON text of a byte-level BPE tokenizer.  ``with_decoded``
    adds ``decoded``, the text decoded from the ids in the same pass.
    """
    columns = {"ids": "binary"} | ({"decoded": "string"} if with_decoded else {})
    return _encode_rows(docs, key, text, definition, columns)


def token_counts(docs: DataFrame, definition: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(key, n_tokens) of every text."""
    return _encode_rows(docs, key, text, definition, {"n_tokens": "bigint"})


def decode(encoded: DataFrame, definition: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of ``ids``; special tokens are written out."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value)
        for batch in batches:
            at = batch.schema.get_field_index(ids)
            texts = [decoded(i.as_py() or b"", table) for i in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, `{name}` string")
