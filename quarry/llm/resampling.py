"""Importance resampling: draw the documents that look most like a target set.

A text's features are its runs of one to three words, hashed into buckets.  A
bucket's gain is the logarithm of its share in the target texts over its share in
all documents; a document's weight is the sum of its features' gains.  Adding
Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to the weights' exponentials (Xie et al., "Data
Selection for Language Models via Importance Resampling", NeurIPS 2023).

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case.  One table of 256 bytes lower-cases a text and blanks its separators;
the hash of a run continues that of the run one word shorter.

NULL texts count as empty: no features, weight 0.  Rows that repeat an id are
documents of their own, with the same noise.  A NULL id has a noise of its own
and comes first among equal scores.  Without documents nothing is drawn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bytewords import texts, word_lists
from quarry.operators.ordering import with_position

BUCKETS = 10_000
LONGEST_RUN = 3
# Gains, weights and scores are whole thousandths, so sums don't depend on their order.
SCALE = 1000
# ASCII letters and digits and all bytes of longer characters stay; the rest is blank.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each part of a text its number of words and the buckets of the runs ending there."""
    before: list[bytes] = []
    for new in word_lists(text.translate(PLAIN)):
        words = before + new
        spaced = [b" " + w for w in words]
        hashes = list(map(crc32, words))
        found = [hashes[len(before):]]
        for n in range(1, LONGEST_RUN):
            hashes = list(map(crc32, spaced[n:], hashes))
            found.append(hashes[max(len(before) - n, 0):])
        before = words[1 - LONGEST_RUN:]
        yield len(new), np.array([h for part in found for h in part], np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for value in texts(batch.column(0)):
                for _, buckets in features(value):
                    counts.update(buckets.tolist())
        yield pa.record_batch([pa.array(counts.keys(), pa.int64()),
                               pa.array(counts.values(), pa.int64())], names=["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    # One row per bucket at most.
    for row in (docs.select(text).mapInArrow(run, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, from its counts in all documents and in the target texts."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(SCALE * np.log(
        (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_features, weight) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in texts(batch.column(1)):
                parts = [(n, len(b), int(gain[b].sum())) for n, b in features(value)]
                rows.append([sum(column) for column in zip(*parts)] or [0, 0, 0])
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)],
                                  names=["_key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_key"), F.col(text)).mapInArrow(
        run, f"_key {kind}, n_words bigint, n_features bigint, weight bigint")
        .withColumnRenamed("_key", key))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise that hangs only on the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_features, weight, score, rank) of every document; undrawn ones have no rank.

    Draws ``percent`` of the documents with at least ``least_words`` words.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = (weigh(docs, gain, key, text)
              .withColumn("score", F.col("weight") + noise(F.col(key), seed))
              .withColumn("_fit", F.col("n_words") >= least_words).checkpoint())
    placed = with_position(scored, [F.desc("_fit"), F.desc("score"), F.asc(key)], "_place", as_long=True)
    # The documents that fit come first, so the count is read from the saved places.
    placed = placed.checkpoint()
    drawn = placed.filter("_fit").count() * percent // 100
    return placed.select(key, "n_features", "weight", "score",
                         F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank"))
