"""Toxicity scores that see through disguised spelling.

Texts are first restored (``deobfuscate``), then scored by the three most telling
words or word beginnings that they hold, as written or restored.  Beginnings let
inflected and compound forms of an insult count as well; three, because rare words
lean to one side by chance.

Training is one distributed pass over all texts.  Every text teaches the decoder
its letter pairs.  Labelled texts also count, for every word and beginning, the
toxic and the clean documents that hold it.  Only those that lean to toxic texts
are kept.  ``training_labels`` bounds the labelled texts, so that their labels can
be broadcast and no text is shuffled.

How much evidence makes a text toxic is learnt too: ``calibrate`` weighs every
labelled text by what the others alone teach, and sets the bar that tells toxic
from clean ones best.  So the bar follows the weights as the labels grow in number.

NULL and empty texts hold no evidence and get the lowest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from heapq import nlargest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import deobfuscate as de

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)
# About as many labelled documents are learnt from.
MOST_LABELLED = 100_000
# A feature needs this many toxic documents.
MIN_TOXIC = 3
# Evidence that a feature must give: it is this many times as frequent in toxic documents.
LEAST_RATIO = 2.0
STRONGEST = 3
# The score of a text whose evidence just meets the bar.
SCORE_AT_BAR = 0.7
# Evidence is put into steps of this size to find the bar; no bar is below one.
STEP = 0.1
LEAST_BAR = 1.0
# A training task passes its counts on at this many features.
HELD_FEATURES = 300_000


class Model(NamedTuple):
    # Clean and toxic documents that hold each feature, and of both in all.
    counts: dict[str, tuple[int, int]]
    n_clean: int
    n_toxic: int
    pairs: np.ndarray
    bar: float = LEAST_BAR


def log_odds(clean: int, toxic: int, n_clean: int, n_toxic: int) -> float:
    """Evidence for toxic that a feature in so many of all documents gives."""
    return math.log((toxic + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean + 1))


class Scales:
    """Weighs texts by a model."""

    def __init__(self, model: Model):
        self.model = model
        self.evidence = {f: log_odds(*c, model.n_clean, model.n_toxic) for f, c in model.counts.items()}
        self.whole = {f[:-1] for f in self.evidence if f.endswith(".")}
        self.begun = {f for f in self.evidence if not f.endswith(".")}
        self.decoder = de.Decoder(model.pairs, self.whole, self.begun)

    def weight(self, text: str | None, label: int | None = None) -> float:
        """Evidence that ``text`` is toxic; with its ``label`` what all other labelled texts say."""
        lowered = (text or "").lower()
        words = written = set(WORDS.findall(lowered))
        restored = self.decoder.text(lowered)
        if restored != lowered:
            words = written.union(WORDS.findall(restored))
        found = {f"{w}." for w in words & self.whole}.union(
            *({w[:n] for w in words if len(w) > n} & self.begun for n in BEGINNINGS))
        if label is None:
            return sum(nlargest(STRONGEST, (self.evidence[f] for f in found)))
        return sum(nlargest(STRONGEST, self._without(label, found, features(written))))

    def _without(self, label: int, found: set[str], own: set[str]) -> Iterator[float]:
        """The evidence of ``found`` without a text with this ``label`` that counted for ``own``."""
        n_clean, n_toxic = self.model.n_clean - (1 - label), self.model.n_toxic - label
        for feature in found:
            clean, toxic = self.model.counts[feature]
            if feature in own:
                clean, toxic = clean - (1 - label), toxic - label
            if toxic >= MIN_TOXIC:
                yield max(0.0, log_odds(clean, toxic, n_clean, n_toxic))


def features(words: set[str]) -> set[str]:
    """Lower-cased words, marked by a point, and their beginnings."""
    return {f"{w}." for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) > n}


def training_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic",
                    most: int = MOST_LABELLED) -> DataFrame:
    """(key, label) of about ``most`` labelled documents, drawn by a hash of the key.

    Of several labels for one key the largest counts.
    """
    single = (labels.dropna(subset=[key, label]).groupBy(key).agg(F.max(label).alias(label)))
    steps = 1 << 30
    share = most / max(single.count(), most)
    return single.filter(F.pmod(F.xxhash64(key), F.lit(steps)) < int(share * steps))


def fit(texts: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Learn from texts and their labels (1: toxic; NULL: not labelled).

    Without toxic texts there is no evidence, and no text is found toxic.
    """
    def passed_on(clean: Counter, toxic: Counter) -> pa.RecordBatch:
        names = list(clean.keys() | toxic.keys())
        return pa.record_batch([pa.array(names, pa.string()),
                                pa.array([clean[n] for n in names], pa.int64()),
                                pa.array([toxic[n] for n in names], pa.int64())],
                               names=["feature", "clean", "toxic"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, spelt = (Counter(), Counter()), Counter()
        pairs = np.zeros((de.STATES, de.STATES), np.int64)
        for batch in batches:
            for body, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(WORDS.findall((body or "").lower()))
                spelt.update(words)
                if toxic is not None:
                    seen[toxic].update(features(words))
                    seen[toxic]["#"] += 1
                if len(seen[0]) + len(seen[1]) + len(spelt) > HELD_FEATURES:
                    yield passed_on(*seen)
                    de.count_pairs(spelt, pairs)
                    seen, spelt = (Counter(), Counter()), Counter()
        yield passed_on(*seen)
        de.count_pairs(spelt, pairs)
        places = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array([f"#{p}" for p in places.tolist()], pa.string()),
                               pa.array(pairs.flat[places], pa.int64()),
                               pa.array(np.zeros(len(places), np.int64))],
                              names=["feature", "clean", "toxic"])

    rows = texts.select(F.col(text), (F.col(label) == 1).cast("int").alias("label"))
    counts = (rows.mapInArrow(count, "feature string, clean bigint, toxic bigint")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .checkpoint())
    pairs = np.zeros(de.STATES ** 2)
    n_clean = n_toxic = 0
    for name, clean, toxic in counts.filter(F.col("feature").startswith("#")).collect():
        if name == "#":
            n_clean, n_toxic = clean, toxic
        else:
            pairs[int(name[1:])] = clean
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 1) / (n_clean + 1))
    leaning = counts.filter(~F.col("feature").startswith("#") & (F.col("toxic") >= MIN_TOXIC)
                            & (ratio >= LEAST_RATIO))
    model = Model({f: (clean, toxic) for f, clean, toxic in leaning.collect()}, n_clean, n_toxic,
                  de.pair_model(pairs.reshape(de.STATES, de.STATES)))
    return model._replace(bar=calibrate(rows.dropna(subset=["label"]), model))


def best_bar(weighed: list[tuple[int, int, int]]) -> float:
    """The bar with the best F1, from (step, clean, toxic): texts by evidence in steps of ``STEP``.

    It lies midway between the evidence that it lets pass and the next that it finds toxic.
    """
    n_toxic = sum(toxic for _, _, toxic in weighed)
    steps = sorted((w for w in weighed if w[0] * STEP >= LEAST_BAR), reverse=True)
    best, bar, right, found = 0.0, LEAST_BAR, 0, 0
    for (step, clean, toxic), (lower, *_) in zip(steps, [*steps[1:], (LEAST_BAR / STEP,)]):
        right, found = right + toxic, found + clean + toxic
        if 2 * right / (found + n_toxic) > best:
            best, bar = 2 * right / (found + n_toxic), STEP * (step + lower) / 2
    return bar


def calibrate(labelled: DataFrame, model: Model) -> float:
    """The evidence from which a text counts as toxic, from (text, label) rows that ``model`` learnt from.

    Each text is weighed without its own part in the model, as a new text would be.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales, seen = Scales(shared.value), Counter()
        for batch in batches:
            for body, label in zip(*(c.to_pylist() for c in batch.columns)):
                seen[round(scales.weight(body, label) / STEP), label] += 1
        yield pa.record_batch([pa.array([s for s, _ in seen], pa.int32()),
                               pa.array([n * (1 - y) for (_, y), n in seen.items()], pa.int64()),
                               pa.array([n * y for (_, y), n in seen.items()], pa.int64())],
                              names=["step", "clean", "toxic"])

    steps = (labelled.mapInArrow(weigh, "step int, clean bigint, toxic bigint")
             .groupBy("step").agg(F.sum("clean"), F.sum("toxic")))
    return best_bar([tuple(r) for r in steps.collect()])


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): 0 to 1, higher where a text is likelier toxic; ``SCORE_AT_BAR`` or more counts as toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales, at_bar = Scales(shared.value), math.log(1 / SCORE_AT_BAR - 1)
        for batch in batches:
            scores = [1 / (1 + math.exp(at_bar + shared.value.bar - scales.weight(v.as_py())))
                      for v in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())],
                                  names=["id", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("id"), F.col(text)).mapInArrow(run, f"id {kind}, score double")
            .withColumnRenamed("id", key))
