"""Language of web pages from their text and from what surrounds it.

Four kinds of evidence are fused by Bayes' rule, as sums of logarithms:

* the text: likelihood of its letter triples under each language's model
* the language declared in the markup, trusted as far as it agrees with the text
  over the whole collection
* the address suffix (``.de``), likewise
* the host: its pages' languages by text alone, counted by host, smoothed toward
  those of its registered domain, and these toward the whole collection

A page with little text thus follows its host, and one with much follows its
words; its own text doesn't count again in its host's pages.  Missing evidence (no
declaration, no address) adds nothing; a page with no evidence gets the most common language.

Every page gives one row, also those with a NULL or repeated id.  Without labelled texts
to learn from, languages and confidence are NULL.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

BUCKETS = 1 << 16
# Neighbouring triples repeat much of each other, so their sum counts for less.
TEXT_WEIGHT = 0.3
# Pages that a host's parent domain, and a domain's whole collection, count as.
SMOOTHING = 5.0
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")


def triples(text: str) -> np.ndarray:
    """Buckets of the letter triples of ``text``, white space and digits as one mark."""
    clean = re.sub(r"[\W\d_]+", " ", text.lower())
    points = np.frombuffer(f" {clean} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = (points[:-2] * 1_000_003 + points[1:-1]) * 1_000_003 + points[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket, from all labelled texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, language in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = seen.setdefault(language, np.zeros(BUCKETS, np.int64))
                counts += np.bincount(triples(body.as_py()), minlength=BUCKETS)
        for language, counts in seen.items():
            full = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([language] * len(full)), pa.array(full),
                                   pa.array(counts[full])], names=["lang", "bucket", "n"])

    rows = (labelled.select(F.col(text), F.col(lang)).dropna()
            .mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    places = {language: i for i, language in enumerate(languages)}
    counts[rows["lang"].map(places).to_numpy(int), rows["bucket"].to_numpy(int)] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``pages`` with ``text`` in place of ``markup``.

    ``text`` holds the log-likelihood of the visible text per language, the largest being 0.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = []
            for value in batch["markup"]:
                found = triples(HIDDEN.sub(" ", value.as_py() or ""))
                counts = np.bincount(found, minlength=BUCKETS)
                full = np.flatnonzero(counts)
                fit_of = TEXT_WEIGHT * (table[:, full] @ counts[full].astype(np.float64))
                rows.append((fit_of - fit_of.max()).tolist())
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(rows, pa.list_(pa.float64()))],
                                  names=[*kept, "text"])

    kept = [c for c in pages.columns if c != "markup"]
    fields = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.mapInArrow(run, f"{fields}, text array<double>")


def _first_best(scores: Column, languages: list[str]) -> Column:
    return F.get(F.array(*[F.lit(x) for x in languages]),
                 F.array_position(scores, F.array_max(scores)).cast("int") - 1)


def _likelihoods(judged: DataFrame, mark: str, languages: list[str]) -> DataFrame:
    """(mark, log P(mark | language) per language), with the text's verdict as the language."""
    counts = judged.filter(F.col(mark).isNotNull()).groupBy(mark).agg(
        *[F.count(F.when(F.col("by_text") == x, 1)).alias(f"n{i}") for i, x in enumerate(languages)])
    totals = judged.filter(F.col(mark).isNotNull()).agg(
        *[F.count(F.when(F.col("by_text") == x, 1)) for x in languages]).first()
    return counts.select(mark, F.array(*[
        F.log((F.col(f"n{i}") + 1) / (totals[i] + 10)) for i in range(len(languages))]
    ).alias(f"{mark}_fit"))


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray], key: str = "page_id",
             url: str = "url", markup: str = "html") -> DataFrame:
    """(key, host, declared, suffix, by_text, language, confidence) per page."""
    checkpoint_root(pages.sparkSession)
    languages = model[0]
    host = F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1),
                            F.lit("")))
    declared = F.lower(F.nullif(F.regexp_extract(
        markup, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1), F.lit("")))
    marked = (pages.select(F.col(key).alias("id"), host.alias("host"), declared.alias("declared"),
                           F.col(markup).alias("markup"))
              .withColumn("domain", F.substring_index("host", ".", -2))
              .withColumn("suffix", F.substring_index("host", ".", -1)))
    if not languages:
        unknown = [F.lit(None).cast("string").alias(c) for c in ("by_text", "language")]
        return marked.select(F.col("id").alias(key), "host", "declared", "suffix", *unknown,
                             F.lit(None).cast("double").alias("confidence"))
    judged = (text_evidence(marked, model)
              .withColumn("by_text", _first_best(F.col("text"), languages)).checkpoint())

    numbers = range(len(languages))
    counts = [F.count(F.when(F.col("by_text") == x, 1)) for x in languages]
    overall = judged.agg(*counts).first()
    shares = [(n + 1) / (sum(overall) + len(languages)) for n in overall]
    domains = judged.groupBy("domain").agg(*[c.alias(f"d{i}") for i, c in enumerate(counts)])
    hosts = judged.groupBy("host", "domain").agg(*[c.alias(f"h{i}") for i, c in enumerate(counts)])
    # The page itself is left out of the pages of its host and domain.
    own = [F.when(F.col("by_text") == x, 1).otherwise(0) for x in languages]
    in_domain, in_host = sum(F.col(f"d{i}") for i in numbers) - 1, sum(F.col(f"h{i}") for i in numbers) - 1
    domain_share = [(F.col(f"d{i}") - own[i] + SMOOTHING * shares[i]) / (in_domain + SMOOTHING)
                    for i in numbers]
    prior = F.array(*[F.log((F.col(f"h{i}") - own[i] + SMOOTHING * domain_share[i]) / (in_host + SMOOTHING))
                      for i in numbers])
    known = F.when(F.col("h0").isNotNull(), prior)
    joined = (judged.join(hosts.join(domains, "domain").drop("domain"), "host", "left")
              .withColumn("prior", known))
    for mark in ("declared", "suffix"):
        joined = joined.join(_likelihoods(judged, mark, languages), mark, "left")
    nothing = F.array(*[F.lit(0.0)] * len(languages))
    common = F.array(*[F.lit(math.log(s)) for s in shares])
    fused = F.array(*[
        F.get("text", F.lit(i)) + F.get(F.coalesce("prior", common), F.lit(i))
        + F.get(F.coalesce("declared_fit", nothing), F.lit(i))
        + F.get(F.coalesce("suffix_fit", nothing), F.lit(i)) for i in numbers])
    odds = F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("fused")))
    return joined.withColumn("fused", fused).select(
        F.col("id").alias(key), "host", "declared", "suffix", "by_text",
        _first_best(F.col("fused"), languages).alias("language"), (1 / odds).alias("confidence"))
