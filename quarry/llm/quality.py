"""Quality rules whose cutoffs come with a guarantee against rejecting good text.

Fixed base rules reject texts that are too short or mostly repetition.  The
other documents get a junk rate: symbols, shouts ("!!") or words repeating the
word before, whichever is most frequent per word.  For each stratum (language), a labelled
holdout selects the lowest cutoff on that rate whose share of rejected good
documents is provably below a limit.

A cutoff is accepted when its number ``k`` of rejected good documents among
``n`` is so small that, were the true rate ``limit``, seeing ``k`` or fewer
would have probability at most ``risk`` (the exact binomial, or
Clopper-Pearson, bound).  ``risk`` is divided by the number of tests made
(strata x candidate cutoffs), so all accepted cutoffs hold together with
probability ``1 - risk``.

Everything runs as DataFrame functions.  NULL and empty texts have no words
and fail the base rules; a stratum with too few labels accepts no cutoff and
keeps whatever the base rules keep; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import wordarrays as wa
from quarry.session import checkpoint_root

MIN_WORDS = 20
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
# Candidate cutoffs: a junk rate above the cutoff rejects the document.
CUTOFFS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5)
# Largest share of good documents that may be rejected, and the probability
# of selecting any cutoff that breaks this limit.
LIMIT = 0.01
RISK = 0.05


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use.

    ``n_repeat_words`` counts words inside ``WINDOW``-word windows that occur
    at least twice in the text, the first occurrence included.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n", -1), lambda s: s.rlike(wa.WORD))
    df = (docs
          .withColumn("_words", wa.words(F.col(text)))
          .withColumn("_hashes", wa.word_hashes(F.col("_words")))
          .withColumn("n_words", F.size("_words").cast("bigint"))
          .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
          .withColumn("n_symbols", F.regexp_count(raw, F.lit(SYMBOLS)).cast("bigint"))
          .withColumn("n_shouts", F.regexp_count(raw, F.lit("!!")).cast("bigint"))
          .withColumn("_lines", lines)
          .withColumn("n_lines", F.size("_lines").cast("bigint"))
          .withColumn("n_dup_lines",
                      (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
          .drop("_words", "_lines"))
    # Window hashes by doubling: 2, 4, then 8 words.
    wide, span = F.col("_hashes"), 1
    while span < WINDOW:
        wide, span = wa.joined_hashes(wide, span), span * 2
    df = (df
          .withColumn("n_stutters", F.size(F.filter(
              "_hashes", lambda h, i: h == F.get(F.col("_hashes"), i - 1))).cast("bigint"))
          .withColumn("_windows", F.slice(wide, F.lit(1),
                                          F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))))
          .withColumn("_mask", wa.place_mask(F.col("n_words")))
          .drop("_hashes"))
    # Most texts repeat no window; only the others need the places of equal ones.
    df = df.withColumn("_packed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        wa.pack(F.col("_windows"), F.col("_mask")))).drop("_windows")
    packed, mask = F.col("_packed"), F.col("_mask")
    repeated = F.filter(packed, lambda x, i: (
        F.coalesce(wa.same_hash(x, F.get(packed, i - 1), mask), F.lit(False))
        | F.coalesce(wa.same_hash(x, F.get(packed, i + 1), mask), F.lit(False))))
    df = df.withColumn("_places", F.sort_array(F.transform(
        repeated, lambda x: x.bitwiseAND(mask)))).drop("_packed", "_mask")
    places, width = F.col("_places"), F.lit(WINDOW).cast("bigint")
    covered = F.aggregate(
        F.transform(places, lambda p, i: F.least(width, F.coalesce(F.get(places, i + 1) - p, width))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).drop("_places")


def base_failed() -> Column:
    """Too few words, or more than 30% of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def junk_rate() -> Column:
    """The largest of the per-word rates of symbols, shouts and stutters."""
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return F.greatest(F.col("n_symbols"), F.col("n_shouts"), F.col("n_stutters")) / per_word


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """log P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms."""
    odds = math.log(p) - math.log1p(-p)
    first = (n * math.log1p(-p)).cast("double")
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1).cast("double")) - F.log(i.cast("double")) + odds
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    one = F.lit(1).cast("bigint")
    steps = F.slice(F.sequence(F.lit(0).cast("bigint"), k), F.lit(2), F.greatest(k, one).cast("int"))
    return F.aggregate(steps, start, add, lambda acc: acc["total"])


def select_cutoffs(measured: DataFrame, labels: DataFrame, key: str, stratum: str,
                   limit: float = LIMIT, risk: float = RISK) -> DataFrame:
    """(stratum, cutoff): the lowest accepted cutoff on ``junk_rate`` per stratum.

    ``measured`` holds ``key``, ``stratum``, ``base_failed`` and ``junk_rate``;
    ``labels`` holds ``key`` and ``quality`` (1: good).  Only good documents
    that pass the base rules count, as the bound is on rejecting those.
    """
    good = (measured.filter(~F.col("base_failed"))
            .join(labels.filter("quality = 1").select(key), key, "left_semi"))
    counts = good.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col("junk_rate") > c, 1)).alias(f"k{i}")
          for i, c in enumerate(CUTOFFS)]).checkpoint()
    n_tests = max(counts.count(), 1) * len(CUTOFFS)
    tests = counts.select("stratum", "n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), F.col(f"k{i}").alias("k"))
        for i, c in enumerate(CUTOFFS)])))
    # Above the mean the probability exceeds any useful risk, so only smaller counts are tested.
    return (tests.filter(F.col("k") <= F.col("n") * limit)
            .filter(log_binomial_cdf(F.col("k"), F.col("n"), limit) <= math.log(risk / n_tests))
            .groupBy("stratum").agg(F.min("cutoff").alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          stratum: str = "lang", limit: float = LIMIT, risk: float = RISK) -> DataFrame:
    """Counts, ``base_failed``, ``junk_rate``, ``cutoff`` and ``kept`` of every row.

    Returns ``key``, ``stratum`` and the measures, one row per input row; other
    columns of ``docs`` may have any names, as only these three are read.
    """
    checkpoint_root(docs.sparkSession)
    base = docs.select(F.col(key), F.col(stratum), F.col(text).alias("_text"))
    measured = (with_counts(base, "_text").drop("_text")
                .withColumn("base_failed", base_failed())
                .withColumn("junk_rate", junk_rate()).checkpoint())
    cutoffs = select_cutoffs(measured, labels, key, stratum, limit, risk)
    return (measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["stratum"]), "left")
            .drop("stratum")
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("cutoff").isNull() | (F.col("junk_rate") <= F.col("cutoff")))))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged.

    Repeated rows are judged alike; ``key`` must identify a text.
    """
    kept = judge(docs, labels, key).filter("kept").select(F.col(key).alias("_kept_key")).distinct()
    return docs.join(kept, F.col(key).eqNullSafe(F.col("_kept_key")), "left_semi")
