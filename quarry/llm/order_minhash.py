"""Order MinHash fingerprints: text signatures that follow edit distance.

A plain MinHash sees a text as a set of k-mers, so moving a passage changes
nothing.  Order MinHash (Marcais et al., ISMB 2019) numbers the occurrences of
each k-mer, selects the k-mers with the smallest hashes, puts the selected ones
back into text order and hashes that tuple: it changes when k-mers are
replaced and when they change places.

Tokens are words, so a k-mer is ``K`` words.  In scripts written without spaces every
character is a word.  One hash serves all entries of
the signature: it sends each numbered k-mer to one of ``BINS`` bins and ranks
it there, and a bin's entry hashes its two smallest k-mers in text order.

A fingerprint is a string of four characters per bin: hex digits, or ``----``
for a bin without k-mers.  Equal texts have equal fingerprints.  NULL counts as
the empty text, whose fingerprint has only empty bins.  All steps are DataFrame
functions on one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import wordarrays as wa

K = 2
BINS = 64
# Places fit 28 bits (268 million words a text); the top 6 of the other bits choose the bin.
PLACES = (1 << 28) - 1
PLACE_BITS = 28
BIN_SHIFT = 64 - 6
EMPTY_BIN = "----"
# Characters of scripts that put no spaces between words.
UNSPACED = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
            r"\p{IsTibetan}]")


def _bin(x: Column) -> Column:
    """0 to BINS - 1, rising with the signed value."""
    return F.shiftright(x, BIN_SHIFT) + BINS // 2


def spaced(text: Column) -> Column:
    """``text`` with spaces around each character of an unspaced script; ASCII texts have none."""
    return F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)


def with_fingerprint(df: DataFrame, text: str, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` under ``name``."""
    mask, zero = F.lit(PLACES), F.lit(0).cast("bigint")
    df = df.withColumn("_h", wa.word_hashes(wa.words(spaced(F.col(text)))))
    kmers = F.col("_h")
    for _ in range(K - 1):
        kmers = wa.joined_hashes(kmers, 1)
    # A text of fewer than K words is one shorter k-mer.
    whole = F.least(F.size("_h"), F.greatest(F.size("_h") - (K - 1), F.lit(1)))
    df = df.withColumn("_p", wa.pack(F.slice(kmers, F.lit(1), whole), mask)).drop("_h")

    # Equal k-mers form runs, in text order; a k-mer's number is its place in the run.
    packed, runs = F.col("_p"), F.col("_runs")
    df = df.withColumn("_runs", F.filter(
        F.transform(packed, lambda x, i: F.when(
            wa.same_hash(x, F.get(packed, i - 1), mask), F.lit(-1)).otherwise(i)),
        lambda i: i >= 0))

    def numbered(start: Column, run: Column) -> Column:
        last = F.coalesce(F.get(runs, run + 1), F.size(packed)) - 1
        return F.transform(F.sequence(start, last), lambda i, nth: F.coalesce(
            F.xxhash64(F.get(packed, i).bitwiseOR(mask), nth).bitwiseOR(mask).bitwiseXOR(mask)
            .bitwiseOR(F.get(packed, i).bitwiseAND(mask)), zero))

    df = (df.withColumn("_r", F.sort_array(F.flatten(F.transform(runs, numbered))))
          .drop("_p", "_runs"))
    # Sorted by bin and rank, a k-mer is among its bin's two smallest
    # unless the k-mer two places before is in the same bin.
    ranked = F.col("_r")
    df = df.withColumn("_c", F.filter(ranked, lambda x, i: F.coalesce(
        _bin(x) != _bin(F.get(ranked, i - 2)), F.lit(True)))).drop("_r")
    chosen = F.col("_c")

    def entry(x: Column, i: Column) -> Column:
        other = F.get(chosen, i + 1)
        a, b = F.shiftrightunsigned(x, PLACE_BITS), F.shiftrightunsigned(other, PLACE_BITS)
        digest = (F.when(F.coalesce(_bin(other) != _bin(x), F.lit(True)), F.xxhash64(a))
                  .when(x.bitwiseAND(mask) < other.bitwiseAND(mask), F.xxhash64(a, b))
                  .otherwise(F.xxhash64(b, a)))
        skipped = _bin(x) - F.coalesce(_bin(F.get(chosen, i - 1)), F.lit(-1)) - 1
        return F.when(skipped >= 0, F.concat(
            F.repeat(F.lit(EMPTY_BIN), skipped.cast("int")),
            F.lower(F.lpad(F.hex(digest.bitwiseAND(F.lit(0xFFFF))), 4, "0"))))

    # The second k-mer of a bin gives NULL, which array_join leaves out.
    return df.withColumn(name, F.rpad(
        F.array_join(F.transform(chosen, entry), ""), 4 * BINS, "-")).drop("_c")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that are filled in either fingerprint.

    Two fingerprints of empty texts have likeness 1.
    """
    places = F.sequence(F.lit(1), F.lit(4 * BINS), F.lit(4))
    pairs = F.transform(places, lambda i: F.struct(
        F.substring(a, i, F.lit(4)).alias("a"), F.substring(b, i, F.lit(4)).alias("b")))
    filled = F.filter(pairs, lambda p: (p["a"] != EMPTY_BIN) | (p["b"] != EMPTY_BIN))
    equal = F.size(F.filter(filled, lambda p: p["a"] == p["b"]))
    return F.when(F.size(filled) == 0, F.lit(1.0)).otherwise(equal / F.size(filled))
