"""Word frequencies over lines of text under two tokenizers.

Tokens are produced with ``split`` + ``explode`` and counted with a
``groupBy``; partial aggregation before the shuffle means a very frequent
word ("the") costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import strip_non_ascii
from quarry.functions.text import NON_WORD_RUN, WHITESPACE_RUN
from quarry.session import checkpoint_root


def whitespace_tokens(c) -> F.Column:
    """Array of the whitespace-delimited tokens of ``c`` (no empty tokens)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, WHITESPACE_RUN), lambda t: t != "")


def word_tokens(c) -> F.Column:
    """Array of the lower-cased word tokens of ``c`` (no empty tokens)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(F.lower(col), NON_WORD_RUN), lambda t: t != "")


def tokenize_whitespace(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per whitespace-delimited token, case and punctuation kept."""
    return lines.select(F.explode(whitespace_tokens(col)).alias("word"))


def tokenize_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per lower-cased word, split on non-word characters."""
    return lines.select(F.explode(word_tokens(col)).alias("word"))


def count_tokens(tokens: DataFrame, keep_non_ascii: bool = False) -> DataFrame:
    """Occurrences per distinct token, with its ASCII-only form.

    Counting happens before stripping, so two tokens that strip to the same
    ASCII form stay separate rows.  Tokens with an empty ASCII form are
    dropped unless ``keep_non_ascii``.
    """
    counts = (tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("ascii_word", strip_non_ascii("word")))
    if not keep_non_ascii:
        counts = counts.filter(F.col("ascii_word") != "")
    return counts.select("word", "ascii_word", "n")


def word_count_whitespace(lines: DataFrame, col: str = "value") -> DataFrame:
    return count_tokens(tokenize_whitespace(lines, col))


def word_count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    return count_tokens(tokenize_words(lines, col))


def distinct_words_estimate(lines: DataFrame, col: str = "value",
                            lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of the distinct words and the exact word total.

    Each task keeps a sketch of at most 2**lg_k buckets (Apache DataSketches
    HLL; relative standard error about 0.8% at the default), so memory does
    not grow with the vocabulary; sketches are merged after the shuffle.
    """
    words = tokenize_words(lines, col)
    return words.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double")
        .alias("distinct_words"),
        F.count(F.lit(1)).alias("exact_tokens"))


def line_stats(lines: DataFrame, col: str = "value") -> DataFrame:
    """Line count, blank lines, whitespace tokens and the longest line in tokens."""
    n_tokens = F.size(whitespace_tokens(col))
    return lines.select(n_tokens.alias("__t")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("__t") == 0, 1).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.max("__t"), F.lit(0)).cast("bigint").alias("longest_line"))


def collocations(lines: DataFrame, col: str = "value", least: int = 5, strength: float = 10.83) -> DataFrame:
    """(word1, word2, n, strength): words that follow each other more often than chance would have it.

    ``strength`` is the log-likelihood ratio of the two words' occurrences (Dunning, "Accurate
    Methods for the Statistics of Surprise and Coincidence", 1993); pairs never cross lines.
    """
    checkpoint_root(lines.sparkSession)
    words = lines.select(word_tokens(col).alias("w")).filter(F.size("w") > 1)
    both = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("word1"),
                        F.slice("w", F.lit(2), F.size("w") - 1).alias("word2"))
    pairs = (words.select(F.inline(both)).toDF("word1", "word2").groupBy("word1", "word2")
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    first = pairs.groupBy("word1").agg(F.sum("n").alias("a"))
    second = pairs.groupBy("word2").agg(F.sum("n").alias("b"))
    found = pairs.filter(F.col("n") >= least).join(first, "word1").join(second, "word2")
    n, a, b, every = F.col("n"), F.col("a"), F.col("b"), F.lit(total)

    def part(seen, row, column):
        expected = row.cast("double") * column / every
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (part(n, a, b) + part(a - n, a, every - b) + part(b - n, every - a, b)
                 + part(every - a - b + n, every - a, every - b))
    whole = "decimal(19,0)"
    more = n.cast(whole) * every.cast(whole) > a.cast(whole) * b.cast(whole)
    return (found.filter(more).select("word1", "word2", "n", ratio.alias("strength"))
            .filter(F.col("strength") >= strength))
