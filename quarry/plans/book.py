"""Jobs over the lines of a book (``book_lines``): word frequencies and line statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.operators.ordering import with_position
from quarry.session import fresh_folder
from quarry.sources.sinks import write_report
from quarry.sources.tables import read_table

TABLE = "book_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The book as lines of text (one ``value`` per line)."""
    return read_table(spark, folder, TABLE).select("value")


def word_count_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each whitespace-delimited token, case and punctuation kept."""
    return text.word_count_whitespace(_lines(spark, folder))


def word_count_words(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word, split on non-word characters."""
    return text.word_count_words(_lines(spark, folder))


def word_count_sorted_report(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """Words by descending frequency, written as one text report file.

    The report holds one line per distinct word, so its size follows the
    vocabulary, not the length of the book.
    """
    counts = text.word_count_words(_lines(spark, folder))
    ranked = with_position(counts, [F.desc("n"), F.asc("word")])
    rows = ranked.select(
        "word", "n", "position",
        F.concat(F.col("ascii_word"), F.lit(":\t\t"), F.col("n").cast("string")).alias("line"))
    path = out_dir or fresh_folder(spark, "word-count-report")
    rows.write.mode("errorifexists").parquet(path + "/rows")
    written = spark.read.parquet(path + "/rows")
    write_report(written, path + "/report", single_file=True)
    return written


def distinct_words_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words (HyperLogLog++) and the exact word total."""
    return text.distinct_words_estimate(_lines(spark, folder))


def book_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines, whitespace tokens and the longest line in tokens."""
    return text.line_stats(_lines(spark, folder))


# Unicode white space as an RE2 character class (RE2's \s is ASCII-only).
_WS_CLASS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")

WORD_COUNT_WHITESPACE_SQL = f"""
WITH t AS (
  SELECT unnest(regexp_split_to_array(value, '{_WS_CLASS}')) AS word FROM book_lines),
c AS (SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word)
SELECT word, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS ascii_word, n
FROM c WHERE regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') <> ''
"""

WORD_COUNT_WORDS_SQL = r"""
WITH t AS (
  SELECT unnest(regexp_split_to_array(lower(value), '[^\pL\pN_]+')) AS word FROM book_lines),
c AS (SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word)
SELECT word, regexp_replace(word, '[^\x00-\x7F]', '', 'g') AS ascii_word, n
FROM c WHERE regexp_replace(word, '[^\x00-\x7F]', '', 'g') <> ''
"""

WORD_COUNT_SORTED_REPORT_SQL = f"""
WITH w AS ({WORD_COUNT_WORDS_SQL})
SELECT word, n,
       CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position,
       ascii_word || ':' || chr(9) || chr(9) || CAST(n AS VARCHAR) AS line
FROM w
"""

BOOK_LINE_STATS_SQL = f"""
WITH t AS (
  SELECT len(list_filter(regexp_split_to_array(value, '{_WS_CLASS}'), lambda x: x <> '')) AS k
  FROM book_lines)
SELECT count(*) AS lines, CAST(sum(CASE WHEN k = 0 THEN 1 ELSE 0 END) AS BIGINT) AS blank_lines,
       CAST(sum(k) AS BIGINT) AS tokens, CAST(max(k) AS BIGINT) AS longest_line
FROM t
"""


def book_collocations(spark: SparkSession, folder: str, least: int = 5, strength: float = 10.83) -> DataFrame:
    """Set phrases and names: words that follow each other far more often than by chance."""
    return text.collocations(_lines(spark, folder), least=least, strength=strength)


BOOK_COLLOCATIONS_SQL = r"""
WITH w AS (SELECT list_filter(regexp_split_to_array(lower(value), '[^\pL\pN_]+'), lambda x: x <> '') AS w
           FROM book_lines),
t AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
c AS (SELECT p[1] AS word1, p[2] AS word2, count(*)::DOUBLE AS n FROM t GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY word1) AS a, sum(n) OVER (PARTITION BY word2) AS b,
             sum(n) OVER () AS every FROM c),
o AS (SELECT word1, word2, n, n * every > a * b AS more, 2 * (
        n * ln(n * every / (a * b))
        + CASE WHEN a > n THEN (a - n) * ln((a - n) * every / (a * (every - b))) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) * every / ((every - a) * b)) ELSE 0 END
        + CASE WHEN every - a - b + n > 0 THEN (every - a - b + n)
               * ln((every - a - b + n) * every / ((every - a) * (every - b))) ELSE 0 END) AS strength
      FROM s)
SELECT word1, word2, n::BIGINT AS n, strength FROM o WHERE n >= 5 AND more AND strength >= 10.83
"""
