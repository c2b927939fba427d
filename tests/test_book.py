"""Word counts and line statistics of the book."""

import pytest

from quarry.plans import book
from quarry.operators import text
from tests.oracle import check_against_sql, duck_rows

CASES = [
    (book.word_count_whitespace, book.WORD_COUNT_WHITESPACE_SQL),
    (book.word_count_words, book.WORD_COUNT_WORDS_SQL),
    (book.word_count_sorted_report, book.WORD_COUNT_SORTED_REPORT_SQL),
    (book.book_line_stats, book.BOOK_LINE_STATS_SQL),
    (book.book_collocations, book.BOOK_COLLOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql)


def test_distinct_words_within_five_percent(spark, sf_dir, duck):
    row = book.distinct_words_estimate(spark, sf_dir).collect()[0]
    words = duck_rows(duck, "SELECT DISTINCT unnest(regexp_split_to_array(lower(value), "
                            "'[^\\pL\\pN_]+')) AS w FROM book_lines")
    exact = len([w for w in words if w[0] != ""])
    tokens = duck_rows(duck, "SELECT count(*) FROM (SELECT unnest(regexp_split_to_array("
                             "lower(value), '[^\\pL\\pN_]+')) AS w FROM book_lines) WHERE w <> ''")
    assert abs(row["distinct_words"] - exact) <= 0.05 * exact
    assert row["exact_tokens"] == tokens[0][0]


def test_tokenizers_on_made_up_lines(spark):
    # Lines made up for the test: mixed case, apostrophe, underscore, ß,
    # superscript, accent, an empty and a whitespace-only line.
    lines = spark.createDataFrame(
        [("Don't STOP a_b Straße x² café",), ("",), ("  \t ",), ("The the, the end",)],
        "value string")
    words = sorted(r.word for r in text.tokenize_words(lines).collect())
    assert words == sorted(["don", "t", "stop", "a_b", "straße", "x²", "café",
                           "the", "the", "the", "end"])
    ws = sorted(r.word for r in text.tokenize_whitespace(lines).collect())
    assert ws == sorted(["Don't", "STOP", "a_b", "Straße", "x²", "café",
                         "The", "the,", "the", "end"])
    counts = {r.word: (r.ascii_word, r.n) for r in text.word_count_words(lines).collect()}
    assert counts["café"] == ("caf", 1) and "x²" in counts
    stats = text.line_stats(lines).collect()[0]
    assert (stats.lines, stats.blank_lines, stats.tokens, stats.longest_line) == (4, 2, 10, 6)


def test_combining_marks_split_words(spark):
    lines = spark.createDataFrame([("café x",)], "value string")
    assert sorted(r.word for r in text.tokenize_words(lines).collect()) == ["cafe", "x"]
