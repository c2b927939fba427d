"""Round trips: tables exported to their plain-text layouts and read back give
the same rows and the same job results as the parquet tables."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import book, heroes, movies, people, purchases, weather
from quarry.sources import delimited, sinks, text
from quarry.sources.tables import FORMAT_OPTION, RATINGS, read_table
from tests.oracle import assert_same_rows, spark_rows

KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@pytest.fixture(scope="module")
def text_dir(spark, sf_dir, scratch):
    out = os.path.join(scratch, "text-tables")
    for name in ("friend_profiles", "purchase_records", "weather_readings"):
        (read_table(spark, sf_dir, name).write.options(**KEEP_SPACES)
         .csv(f"{out}/{name}"))
    read_table(spark, sf_dir, "movie_ratings").write.csv(f"{out}/movie_ratings", sep="\t")
    (read_table(spark, sf_dir, "movie_titles").select("movie_id", "title", "release_date")
     .write.options(**KEEP_SPACES).csv(f"{out}/movie_titles", sep="|"))
    (read_table(spark, sf_dir, "hero_names").write.options(**KEEP_SPACES)
     .csv(f"{out}/hero_names", sep=" ", quoteAll=True))
    for name in ("book_lines", "hero_links"):
        (read_table(spark, sf_dir, name).orderBy("line_id").coalesce(1).select("value")
         .write.text(f"{out}/{name}"))
    return out


def _same_job(spark, job, sf_dir, text_dir, **kw):
    expected = spark_rows(job(spark, sf_dir, **kw))
    spark.conf.set(FORMAT_OPTION, "text")
    try:
        got = spark_rows(job(spark, text_dir, **kw))
    finally:
        spark.conf.set(FORMAT_OPTION, "parquet")
    assert_same_rows(got, expected)


@pytest.mark.parametrize("job", [
    people.friends_by_age_ceiling, people.teenagers_sql, people.profiles_sorted,
    purchases.customer_total_spend, purchases.customer_spend_descending,
    weather.station_min_temperature, weather.station_temperature_span,
    movies.rating_histogram, movies.popular_movies, movies.popular_movies_named,
    movies.movie_pair_similarity,
    book.word_count_whitespace, book.word_count_words, book.book_line_stats,
    heroes.parse_adjacency, heroes.hero_degrees, heroes.least_connected_heroes,
    heroes.hero_name_lookup,
], ids=lambda f: f.__name__)
def test_text_layout_gives_same_results(spark, sf_dir, text_dir, job):
    _same_job(spark, job, sf_dir, text_dir)


def test_catalogue_keeps_every_title(spark, sf_dir, text_dir):
    got = {r.movie_id: r.title for r in delimited.read_catalog(
        spark, f"{text_dir}/movie_titles").collect()}
    titles = {r.movie_id: r.title for r in read_table(spark, sf_dir, "movie_titles").collect()}
    assert got == titles


@pytest.mark.parametrize("title,encoding", [("七人 Café\ufffd (1954) ", "UTF-8"), ("Café (1990)", "ISO-8859-1")])
def test_catalogue_encodings(spark, tmp_path, title, encoding):
    (tmp_path / "part").write_bytes(f"5|{title}|x\n".encode(encoding))
    settings = {} if encoding == "UTF-8" else {"encoding": encoding}
    assert delimited.read_catalog(spark, str(tmp_path), **settings).first().title == title


def test_double_colon_ratings_round_trip(spark, sf_dir, scratch):
    out = os.path.join(scratch, "ratings-double-colon")
    ratings = read_table(spark, sf_dir, "movie_ratings")
    ratings.write.csv(out, sep="::")
    back = delimited.read_double_colon(spark, out, RATINGS)
    assert_same_rows(spark_rows(back), spark_rows(ratings))


def test_header_csv_round_trip(spark, sf_dir, scratch):
    out = os.path.join(scratch, "people-header")
    people_df = read_table(spark, sf_dir, "friend_profiles")
    people_df.write.options(**KEEP_SPACES).csv(out, header=True)
    back = delimited.read_csv_with_header(spark, out)
    assert back.columns == people_df.columns
    assert back.count() == people_df.count()


def test_log_files_as_lines(spark, sf_dir, scratch):
    out = os.path.join(scratch, "log-files")
    lines = read_table(spark, sf_dir, "log_lines")
    lines.select("value").write.text(out)
    back = text.read_numbered_lines(spark, out, with_file=True)
    assert back.count() == lines.count()
    assert back.select("line_id").distinct().count() == lines.count()
    assert back.filter(F.col("file_name").isNull()).count() == 0


def test_report_sink_keeps_order(spark, scratch):
    out = os.path.join(scratch, "report")
    rows = spark.createDataFrame([(i, f"line {i}") for i in range(1, 200)],
                                 "position int, line string").repartition(7)
    sinks.write_report(rows, out, single_file=True)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        assert fh.read().splitlines() == [f"line {i}" for i in range(1, 200)]


def test_export_reads_double_colon_ratings(spark, sf_dir, scratch, duck):
    from quarry.plans import movies
    from tests.oracle import check_against_sql
    out = os.path.join(scratch, "ratings-for-export")
    read_table(spark, sf_dir, "movie_ratings").write.csv(out, sep="::")
    got = movies.similar_movies_export(spark, sf_dir, ratings_path=out)
    check_against_sql(got, duck, movies.SIMILAR_MOVIES_EXPORT_SQL)


def test_command_line_arguments():
    from quarry.__main__ import parse
    args, params = parse(["movies.similar_movies", "/data", "--item", "50",
                          "--min-score", "0.5", "--show", "5"])
    assert args.job == "movies.similar_movies" and args.show == 5
    assert params == {"item": 50, "min_score": 0.5}


def test_header_row_names_the_people_columns(spark, sf_dir, scratch):
    path = os.path.join(scratch, "people-with-header")
    (spark.read.parquet(f"{sf_dir}/friend_profiles.parquet")
     .select("num_friends", "name", "age", "person_id").write.csv(path, header=True))
    want = people.friends_by_age_rounded(spark, sf_dir).collect()
    assert people.friends_by_age_rounded(spark, sf_dir, people_csv=path).collect() == want
