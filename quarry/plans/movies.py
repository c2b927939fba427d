"""Jobs over movie ratings (``movie_ratings``) and the catalogue (``movie_titles``).

Ratings may repeat exactly, be re-rated later, be NULL or name a movie the
catalogue lacks; every job says how it treats them.  Titles are copied
unchanged and are NULL for ids missing from the catalogue.  The catalogue
is joined with an ordinary join: Spark turns it into a broadcast only after
measuring it at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import strip_non_ascii, strip_replacement_char
from quarry.functions.lookup import dict_lookup
from quarry.operators import recommend
from quarry.operators.ordering import top_k, top_k_per_group
from quarry.operators.tabular import count_by_key
from quarry.plans.imports import GENRE_LABELS
from quarry.session import fresh_folder
from quarry.sources.delimited import read_double_colon
from quarry.sources.sinks import write_lines
from quarry.sources.tables import read_table

RATINGS_AS_DOUBLE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows, read with their declared schema."""
    return read_table(spark, folder, "movie_ratings")


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue id and title only."""
    return read_table(spark, folder, "movie_titles").select("movie_id", "title")


def _with_titles(spark: SparkSession, folder: str, few: DataFrame,
                 titles: DataFrame | None = None) -> DataFrame:
    """Add ``title`` to a result by a left join on the catalogue.

    No broadcast is forced: Spark broadcasts the catalogue only when its
    measured size is under the broadcast threshold, and shuffles otherwise.
    """
    titles = _titles(spark, folder) if titles is None else titles
    return few.join(titles, "movie_id", "left")


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rating value in numeric order; NULL ratings form one row."""
    return count_by_key(_ratings(spark, folder), "rating").orderBy(F.asc_nulls_first("rating"))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM movie_ratings GROUP BY rating
"""


def popular_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most rating rows, whatever their values."""
    counts = count_by_key(_ratings(spark, folder), "movie_id")
    return top_k(counts, [F.desc("n"), F.asc("movie_id")], k)


POPULAR_MOVIES_SQL = """
SELECT movie_id, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS position
FROM movie_ratings GROUP BY movie_id
ORDER BY n DESC, movie_id LIMIT 10
"""


def popular_movies_named(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``popular_movies`` with catalogue titles."""
    best = popular_movies(spark, folder, k)
    return _with_titles(spark, folder, best).select("movie_id", "title", "n", "position")


POPULAR_MOVIES_NAMED_SQL = f"""
WITH p AS ({POPULAR_MOVIES_SQL})
SELECT p.movie_id, t.title, p.n, p.position
FROM p LEFT JOIN movie_titles t USING (movie_id)
"""


def movie_pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity over co-raters and support of every co-rated pair."""
    return recommend.pair_similarity(_ratings(spark, folder))


MOVIE_PAIR_SIMILARITY_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
p AS (
  SELECT a.movie_id AS item1, b.movie_id AS item2,
         CAST(a.rating AS BIGINT) AS x, CAST(b.rating AS BIGINT) AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id),
s AS (SELECT item1, item2, sum(x * y) AS xy, sum(x * x) AS xx, sum(y * y) AS yy,
             count(*) AS num_pairs FROM p GROUP BY item1, item2)
SELECT item1, item2,
       CASE WHEN sqrt(xx) * sqrt(yy) <> 0 THEN xy / (sqrt(xx) * sqrt(yy)) ELSE 0.0 END AS score,
       num_pairs
FROM s
"""


def similar_movies(spark: SparkSession, folder: str, item: int = 7,
                   min_score: float = 0.97, min_pairs: float = 50, k: int = 10) -> DataFrame:
    """Top ``k`` movies most similar to ``item`` above strict thresholds, with titles."""
    best = recommend.similar_items(_ratings(spark, folder), item, min_score, min_pairs, k)
    best = best.withColumnRenamed("item", "movie_id")
    return _with_titles(spark, folder, best).select(
        "movie_id", "title", "score", "num_pairs", "position")


def similar_movies_small(spark: SparkSession, folder: str, item: int = 7,
                         min_score: float = 0.97, k: int = 10) -> DataFrame:
    """``similar_movies`` with a support threshold of one co-rater per 2,000 rating rows."""
    rows = _ratings(spark, folder).count()
    return similar_movies(spark, folder, item, min_score, rows / 2000, k)


def _similar_sql(item: int = 7, min_score: float = 0.97, min_pairs: int | str = 50, k: int = 10,
                 title: str = "t.title") -> str:
    return f"""
WITH s AS ({MOVIE_PAIR_SIMILARITY_SQL}),
c AS (
  SELECT CASE WHEN item1 = {item} THEN item2 ELSE item1 END AS movie_id, score, num_pairs
  FROM s WHERE (item1 = {item} OR item2 = {item}) AND score > {min_score} AND num_pairs > {min_pairs}),
b AS (
  SELECT *, CAST(row_number() OVER (ORDER BY round(score, 6) DESC, num_pairs DESC, movie_id)
                 AS INTEGER) AS position
  FROM c)
SELECT b.movie_id, {title} AS title, b.score, b.num_pairs, b.position
FROM b LEFT JOIN movie_titles t USING (movie_id) WHERE b.position <= {k}
"""


SIMILAR_MOVIES_SQL = _similar_sql()
SIMILAR_MOVIES_SMALL_SQL = _similar_sql(
    min_pairs="(SELECT count(*) / 2000 FROM movie_ratings)")


def similar_movies_export(spark: SparkSession, folder: str, item: int = 7,
                          min_score: float = 0.97, min_pairs: int = 50, k: int = 10,
                          out_dir: str | None = None,
                          ratings_path: str | None = None) -> DataFrame:
    """Batch export: every pair similarity saved as text, then the top matches of ``item``.

    Ratings are taken as DOUBLE; with ``ratings_path`` they are read from
    '::'-separated lines ``user::movie::rating::time`` at that URI (a local
    folder or object storage), otherwise from the ratings table.  All pairs
    are written as text part files, one ``item1 item2 score num_pairs`` line
    per pair in no set order (and as parquet, from which the matches of
    ``item`` are read back).  Titles keep only their ASCII characters.
    """
    if ratings_path:
        raw = read_double_colon(spark, ratings_path, RATINGS_AS_DOUBLE)
    else:
        raw = _ratings(spark, folder)
    ratings = raw.withColumn("rating", F.col("rating").cast("double"))
    pairs = recommend.pair_similarity(ratings)
    path = out_dir or fresh_folder(spark, "pair-similarities")
    pairs.write.mode("errorifexists").parquet(path + "/pairs")
    saved = spark.read.parquet(path + "/pairs")
    write_lines(saved.select(F.concat_ws(" ", "item1", "item2", "score", "num_pairs")
                             .alias("line")), path + "/text")
    mine = (saved.filter((F.col("item1") == item) | (F.col("item2") == item))
            .select(F.when(F.col("item1") == item, F.col("item2")).otherwise(F.col("item1"))
                    .alias("movie_id"), "score", "num_pairs"))
    good = mine.filter((F.col("score") > min_score) & (F.col("num_pairs") > min_pairs))
    best = top_k(good, recommend.similar_order("movie_id"), k)
    titles = _titles(spark, folder).withColumn("title", strip_non_ascii("title"))
    return _with_titles(spark, folder, best, titles).select(
        "movie_id", "title", "score", "num_pairs", "position")


SIMILAR_MOVIES_EXPORT_SQL = _similar_sql(
    title="regexp_replace(t.title, '[^\\x00-\\x7F]', '', 'g')")


def similar_movies_all_items(spark: SparkSession, folder: str, min_score: float = 0.97,
                             min_pairs: int = 50, k: int = 10) -> DataFrame:
    """For every movie, its top ``k`` similar movies under the strict thresholds."""
    pairs = recommend.pair_similarity(_ratings(spark, folder), min_pairs)
    best = recommend.similar_items_all(pairs, min_score, min_pairs, k)
    return best.select(F.col("item").alias("movie_id"), F.col("similar").alias("similar_id"),
                       "score", "num_pairs", "position")


SIMILAR_MOVIES_ALL_ITEMS_SQL = f"""
WITH s AS ({MOVIE_PAIR_SIMILARITY_SQL}),
g AS (SELECT * FROM s WHERE score > 0.97 AND num_pairs > 50),
b AS (SELECT item1 AS movie_id, item2 AS similar_id, score, num_pairs FROM g
      UNION ALL SELECT item2, item1, score, num_pairs FROM g),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id
                 ORDER BY round(score, 6) DESC, num_pairs DESC, similar_id) AS INTEGER) AS position
      FROM b)
SELECT * FROM r WHERE position <= 10
"""


def movie_title_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Titles without U+FFFD marks, and an ASCII-only form of each title."""
    return _titles(spark, folder).select(
        "movie_id", strip_replacement_char("title").alias("title_utf8"),
        strip_non_ascii("title").alias("title_ascii"))


BEST_MOVIES_BY_GENRE_SQL = """
WITH n AS (SELECT *, max(rated_at) OVER (PARTITION BY user_id, movie_id) AS newest
           FROM movie_ratings WHERE rating IS NOT NULL),
c AS (SELECT user_id, movie_id, max(rating) AS rating FROM n WHERE rated_at = newest GROUP BY ALL),
m AS (SELECT movie_id, sum(rating) AS total, count(*) AS ratings FROM c GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, title,
             unnest([CASE g WHEN 'children' THEN 'Children''s' WHEN 'noir' THEN 'Film-Noir'
                            WHEN 'scifi' THEN 'Sci-Fi' ELSE upper(g[1]) || g[2:] END FOR g IN genres]) AS genre
      FROM movie_titles),
s AS (SELECT genre, movie_id, title, ratings,
             (total + 50 * (SELECT avg(rating) FROM c)) / (ratings + 50) AS score
      FROM g JOIN m USING (movie_id) WHERE genre IS NOT NULL),
r AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 6) DESC,
                         ratings DESC, movie_id) AS INTEGER) AS position, movie_id, title, score, ratings FROM s)
SELECT * FROM r WHERE position <= 10
"""


def best_movies_by_genre(spark: SparkSession, folder: str, k: int = 10, weight: float = 50,
                         labels: Mapping[str, str] = GENRE_LABELS) -> DataFrame:
    """The ``k`` best-rated movies of every genre.

    Scores are mean ratings drawn towards that of all movies, as if each movie had ``weight``
    more ratings of that height; so a movie with few ratings needs better ones to win.  Only a
    user's current rating of a movie counts.  Genres without a label keep their name.
    """
    rated = recommend.latest_ratings(_ratings(spark, folder))
    sums = rated.groupBy(F.col("item").alias("movie_id")).agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("ratings"))
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    label = dict_lookup(spark, labels)
    genres = (read_table(spark, folder, "movie_titles")
              .select("movie_id", "title", F.explode("genres").alias("name")).filter("name IS NOT NULL")
              .select("movie_id", "title", F.coalesce(label("name"), "name").alias("genre")).distinct())
    score = (F.col("total") + weight * mean) / (F.col("ratings") + weight)
    best = top_k_per_group(genres.join(sums, "movie_id").withColumn("score", score), ["genre"],
                           [F.desc(F.round("score", 6)), F.desc("ratings"), "movie_id"], k)
    return best.select("genre", "position", "movie_id", "title", "score", "ratings")


MOVIE_TITLE_CLEANUP_SQL = """
SELECT movie_id, replace(title, chr(65533), '') AS title_utf8,
       regexp_replace(title, '[^\\x00-\\x7F]', '', 'g') AS title_ascii
FROM movie_titles
"""


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, ratings, mean rating and distinct raters per movie, with titles."""
    stats = _ratings(spark, folder).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"))
    return stats.join(_titles(spark, folder), "movie_id", "left").select(
        "movie_id", "title", "n_rows", "n_ratings", "mean_rating", "n_users")


MOVIE_RATING_STATS_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS n_rows, count(rating) AS n_ratings,
         avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users
  FROM movie_ratings GROUP BY movie_id)
SELECT s.movie_id, t.title, s.n_rows, s.n_ratings, s.mean_rating, s.n_users
FROM s LEFT JOIN movie_titles t USING (movie_id)
"""


def user_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows and distinct movies of every user."""
    return _ratings(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("movie_id").alias("n_movies"))


USER_RATING_COUNTS_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies
FROM movie_ratings GROUP BY user_id
"""


def user_recommendations(spark: SparkSession, folder: str, k: int = 10,
                         neighbours: int = 20, min_score: float = 0.0,
                         min_pairs: int = 2) -> DataFrame:
    """For every user, the ``k`` unseen movies with the most support from the user's ratings.

    Item-based k-nearest-neighbour scoring: each movie's ``neighbours``
    most similar movies (co-rater cosine above ``min_score``, more than
    ``min_pairs`` co-raters) vote with the user's latest rating, weighted by
    similarity and its support; ``predicted`` is the sum of the votes.  Columns: user_id, movie_id, title, predicted, support, rank.
    """
    ratings = _ratings(spark, folder)
    pairs = recommend.pair_similarity(ratings)
    recs = recommend.recommend_for_users(ratings, pairs, k, neighbours, min_score, min_pairs)
    recs = recs.withColumnRenamed("cand", "movie_id")
    return recs.join(_titles(spark, folder), "movie_id", "left").select(
        "user_id", "movie_id", "title", "predicted", "support", "rank")
