"""Evaluation splits of the ratings and the error of item-similarity predictions.

Splits label every input row (repeats and NULL ratings included) and can be
written as base/test folders sorted by user and movie, the layout
cross-validation tools expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import prediction, splits
from quarry.operators.evaluation import item_cf_errors_by_fold
from quarry.operators.recommend import PAIRED_ROWS, parts_for
from quarry.session import fresh_folder
from quarry.sources.tables import read_table

COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings").select(*COLUMNS)


def _write_sorted(df: DataFrame, path: str, by: list[str]) -> DataFrame:
    """Write ``df`` in folders per value of ``by``, each sorted by user then movie."""
    ordered = (df.repartitionByRange("user_id", "movie_id")
               .sortWithinPartitions(*by, "user_id", "movie_id"))
    ordered.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return df.sparkSession.read.parquet(path)


def holdout_split(spark: SparkSession, folder: str, start: int = 1, stop: int = 10,
                  out_dir: str | None = None) -> DataFrame:
    """Every rating labelled ``test`` (a user's rows start..stop in time order) or ``base``.

    The sets are written to ``split=base`` and ``split=test`` folders under
    ``out_dir``, and the written table is returned.
    """
    labelled = splits.holdout_split(_ratings(spark, folder), start, stop)
    path = out_dir or fresh_folder(spark, f"holdout-{start}-{stop}")
    written = _write_sorted(labelled, path, ["split"])
    return written.select(*COLUMNS, "split")


HOLDOUT_SPLIT_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY rated_at, movie_id, rating ASC NULLS FIRST) AS i
  FROM movie_ratings)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN i BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS split
FROM n
"""


def holdout_split_capped(spark: SparkSession, folder: str, start: int = 1, stop: int = 10,
                         max_test: int = 100000) -> DataFrame:
    """Per-user holdout whose test set keeps only the first ``max_test`` eligible rows."""
    return splits.holdout_split_capped(_ratings(spark, folder), start, stop, max_test)


HOLDOUT_SPLIT_CAPPED_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY rated_at, movie_id, rating ASC NULLS FIRST) AS i
  FROM movie_ratings),
e AS (
  SELECT *, CASE WHEN i BETWEEN 1 AND 10 THEN
              row_number() OVER (PARTITION BY (i BETWEEN 1 AND 10)
                ORDER BY rated_at, user_id, movie_id, rating ASC NULLS FIRST) END AS g
  FROM n)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN g IS NOT NULL AND g <= 100000 THEN 'test' ELSE 'base' END AS split
FROM e
"""


def kfold_split(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every rating with its fold 1..k: contiguous blocks of the time order."""
    return splits.kfold_split(_ratings(spark, folder), k).select(*COLUMNS, "fold")


KFOLD_SPLIT_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating ASC NULLS FIRST) AS i,
         count(*) OVER () AS total
  FROM movie_ratings)
SELECT user_id, movie_id, rating, rated_at,
       CAST(floor((i - 1) * 5 / total) + 1 AS INTEGER) AS fold
FROM n
"""


def kfold_train_test_sets(spark: SparkSession, folder: str, k: int = 5,
                          out_dir: str | None = None) -> DataFrame:
    """The k base/test pairs of a k-fold split, each written to its own folders.

    Folders are ``fold=f/role=base`` and ``fold=f/role=test``, each sorted by
    user then movie; the written table is returned.
    """
    folds = splits.kfold_split(_ratings(spark, folder), k)
    sets = splits.kfold_sets(folds, k)
    path = out_dir or fresh_folder(spark, f"kfold-{k}")
    written = _write_sorted(sets, path, ["fold", "role"])
    return written.select(F.col("fold").cast("int"), "role", *COLUMNS)


KFOLD_TRAIN_TEST_SETS_SQL = f"""
WITH f AS ({KFOLD_SPLIT_SQL}),
k AS (SELECT range + 1 AS fold FROM range(5))
SELECT k.fold, CASE WHEN f.fold = k.fold THEN 'test' ELSE 'base' END AS role,
       f.user_id, f.movie_id, f.rating, f.rated_at
FROM f, k
"""


def _as_items(df: DataFrame) -> DataFrame:
    keep = [c for c in ("fold",) if c in df.columns]
    return (df.filter(F.col("rating").isNotNull())
            .select("user_id", F.col("movie_id").alias("item"), "rating", *keep))


def holdout_item_cf_rmse(spark: SparkSession, folder: str, start: int = 1,
                         stop: int = 10) -> DataFrame:
    """RMSE of item-similarity predictions on the per-user holdout."""
    ratings = _ratings(spark, folder)
    labelled = splits.holdout_split(ratings, start, stop)
    rows = _as_items(labelled.withColumn(
        "fold", F.when(F.col("split") == "test", 1).otherwise(0)))
    # The table is counted, as counting the labelled rows would split them twice.
    return item_cf_errors_by_fold(rows, [1], parts_for(ratings, PAIRED_ROWS)).select("n_test", "n_neighbour", "rmse")


def kfold_item_cf_rmse(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Cross-validated RMSE of item-similarity predictions, one row per fold."""
    ratings = _ratings(spark, folder)
    rows = _as_items(splits.kfold_split(ratings, k))
    return item_cf_errors_by_fold(rows, list(range(1, k + 1)), parts_for(ratings, PAIRED_ROWS))


_CF_PREDICT = """
b AS (SELECT user_id, movie_id AS item, rating FROM base_rows WHERE rating IS NOT NULL),
t AS (SELECT row_number() OVER () AS tid, user_id, movie_id AS item, rating
      FROM test_rows WHERE rating IS NOT NULL),
p AS (
  SELECT a.item AS item1, c.item AS item2, CAST(a.rating AS BIGINT) AS x, CAST(c.rating AS BIGINT) AS y
  FROM b a JOIN b c ON a.user_id = c.user_id AND a.item < c.item),
s AS (SELECT item1, item2,
             CASE WHEN sqrt(sum(x*x)) * sqrt(sum(y*y)) <> 0
                  THEN sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y))) ELSE 0 END AS score
      FROM p GROUP BY item1, item2),
nb AS (
  SELECT t.tid, sum(s.score * b.rating) AS num, sum(s.score) AS den
  FROM t JOIN b ON b.user_id = t.user_id AND b.item <> t.item
  JOIN s ON s.item1 = least(t.item, b.item) AND s.item2 = greatest(t.item, b.item)
  WHERE s.score > 0 GROUP BY t.tid),
im AS (SELECT item, avg(rating) AS m FROM b GROUP BY item),
pr AS (
  SELECT t.rating, nb.num IS NOT NULL AS from_nb,
         coalesce(nb.num / nb.den, im.m, (SELECT avg(rating) FROM b)) AS pred
  FROM t LEFT JOIN nb USING (tid) LEFT JOIN im USING (item))"""

HOLDOUT_ITEM_CF_RMSE_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL}),
base_rows AS (SELECT * FROM h WHERE split = 'base'),
test_rows AS (SELECT * FROM h WHERE split = 'test'),
{_CF_PREDICT.strip()}
SELECT count(*) AS n_test, count(*) FILTER (WHERE from_nb) AS n_neighbour,
       sqrt(avg((pred - rating) * (pred - rating))) AS rmse
FROM pr
"""


def _kfold_cf_sql(k: int = 5) -> str:
    blocks = []
    for f in range(1, k + 1):
        blocks.append(f"""
(WITH base_rows AS (SELECT * FROM fo WHERE fold <> {f}),
test_rows AS (SELECT * FROM fo WHERE fold = {f}),
{_CF_PREDICT.strip()}
SELECT {f} AS fold, count(*) AS n_test, count(*) FILTER (WHERE from_nb) AS n_neighbour,
       sqrt(avg((pred - rating) * (pred - rating))) AS rmse
FROM pr)""")
    return f"WITH fo AS ({KFOLD_SPLIT_SQL})\n" + "\nUNION ALL\n".join(
        f"SELECT * FROM {b}" for b in blocks)


KFOLD_ITEM_CF_RMSE_SQL = _kfold_cf_sql()


def predicted_ratings(spark: SparkSession, folder: str, start: int = 11, stop: int = 20,
                      model_dir: str | None = None) -> DataFrame:
    """Predictions for every held-out rating by a model of the others, saved in ``model_dir``."""
    path = model_dir or fresh_folder(spark, "rating-model")
    labelled = splits.holdout_split(_ratings(spark, folder), start, stop).checkpoint()
    prediction.fit(labelled.filter("split = 'base'"), path)
    return prediction.predict(labelled.filter("split = 'test'").select(*COLUMNS), path)
