"""Rating predictions from the habits of users and the standing of items.

A rating is predicted as the mean of all ratings plus an offset of the user and
one of the item.  Offsets are means of what the rest of the model leaves over,
shrunk toward zero where few ratings support them, and are fitted in turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

# Ratings at which an offset counts half.
SHRINKAGE = 5
TURNS = 3


def _offsets(ratings: DataFrame, key: str, other: str, others: DataFrame | None) -> DataFrame:
    """``(key, offset)`` given the offsets of the other side."""
    rest = ratings
    left = F.col("rating") - F.col("mean")
    if others is not None:
        rest, left = ratings.join(others, other), left - F.col("offset")
    return rest.groupBy(key).agg(
        (F.sum(left) / (F.count(F.lit(1)) + SHRINKAGE)).alias("offset")).checkpoint()


def fit(ratings: DataFrame, path: str) -> None:
    """Fit the model to ``(user_id, movie_id, rating)`` and save it in folder ``path``.

    NULL ratings are ignored.  Without any rating the mean is 0.
    """
    checkpoint_root(ratings.sparkSession)
    known = ratings.filter(F.col("rating").isNotNull())
    mean = known.agg(F.coalesce(F.avg("rating"), F.lit(0.0)).alias("mean"))
    known = known.withColumn("mean", F.lit(mean.first().mean))
    users = None
    for _ in range(TURNS):
        movies = _offsets(known, "movie_id", "user_id", users)
        users = _offsets(known, "user_id", "movie_id", movies)
    mean.write.parquet(f"{path}/mean")
    users.write.parquet(f"{path}/users")
    movies.write.parquet(f"{path}/movies")


def predict(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``predicted``, by the model saved in ``path``; unknown ids have no offset."""
    read = rows.sparkSession.read
    users = read.parquet(f"{path}/users").withColumnRenamed("offset", "_user")
    movies = read.parquet(f"{path}/movies").withColumnRenamed("offset", "_movie")
    mean = F.lit(read.parquet(f"{path}/mean").first().mean)
    zero = F.lit(0.0)
    return (rows.join(users, "user_id", "left").join(movies, "movie_id", "left")
            .select(*rows.columns, (mean + F.coalesce("_user", zero) + F.coalesce("_movie", zero))
                    .alias("predicted")))
