"""Evaluation splits of rating rows: per-user holdout, capped holdout and k folds.

Rows are numbered in a caller-given total order.  Only identical rows tie,
and identical rows are interchangeable, so each split is a well-defined
labelling of the input multiset.

Per-user numbering never sorts a whole user in one task: the first ``stop`` rows
of every user are found with a limited window (Spark applies the limit in each
partition before the shuffle), and only those are numbered.  A user holding a large
share of all rows therefore ships at most ``stop`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k_per_group, with_position

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
GLOBAL_COLUMNS = ("rated_at", "user_id", "movie_id", "rating")


def user_order() -> list:
    """A user's rows by time, then movie, then rating (NULL first)."""
    return [F.asc("rated_at"), F.asc("movie_id"), F.asc_nulls_first("rating")]


def global_order() -> list:
    """All rows by time, then user, movie and rating (NULL first)."""
    return [F.asc_nulls_first(c) for c in GLOBAL_COLUMNS]


def holdout_split(ratings: DataFrame, start: int = 1, stop: int = 10,
                  user: str = "user_id", order: Sequence | None = None,
                  columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Label each row ``test`` or ``base``: a user's rows numbered start..stop are test."""
    cols = list(columns)
    order = user_order() if order is None else order
    labelled = (top_k_per_group(ratings.select(*cols), [user], order, stop, name="__rank")
                .filter(F.col("__rank") >= start)
                .select(*cols, F.lit(0).cast("bigint").alias("__copies"),
                        F.lit(1).cast("bigint").alias("__test")))
    # Test rows count once more as such, every row as one copy;
    # summing both per row (NULL keys group together) labels every copy.
    every = ratings.select(*cols, F.lit(1).cast("bigint").alias("__copies"),
                           F.lit(0).cast("bigint").alias("__test"))
    out = (every.unionByName(labelled).groupBy(*cols)
           .agg(F.sum("__copies").alias("__copies"), F.sum("__test").alias("__test")))
    splits = F.concat(F.array_repeat(F.lit("test"), F.col("__test").cast("int")),
                      F.array_repeat(F.lit("base"),
                                     (F.col("__copies") - F.col("__test")).cast("int")))
    return out.select(*cols, F.explode(splits).alias("split"))


def holdout_split_capped(ratings: DataFrame, start: int = 1, stop: int = 10,
                         max_test: int = 100000, order: Sequence | None = None,
                         **kwargs) -> DataFrame:
    """As ``holdout_split``, but only the first ``max_test`` eligible rows in
    ``order`` stay ``test``; later eligible rows become ``base``.  A cap of
    zero or less means no cap."""
    labelled = holdout_split(ratings, start, stop, **kwargs)
    order = global_order() if order is None else order
    if max_test <= 0:
        return labelled
    labelled = labelled.checkpoint(eager=True)
    eligible = with_position(labelled.filter(F.col("split") == "test").drop("split"),
                             order, name="__place", as_long=True)
    capped = eligible.select(
        *[c for c in labelled.columns if c != "split"],
        F.when(F.col("__place") <= max_test, "test").otherwise("base").alias("split"))
    return labelled.filter(F.col("split") == "base").unionByName(capped)


# Rank error of the quantiles that say where folds may begin, as a share of all rows.
QUANTILE_ERROR = 1e-4
LOWEST = -(2**63)


def kfold_split(ratings: DataFrame, k: int = 5, order: Sequence[str] = GLOBAL_COLUMNS) -> DataFrame:
    """Number all n rows 1..n in ``order``; row i goes to fold floor((i-1)k/n)+1.

    ``order`` names columns (ascending, NULL first), the first of whole numbers.  Approximate
    quantiles of that column bound where each fold begins.  Only the rows within these narrow
    bounds are put in order; all others get their fold from the bounds, where they lie.
    """
    lead = F.coalesce(F.col(order[0]), F.lit(LOWEST)).cast("bigint")
    shares = [min(max(f / k + side * 2 * QUANTILE_ERROR, 0.0), 1.0) for f in range(1, k) for side in (-1, 1)]
    n, bounds = ratings.agg(F.count(F.lit(1)), F.percentile_approx(
        lead, shares or [0.5], int(1 / QUANTILE_ERROR))).first()
    bounds = list(zip(*[iter(bounds or [])] * 2)) if k > 1 else []
    # Bounds that overlap make one range.
    ranges: list[list[int]] = []
    for low, high in bounds:
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    counts = ratings.agg(F.count(F.lit(1)), *[F.count_if(test) for low, high in ranges
                                              for test in (lead < low, lead.between(low, high))]).first()[1:]
    skipped = F.lit(None).cast("bigint")
    for i, (low, high) in enumerate(ranges):
        # Rows before this range that lie in none.
        others = counts[2 * i] - sum(counts[1:2 * i:2])
        skipped = F.when(lead.between(low, high), others).otherwise(skipped)
    known = F.lit(1) + sum([(lead > high).cast("int") for _, high in bounds], F.lit(0))
    rest = ratings.withColumn("__skipped", skipped)
    numbered = with_position(rest.filter(F.col("__skipped").isNotNull()),
                             [F.asc_nulls_first(c) for c in order], name="__i", as_long=True)
    place = F.col("__i") + F.col("__skipped")
    near = numbered.withColumn("fold", F.floor((place - 1) * k / F.lit(max(n, 1))).cast("int") + 1)
    return (rest.filter(F.col("__skipped").isNull()).withColumn("fold", known)
            .unionByName(near.drop("__i")).drop("__skipped"))


def kfold_sets(folds: DataFrame, k: int = 5) -> DataFrame:
    """The k base/test pairs: each row is ``test`` for its fold and ``base`` for the others."""
    rows = [c for c in folds.columns if c != "fold"]
    tagged = folds.select(*rows, F.col("fold").alias("__own"),
                          F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    role = F.when(F.col("fold") == F.col("__own"), "test").otherwise("base")
    return tagged.select("fold", role.alias("role"), *rows)
