"""Offline evaluation of item-similarity rating predictions.

For a test row (u, m, r), the neighbourhood N is u's base rows on items j
with sim(m, j) > 0, where sim is the co-rater cosine computed from base rows
only.  The prediction is sum(sim * rating) / sum(sim) over N; with N empty
it falls back to m's mean base rating, then to the mean of all base
ratings.  The error is the root mean square over all test rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import guarded_cosine
from quarry.operators.recommend import (
    _contribution, item_stats, merging_parts, partial_sums, user_item_pairs)
from quarry.session import checkpoint_root


def item_cf_errors_by_fold(rows: DataFrame, folds: list[int], parts: int | None = None) -> DataFrame:
    """``(fold, n_test, n_neighbour, rmse)`` for several base/test splits at once.

    ``rows`` holds ``user_id, item, rating, fold`` with non-NULL ratings.
    For each ``f`` in ``folds`` the test rows are those with fold ``f`` and
    the base rows are all others (rows labelled with a fold outside
    ``folds`` are always base).

    Everything starts from per-(user, item, fold) statistics.  One pass over the users' item
    pairs gives the similarities of all folds: each pair of items keeps sums for every fold, of
    the ratings in its base.  A second pass asks for the similarities that predictions need: one
    row per user and pair with the items in different folds serves the tests on either item, and
    only these rows move to the sums.  Test rows without a neighbour depend on item and fold
    alone, so they are added up before their mean is looked up.  ``parts`` is as for ``item_stats``.
    """
    checkpoint_root(rows.sparkSession)
    st = item_stats(rows, ("user_id", "item", "fold"), parts).checkpoint(eager=True)
    parts = merging_parts(st)
    pairs = user_item_pairs(st, parts).withColumns({"fold_a": F.col("a.fold"), "fold_b": F.col("b.fold")})
    in_base = {f: (F.col("fold_a") != f) & (F.col("fold_b") != f) for f in folds}
    useful = pairs.filter(reduce(or_, in_base.values()))
    sums = (partial_sums(useful, parts, _contribution("a", "b")[:3], "fold_a", "fold_b")
            .groupBy("item1", "item2").agg(*[
                F.sum(F.when(test, F.col(c))).alias(f"{c}_{f}")
                for f, test in in_base.items() for c in ("xy", "xx", "yy")]))
    sims = sums.select("item1", "item2", F.array(*[
        guarded_cosine(f"xy_{f}", f"xx_{f}", f"yy_{f}") for f in folds]).alias("scores"))

    known = F.array(*[F.lit(f) for f in folds])
    asked = (pairs.filter((F.col("fold_a") != F.col("fold_b"))
                          & (F.col("fold_a").isin(folds) | F.col("fold_b").isin(folds)))
             .select("user_id", F.col("a.item").alias("item1"), F.col("b.item").alias("item2"), "fold_a", "fold_b",
                     *[F.when(F.col(f"fold_{own}").isin(folds), F.col(f"{other}.{c}")).alias(f"{c}_{other}")
                       for own, other in ("ab", "ba") for c in "sc"]))
    # The user's test on either item, with the rating of the other.
    votes = F.array(*[F.struct(
        F.col(item).alias("item"), F.col(f"fold_{own}").alias("fold"),
        F.get("scores", F.array_position(known, F.col(f"fold_{own}")).cast("int") - 1).alias("score"),
        F.col(f"s_{other}").alias("s"), F.col(f"c_{other}").alias("c"))
        for item, own, other in (("item1", "a", "b"), ("item2", "b", "a"))])
    weighted = (asked.join(sims, ["item1", "item2"]).select("user_id", F.inline(votes))
                .filter(F.col("score") > 0).groupBy("user_id", "item", "fold")
                .agg((F.sum(F.col("score") * F.col("s")) / F.sum(F.col("score") * F.col("c"))).alias("pred")))

    near = F.col("pred").isNotNull()
    tested = (st.filter(F.col("fold").isin(folds)).join(weighted, ["user_id", "item", "fold"], "left")
              .groupBy("item", "fold").agg(
                  F.sum("c").alias("n_test"), F.sum(F.when(near, F.col("c"))).alias("n_near"),
                  F.sum(F.when(near, _squared_error("pred"))).alias("near_error"),
                  *[F.sum(F.when(~near, F.col(x))).alias(x) for x in "csq"]))
    per_fold = st.groupBy("item", "fold").agg(F.sum("s").alias("s_f"), F.sum("c").alias("c_f")).checkpoint()
    per_item = per_fold.groupBy("item").agg(F.sum("s_f").alias("s_all"), F.sum("c_f").alias("c_all"))
    totals = {r["fold"]: (r["s_f"], r["c_f"]) for r in
              per_fold.groupBy("fold").agg(F.sum("s_f").alias("s_f"), F.sum("c_f").alias("c_f")).collect()}
    total_s = sum(v[0] for v in totals.values())
    total_c = sum(v[1] for v in totals.values())
    overall = F.lit(None).cast("double")
    for f in folds:
        s_f, c_f = totals.get(f, (0, 0))
        if total_c - c_f > 0:
            overall = F.when(F.col("fold") == f, F.lit((total_s - s_f) / (total_c - c_f))) \
                .otherwise(overall)
    base_count = F.col("c_all") - F.coalesce("c_f", F.lit(0))
    item_mean = (F.col("s_all") - F.coalesce("s_f", F.lit(0))) / base_count
    scored = (tested.join(per_item, "item", "left").join(per_fold, ["item", "fold"], "left")
              .withColumn("mean", F.coalesce(F.when(base_count > 0, item_mean), overall)))
    error = F.coalesce("near_error", F.lit(0.0)) + F.coalesce(_squared_error("mean"), F.lit(0.0))
    return scored.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.sum("n_test").alias("n_test"),
        F.coalesce(F.sum("n_near"), F.lit(0)).cast("bigint").alias("n_neighbour"),
        F.sqrt(F.sum(error) / F.sum("n_test")).alias("rmse"))


def _squared_error(guess: str) -> Column:
    """Sum of (guess - rating)^2 over ``c`` ratings with sum ``s`` and sum of squares ``q``."""
    mean = F.col("s") / F.col("c")
    return F.col("c") * (F.col(guess) - mean) ** 2 + F.greatest(F.col("q") - F.col("s") * mean, F.lit(0.0))
