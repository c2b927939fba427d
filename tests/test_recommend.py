"""Recommendations checked against a brute-force computation on made-up ratings."""

import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.operators import recommend


def _brute_force(rows, k, neighbours, min_pairs):
    latest = {}
    for u, m, r, t in rows:
        if r is None:
            continue
        if (u, m) not in latest or (t, r) > latest[(u, m)]:
            latest[(u, m)] = (t, r)
    seen = {key: v[1] for key, v in latest.items()}
    by_user = defaultdict(list)
    for u, m, r, t in rows:
        if r is not None:
            by_user[u].append((m, r))
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for u, items in by_user.items():
        for m1, x in items:
            for m2, y in items:
                if m1 < m2:
                    s = sums[(m1, m2)]
                    s[0] += x * y
                    s[1] += x * x
                    s[2] += y * y
                    s[3] += 1
    neigh = defaultdict(list)
    for (a, b), (xy, xx, yy, n) in sums.items():
        d = math.sqrt(xx) * math.sqrt(yy)
        score = xy / d if d else 0.0
        if score > 0 and n > min_pairs:
            weight = round(score * n / (n + recommend.SHRINKAGE), 9)
            neigh[a].append((weight, b))
            neigh[b].append((weight, a))
    top = {i: sorted(c, key=lambda t: (-t[0], t[1]))[:neighbours] for i, c in neigh.items()}
    votes = defaultdict(lambda: [0.0, 0])
    for (u, i), r in seen.items():
        for weight, j in top.get(i, []):
            if (u, j) not in seen:
                v = votes[(u, j)]
                v[0] += weight * r
                v[1] += 1
    per_user = defaultdict(list)
    for (u, j), (total, sup) in votes.items():
        per_user[u].append((round(total, 6), sup, j))
    out = {}
    for u, c in per_user.items():
        for rank, (p, sup, j) in enumerate(sorted(c, key=lambda t: (-t[0], -t[1], t[2]))[:k], 1):
            out[(u, j)] = (p, sup, rank)
    return out


def test_recommendations_match_brute_force(spark):
    # Made-up ratings with repeats, re-ratings and NULLs.
    rng = random.Random(3)
    rows = []
    for u in range(1, 40):
        for m in rng.sample(range(1, 30), rng.randint(2, 15)):
            rows.append((u, m, rng.randint(1, 5), rng.randint(0, 100)))
    rows += rows[:10] + [(1, 3, None, 50), (2, 4, 5, 999), (2, 4, 1, 5)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    pairs = recommend.pair_similarity(ratings)
    got = {(r.user_id, r.cand): (r.predicted, r.support, r.rank)
           for r in recommend.recommend_for_users(ratings, pairs, k=5, neighbours=4).collect()}
    expected = _brute_force(rows, 5, 4, 2)
    assert expected and got == expected


def test_liked_holdout_movies_are_found_as_often_as_by_popularity(spark, sf_dir):
    ratings = spark.read.parquet(f"{sf_dir}/movie_ratings.parquet").filter("rating is not null")
    held = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)) == 0
    base, liked = ratings.filter(~held), ratings.filter(held & (F.col("rating") >= 4))
    liked = liked.select("user_id", F.col("movie_id").alias("cand")).distinct()
    found = recommend.recommend_for_users(base, recommend.pair_similarity(base))
    hits = found.join(liked, ["user_id", "cand"]).count()

    top = [r["movie_id"] for r in base.groupBy("movie_id").count().orderBy(
        F.desc("count"), "movie_id").limit(200).collect()]
    seen, wanted = defaultdict(set), defaultdict(set)
    for u, m in base.select("user_id", "movie_id").collect():
        seen[u].add(m)
    for u, m in liked.collect():
        wanted[u].add(m)
    popular = sum(len(wanted[u] & set([m for m in top if m not in seen[u]][:10])) for u in seen)
    assert hits >= 0.95 * popular > 0


def test_votes_are_counted_where_the_ratings_lie(spark):
    ratings = spark.createDataFrame([(1, 1, 5, 1)], "user_id long, movie_id long, rating int, rated_at long")
    found = recommend.recommend_for_users(ratings, recommend.pair_similarity(ratings))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "cand" in plan and not re.search(r"Exchange hashpartitioning\([^)]*cand", plan)


def test_more_rows_are_paired_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PAIRED_ROWS", 10)
    rows = spark.range(400).selectExpr("id % 40 as user_id", "id as item", "1 as c", "2 as s", "4 as q")
    pairs = recommend.user_item_pairs(rows)
    assert pairs.rdd.getNumPartitions() == 40
    assert pairs.count() == 40 * 10 * 9 // 2


def test_more_pairs_are_merged_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "MERGED_PAIRS", 100, raising=False)
    ratings = spark.range(400).selectExpr("id % 40 as user_id", "id div 40 as movie_id", "3 as rating")
    pairs = recommend.pair_similarity(ratings)
    assert pairs.rdd.getNumPartitions() == 40 * 45 // 100 + 1
    assert {tuple(r) for r in pairs.select("score", "num_pairs").collect()} == {(1.0, 40)}
    assert pairs.count() == 45


def test_more_ratings_are_summed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PAIRED_ROWS", 10)
    ratings = spark.range(400).selectExpr("id % 40 as user_id", "id div 80 as item", "3 as rating")
    sums = recommend.item_stats(ratings)
    assert sums.rdd.getNumPartitions() == 40
    assert {tuple(r) for r in sums.collect()} == {(u, i, 2, 6, 18) for u in range(40) for i in range(5)}


def test_users_with_many_items_are_paired_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "MERGED_PAIRS", 5_000)
    formed, partial_sums = [], recommend.partial_sums

    def watched(pairs, parts, *args):
        formed.extend(r["count"] for r in pairs.groupBy("part").count().collect())
        assert parts == 60 * 100 * 99 // 2 // 5_000 + 1
        return partial_sums(pairs, parts, *args)

    monkeypatch.setattr(recommend, "partial_sums", watched)
    # 60 users with 100 items each, and rows without a user, which make no pairs.
    ratings = spark.range(7000).selectExpr("if(id < 6000, id % 60, null) as user_id", "id div 60 as movie_id",
                                           "3 as rating")
    assert recommend.pair_similarity(ratings).count() == 100 * 99 // 2
    assert sum(formed) == 60 * 100 * 99 // 2 and max(formed) <= 6 * 100 * 99 // 2


def test_heavy_user_pairs_are_spread(spark, monkeypatch):
    """One user with many items: pairs are complete and no key holds most of them."""
    monkeypatch.setattr(recommend, "BLOCK_ITEMS", 50)
    rows = spark.range(400).selectExpr("1L as user_id", "id as item", "1 as c", "2 as s", "4 as q")
    pairs = recommend.user_item_pairs(rows)
    assert pairs.count() == 400 * 399 // 2
    largest = pairs.groupBy("a.block", "b.block").count().agg(F.max("count")).first()[0]
    assert largest < 0.1 * 400 * 399 / 2


def test_latest_rating_of_any_value(spark):
    rows = [(1, 1, -2.5, 5), (1, 1, 4.5, 5), (1, 1, 9000.0, 4), (1, 2, -3.0, 1), (1, 2, -1.5, 1)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    assert {(r["item"], r["rating"]) for r in recommend.latest_ratings(ratings).collect()} == {(1, 4.5), (2, -1.5)}
