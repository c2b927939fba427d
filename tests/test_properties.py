"""Results do not depend on how the work is partitioned, and basic invariants hold."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, splits
from quarry.operators.ordering import with_position
from quarry.plans import evaluation, heroes, movies, people, purchases
from quarry.sources.tables import read_table
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("job", [
    people.friends_by_age_ceiling, purchases.customer_spend_descending,
    evaluation.kfold_split, movies.movie_pair_similarity, heroes.hero_components,
    movies.similar_movies_all_items,
], ids=lambda f: f.__name__)
def test_same_result_with_other_partitioning(spark, sf_dir, job):
    base = spark_rows(job(spark, sf_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = spark_rows(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(other, base, allow_empty=True)


@pytest.mark.parametrize("num_ranges", [7, None])
def test_positions_are_a_permutation(spark, num_ranges):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("k"), F.col("id"))
    ranked = with_position(df, [F.desc("k"), F.asc("id")], num_ranges=num_ranges).collect()
    assert sorted(r.position for r in ranked) == list(range(1, 5001))
    ordered = sorted(ranked, key=lambda r: r.position)
    assert [(r.k, r.id) for r in ordered] == sorted(((r.k, r.id) for r in ranked),
                                                    key=lambda t: (-t[0], t[1]))


def test_folds_partition_the_input(spark, sf_dir):
    ratings = read_table(spark, sf_dir, "movie_ratings")
    folds = splits.kfold_split(ratings, 5)
    sizes = [r.n for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 5 and sum(sizes) == ratings.count() and max(sizes) - min(sizes) <= 1


def test_holdout_keeps_every_row(spark, sf_dir):
    ratings = read_table(spark, sf_dir, "movie_ratings")
    labelled = splits.holdout_split(ratings, 1, 10)
    assert_same_rows(spark_rows(labelled.drop("split")), spark_rows(ratings))
    per_user = labelled.filter(F.col("split") == "test").groupBy("user_id").count()
    assert per_user.agg(F.max("count")).first()[0] == 10


def test_degrees_sum_to_edge_tokens(spark, sf_dir):
    lines = read_table(spark, sf_dir, "hero_links")
    total = graph.vertex_degrees(lines).agg(F.sum("degree")).first()[0]
    assert total == graph.edge_tokens(lines).count()


def test_one_user_with_a_third_of_the_rows(spark):
    # Made-up ratings: user 0 holds a third of all rows, mostly repeats of a
    # few movies; the others rate a handful each.  Similarities must equal a
    # brute-force count over raw row pairs, and the holdout must keep every row.
    import random
    from collections import defaultdict

    from quarry.operators import recommend
    rng = random.Random(11)
    rows = [(0, rng.randint(1, 12), rng.randint(1, 5), rng.randint(0, 10**6)) for _ in range(600)]
    for u in range(1, 300):
        for m in rng.sample(range(1, 40), 4):
            rows.append((u, m, rng.randint(1, 5), rng.randint(0, 10**6)))
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    by_user = defaultdict(list)
    for u, m, r, _ in rows:
        by_user[u].append((m, r))
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for items in by_user.values():
        for m1, x in items:
            for m2, y in items:
                if m1 < m2:
                    s = sums[(m1, m2)]
                    s[0] += x * y
                    s[1] += x * x
                    s[2] += y * y
                    s[3] += 1
    expected = {k: (round(v[0] / (v[1] ** 0.5 * v[2] ** 0.5), 9), v[3]) for k, v in sums.items()}
    got = {(r.item1, r.item2): (round(r.score, 9), r.num_pairs)
           for r in recommend.pair_similarity(ratings).collect()}
    assert got == expected
    labelled = splits.holdout_split(ratings, 1, 10)
    assert labelled.count() == len(rows)
    assert labelled.filter((F.col("user_id") == 0) & (F.col("split") == "test")).count() == 10
