"""Ratings, similarity, recommendation and split jobs against SQL run by DuckDB."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend, splits
from quarry.plans import evaluation, movies
from tests.oracle import check_against_sql

CASES = [
    (movies.rating_histogram, movies.RATING_HISTOGRAM_SQL),
    (movies.popular_movies, movies.POPULAR_MOVIES_SQL),
    (movies.popular_movies_named, movies.POPULAR_MOVIES_NAMED_SQL),
    (movies.movie_pair_similarity, movies.MOVIE_PAIR_SIMILARITY_SQL),
    (movies.movie_title_cleanup, movies.MOVIE_TITLE_CLEANUP_SQL),
    (movies.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    (movies.best_movies_by_genre, movies.BEST_MOVIES_BY_GENRE_SQL),
    (movies.user_rating_counts, movies.USER_RATING_COUNTS_SQL),
    (evaluation.holdout_split, evaluation.HOLDOUT_SPLIT_SQL),
    (evaluation.holdout_split_capped, evaluation.HOLDOUT_SPLIT_CAPPED_SQL),
    (evaluation.kfold_split, evaluation.KFOLD_SPLIT_SQL),
    (evaluation.kfold_train_test_sets, evaluation.KFOLD_TRAIN_TEST_SETS_SQL),
    (evaluation.holdout_item_cf_rmse, evaluation.HOLDOUT_ITEM_CF_RMSE_SQL),
    (evaluation.kfold_item_cf_rmse, evaluation.KFOLD_ITEM_CF_RMSE_SQL),
]

# The strict thresholds can leave no candidates on small inputs.
MAYBE_EMPTY = [
    (movies.similar_movies, movies.SIMILAR_MOVIES_SQL),
    (movies.similar_movies_export, movies.SIMILAR_MOVIES_EXPORT_SQL),
    (movies.similar_movies_all_items, movies.SIMILAR_MOVIES_ALL_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES + MAYBE_EMPTY,
                         ids=[c[0].__name__ for c in CASES + MAYBE_EMPTY])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql, allow_empty=True)


@pytest.mark.parametrize("job,sql", MAYBE_EMPTY, ids=[c[0].__name__ for c in MAYBE_EMPTY])
def test_similar_movies_match_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql, allow_empty=True)


def test_similar_movies_with_loose_thresholds(spark, sf_dir, duck):
    got = movies.similar_movies(spark, sf_dir, item=7, min_score=0.5, min_pairs=5)
    check_against_sql(got, duck, movies._similar_sql(7, 0.5, 5))


@pytest.mark.parametrize("min_pairs", [2, 12, 60])
def test_items_without_enough_support_are_left_out_before_pairing(spark, sf_dir, min_pairs):
    ratings = spark.read.parquet(f"{sf_dir}/movie_ratings.parquet")
    every = recommend.pair_similarity(ratings).filter(F.col("num_pairs") > min_pairs)
    pruned = recommend.pair_similarity(ratings, min_pairs)
    assert {tuple(r) for r in pruned.collect()} == {tuple(r) for r in every.collect()}
    st = recommend.item_stats(recommend.rated(ratings)).cache()
    assert (recommend.user_item_pairs(recommend.well_supported(st, min_pairs)).count()
            < recommend.user_item_pairs(st).count())


def test_labels_and_weight_of_the_caller(spark, tmp_path):
    # Ratings and titles made up for the test: one 5, twenty ratings that are almost all 5, and many 1.
    spark.createDataFrame([(1, 1, 5, 1)] + [(u, 2, 5 if u else 4, u) for u in range(20)]
                          + [(u, 3, 1, u) for u in range(20)],
                          "user_id long, movie_id long, rating int, rated_at long").write.parquet(
        f"{tmp_path}/movie_ratings.parquet")
    spark.createDataFrame([(1, "a", None, None, ["war", None, "krieg"]), (2, "b", None, None, ["war"])],
                          "movie_id long, title string, release_date string, info_url string, "
                          "genres array<string>").write.parquet(f"{tmp_path}/movie_titles.parquet")
    for weight, first in ((0, 1), (1000, 2)):
        rows = movies.best_movies_by_genre(spark, str(tmp_path), weight=weight, labels={"war": "krieg"}).collect()
        assert [(r.genre, r.position, r.movie_id) for r in sorted(rows, key=lambda r: r.position)] == [
            ("krieg", 1, first), ("krieg", 2, 3 - first)]


def test_single_item_form_equals_all_pairs(spark, sf_dir):
    ratings = spark.read.parquet(f"{sf_dir}/movie_ratings.parquet")
    one = {r.other: (round(r.score, 9), r.num_pairs)
           for r in recommend.item_similarity(ratings, 1).collect()}
    pairs = recommend.pair_similarity(ratings).filter(
        (F.col("item1") == 1) | (F.col("item2") == 1))
    every = {(r.item2 if r.item1 == 1 else r.item1): (round(r.score, 9), r.num_pairs)
             for r in pairs.collect()}
    assert one == every and one


def test_duplicates_multiply_pairs_and_nulls_drop(spark):
    # Ratings made up for the test: user 1 rates movie 10 twice and movie 30 NULL.
    rows = [(1, 10, 5, 1), (1, 10, 5, 1), (1, 20, 4, 2), (1, 30, None, 3), (2, 10, 1, 1),
            (2, 20, 0, 2)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    got = {(r.item1, r.item2): (r.score, r.num_pairs)
           for r in recommend.pair_similarity(ratings).collect()}
    assert set(got) == {(10, 20)}
    score, n = got[(10, 20)]
    assert n == 3
    assert abs(score - (20 + 20 + 0) / ((25 + 25 + 1) ** 0.5 * (16 + 16 + 0) ** 0.5)) < 1e-12


def test_holdout_with_repeated_rows_and_a_heavy_user(spark):
    # Made-up ratings: user 1 has 40 rows including identical copies that
    # straddle the test/base boundary; user 2 has 3 rows.
    rows = [(1, m, 3, 100 + m) for m in range(1, 41)]
    rows += [(1, 10, 3, 110)] * 3 + [(2, 5, None, 7), (2, 6, 4, 8), (2, 7, 4, 9)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    got = splits.holdout_split(ratings, 1, 10).collect()
    assert len(got) == len(rows)
    test1 = sorted((r.movie_id for r in got if r.user_id == 1 and r.split == "test"))
    assert test1 == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    copies_of_10 = [r.split for r in got if r.user_id == 1 and r.movie_id == 10]
    assert sorted(copies_of_10) == ["base", "base", "base", "test"]
    assert sorted(r.split for r in got if r.user_id == 2) == ["test"] * 3
    late = splits.holdout_split(ratings, 11, 20).collect()
    test_late = sorted(r.movie_id for r in late if r.user_id == 1 and r.split == "test")
    assert test_late == [10, 10, 10, 11, 12, 13, 14, 15, 16, 17]


def test_kfold_blocks(spark):
    rows = [(1, m, 1, m) for m in range(7)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    folds = sorted((r.rated_at, r.fold) for r in splits.kfold_split(ratings, 3).collect())
    assert [f for _, f in folds] == [1, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("error", [0.2, 0.01, 1e-4])
def test_kfold_orders_only_rows_near_the_borders(spark, monkeypatch, error):
    monkeypatch.setattr(splits, "QUANTILE_ERROR", error)
    ordered, position = [], splits.with_position

    def counted(df, *args, **kwargs):
        ordered.append(df.count())
        return position(df, *args, **kwargs)

    monkeypatch.setattr(splits, "with_position", counted)
    # Made-up ratings; a fifth has no time and another fifth shares one.
    rows = [(i, i % 7, None if i % 3 else 1, None if i % 5 == 0 else 500 if i % 5 == 1 else i * 37 % 3001)
            for i in range(3000)] + [(3, 3, 1, 111)] * 9
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    for k in (1, 3, 10):
        got = splits.kfold_split(ratings, k).collect()
        assert len(got) == len(rows)
        key = [tuple((v is not None, v or 0) for v in (r.rated_at, r.user_id, r.movie_id, r.rating)) for r in got]
        placed = sorted(zip(key, [r.fold for r in got]))
        assert [f for _, f in placed] == [i * k // len(rows) + 1 for i in range(len(rows))]
    if error < 0.2:
        assert ordered[0] == 0 and ordered[1] < len(rows) / 2


def test_export_merges_more_pairs_in_more_tasks(spark, sf_dir, scratch, monkeypatch):
    monkeypatch.setattr(recommend, "MERGED_PAIRS", 10_000, raising=False)
    out = f"{scratch}/export-in-many-tasks"
    movies.similar_movies_export(spark, sf_dir, out_dir=out)
    written = spark.read.parquet(out + "/pairs").select(F.input_file_name()).distinct().count()
    assert written > 8
