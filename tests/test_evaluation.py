"""Errors of item-similarity predictions, and the splits they are measured on."""

import re

import pytest

from quarry.operators.evaluation import item_cf_errors_by_fold
from quarry.operators.splits import holdout_split

ROWS = "user_id long, item long, rating int, fold int"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarities_of_folds_stay_with_their_items(spark):
    rows = spark.createDataFrame([(1, 1, 5, 1), (1, 2, 3, 2), (2, 1, 4, 3), (2, 2, 2, 3)], ROWS)
    plan = _plan(item_cf_errors_by_fold(rows, [1, 2, 3]))
    assert "item1" in plan and not re.search(r"Exchange hashpartitioning\(fold[^)]*item1", plan)


def test_errors_with_repeated_and_missing_keys(spark):
    """Neighbours come from other folds and items only; rows without a user or item have none."""
    rows = spark.createDataFrame([
        (1, 1, 5, 1), (1, 1, 3, 1), (1, 2, 4, 2),   # predicted from item 2: 4, off by 1 twice
        (2, 1, 2, 2), (2, 2, 2, 2),                 # makes the items similar
        (None, 1, 2, 1), (None, 2, 5, 2),           # predicted by the mean of item 1: 2
        (3, None, 3, 1)], ROWS)                     # predicted by the mean of all: 13 / 4
    found = item_cf_errors_by_fold(rows, [1]).first()
    assert (found.fold, found.n_test, found.n_neighbour) == (1, 4, 2)
    assert found.rmse == pytest.approx(((1 + 1 + 0 + 0.25 ** 2) / 4) ** 0.5)


def test_holdout_moves_all_rows_once(spark):
    rows = spark.createDataFrame([(1, 1, 5, 1)] * 3 + [(1, 2, None, 2), (2, 1, 4, None)],
                                 "user_id long, movie_id long, rating int, rated_at long")
    split = holdout_split(rows, 2, 3)
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L?, movie_id", _plan(split))) == 1
    assert sorted((r.user_id, r.movie_id, r.split) for r in split.collect()) == [
        (1, 1, "base"), (1, 1, "test"), (1, 1, "test"), (1, 2, "base"), (2, 1, "base")]
