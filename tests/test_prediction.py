"""Rating predictions on held-out rows, against each movie's mean rating."""

from quarry.operators import prediction
from quarry.plans import evaluation
from quarry.session import fresh_folder


def test_better_than_the_mean_rating_of_the_movie(spark, sf_dir, duck):
    got = evaluation.predicted_ratings(spark, sf_dir).toPandas()
    assert got.predicted.notna().all()
    split = evaluation.holdout_split(spark, sf_dir, 11, 20).toPandas()
    assert len(got) == (split.split == "test").sum()
    base = split[(split.split == "base") & split.rating.notna()]
    known = got[got.rating.notna()]
    guess = known.movie_id.map(base.groupby("movie_id").rating.mean()).fillna(base.rating.mean())
    error = ((known.predicted - known.rating) ** 2).mean() ** 0.5
    assert error <= 0.95 * ((guess - known.rating) ** 2).mean() ** 0.5


def test_without_ratings_the_prediction_is_zero(spark):
    path = fresh_folder(spark, "model-test")
    rows = spark.createDataFrame([(1, 2, None)], "user_id long, movie_id long, rating int")
    prediction.fit(rows, path)
    assert [r.predicted for r in prediction.predict(rows, path).collect()] == [0.0]
