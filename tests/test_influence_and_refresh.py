"""Influence against a linear solver, rating batches on small rows, and cross-validated errors."""

import os
import threading

import numpy as np
from rowforge.plans import models, refresh
from tests.conftest import data_root


def test_late_ratings_never_replace_newer_ones(spark):
    rows = [(1, 1, 3, 50, 1), (1, 1, 5, 40, 2), (1, 1, 4, 50, 3), (1, 1, 4, 50, 4), (2, 1, None, 9, 1), (2, 1, 2, 8, 2)]
    raw = spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT, rated_at LONG, batch INT")
    table, log = refresh.refresh_ratings(raw)
    assert sorted(map(tuple, table.collect())) == [(1, 1, 4, 50), (2, 1, 2, 8)]
    assert sorted(map(tuple, log.drop("old_rating").collect())) == [
        (1, 1, 1, "insert", 3, 50), (2, 2, 1, "insert", 2, 8), (3, 1, 1, "update", 4, 50)
    ]
    assert refresh.refresh_ratings(raw.limit(0))[1].count() == 0


def test_a_batch_stores_only_what_it_changes(spark, tmp_path):
    store, ratings = str(tmp_path / "store"), "user_id LONG, movie_id LONG, rating INT, rated_at LONG"
    refresh.apply_batch(store, 1, spark.createDataFrame([(u, 1, 3, 50) for u in range(100)], ratings), first=True)
    refresh.apply_batch(store, 2, spark.createDataFrame([(7, 1, 5, 60), (8, 1, 5, 40), (9, 1, 3, 50), (7, 2, 1, 1)], ratings))
    stored = spark.read.parquet(f"{store}/batch=2").select("user_id", "movie_id", "change", "old_rating", "rating")
    assert sorted(map(tuple, stored.collect())) == [(7, 1, "update", 3, 5), (7, 2, "insert", None, 1)]


def test_recommender_beats_the_mean_on_every_fold(spark):
    rows = models.recommender_cross_validation(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert [r.fold for r in rows] == [1, 2, 3, 4, 5] and len({r.n_train + r.n_test for r in rows}) == 1
    assert all(0 < r.rmse < 0.85 * r.mean_rmse and r.n_scored <= r.n_test for r in rows)


def test_folds_are_fitted_side_by_side(spark, monkeypatch):
    met, fit = threading.Barrier(2), models.als_fit
    monkeypatch.setattr(models, "als_fit", lambda train, **how: met.wait(60) is not None and fit(train, **how))
    rows = models.recommender_cross_validation(spark, os.path.join(data_root(), "sf0.001"), k=2).collect()
    assert [r.fold for r in rows] == [1, 2]
