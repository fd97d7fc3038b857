"""Large inputs are grouped in more tasks, not in larger ones, and large results are stored packed."""

import glob
import gzip

import numpy as np
import pytest

from rowforge.operators import models, relational
from rowforge.plans.similarity import movie_similarities_export, movie_similarities_export_low_support, similar_movies_top10_low_support
from rowforge.session import checkpoint_root


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(10 * usual + 30)
    assert relational.spread(rows, rows.count(), "id").rdd.getNumPartitions() == usual + 3
    assert relational.spread(spark.range(10), 10, "id").rdd.getNumPartitions() <= usual


def test_one_movies_neighbours_need_no_join_of_the_ratings(spark, tmp_path):
    rows = [(u, m, 1 + (u + m) % 5, 100 + u) for u in range(12) for m in (1, 2, 3)]
    spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT, rated_at LONG").write.parquet(f"{tmp_path}/movie_ratings.parquet")
    spark.createDataFrame([(2, "Two")], "movie_id LONG, title STRING").write.parquet(f"{tmp_path}/movies.parquet")
    near = similar_movies_top10_low_support(spark, str(tmp_path))
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # the titles
    assert all(r.n_pairs == 12 and r.title == ("Two" if r.movie_id == 2 else None) for r in near.collect())


@pytest.mark.parametrize("export", [movie_similarities_export, movie_similarities_export_low_support])
def test_exported_pairs_are_packed_text(spark, tmp_path, export):
    rows = [(u, m, 1 + (u + m) % 5, 100 + u) for u in range(12) for m in (1, 2, 3)]
    spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT, rated_at LONG").write.parquet(f"{tmp_path}/movie_ratings.parquet")
    spark.createDataFrame([(2, "Two")], "movie_id LONG, title STRING").write.parquet(f"{tmp_path}/movies.parquet")
    found = lambda: set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/movie-pairs-text-*/part-*"))
    known = found()
    export(spark, str(tmp_path))
    lines = [line.split(",") for part in found() - known for line in gzip.open(part, "rt").read().splitlines()]
    assert sorted((int(a), int(b), int(n)) for a, b, _, n in lines) == [(1, 2, 12), (1, 3, 12), (2, 3, 12)]


def test_users_best_items_are_sorted_in_bulk(monkeypatch):
    rng = np.random.default_rng(5)
    users, items = rng.integers(-3, 4, (300, 4)).astype(np.float32), rng.integers(-3, 4, (2000, 4)).astype(np.float32)
    items = items[np.argsort(-np.linalg.norm(items, axis=1), kind="stable")]
    want = np.argsort(-(users @ items.T), axis=1, kind="stable")[:, :7]
    sorts, plain = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *a, **b: sorts.append(1) or plain(*a, **b))
    place, score = models._best_of(users, items, 7)
    assert len(sorts) <= 1  # not one for each user
    assert (place == want).all() and (score == np.take_along_axis(users @ items.T, want, axis=1)).all()
