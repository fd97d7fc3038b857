"""Split invariants and model behaviour on small built inputs."""

import math
import random

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

import pytest
from rowforge.operators.models import (
    als_fit,
    als_recommend,
    best_products,
    elastic_net_line,
    linear_regression,
    tree_regression,
)
from rowforge.operators.splits import holdout_per_key, keyed_split, kfold_split, keyed_halves


def test_kfold_blocks_are_contiguous_and_balanced(spark):
    rows = [(i, (i * 7919) % 1003) for i in range(1003)]
    df = spark.createDataFrame(rows, "id INT, t INT").repartition(5)
    got = kfold_split(df, ["t", "id"], k=5).collect()
    by_fold = {}
    for r in got:
        by_fold.setdefault(r.fold, []).append(r.t)
    sizes = sorted(len(v) for v in by_fold.values())
    assert sorted(by_fold) == [1, 2, 3, 4, 5] and sizes[-1] - sizes[0] <= 1
    for f in range(1, 5):
        assert max(by_fold[f]) < min(by_fold[f + 1])


def test_holdout_first_rows_per_key_and_cap(spark):
    rows = [(u, m, m * 10) for u in range(4) for m in range(u * 5)]
    df = spark.createDataFrame(rows, "user_id INT, movie_id INT, rated_at INT")
    out = holdout_per_key(df, "user_id", ["user_id", "movie_id"], ["rated_at", "movie_id"],
                          ["rated_at", "user_id", "movie_id"], 1, 10, 0).collect()
    for r in out:
        assert r.split == ("test" if r.movie_id < 10 else "train")
    capped = holdout_per_key(df, "user_id", ["user_id", "movie_id"], ["rated_at", "movie_id"],
                             ["rated_at", "user_id", "movie_id"], 1, 10, 3).collect()
    tests = sorted((r.rated_at, r.user_id, r.movie_id) for r in capped if r.split == "test")
    assert tests == [(0, 1, 0), (0, 2, 0), (0, 3, 0)]


def test_keyed_split_is_stable_under_repartitioning(spark):
    df = spark.range(500).select(F.col("id").alias("a"), (F.col("id") * 3).alias("b"))
    one = {(r.a, r.split) for r in keyed_split(df, ["a", "b"]).collect()}
    two = {(r.a, r.split) for r in keyed_split(df.repartition(9), ["a", "b"]).collect()}
    assert one == two and {s for _, s in one} == {"train", "test"}


def test_keyed_halves_stay_disjoint_when_files_are_split_differently(spark, tmp_path):
    path = str(tmp_path / "points")
    spark.range(4000).repartition(32).write.parquet(path)
    key = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(key, "2")
        train = {r.id for r in keyed_halves(spark.read.parquet(path), ["id"])[0].collect()}
        spark.conf.set(key, "64")
        test = {r.id for r in keyed_halves(spark.read.parquet(path), ["id"])[1].collect()}
    finally:
        spark.conf.unset(key)
    assert not train & test and len(train | test) == 4000 and 1800 <= len(train) <= 2200


def test_closed_form_line_matches_mllib(spark):
    rng = random.Random(1)
    rows = [(x, 2.0 - 0.7 * x + rng.gauss(0, 0.3)) for x in [rng.uniform(-2, 2) for _ in range(400)]]
    df = spark.createDataFrame(rows, "x DOUBLE, y DOUBLE")
    line = elastic_net_line(df, "x", "y", 0.3, 0.8)
    vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = linear_regression(vec, "features", "y", max_iter=100)
    assert math.isclose(line.slope, model.coefficients[0], rel_tol=1e-4)
    assert math.isclose(line.intercept, model.intercept, rel_tol=1e-4)


def test_tree_recovers_a_step(spark):
    rows = [(float(x), 10.0 if x >= 50 else 1.0) for x in range(100)]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "x DOUBLE, y DOUBLE"))
    model = tree_regression(df, "features", "y")
    preds = {r.x: r.prediction for r in model.transform(df).collect()}
    assert preds[10.0] == 1.0 and preds[90.0] == 10.0


def test_als_recommends_k_ranked_items_for_known_users(spark):
    big = 5_000_000_000
    rows = [(big + u, 7_000_000_000 + i, float(1 + ((u * i) % 5))) for u in range(12) for i in range(15) if (u + i) % 3]
    df = spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating DOUBLE")
    fm = als_fit(df)
    wanted = spark.createDataFrame([(big + 1,), (123,)], "user_id LONG")
    recs = als_recommend(fm, 10, wanted).collect()
    assert {r.user_id for r in recs} == {big + 1}
    recs.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in recs] == list(range(1, 11))
    assert len({r.movie_id for r in recs}) == 10
    scores = [r.score for r in recs]
    assert all(math.isfinite(s) for s in scores) and scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("max_items", [1 << 20, 150])
def test_best_products_equal_a_full_comparison(spark, max_items):
    rng = random.Random(5)
    vector = lambda scale: [rng.gauss(0, scale) for _ in range(3)]
    users = [(100 + u, vector(1)) for u in range(30)] + [(7, [0.0, 0.0, 0.0])]
    items = [(i, vector(rng.choice([0.1, 1, 5]))) for i in range(700)]
    schema = "id LONG, features ARRAY<FLOAT>"
    rows = best_products(spark.createDataFrame(users, schema), spark.createDataFrame(items, schema), 4, max_items).collect()
    got = {(r.user, r["rank"]): (r.item, r.score) for r in rows}
    assert len(got) == len(rows) == 4 * len(users)
    for user, u in users[:-1]:
        best = sorted(((sum(a * b for a, b in zip(u, v)), i) for i, v in items), reverse=True)[:4]
        for rank, (score, item) in enumerate(best, 1):
            assert got[user, rank][0] == item and math.isclose(got[user, rank][1], score, rel_tol=1e-4)


def test_als_recovers_a_planted_low_rank_matrix(spark):
    rng = random.Random(3)
    users = [(rng.uniform(0.5, 1.5), rng.uniform(0.5, 1.5)) for _ in range(40)]
    items = [(rng.uniform(0.5, 1.5), rng.uniform(0.5, 1.5)) for _ in range(30)]
    rows = [(u, i, float(a * c + b * d) * 1.5) for u, (a, b) in enumerate(users) for i, (c, d) in enumerate(items)]
    rng.shuffle(rows)
    cut = len(rows) // 10
    held, train = rows[:cut], rows[cut:]
    schema = "user_id LONG, movie_id LONG, rating DOUBLE"
    fm = als_fit(spark.createDataFrame(train, schema), rank=2, max_iter=15, reg=0.001)
    test = spark.createDataFrame(held, schema)
    pred = fm.model.transform(fm.to_index(fm.to_index(test, "user"), "item")).collect()
    rmse = math.sqrt(sum((r.prediction - r.rating) ** 2 for r in pred) / len(pred))
    assert len(pred) == cut and rmse < 0.1, rmse
