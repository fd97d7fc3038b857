"""Jobs whose result SQL cannot state exactly: checked against brute force,
exact counts, held-out accuracy or invariants on the small tables."""

import math
import os

import duckdb
import numpy as np
import pytest

from rowforge.plans import  models, ratings
from tests.conftest import data_root
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_rater_sketch_within_five_percent(spark, base):
    got = {r.movie_id: r.approx_users for r in ratings.distinct_raters_per_movie_approx(spark, base).collect()}
    _, exact = duckdb_rows(base, "SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings GROUP BY movie_id")
    assert got.keys() == {m for m, _ in exact}
    for m, n in exact:
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_median_sketch_rank_error(spark, base):
    rows = ratings.movie_rating_median_approx(spark, base).collect()
    _, e = duckdb_rows(base, "WITH " + ratings.EFFECTIVE_RATINGS_CTE + "SELECT movie_id, list(rating) FROM e GROUP BY movie_id")
    by_movie = {m: v for m, v in e}
    assert {r.movie_id for r in rows} == set(by_movie)
    for r in rows:
        vals = by_movie[r.movie_id]
        n = len(vals)
        need = math.floor((0.5 - 0.01) * n)
        assert r.n_ratings == n
        assert sum(v <= r.median_rating for v in vals) >= need
        assert sum(v >= r.median_rating for v in vals) >= need


def test_linear_predictions_come_from_the_other_half(spark, base):
    got = {r.point_id: (r.label, r.prediction) for r in models.linear_regression_predictions(spark, base).collect()}
    _, pts = duckdb_rows(base, "SELECT point_id, label, feature FROM regression_points WHERE feature IS NOT NULL")
    train = [(y, x) for pid, y, x in pts if pid not in got]
    assert 0.4 <= len(got) / len(pts) <= 0.6
    y = np.array([t[0] for t in train])
    x = np.array([t[1] for t in train])
    r = np.corrcoef(x, y)[0, 1]
    sx, sy = x.std(), y.std()
    slope = math.copysign(max(abs(r) - 0.24 / sy, 0) / (1 + 0.06 / sy), r) * sy / sx
    intercept = y.mean() - slope * x.mean()
    feats = {pid: x_ for pid, _, x_ in pts}
    for pid, (label, pred) in got.items():
        assert math.isclose(pred, intercept + slope * feats[pid], rel_tol=1e-9, abs_tol=1e-9)


def test_tree_predictions_held_out_accuracy(spark, base):
    rows = models.house_price_tree_predictions(spark, base).collect()
    labels = np.array([r.label for r in rows])
    preds = np.array([r.prediction for r in rows])
    r2 = 1 - ((labels - preds) ** 2).sum() / ((labels - labels.mean()) ** 2).sum()
    assert r2 >= 0.4 and len(set(preds)) <= 32


def test_als_recommendations_are_ranked_and_known(spark, base):
    rows = models.als_top10_recommendations(spark, base).collect()
    _, known = duckdb_rows(base, "SELECT DISTINCT user_id FROM movie_ratings WHERE user_id IN (1, 2, 987654321987) AND rating IS NOT NULL")
    assert {r.user_id for r in rows} == {u for (u,) in known}
    for u in {r.user_id for r in rows}:
        mine = sorted((r for r in rows if r.user_id == u), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert len({r.movie_id for r in mine}) == 10
        scores = [r.score for r in mine]
        assert all(math.isfinite(s) for s in scores) and scores == sorted(scores, reverse=True)


def _py_separation(lines, source, target, max_depth=10):
    nbrs = {}
    for line in lines:
        toks = line.split()
        if toks and toks[0].lstrip("-").isdigit():
            nbrs.setdefault(int(toks[0]), []).append([int(t) for t in toks[1:] if t.lstrip("-").isdigit()])
    if source == target:
        return 0, 0
    seen, frontier = {source}, {source}
    for d in range(1, max_depth + 1):
        hits = sum(ln.count(target) for n in frontier for ln in nbrs.get(n, []))
        if hits:
            return d, hits
        nxt = {v for n in frontier for ln in nbrs.get(n, []) for v in ln} - seen
        if not nxt:
            break
        seen |= nxt
        frontier = nxt
    return None, 0
