"""Pair similarity against a brute-force Python version, and distributed numbering."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowforge.operators import relational
from rowforge.operators.ranking import numbered_as_stored, top_k, top_k_per_group, with_global_position
from rowforge.operators.similarity import co_rating_pairs, item_similarity, neighbours_of


def _ratings(rng):
    rows = set()
    # user 0 is a hot rater; others rate a few items
    for item in range(40):
        rows.add((0, item, rng.randint(1, 5)))
    for user in range(1, 30):
        for item in rng.sample(range(40), rng.randint(1, 6)):
            rows.add((user, item, rng.randint(1, 5)))
    seen, out = set(), []
    for u, i, r in rows:
        if (u, i) not in seen:
            seen.add((u, i))
            out.append((u, i, r))
    return out


def _brute(rows):
    by_user = defaultdict(dict)
    for u, i, r in rows:
        by_user[u][i] = r
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for items in by_user.values():
        for a in items:
            for b in items:
                if a < b:
                    s = sums[(a, b)]
                    s[0] += items[a] * items[b]
                    s[1] += items[a] ** 2
                    s[2] += items[b] ** 2
                    s[3] += 1
    out = {}
    for k, (xy, xx, yy, n) in sums.items():
        den = math.sqrt(xx) * math.sqrt(yy)
        out[k] = (min(1.0, 0.0 if den == 0 else xy / den), n)
    return out


def test_salted_pairs_equal_brute_force(spark):
    rows = _ratings(random.Random(3))
    df = spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT")
    want = _brute(rows)
    for chunk in (3, 256):  # 3 forces the hot user into many buckets
        got = {
            (r.item_1, r.item_2): (r.score, r.n_pairs)
            for r in item_similarity(df, chunk=chunk).collect()
        }
        assert got.keys() == want.keys()
        for k in want:
            assert math.isclose(got[k][0], want[k][0], rel_tol=1e-12) and got[k][1] == want[k][1]


def test_neighbours_of_agrees_with_pair_table(spark):
    rows = _ratings(random.Random(5))
    df = spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT")
    want = {}
    for (a, b), v in _brute(rows).items():
        if a == 7:
            want[b] = v
        elif b == 7:
            want[a] = v
    got = {r.movie_id: (r.score, r.n_pairs) for r in neighbours_of(df, 7).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k][0], want[k][0], rel_tol=1e-12) and got[k][1] == want[k][1]


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k INT, id INT").repartition(7)
    got = with_global_position(df, ["k", F.desc("id")], "p", num_partitions=5).collect()
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert sorted((r.p, r.k, r.id) for r in got) == [(i + 1, k, v) for i, (k, v) in enumerate(want)]


def test_stored_rows_are_numbered_where_they_lie(spark):
    numbered, n = numbered_as_stored(spark.range(0, 100, 1, 7).where("id < 20 OR id > 60"), "p")
    assert n == 59 and [r.p for r in sorted(numbered.collect())] == list(range(1, 60))
    assert numbered_as_stored(spark.range(0))[1] == 0


def test_top_k_breaks_ties_by_last_key(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 1)], "id INT, n INT")
    got = [tuple(r) for r in top_k(df, [F.desc("n"), F.asc("id")], 2).orderBy("rank").collect()]
    assert got == [(1, 5, 1), (2, 5, 2)]
    assert top_k(df.where("n > 100"), [F.desc("n")], 3).count() == 0


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(20)], "g INT, i INT")
    got = top_k_per_group(df, ["g"], [F.desc("i")], 3).collect()
    assert sorted((r.g, r.i, r.rank) for r in got) == sorted(
        (g, 19 - r, r + 1) for g in range(3) for r in range(3)
    )


@pytest.mark.parametrize("chunk", [2, 1024])
def test_pairs_meet_at_the_rarer_item(spark, chunk):
    rows = [(u, i, 1 + (u + i) % 5) for u in range(30) for i in range(6) if i == 0 or u % (i + 1) == 0]
    pairs = co_rating_pairs(spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT"), chunk=chunk).collect()
    n = {i: sum(r[1] == i for r in rows) for i in range(6)}
    assert all((n[p.rarer], p.rarer) < (n[p.other], p.other) for p in pairs)
    assert len(pairs) == sum(a[0] == b[0] and a[1] < b[1] for a in rows for b in rows)


@pytest.mark.parametrize("offset", [0, 1 << 40])
def test_pairs_travel_in_the_smallest_types_that_hold_them(spark, offset):
    rows = [(u, i + offset, r) for u, i, r in _ratings(random.Random(9))]
    df = spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT")
    pairs = co_rating_pairs(df)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("as tinyint)") >= (1 if offset else 2)
    assert dict(pairs.dtypes) == {"rarer": "bigint", "other": "bigint", "x": "int", "y": "int"}
    assert {(r.item_1, r.item_2): r.n_pairs for r in item_similarity(df).collect()} == {k: n for k, (_, n) in _brute(rows).items()}


def test_users_lists_are_built_in_more_tasks_when_there_are_more_ratings(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 5)
    rows = _ratings(random.Random(9))
    plan = co_rating_pairs(spark.createDataFrame(rows, "user_id LONG, movie_id LONG, rating INT"))._jdf.queryExecution().optimizedPlan()
    assert re.search(rf"RepartitionByExpression \[_u#\d+L, _row#\d+, _column#\d+L?\], {-(-len(rows) // 5)}\b", plan.toString())
