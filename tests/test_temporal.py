"""Latest earlier event and overlapping intervals against brute force, on made-up rows."""

import random
from datetime import datetime, timedelta

import pytest

from rowforge.operators.temporal import asof_join, count_overlaps

START = datetime(2026, 3, 1)


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def random_rows(seed, n):
    """Few users and moments, so many rows share them; one user has most rows; some have no user or time."""
    rng = random.Random(seed)
    return [
        (rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, *range(0, 900, 7)]), rng.choice("xyz"))
        for _ in range(n)
    ]


@pytest.mark.parametrize("span_seconds", [10, 200, 3600])
@pytest.mark.parametrize("n_rows,n_events", [(120, 90), (20, 0), (0, 20)])
def test_asof_join_matches_brute_force(spark, span_seconds, n_rows, n_events):
    rows, events = random_rows(1, n_rows), random_rows(2, n_events)
    table = lambda data, name: spark.createDataFrame([(k, at(s), v) for k, s, v in data], f"who STRING, at TIMESTAMP, {name} STRING")
    got = asof_join(table(rows, "page"), table(events, "page"), "who", "at", ["page"], span_seconds=span_seconds)
    assert got.columns == ["who", "at", "page", "last_at", "last_page"]
    want = []
    for who, when, page in rows:
        earlier = [(s, p) for k, s, p in events if None not in (k, s, when) and k == who and s < when]
        latest = min((e for e in earlier if e[0] == max(earlier)[0]), default=(None, None))
        want.append((who, at(when), page, at(latest[0]), latest[1]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("span_seconds", [5, 3600])
def test_count_overlaps_matches_brute_force(spark, span_seconds):
    rng = random.Random(3)
    spans = [(s, s + rng.choice([0, 0, 3, 40, 2000])) for s in (rng.randrange(600) for _ in range(150))]
    table = spark.createDataFrame([(i, at(s), at(e)) for i, (s, e) in enumerate(spans)], "id INT, begin TIMESTAMP, finish TIMESTAMP")
    got = {r.id: r.n for r in count_overlaps(table, "begin", "finish", "n", span_seconds).collect()}
    assert got == {i: sum(s <= f and b <= e for b, f in spans) - 1 for i, (s, e) in enumerate(spans)}
    assert count_overlaps(table.limit(0), "begin", "finish", "n").collect() == []
