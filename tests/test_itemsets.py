"""Frequent groups against brute force over all sets, on made-up baskets."""

import random
from itertools import combinations

import pytest

from rowforge.operators.itemsets import frequent_groups, rules_within_groups


@pytest.mark.parametrize("one_in", [3, 7, 20])
def test_rules_match_brute_force(spark, one_in):
    rng = random.Random(one_in)
    baskets = [{i for i in range(8) if rng.random() < 0.5 / (1 + i % 4)} | {100 + b} for b in range(41)]
    pairs = spark.createDataFrame([(b, i) for b, items in enumerate(baskets) for i in items], "basket LONG, item LONG")
    groups, n_baskets = frequent_groups(pairs, "basket", "item", one_in)
    held = lambda group: sum(set(group) <= items for items in baskets)
    want = {
        (tuple(x for x in group if x != then), then): held(group)
        for size in range(2, 9) for group in combinations(range(8), size) if held(group) * one_in >= 41 for then in group
    }
    rows = rules_within_groups(groups, n_baskets).collect()
    assert n_baskets == 41 and len(rows) == len(want)
    for r in rows:
        assert want[tuple(r.if_items), r.then_item] == r.n
        assert r.confidence == pytest.approx(r.n / held(r.if_items))
        assert r.lift == pytest.approx(r.confidence / (held([r.then_item]) / 41))


@pytest.mark.parametrize("rows", [[], [(b, b) for b in range(100)]])
def test_no_frequent_items_give_no_rules(spark, rows):
    pairs = spark.createDataFrame(rows, "basket LONG, item LONG")
    assert rules_within_groups(*frequent_groups(pairs, "basket", "item", 50)).collect() == []
