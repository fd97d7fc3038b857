"""Spelling variants against brute force over all pairs, on made-up words."""

import random
import re
from collections import Counter

import pytest

from rowforge.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    count = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            count["".join(c.lower() if c.isascii() else c for c in word)] += 1
    words = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def words_with_variants(seed):
    """Words over few letters, each with variants, variants of those, and frequencies far apart."""
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        word, times = "".join(rng.choice("abcé") for _ in range(rng.randrange(5, 13))), 400
        while times >= 4:
            texts.append(" ".join([word] * times))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bc", word[at] * 2, "É"]) + word[at + 1 :]
            times //= rng.choice([2, 5, 6])
    return texts


ODD = [None, "", "!?", "Colour COLOUR colour colour colour", "color1color2color-color_color color", "É" * 6 + " " + "é" * 6]
STEM = [" ".join([f"stemstem{a}{b}"] * (5 + (a == b) * 30)) for a in "abcdefgh" for b in "abcdefgh"]


@pytest.mark.parametrize("texts", [[], ODD, ODD * 5, STEM, words_with_variants(1), words_with_variants(2)])
def test_variants_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text STRING, word STRING")
    rows = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in rows} == brute_force(texts)
    assert len({r.word for r in rows}) == len(rows)


def test_counts_passed_on_early_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 2)
    batches = [spelling.pd.DataFrame({"text": ["Apples pears", "apples plums figs", None]})] * 2
    total = Counter()
    for counted in spelling._count_words(iter(batches)):
        total.update(dict(counted.groupby("word")["n"].sum()))
    assert total == {"apples": 4, "pears": 2, "plums": 2, "figs": 2}
