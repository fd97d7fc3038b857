"""Property tests on generated input: tokenizing against plain Python, exact rounding against fractions."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowforge.functions.text import tokenize

ALPHABET = (
    "abcXYZ019_ '-.,!?\t"
    + "éÉüÜçñßÆø"
    + "абвгдЖЗИ"
    + "  "
)
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_tokenize_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, value STRING")
    rows = df.select(
        "i",
        tokenize("value", "whitespace").alias("w"),
        tokenize("value", "unicode").alias("u"),
        tokenize("value", "ascii").alias("a"),
    ).collect()
    for r in rows:
        text = texts[r.i]
        assert r.w == text.split()
        assert r.u == [t for t in re.split(r"[^\w]+", text.lower()) if t]
        assert r.a == [t.lower() for t in re.split(r"[^A-Za-z0-9_]+", text) if t]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=60))
def test_half_up_rounding_matches_fractions(spark, pairs):
    from decimal import Decimal
    from fractions import Fraction

    from rowforge.functions.measures import round_half_up_ratio

    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i INT, n LONG, d LONG")
    got = {r.i: r.v for r in df.select("i", round_half_up_ratio("n", "d", 2).alias("v")).collect()}
    for i, (n, d) in enumerate(pairs):
        q = abs(Fraction(n, d)) * 100
        mag = int((q * 2 + 1) // 2)
        want = Decimal(mag if n >= 0 else -mag) / 100
        assert got[i] == want, (n, d, got[i], want)
