"""Tokenizing, ASCII stripping and measure formatting on hand-made odd rows."""

import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rowforge.functions.measures import format_measure, round_half_up_ratio, tenths_c_to_f
from rowforge.functions.text import strip_non_ascii, tokenize

LINES = [
    "Dör dör DÖR",
    "zo's well-known  café_au_lait",
    "tab\tand nbsp line para",
    "éclair naïve Москва москва",
    "  leading and trailing  ",
    "",
    None,
    "x²  ½ 42 _",
    "ǅemal ΣΊΣΥΦΟΣ",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "id INT, value STRING")


def _tokens(lines, mode):
    rows = lines.select("id", tokenize("value", mode).alias("t")).collect()
    return {r["id"]: r["t"] for r in rows}


def test_whitespace_tokens_keep_case_and_punctuation(lines):
    got = _tokens(lines, "whitespace")
    for i, s in enumerate(LINES):
        if s is None:
            assert got[i] is None
        else:
            assert got[i] == s.split(), s


def test_unicode_tokens_lowercase_then_split_on_non_word(lines):
    got = _tokens(lines, "unicode")
    assert got[0] == ["dör", "dör", "dör"]
    assert got[1] == ["zo", "s", "well", "known", "café_au_lait"]
    assert got[3] == ["e", "clair", "naïve", "москва", "москва"]
    assert got[5] == []
    assert got[6] is None
    for i, s in enumerate(LINES):
        if s:
            expected = [t for t in re.split(r"[^\w]+", s.lower()) if t]
            # Python's \w also accepts combining marks; compare on lines without them.
            if "́" not in s:
                assert got[i] == expected, s


def test_ascii_tokens_break_on_non_ascii_letters(lines):
    got = _tokens(lines, "ascii")
    assert got[0] == ["d", "r", "d", "r", "d", "r"]
    assert got[3] == ["e", "clair", "na", "ve"]
    for toks in got.values():
        for t in toks or []:
            assert re.fullmatch(r"[a-z0-9_]+", t)


def test_upper_casing_input_keeps_unicode_counts(spark, lines):
    upper = lines.select("id", F.upper("value").alias("value"))
    a = _tokens(lines, "unicode")
    b = _tokens(upper, "unicode")
    assert a[0] == b[0] and a[3] == b[3]


def test_strip_non_ascii_deletes_without_trimming(spark):
    df = spark.createDataFrame([(" Dör \t", ), ("日本",), ("a😀b",)], "value STRING")
    got = [r[0] for r in df.select(strip_non_ascii("value")).collect()]
    assert got == [" Dr \t", "", "ab"]


def test_fahrenheit_is_exact_and_formatted(spark):
    df = spark.createDataFrame([(-194,), (0,), (5,), (-1,), (333,)], "v INT")
    rows = df.select(
        tenths_c_to_f("v").cast("double").alias("f"), format_measure(tenths_c_to_f("v"), 2, "F").alias("t")
    ).collect()
    for (v,), r in zip([(-194,), (0,), (5,), (-1,), (333,)], rows):
        exact = Decimal(v) * Decimal("0.18") + 32
        assert r["f"] == float(exact)
        assert r["t"] == f"{exact:.2f}F"


def test_half_up_ratio_matches_exact_fractions(spark):
    cases = [(1, 8), (5, 8), (-5, 8), (2, 3), (12345, 1000), (1, 200), (-1, 200), (0, 7)]
    df = spark.createDataFrame(cases, "n LONG, d LONG")
    got = [r[0] for r in df.select(round_half_up_ratio("n", "d", 2)).collect()]
    for (n, d), g in zip(cases, got):
        q = Fraction(n, d) * 100
        mag = (abs(q) * 2 + 1) // 2
        want = Decimal(int(mag if q >= 0 else -mag)) / 100
        assert g == want, (n, d, g, want)
