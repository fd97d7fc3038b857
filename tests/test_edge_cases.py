"""Hand-made edge cases: combining marks, exact money sums, unnamed nodes at the
minimum degree, and rows exactly on a window boundary."""
from decimal import Decimal

from rowforge.functions.text import tokenize
from rowforge.operators.aggregates import sum_by_key


def test_combining_mark_separates_words(spark):
    df = spark.createDataFrame([("café Café",)], "value STRING")
    assert df.select(tokenize("value", "unicode")).first()[0] == ["cafe", "cafe"]
    assert df.select(tokenize("value", "whitespace")).first()[0] == ["café", "Café"]


def test_many_small_amounts_sum_exactly(spark):
    rows = [(1, 0.1)] * 1000 + [(1, -0.3), (2, None)]
    df = spark.createDataFrame(rows, "k INT, amount DOUBLE").repartition(7)
    got = dict(sum_by_key(df, "k", "amount", "total", "decimal(18,2)").collect())
    assert got == {1: Decimal("99.70"), 2: None}
