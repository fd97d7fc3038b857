"""Small relational and aggregate helpers on hand-built rows, including nulls and ties."""

from pyspark.sql import functions as F

from rowforge.functions.measures import safe_ratio
from rowforge.functions.text import head_and_count, regex_field
from rowforge.functions.udf import apply_udf, broadcast_lookup, lookup_column
from rowforge.operators import aggregates as A
from rowforge.operators import relational as R


def people(spark):
    rows = [(1, "Ann", 13, 10), (2, "Bo", 19, 20), (3, None, 21, 30), (4, "Cy", None, 5), (5, "Di", 13, None)]
    return spark.createDataFrame(rows, "id LONG, name STRING, age INT, friends INT")


def test_filter(spark):
    df = people(spark)
    assert {r.id for r in R.filter_compare(df, "age", "<", 21).collect()} == {1, 2, 5}


def test_sql_view(spark):
    df = people(spark)
    out = R.sql_over_view(spark, "SELECT id FROM p WHERE age BETWEEN 13 AND 19", p=df)
    assert {r.id for r in out.collect()} == {1, 2, 5}


def test_lookups_and_minimum(spark):
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k LONG, label STRING")
    facts = spark.createDataFrame([(1,), (3,), (1,)], "k LONG")
    joined = sorted(tuple(r) for r in R.join_broadcast_lookup(facts, dim, "k", "label").collect())
    assert joined == [(1, "one"), (1, "one"), (3, None)]
    wanted = spark.createDataFrame([(2,), (2,), (9,)], "k LONG")
    assert sorted(tuple(r) for r in R.lookup_by_key(dim, "k", wanted, "label").collect()) == [(2, "two"), (9, None)]
    df = people(spark)
    assert {r.id for r in R.rows_at_minimum(df, "age").collect()} == {1, 5}
    assert R.rows_at_minimum(df.where("age > 100"), "age").count() == 0


def test_aggregates(spark):
    df = people(spark)
    assert dict(A.count_by_key(df, "age").collect())[13] == 2
    assert dict(A.sum_by_key(df, "age", "friends", dtype="decimal(18,2)").collect())[13] == 10
    row = A.global_aggregate(df, low=F.min("age"), n=F.count(F.lit(1))).collect()[0]
    assert (row.low, row.n) == (13, 5)


def test_column_helpers(spark):
    df = spark.createDataFrame([("  12 3 4 ", 6.0, 3.0), ("7", 1.0, 0.0), ("", 1.0, None)], "s STRING, a DOUBLE, b DOUBLE")
    head, n = head_and_count("s")
    rows = df.select(head.alias("h"), n.alias("n"), safe_ratio("a", "b").alias("r")).collect()
    assert [tuple(r) for r in rows] == [("12", 2, 2.0), ("7", 0, 0.0), (None, 0, 0.0)]
    logs = spark.createDataFrame([("code=404",), ("code=x",)], "s STRING")
    assert [r[0] for r in logs.select(regex_field("s", r"code=(\d+)", 1, "int")).collect()] == [404, None]


def test_udf_with_bounded_broadcast(spark):
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k LONG, label STRING")
    lookup = broadcast_lookup(dim, "k", "label", max_rows=2)
    facts = spark.createDataFrame([(1,), (3,)], "k LONG")
    out = apply_udf(facts, lookup_column(lookup), ["k"], "string", "label")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "one"), (3, None)]
    try:
        broadcast_lookup(dim, "k", "label", max_rows=1)
        raise AssertionError("an oversized lookup must be refused")
    except ValueError:
        pass


def test_serving_table_from_a_written_pair_table(spark):
    import os

    from rowforge.plans import similarity
    from tests.conftest import data_root

    base = os.path.join(data_root(), "sf0.001")
    pairs = similarity.movie_similarities_all_pairs(spark, base)
    reused = similarity.similar_movies_for_all(spark, base, min_pairs=1, pairs=pairs)
    fresh = similarity.similar_movies_for_all(spark, base, min_pairs=1)
    assert sorted(map(tuple, reused.collect())) == sorted(map(tuple, fresh.collect()))
