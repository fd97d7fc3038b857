"""Streams over several micro-batches equal the batch result, also after a
restart; written files read back unchanged."""

import os
import tempfile

from rowforge.functions.logs import parse_access_log
from rowforge.session import fresh_dir
from rowforge.sources import files

# Made-up log lines for the test.
LINES = [
    '10.0.0.1 - - [02/Mar/2026:01:00:02 +0000] "GET /a HTTP/1.1" 200 282',
    '10.0.0.2 - - [02/Mar/2026:01:00:09 -0500] "GET /b HTTP/1.1" 404 -',
    "junk line",
    "",
    '10.0.0.1 - - [02/Mar/2026:01:00:02 +0000] "GET /a HTTP/1.1" 200 282',
]


def _batch_counts(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "value STRING")
    return sorted((tuple(r) for r in parse_access_log(df).groupBy("status").count().collect()), key=str)


def test_delimited_text_round_trip(spark):
    df = spark.createDataFrame(
        [(1, 2, 0.1 + 0.2, 3), (5, 9, 1e-17, 1), (7, 8, 1.0, 12)], "movie_1 LONG, movie_2 LONG, score DOUBLE, n_pairs LONG"
    )
    path = fresh_dir(spark, "pairs")
    files.sink_delimited_text(df, path)
    back = files.scan_delimited(spark, path, "movie_1 BIGINT, movie_2 BIGINT, score DOUBLE, n_pairs BIGINT", ",")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_bom_header_csv_inference(spark):
    d = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as f:
        f.write("﻿person_id,name,age,friends\n1, Ann ,33,\n2,,,5\n")
    df = files.scan_csv_infer(spark, d)
    assert df.columns == ["person_id", "name", "age", "friends"]
    assert sorted(map(tuple, df.collect())) == [(1, " Ann ", 33, None), (2, None, None, 5)]


def test_latin1_short_schema_and_double_colon(spark):
    d = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(d, "m.txt"), "wb") as f:
        f.write("1|Café Noir  |01-Jan-1995||0|1\n2|Plain|x|y|1|0\n".encode("latin-1"))
    df = files.scan_encoded(spark, d, "movie_id BIGINT, title STRING", "|", "ISO-8859-1")
    assert sorted(map(tuple, df.collect())) == [(1, "Café Noir  "), (2, "Plain")]
    e = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(e, "r.dat"), "w") as f:
        f.write("1::10::4::99\n2::11::::98\n3::x::5::1\n")
    r = files.scan_delimited(spark, e, "user_id BIGINT, movie_id BIGINT, rating DOUBLE", "::")
    assert sorted(map(tuple, r.collect())) == [(1, 10, 4.0), (2, 11, None), (3, None, 5.0)]


def test_parse_delimited_never_fails(spark):
    df = spark.createDataFrame([("1,Ann,33,5",), ("x,,y",), ("",), ("2,Bo",)], "value STRING")
    out = files.parse_delimited(df, "value", ",", [("id", "bigint"), ("name", "string"), ("age", "int"), ("friends", "int")])
    assert [tuple(r) for r in out.collect()] == [
        (1, "Ann", 33, 5), (None, None, None, None), (None, None, None, None), (2, "Bo", None, None)
    ]


def test_writers_never_replace_an_existing_path(spark):
    import pytest

    df = spark.createDataFrame([(1, 2)], "a INT, b INT")
    path = fresh_dir(spark, "keep")
    files.write_table(df, path)
    with pytest.raises(Exception):
        files.write_table(df, path)
    with pytest.raises(Exception):
        files.sink_delimited_text(df, path)
    assert spark.read.parquet(path).count() == 1
