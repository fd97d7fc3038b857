"""Access-line parsing on hand-made common, combined and malformed lines."""

from datetime import datetime, timezone

from rowforge.functions.logs import parse_access_log

# Made-up log lines for the test.
LINES = [
    '10.0.0.1 - - [02/Mar/2026:01:00:02 +0000] "GET /a HTTP/1.1" 200 282',
    'crawler-07.example.net - - [02/Mar/2026:08:52:03 +0530] "POST /b?q=x+y HTTP/1.0" 302 - "-" "curl/8.4.0"',
    '2001:db8::1c - bob [09/Mar/2026:23:59:59 -0800] "HEAD /c" 404 0 "https://r.example/x" "Agent (X; Y)"',
    "localhost - - [01/Mar/2026:00:00:00 +0100] \"GET / HTTP/2\" 500 12",
    '10.0.0.2 - - [02/Mar/2026:01:00:02 +0000] "G',
    "",
    "-",
    "\x16\x03\x01\x02",
    '10.0.0.3 - - [02/Foo/2026:01:00:02 +0000] "GET /a HTTP/1.1" 200 282',
    '10.0.0.4 - - [02/Mar/2026:01:00:02 +0000] "GET /a HTTP/1.1" 200 282 "ref-only"',
]


def test_parse_fields(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "value STRING")
    rows = parse_access_log(df, "value").collect()
    assert [r["parsed"] for r in rows] == [True, True, True, True, False, False, False, False, False, False]
    a, b, c, d = rows[:4]
    assert (a.host, a.method, a.endpoint, a.protocol, a.status, a.content_size) == (
        "10.0.0.1", "GET", "/a", "HTTP/1.1", 200, 282)
    assert a.referrer is None and a.agent is None
    assert a.ts.replace(tzinfo=timezone.utc) == datetime(2026, 3, 2, 1, 0, 2, tzinfo=timezone.utc)
    assert b.ts.replace(tzinfo=timezone.utc) == datetime(2026, 3, 2, 3, 22, 3, tzinfo=timezone.utc)
    assert b.content_size is None and b.referrer == "-" and b.agent == "curl/8.4.0"
    assert b.endpoint == "/b?q=x+y"
    assert c.host == "2001:db8::1c" and c.protocol is None and c.status == 404
    assert c.ts.replace(tzinfo=timezone.utc) == datetime(2026, 3, 10, 7, 59, 59, tzinfo=timezone.utc)
    assert c.agent == "Agent (X; Y)"
    assert d.host == "localhost" and d.protocol == "HTTP/2"
    for r in rows[4:]:
        assert all(r[f] is None for f in ("host", "ts", "status", "endpoint"))


def test_separator_inside_a_field_falls_back(spark):
    line = '10.0.0.1 - - [02/Mar/2026:01:00:02 +0000] "GET /a HTTP/1.1" 200 1 "r" "bad\u0000agent"'
    df = spark.createDataFrame([(line,)], "value STRING")
    r = parse_access_log(df, "value").collect()[0]
    assert r.parsed and r.agent == "bad\u0000agent" and r.referrer == "r" and r.content_size == 1
