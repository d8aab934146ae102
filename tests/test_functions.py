"""Column expressions on hand-made rows: links, titles, tags, bodies and
display text, including odd values (nulls, blanks, non-ASCII, bad URLs)."""

from datetime import datetime, timedelta, timezone
from urllib.parse import parse_qs, urlsplit
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from vigil.functions import links
from vigil.functions.statuses import normalized_status, payload_time
from vigil.functions.text import digest_line, incident_title, time_range

START = datetime(2023, 2, 11, 8, 5, 30, 250999, tzinfo=timezone.utc)
END = datetime(2023, 2, 11, 9, 15, 0, 500001, tzinfo=timezone.utc)


def _one(spark, col, url, start=START, end=END):
    df = spark.createDataFrame([(url, start, end)], "url string, s timestamp, e timestamp")
    return df.select(col(F.col("url"), F.col("s"), F.col("e")).alias("out")).first()["out"]


def test_graph_window_shows_the_alert_and_five_minutes_around(spark):
    got = _one(spark, links.graph_window_url, "https://tsdb.example/graph?g0.tab=1&g0.stacked=1&g0.expr=queue_depth%3E40")
    query = parse_qs(urlsplit(got).query)
    shown_until = datetime.fromisoformat(query["g0.end_input"][0])
    assert abs(shown_until - (END + timedelta(minutes=5))) < timedelta(milliseconds=1)
    assert abs(int(query["g0.range_input"][0].removesuffix("s")) - (END - START + timedelta(minutes=10)).total_seconds()) <= 1
    assert (query["g0.tab"], query["g0.stacked"], query["g0.expr"]) == (["0"], ["1"], ["queue_depth>40"])


def test_graph_window_duplicates_and_fragment(spark):
    got = _one(spark, links.graph_window_url, "http://h/graph?g0.tab=1&g0.expr=a+b&g0.tab=2#frag")
    assert got == ("http://h/graph?g0.tab=0&g0.expr=a+b&g0.range_input=4771s"
                   "&g0.end_input=2023-02-11T09%3A20%3A00.500Z#frag")


def test_dashboard(spark):
    got = _one(spark, links.dashboard_url, "http://g.example/d/abc?orgId=1&from=now-1h&to=now")
    assert got == "http://g.example/d/abc?orgId=1&from=1676102730250&to=1676106900500"


def test_log_search(spark):
    # a made-up saved search: the old range in _g gives way, the rest of the fragment stays
    url = "https://search.test/app/kibana?space=ops#/dashboard/disk-usage?_g=(time:(from:now-7d,to:now))&view=table"
    got = _one(spark, links.log_search_url, url)
    head, frag = got.split("#", 1)
    assert head == "https://search.test/app/kibana?space=ops"
    assert unquote(frag.replace("+", " ")) == (
        "/dashboard/disk-usage?_g=(time:(from:'2023-02-11T08:05:30.250Z',mode:absolute,to:'2023-02-11T09:15:00.500Z'))"
        "&view=table")


def test_log_search_without_fragment_and_open_end(spark):
    got = _one(spark, links.log_search_url, "http://l/app/kibana?x=1", end=None)
    assert got == ("http://l/app/kibana?x=1#?_g=%28time%3A%28from%3A%272023-02-11T08%3A05%3A30.250Z%27%2C"
                   "mode%3Aabsolute%2Cto%3A%272021-09-01T00%3A00%3A00.000Z%27%29%29")


@pytest.mark.parametrize("url,expected", [
    (None, None), ("", None), ("not a url", None),
    ("http://plain.example/x?y=1", "http://plain.example/x?y=1"),
])
def test_display_link_fallbacks(spark, url, expected):
    assert _one(spark, links.display_link, url) == expected


def test_display_link_dashboard_off_by_default(spark):
    url = "http://grafana.example.com/d/1?from=0"
    assert _one(spark, links.display_link, url) == url


def test_statuses(spark):
    # made-up raw statuses: strings and objects as the JSON text a string column holds
    raw = ["active", "firing", "Firing", '{"state": "active"}', '{"state": "suppressed"}', '{"x": 1}',
           "unprocessed", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r[0] for r in df.select(normalized_status(F.col("s"))).collect()]
    assert got == ["firing", "firing", "Firing", "firing", "suppressed", None, "unprocessed", None]


def test_titles(spark):
    rows = [("Disk", 2), ("Disk", 0), ("   ", 3), (None, 0), ("Zürich ü", 1)]
    df = spark.createDataFrame(rows, "b string, n int")
    got = [r[0] for r in df.select(incident_title(F.col("b"), F.col("n"))).collect()]
    assert got == ["Disk (2 firing)", "Disk", "Untitled alert topic (3 firing)", "Untitled alert topic",
                   "Zürich ü (1 firing)"]


def test_digest_and_range(spark):
    df = spark.createDataFrame([("h1", None, START, "", END), (None, "dc1", START, "  text ", None)],
                               "i string, d string, s timestamp, x string, e timestamp")
    lines = [r[0] for r in df.select(digest_line(F.col("i"), F.col("d"), F.col("s"), F.col("x"))).collect()]
    assert lines == [
        '**h1** - [date=2023-02-11 time=08:05:30.250Z displayedTimezone=UTC format="YYYY-MM-DD HH:mm"]',
        '**** - dc1 - [date=2023-02-11 time=08:05:30.250Z displayedTimezone=UTC format="YYYY-MM-DD HH:mm"]'
        " -   text ",
    ]
    ranges = [r[0] for r in df.select(time_range(F.col("s"), F.col("e"))).collect()]
    assert ranges == ["2023-02-11 08:05 - 09:15", "2023-02-11 08:05"]


@pytest.mark.parametrize("value,encoded", [("5%+a%20b", "5%25+a+b"), ("%zz+a%20b", "%25zz+a+b"), ("100%", "100%25")])
def test_stray_percent_stays(spark, value, encoded):
    got = _one(spark, links.dashboard_url, f"http://g.test/d/1?q={value}")
    assert got == f"http://g.test/d/1?q={encoded}&from=1676102730250&to=1676106900500"


@pytest.mark.parametrize("pattern,usable", [("", False), (None, False), ("(open", False), (r"\p{L}+", True)])
def test_patterns_are_checked_by_spark(spark, pattern, usable):
    assert links.usable_pattern(pattern) is usable


def test_times_need_a_date(spark):
    raw = ["12:30:00", "2023-02-11T08:05:30Z", "soon", None]
    df = spark.createDataFrame([(r,) for r in raw], "t string")
    got = [r[0] is not None for r in df.select(payload_time(F.col("t"))).collect()]
    assert got == [False, True, False, False]
