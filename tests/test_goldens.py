"""Hand-built inputs with results worked out by hand. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.subnets import hits_per_network, longest_prefix_match
from quarry.operators.timeline import sessionize
from quarry.plans import access, corpus, weblog
from quarry.sources.access_logs import parse_log_lines
from quarry.sources.text import split_article_lines

LINES = [
    "192.0.2.1\t\t\t20240105101500\thttp://a.example.ru/1\t100\t200\tAlpha/1.0 (X; Y)",
    "192.0.2.1\t20240105111500\thttps://b.example.guru/2\t50\t404\tBeta/2.0",
    "192.0.2.2\t20240106000000\tftp://c.example.ru/x.ru/3\t99999999999\t200\tAlpha/1.0",
    "192.0.2.3\t20240106\thttp://d.example.ru/4\t1\t200\tAlpha/1.0",
    "not a log line",
    " 192.0.2.4\t20240106000000\thttp://e.example.ru/5\t1\t200\tlead",
    "192.0.2.5\t20240106000000\tHTTP://f.example.ru/6\t1\t200\tupper",
    "192,0.2.6\t20240106000000\thttp://g.example.ru/7\t1\t200\tcomma",
    "192.0.2.7\t20240106000000\thttp://h.example.ru/8\t1\t200\t",
    "192.0.2.8\t20240106000000\thttp://i.example.ru/9\t1\t200",
    "192.0.2.9 20240106000000 http://j.example.ru/10 7 301 Agent with spaces\r",
    "",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES, start=1)), "line_id BIGINT, line STRING")


def test_log_parsing(lines):
    rows = {r["line_id"]: r for r in parse_log_lines(lines).collect()}
    assert rows[1]["ip"] == "192.0.2.1" and rows[1]["date_"] == 20240105
    assert rows[1]["client_app"] == "Alpha/1.0 (X; Y)" and rows[1]["size_"] == 100
    assert rows[2]["http_"] == "https://b.example.guru/2" and rows[2]["code"] == 404
    assert rows[3]["ip"] == "192.0.2.2" and rows[3]["size_"] is None and rows[3]["code"] == 200
    for bad in (4, 5, 6, 7, 8, 10, 12):
        assert all(rows[bad][c] is None for c in ("ip", "date_", "http_", "size_", "code",
                                                  "client_app")), bad
    assert rows[9]["client_app"] == ""
    assert rows[11]["client_app"] == "Agent with spaces\r" and rows[11]["code"] == 301


def test_rejected_lines_account_for_every_line(lines):
    rejected = {r["line_id"] for r in access.rejected_lines(lines).collect()}
    assert rejected == {4, 5, 6, 7, 8, 10, 12}


def test_daily_hits_counts_rows_with_an_ip(lines):
    parsed = parse_log_lines(lines).where(F.col("line_id") <= 5)
    got = [tuple(r) for r in weblog.daily_hits_of(parsed).collect()]
    assert got == [(20240105, 2), (20240106, 1), (None, 0)]


def test_url_rewrite_is_literal_and_global(lines):
    parsed = parse_log_lines(lines, keep=()).where(F.col("ip").isNotNull())
    urls = [r["http_"] for r in weblog.rewrite_urls_of(parsed).collect()]
    assert "http://a.example.com/1" in urls
    assert "https://b.example.guru/2" in urls
    assert "ftp://c.example.com/x.com/3" in urls


@pytest.fixture()
def lookups(spark):
    logs = spark.createDataFrame([(ip, 20240101) for ip in "AABCD"] + [(None, 20240101)],
                                 "ip STRING, date_ INT").select(
        "ip", F.lit("u").alias("http_"), F.lit(1).alias("size_"), F.lit(200).alias("code"),
        F.lit("x").alias("client_app"), "date_")
    regions = spark.createDataFrame([("A", "North"), ("B", "North"), ("B", "South"),
                                     ("C", "West"), (None, "Nowhere")], "ip STRING, region STRING")
    visitors = spark.createDataFrame([("A", "b", "male", 30), ("B", "b", "female", 20),
                                      ("D", "b", "male", 40), (None, "b", "male", 1)],
                                     "ip STRING, browser STRING, sex STRING, age INT")
    return logs, regions, visitors


def test_region_report_inner_joins(lookups):
    got = sorted(tuple(r) for r in weblog.region_visits_by_sex_of(*lookups).collect())
    assert got == [("North", 2, 1), ("South", 0, 1)]


def test_region_report_on_samples_uses_left_joins(lookups):
    got = weblog.sampled_region_visits_of(*lookups, rows=(100, 100, 100)).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [("North", 2, 1), ("South", 0, 1), ("West", 0, 0), (None, 1, 0)], key=str)


def test_region_report_keeps_regions_with_other_sex_values(spark, lookups):
    logs, regions, _ = lookups
    visitors = spark.createDataFrame([("C", "b", "Male", 1)], "ip STRING, browser STRING, "
                                     "sex STRING, age INT")
    assert [tuple(r) for r in weblog.region_visits_by_sex_of(logs, regions, visitors).collect()] \
        == [("West", 0, 0)]


def _articles(spark, texts):
    return spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)],
                                 "line_id BIGINT, article_id STRING, text STRING")


def test_split_article_lines(spark):
    raw = spark.createDataFrame([(1, "  12\tHello world \r"), (2, "1\ta\tb"), (3, "nolab"),
                                 (4, "5\t"), (5, "7\t x")], "line_id BIGINT, line STRING")
    got = sorted(tuple(r) for r in split_article_lines(raw).collect())
    assert got == [(1, "12", "Hello world"), (5, "7", " x")]


def test_anagram_class(spark):
    arts = _articles(spark, ["Stop, pots; STOP tops-spot opts post to"])
    got = [tuple(r) for r in corpus.anagram_classes_of(arts).collect()]
    assert got == [("opst", 7, "stop:2;tops:1;spot:1;pots:1;post:1;")]
    everything = corpus.anagram_classes_of(arts, top_words=None).collect()[0]
    assert everything["words"].count(";") == 6


def test_anchored_bigrams(spark):
    arts = _articles(spark, ["Red fox saw red hen", "red 42 fox ran", "red fox 7",
                             "red, well-fed cat.", "red"])
    got = [tuple(r) for r in corpus.anchored_bigram_counts_of(arts, "red").collect()]
    assert got == [("red_fox", 2), ("red_hen", 1), ("red_wellfed", 1)]
    coded = [tuple(r) for r in corpus.anchored_bigram_counts_of(arts, "red", True).collect()]
    assert coded == [("red_fox", 2), ("red_wellfed", 1)]


def test_collocations(spark):
    arts = _articles(spark, ["new york the new york", "new the york", "old -- town"])
    stops = spark.createDataFrame([("the",)], "word STRING")
    totals = corpus.corpus_totals_of(arts).first()
    assert (totals["articles"], totals["tokens"], totals["pairs"]) == (3, 11, 8)
    got = {r["bigram"]: (r["cnt"], round(r["npmi"], 6))
           for r in corpus.npmi_scores_of(arts, stops, 1).collect()}
    assert got == {"new_york": (3, 1.649356), "york_new": (1, 0.249646)}


def test_tokenizers_differ_as_specified(spark):
    arts = _articles(spark, ["Well-fed cat, 42 -- it's B2B!"])
    words = sorted(r["word"] for r in corpus.word_counts_of(arts).collect())
    assert words == sorted(["well", "fed", "cat", "it", "s", "b"])
    pairs = {(r["word1"], r["word2"]) for r in corpus.bigram_counts_of(arts).collect()}
    assert pairs == {("wellfed", "cat"), ("cat", "42"), ("its", "b2b")}


EDGES = [(9, 12), (10, 12), (34, 9), (34, 10), (12, 34), (9, 9), (51, 50)]


@pytest.fixture()
def follows(spark):
    return spark.createDataFrame(EDGES + [(34, 9)], "user_id BIGINT, follower_id BIGINT")


@pytest.mark.parametrize("source,target,expected", [
    (12, 34, (2, "12,9,34")), (34, 9, (2, "34,12,9")), (12, 51, None), (50, 51, (1, "50,51")),
    (12, 12, (0, "12"))])
def test_shortest_path(follows, source, target, expected):
    got = [tuple(r) for r in graph.shortest_path(follows, source, target).collect()]
    assert got == ([expected] if expected else [])


def test_many_shortest_paths_agree_with_single_searches(spark, follows):
    pairs = spark.createDataFrame([(12, 34), (34, 9), (12, 51), (50, 51), (12, 12)],
                                  "source BIGINT, target BIGINT")
    got = sorted(tuple(r) for r in graph.shortest_paths_many(follows, pairs).collect())
    assert got == [(12, 12, 0, "12"), (12, 34, 2, "12,9,34"), (34, 9, 2, "34,12,9"),
                   (50, 51, 1, "50,51")]


def test_bfs_levels(follows):
    got = sorted(tuple(r) for r in graph.bfs_levels(follows, 12).collect())
    assert got == [(9, 1), (10, 1), (12, 0), (34, 2)]


def test_components(spark):
    rows = [(2, 1), (3, 2), (5, 4), (7, 7), (6, 5)]
    follows = spark.createDataFrame(rows, "user_id BIGINT, follower_id BIGINT")
    got = dict(tuple(r) for r in graph.connected_components(follows).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7}


def test_pagerank_solves_the_linear_system(spark, follows):
    ranks = dict(tuple(r) for r in graph.pagerank(follows, tol=1e-10).collect())
    vertices = sorted(ranks)
    out = {}
    for u, f in set(EDGES):
        if u != f:
            out.setdefault(f, set()).add(u)
    n, d = len(vertices), 0.85
    dangling = sum(ranks[v] for v in vertices if v not in out)
    for v in vertices:
        inflow = sum(ranks[u] / len(out[u]) for u in out if v in out[u])
        assert ranks[v] == pytest.approx((1 - d) / n + d * (inflow + dangling / n), rel=1e-6)
    assert sum(ranks.values()) == pytest.approx(1.0)


def test_two_hop_reach_excludes_self(follows):
    got = dict(tuple(r) for r in graph.two_hop_reach(follows).collect())
    assert got == {12: 3, 9: 2, 10: 2, 34: 3, 50: 1}


def test_subnets(spark):
    subnets = spark.createDataFrame(
        [("10.0.0.0", "255.255.255.0"), ("10.0.0.0", "/24"), ("10.0.0.128", "255.255.255.128"),
         ("10.0.0.5", "255.255.255.252"), ("10.0.0.0", "255.0.255.0"), ("10.0.0.256", "/8"),
         (None, "/8"), ("10.0.0.0", None)], "ip STRING, mask STRING")
    logs = spark.createDataFrame([(ip,) for ip in ["10.0.0.1", "10.0.0.1", "10.0.0.130",
                                                   "10.0.0.6", "10.0.1.1", "10.0.0.300", None]],
                                 "ip STRING")
    hits = sorted(tuple(r) for r in hits_per_network(logs, subnets).collect())
    assert hits == [("10.0.0.0", 24, 4), ("10.0.0.128", 25, 1), ("10.0.0.4", 30, 1)]
    best = {r["ip"]: (r["network"], r["prefix"], r["hits"])
            for r in longest_prefix_match(logs, subnets).collect()}
    assert best == {"10.0.0.1": ("10.0.0.0", 24, 2), "10.0.0.130": ("10.0.0.128", 25, 1),
                    "10.0.0.6": ("10.0.0.4", 30, 1), "10.0.1.1": (None, None, 1)}


def test_sessions_split_after_the_gap(spark):
    def t(h, m):
        return dt.datetime(2026, 2, 1, h, m)
    events = spark.createDataFrame(
        [("A", t(0, 0)), ("A", t(0, 20)), ("A", t(0, 50)), ("A", t(1, 30)), ("B", t(0, 10))],
        "ip STRING, ts TIMESTAMP_NTZ")
    got = sorted(tuple(r) for r in sessionize(events, "ip", "ts").collect())
    assert got == [("A", t(0, 0), t(0, 50), 3), ("A", t(1, 30), t(1, 30), 1),
                   ("B", t(0, 10), t(0, 10), 1)]


def test_late_lines(spark):
    raw = ["10.0.0.1\t20260201100000\thttp://a.ru/\t1\t200\tx",
           "10.0.0.1\t20260201090000\thttp://a.ru/\t1\t200\tx",
           "10.0.0.2\t20260202110000\thttp://a.ru/\t1\t200\tx",
           "10.0.0.2\t20260201103000\thttp://a.ru/\t1\t200\tx",
           "10.0.0.2\t20260231103000\thttp://a.ru/\t1\t200\tx"]
    lines = spark.createDataFrame(list(enumerate(raw, start=1)), "line_id BIGINT, line STRING")
    got = sorted(tuple(r) for r in access.late_lines_by_day_of(lines).collect())
    assert got == [(20260201, 3, 2, 88200), (20260202, 1, 0, 0)]


def test_url_rewrite_as_the_original_script(lines):
    parsed = parse_log_lines(lines, keep=()).where(F.col("ip").isNotNull())
    rows = {r["ip"]: r for r in weblog.rewrite_urls_of(parsed, literal=True).collect()
            if r["ip"] in ("192.0.2.1", "192.0.2.2")}
    assert rows["192.0.2.1"]["http_"] in ("http://a.example.ru/1", "https://b.example.guru/2")
    first = [r for r in weblog.rewrite_urls_of(parsed, literal=True).collect()
             if r["http_"] == "http://a.example.ru/1"][0]
    assert first["client_app"] == "Alpha/1.0" and first["date_"] == "20240105"
    assert rows["192.0.2.2"]["http_"] == "ftp://c.example.ru/x.ru/3"
    assert rows["192.0.2.2"]["size_"] is None and rows["192.0.2.2"]["code"] == "200"
