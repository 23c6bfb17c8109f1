"""Approximate and random jobs stay within their stated bounds, checked against exact answers
computed by DuckDB on the same tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from quarry.plans import corpus, ids, weblog

from .conftest import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_ips_per_day(spark, folder):
    exact = dict(duck(folder).execute(
        "SELECT date_, count(DISTINCT ip) FROM weblog WHERE date_ IS NOT NULL GROUP BY 1").fetchall())
    got = {r["date_"]: r["ips_estimate"] for r in
           weblog.approx_distinct_ips_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_distinct_words(spark, folder):
    exact = corpus.word_counts(spark, folder).count()
    got = corpus.approx_distinct_words(spark, folder).first()["words_estimate"]
    assert abs(got - exact) <= 0.02 * exact


def test_response_size_quantiles(spark, folder):
    sizes = {}
    for d, s in duck(folder).execute(
            "SELECT date_, size_ FROM weblog WHERE date_ IS NOT NULL AND size_ IS NOT NULL").fetchall():
        sizes.setdefault(d, []).append(s)
    got = {r["date_"]: (r["p50"], r["p95"]) for r in
           weblog.response_size_quantiles(spark, folder).collect()}
    assert set(got) == set(sizes)
    for d, values in sizes.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[d]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_top_ips(spark, folder):
    rows = duck(folder).execute(
        "SELECT ip, count(*) FROM weblog WHERE ip IS NOT NULL GROUP BY ip").fetchall()
    hits = dict(rows)
    n = sum(hits.values())
    got = {r["ip"]: r["hits_estimate"] for r in weblog.approx_top_ips(spark, folder).collect()}
    assert {ip for ip, h in hits.items() if h >= 0.01 * n} <= set(got)
    assert all(hits[ip] >= 0.009 * n and abs(got[ip] - hits[ip]) <= 0.001 * n for ip in got)


def test_approx_word_counts(spark, folder):
    exact = {r["word"]: r["cnt"] for r in corpus.word_counts(spark, folder).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["cnt_estimate"] for r in corpus.approx_word_counts(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0009 * n and abs(got[w] - exact[w]) <= 0.0001 * n for w in got)


def _kept_ids(folder):
    return [r[0] for r in duck(folder).execute(
        "SELECT regexp_replace(id, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS i "
        "FROM id_feed WHERE i <> ''").fetchall()]


def test_sample_ids(spark, folder):
    kept = _kept_ids(folder)
    n, f = len(kept), 0.01
    got = [r["id"] for r in ids.sample_ids(spark, folder).collect()]
    assert abs(len(got) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert not Counter(got) - Counter(kept)
    assert sorted(got) == sorted(r["id"] for r in ids.sample_ids(spark, folder).collect())


def test_random_id_order(spark, folder):
    kept = _kept_ids(folder)
    got = ids.random_id_order(spark, folder).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(kept) + 1))
    assert Counter(r["id"] for r in got) == Counter(kept)


def test_shuffle_into_batches(spark, folder):
    kept = _kept_ids(folder)
    got = ids.shuffle_into_batches(spark, folder, show=0).collect()
    assert Counter(i for r in got for i in r["ids"].split(",")) == Counter(kept)
    assert all(1 <= r["n"] <= 5 for r in got)


def test_sample_weblog_per_day(spark, folder):
    rows = duck(folder).execute("SELECT * FROM weblog").fetchall()
    per_day = Counter(r[5] for r in rows if r[5] is not None)
    got = [tuple(r) for r in weblog.sample_weblog_per_day(spark, folder).collect()]
    assert Counter(r[5] for r in got) == {d: min(100, c) for d, c in per_day.items()}
    assert not Counter(got) - Counter(rows)
