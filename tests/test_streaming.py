"""Streams that stop and restart over a growing folder end with the same rows as the batch
jobs over the whole table, whatever the batch sizes."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import access, corpus, weblog
from quarry.sources.access_logs import parse_log_lines
from quarry.sources.tables import read_table
from quarry.streaming import jobs

from .conftest import assert_same_rows


def _parts(folder: str, table: str, data_dir: str, n: int) -> list:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    if "line_id" in rows.column_names:
        rows = rows.sort_by("line_id")
    step = -(-rows.num_rows // n)
    return [(f"{folder}/part-{k:03d}.parquet", rows.slice(k * step, step)) for k in range(n)]


def _run_in_two_sessions(job, spark, data_dir, table, **kw):
    source = tempfile.mkdtemp(prefix="quarry-stream-src-")
    work = tempfile.mkdtemp(prefix="quarry-stream-work-")
    parts = _parts(source, table, data_dir, 6)
    for path, rows in parts[:3]:
        pq.write_table(rows, path)
    job(spark, data_dir, work=work, files_per_batch=1, source=source, **kw)
    for path, rows in parts[3:]:
        pq.write_table(rows, path)
    return job(spark, data_dir, work=work, files_per_batch=2, source=source, **kw)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_load_access_logs_exactly_once(spark, small):
    got = _run_in_two_sessions(jobs.streaming_load_access_logs, spark, small, "access_lines")
    assert_same_rows(got.collect(), access.parse_access_lines(spark, small).collect())


def test_daily_hits(spark, small):
    got = _run_in_two_sessions(jobs.streaming_daily_hits, spark, small, "access_lines")
    parsed = parse_log_lines(read_table(spark, small, "access_lines"))
    assert_same_rows(got.collect(), weblog.daily_hits_of(parsed).collect())


def test_region_visits(spark, small):
    got = _run_in_two_sessions(jobs.streaming_region_visits, spark, small, "access_lines")
    parsed = parse_log_lines(read_table(spark, small, "access_lines"))
    expected = weblog.region_visits_by_sex_of(parsed, read_table(spark, small, "ip_regions"),
                                              read_table(spark, small, "visitors"))
    assert_same_rows(got.collect(), expected.collect())


def test_hourly_hits_count_every_line_within_the_allowance(spark, small):
    got = _run_in_two_sessions(jobs.streaming_hourly_hits, spark, small, "access_lines",
                               lateness="30 days")
    timed = access.timed_lines(read_table(spark, small, "access_lines"))
    exact = (timed.selectExpr("date_trunc('HOUR', ts) AS window_start", "ip")
             .groupBy("window_start").agg(F.count("*").alias("hits"),
                                          F.countDistinct("ip").alias("ips")))
    assert_same_rows(got.collect(), exact.collect())


def test_word_counts(spark, small):
    got = _run_in_two_sessions(jobs.streaming_word_counts, spark, small, "article_lines")
    assert_same_rows(got.collect(), corpus.word_counts(spark, small).collect())


def test_anchored_bigrams(spark, small):
    got = _run_in_two_sessions(jobs.streaming_anchored_bigrams, spark, small, "article_lines",
                               anchor="the")
    expected = corpus.anchored_bigram_counts_of(corpus.articles(spark, small), "the")
    assert len(expected.collect()) > 0
    assert_same_rows(got.collect(), expected.collect())
