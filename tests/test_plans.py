"""Shape of the physical plans: built-in jobs stay in the JVM, scans read only the columns they
need, and the regional report never joins row-level logs."""

from __future__ import annotations

import pytest

from quarry.plans import access, corpus, weblog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [weblog.region_visits_by_sex, weblog.top_urls_per_day,
                                 weblog.hits_per_subnet, corpus.word_counts,
                                 corpus.anchored_bigram_counts, corpus.bigram_counts])
def test_no_python_in_builtin_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(weblog.daily_hits(spark, sf001))
    assert "ReadSchema: struct<ip:string,date_:int>" in plan


def test_day_range_filter_reaches_the_scan(spark, sf001):
    plan = _plan(weblog.weblog_day_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_), GreaterThanOrEqual(date_,20260205)" in plan


def test_region_report_aggregates_logs_before_joining(spark, sf001):
    df = weblog.region_visits_by_sex(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join")
    assert join_at >= 0 and "Aggregate" in optimized[join_at:]


def _plan_as_run(df) -> str:
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_log_lines_are_parsed_once_per_line(spark, sf001):
    from quarry.sources.tables import read_table
    df = access.timed_lines(read_table(spark, sf001, "access_lines", spread_by="line_id"))
    plan = _plan(df)
    assert plan.count("regexp_replace(") == 1
    spread_at = plan.find("Exchange")
    assert spread_at >= 0 and "regexp_replace(" not in plan[spread_at:]


def test_transitions_parse_each_line_once(spark, sf001):
    plan = _plan_as_run(access.host_transitions(spark, sf001))
    assert plan.count("Generate inline(") == 1  # the parsed fields of a line
