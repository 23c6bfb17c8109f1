"""Small operators: ranking, previews, secondary sort, samples, and the collapsed regional join
against the plain row-level join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.enrich import enrich_logs_inner, sex_visits
from quarry.operators.ranking import (preview, sample_rows, sort_within_groups, top_k,
                                      top_n_per_group)
from quarry.plans import weblog
from quarry.sources.tables import read_table
from quarry.operators.subnets import hits_per_network, longest_prefix_match

from .conftest import assert_same_rows


@pytest.fixture()
def scores(spark):
    rows = [("a", 3), ("b", 5), ("c", 5), ("d", 1), ("e", None), ("a", 7)]
    return spark.createDataFrame(rows, "k STRING, v INT")


def test_top_k_ranks_under_a_total_order(scores):
    got = [tuple(r) for r in top_k(scores, [F.desc_nulls_last("v"), F.asc("k")], 3, "rank")
           .collect()]
    assert got == [("a", 7, 1), ("b", 5, 2), ("c", 5, 3)]


def test_top_n_per_group(scores):
    got = sorted(tuple(r) for r in top_n_per_group(scores, ["k"], [F.desc("v")], 1).collect())
    assert got == [("a", 7, 1), ("b", 5, 1), ("c", 5, 1), ("d", 1, 1), ("e", None, 1)]


def test_preview_and_sample_rows(scores):
    assert preview(scores, 2).count() == 2
    assert [tuple(r) for r in preview(scores, 2, [F.asc("v")]).collect()] == [("e", None),
                                                                               ("d", 1)]
    assert [tuple(r) for r in sample_rows(scores, 3).collect()] == [("a", 3), ("a", 7), ("b", 5)]


def test_sort_within_groups(spark):
    df = spark.createDataFrame([(k % 3, k) for k in range(30)], "g INT, v INT")
    parts = sort_within_groups(df, "g", [F.desc("v")]).rdd.glom().collect()
    seen = set()
    for part in parts:
        keys = [r["g"] for r in part]
        assert keys == sorted(keys)
        for g in set(keys):
            values = [r["v"] for r in part if r["g"] == g]
            assert values == sorted(values, reverse=True)
            assert g not in seen
            seen.add(g)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collapsed_join_equals_row_level_join(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    logs, regions, visitors = (read_table(spark, data, t) for t in
                               ("weblog", "ip_regions", "visitors"))
    row_level = sex_visits(enrich_logs_inner(logs, regions, visitors), ["region"])
    assert_same_rows(weblog.region_visits_by_sex_of(logs, regions, visitors).collect(),
                     row_level.collect())


def test_second_sixty_is_no_valid_time(spark):
    from quarry.sources.access_logs import parse_log_lines
    lines = [(i, f"10.0.0.1\t\t\t202602101015{s}\thttp://a.ru/\t1\t200\tx") for i, s in enumerate((59, 60))]
    got = parse_log_lines(spark.createDataFrame(lines, "line_id long, line string"), with_time=True)
    assert {r["line_id"]: r["ts"] is None for r in got.collect()} == {0: False, 1: True}


def test_wide_and_narrow_networks_both_match(spark):
    logs = spark.createDataFrame([("10.1.2.3",), ("10.1.2.3",), ("192.0.2.9",)], "ip STRING")
    nets = spark.createDataFrame([("0.0.0.0", "0.0.0.0"), ("10.0.0.0", "255.0.0.0"),
                                  ("10.1.2.0", "255.255.255.0")], "ip STRING, mask STRING")
    hits = {(r["network"], r["prefix"]): r["hits"] for r in hits_per_network(logs, nets).collect()}
    assert hits == {("0.0.0.0", 0): 3, ("10.0.0.0", 8): 2, ("10.1.2.0", 24): 2}
    best = {r["ip"]: r["prefix"] for r in longest_prefix_match(logs, nets).collect()}
    assert best == {"10.1.2.3": 24, "192.0.2.9": 0}
