"""Readers and writers make real round trips through fresh folders. The log lines, profiles,
regions, networks and edges below are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import access, weblog
from quarry.sources.access_logs import read_access_logs
from quarry.sources.tables import SCHEMAS
from quarry.plans import deliveries
from quarry.sources.text import (read_articles, read_edges, read_ip_regions, read_lines,
                                 read_subnets, read_users)
from quarry.sources.warehouse import read_partitioned, write_delimited, write_partitioned, write_version

LOGS = ["192.0.2.1\t\t\t20240105101500\thttp://a.example.ru/1\t100\t200\tAlpha/1.0 (X; Y)",
        "192.0.2.1\t20240105111500\thttps://b.example.guru/2\t50\t404\tBeta/2.0",
        "192.0.2.2\t20240106000000\tftp://c.example.ru/x.ru/3\t99999999999\t200\tAlpha/1.0",
        "not a log line"]


def _write(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="quarry-src-")
    path = os.path.join(folder, "part-0.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_read_lines_and_access_logs(spark):
    folder = _write(LOGS)
    assert read_lines(spark, folder).count() == 4
    rows = read_access_logs(spark, folder).collect()
    assert sorted((r["date_"] or 0, r["size_"] or -1) for r in rows) == [
        (0, -1), (20240105, 50), (20240105, 100), (20240106, -1)]


def test_read_users_regions_subnets_edges_articles(spark):
    users = read_users(spark, _write(["192.0.2.1\tAlpha/5.0\tmale\t31",
                                      "192.0.2.2 Beta female n/a", "junk"])).collect()
    assert [tuple(r) for r in users] == [("192.0.2.1", "Alpha/5.0", "male", 31),
                                         ("192.0.2.2", "Beta", "female", None),
                                         (None, None, None, None)]
    regions = read_ip_regions(spark, _write(["192.0.2.1\tNorth Coast", "192.0.2.2  South  Bay"]))
    assert [tuple(r) for r in regions.collect()] == [("192.0.2.1", "North Coast"),
                                                     ("192.0.2.2", "South  Bay")]
    nets = read_subnets(spark, _write(["10.0.0.0\t255.255.255.0"])).collect()
    assert [tuple(r) for r in nets] == [("10.0.0.0", "255.255.255.0")]
    edges = read_edges(spark, _write(["12\t9", "34\t12\textra"])).collect()
    assert [tuple(r) for r in edges] == [(12, 9), (34, 12)]
    arts = read_articles(spark, _write(["7\tSome text here", "bad line", "8\ta\tb"])).collect()
    assert [tuple(r) for r in arts] == [("7", "Some text here")]


def test_partitioned_overwrite_keeps_other_days(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="quarry-wh-"), "logs")
    schema = SCHEMAS["weblog"]
    first = spark.createDataFrame([("a", "u", 1, 200, "x", 1), ("b", "u", 2, 200, "x", 2),
                                   ("c", "u", 3, 200, "x", None)], schema)
    write_partitioned(first, table)
    folders = sorted(f for f in os.listdir(table) if f.startswith("date_="))
    assert folders == ["date_=1", "date_=2", "date_=__HIVE_DEFAULT_PARTITION__"]
    second = spark.createDataFrame([("d", "u", 4, 200, "x", 2)], schema)
    write_partitioned(second, table)
    write_partitioned(second, table)
    got = sorted(tuple(r) for r in read_partitioned(spark, table, schema).collect())
    assert got == [("a", "u", 1, 200, "x", 1), ("c", "u", 3, 200, "x", None),
                   ("d", "u", 4, 200, "x", 2)]
    pruned = read_partitioned(spark, table, schema).where("date_ = 1")
    assert "PartitionFilters: [isnotnull(date_" in pruned._jdf.queryExecution().executedPlan().toString()


def test_delimited_export_round_trip(spark):
    schema = SCHEMAS["weblog"]
    df = spark.createDataFrame([("a", "u v", None, 200, "x y", 1), (None, None, None, None, None,
                                                                      None)], schema)
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-txt-"), "text")
    write_delimited(df, out)
    lines = sorted(r["value"] for r in spark.read.text(out).collect())
    assert lines == ["\\N\t\\N\t\\N\t\\N\t\\N\t\\N", "a\tu v\t\\N\t200\tx y\t1"]
    assert sorted(r["value"] for r in weblog.weblog_text_lines(df).collect()) == lines


def test_build_log_warehouse(spark):
    paths = {"logs": _write(LOGS), "visitors": _write(["192.0.2.1\tAlpha/5.0\tmale\t31"]),
             "ip_regions": _write(["192.0.2.1\tNorth Coast"]),
             "subnets": _write(["192.0.2.0\t255.255.255.0"])}
    out = tempfile.mkdtemp(prefix="quarry-wh-")
    tables = access.build_log_warehouse(spark, paths, out, preview=2)
    assert set(tables) == {"logs", "visitors", "ip_regions", "subnets"}
    assert spark.table("logs").count() == 4
    report = weblog.region_visits_by_sex_of(tables["logs"], tables["ip_regions"],
                                            tables["visitors"]).collect()
    assert [tuple(r) for r in report] == [("North Coast", 2, 0)]
    held = sorted(access.warehouse_contents(tables).collect(), key=str)
    again = access.build_log_warehouse(spark, paths, out, preview=0)
    assert sorted(access.warehouse_contents(again).collect(), key=str) == held


def test_a_stopped_refresh_leaves_the_visitors_as_they_were(spark, sf001, tmp_path):
    table = str(tmp_path)
    write_version(spark.read.parquet(f"{sf001}/visitors.parquet"), table)
    first = sorted(deliveries.refresh_visitors(spark, sf001, table).collect(), key=str)
    # As a writer leaves it that was stopped before it finished.
    spark.range(5).select(F.lit("x").alias("ip")).write.parquet(f"{table}/version-999999999999-stopped")
    os.remove(f"{table}/version-999999999999-stopped/_SUCCESS")
    assert sorted(deliveries.refresh_visitors(spark, sf001, table).collect(), key=str) == first


def test_load_batch_replaces_only_its_days(spark, data_root):
    small = f"{data_root}/sf0.001"
    table = os.path.join(tempfile.mkdtemp(prefix="quarry-load-"), "logs")
    access.seed_log_table(spark, small, table)
    first = access.load_access_logs(spark, small, table=table, preview=0)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = access.load_access_logs(spark, small, table=table, preview=0)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    assert spark.table("logs").count() == len(rows)
    assert again.where(F.col("date_") == 20260201).count() > 0
    fresh = access.load_access_logs(spark, small, preview=0).collect()
    assert sorted(map(tuple, fresh), key=str) == rows


def test_follower_lines_end_up_as_edge_or_set_aside(spark, tmp_path):
    lines = ["12\t9", " 34 \t12\r\textra", "12\t9", "12", "x\t1", "1\t9223372036854775808", "", "\t"]
    folder = str(tmp_path)
    spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, line STRING").write.parquet(
        f"{folder}/follow_lines.parquet")
    edges = deliveries.load_follow_edges(spark, folder, out=f"{folder}/loaded").collect()
    assert sorted(map(tuple, edges)) == [(0, 12, 9), (1, 34, 12), (2, 12, 9)]
    aside = spark.read.parquet(f"{folder}/loaded/kind=set_aside").select("line_id", "line").collect()
    assert sorted(map(tuple, aside)) == [(i, lines[i]) for i in range(3, 8)]


def test_lookup_tables_are_named(spark, sf001):
    rows = deliveries.load_lookup_tables(spark, sf001)
    assert spark.table("visitors").columns == ["ip", "browser", "sex", "age"]
    assert spark.table("subnets").columns == ["ip", "mask"]
    assert spark.table("ip_regions").count() == rows.where("source = 'ip_regions'").count() > 0
