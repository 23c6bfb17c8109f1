"""Jobs whose groups can be far larger than one task: the same results when a hub, a word or a
client is cut into many pieces, and no task that holds a whole one. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.ranking import number_within_groups
from quarry.operators.scripts import stream_groups
from quarry.operators.timeline import session_transitions
from quarry.plans import access, corpus, learning
from quarry.session import checkpoint_root

EDGES = "follower_id long, user_id long"


def reachable(edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    found = {}
    for start in {v for e in edges for v in e}:
        seen, todo = {start}, [start]
        while todo:
            new = out[todo.pop()] - seen
            seen |= new
            todo += new
        found[start] = seen
    return found


CYCLE, CHAIN = [(i, (i + 1) % 9) for i in range(9)], [(i, i + 1) for i in range(20, 30)]
GRAPHS = {
    "loops, chain and cycles": [*CYCLE, *CHAIN, (3, 20), (30, 30), (50, 51), (51, 50), (51, 0)],
    "no cycle": CHAIN,
    **{f"random {seed}": [(random.Random(seed * 999 + i).randrange(40),
                           random.Random(seed * 777 + i).randrange(40)) for i in range(60)]
       for seed in (1, 2)},
}


@pytest.mark.parametrize("name", GRAPHS)
def test_strong_components(spark, name):
    reach = reachable(GRAPHS[name])
    expected = {v: min(w for w in to if v in reach[w]) for v, to in reach.items()}
    rows = graph.strongly_connected_components(spark.createDataFrame(GRAPHS[name], EDGES))
    assert {r["vertex"]: r["component"] for r in rows.collect()} == expected


def test_triangles_of_a_star_and_a_clique(spark):
    star, clique = [(0, i) for i in range(100, 400)], list(combinations(range(12), 2))
    rows = graph.triangle_counts(spark.createDataFrame(star + clique + [(5, 5), (1, 0)], EDGES))
    got = {r["vertex"]: (r["degree"], r["triangles"], r["clustering"]) for r in rows.collect()}
    assert got[0] == (311, 55, pytest.approx(2 * 55 / (311 * 310)))
    assert got[3] == (11, 55, 1.0) and got[200] == (1, 0, None) and len(got) == 312


@pytest.mark.parametrize("wide", [2, 5, 30, 1000])
@pytest.mark.parametrize("limit", [7, 1_000_000])
def test_suggestions_with_an_account_that_a_third_follows(spark, limit, wide):
    rng = random.Random(1)
    edges = {(a, 0) for a in range(1, 60) if a % 3 == 0} | {(0, b) for b in range(1, 40)} | {
        (rng.randrange(60), rng.randrange(60)) for _ in range(200)}
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    expected = set()
    for a in list(out):
        common = Counter(c for b in out[a] for c in out.get(b, ()) if c != a and c not in out[a])
        best = sorted(common.items(), key=lambda item: (-item[1], item[0]))[:10]
        expected |= {(a, i + 1, c, n) for i, (c, n) in enumerate(best)}
    rows = graph.follow_suggestions(spark.createDataFrame(list(edges), EDGES), limit=limit, wide=wide)
    assert {tuple(r) for r in rows.collect()} == expected


def test_followers_of_a_famous_account_do_not_walk_all_its_paths(spark):
    edges = spark.range(2000).select(
        F.when(F.col("id") < 1000, F.col("id") + 1).otherwise(0).alias("src"),
        F.when(F.col("id") < 1000, 0).otherwise(F.col("id") + 1).alias("dst"))
    assert graph.suggestion_paths(edges, 10, 1_000_000, 30).count() < 20_000  # of a million
    rows = graph.follow_suggestions(edges.toDF("follower_id", "user_id")).where("vertex = 7").collect()
    assert [tuple(r) for r in rows] == [(7, i + 1, 1001 + i, 1) for i in range(10)]


def test_no_task_holds_all_edges_of_a_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "PIECE_EDGES", 100)
    star = spark.range(1, 2001).select(F.lit(0).cast("long").alias("follower_id"),
                                       F.col("id").alias("user_id"))
    edges = graph.persisted_edges(star)
    pieces = edges.edges.groupBy("src", "piece").count().collect()
    assert len(pieces) == 20 and max(r["count"] for r in pieces) < 200
    assert edges.edges.groupBy(F.spark_partition_id()).count().count() > 1
    edges.release()
    assert graph.bfs_levels(star, 0).count() == 2001
    path, = graph.shortest_path(star, 0, 77).collect()
    assert (path["hops"], path["path"]) == (1, "0,77")


def test_ranks_with_lists_of_followed_accounts_in_pieces(spark, monkeypatch):
    edges = [(0, i) for i in range(1, 500)] + [(i, i // 2) for i in range(1, 400)]
    follows = spark.createDataFrame(edges, EDGES)
    whole = dict(map(tuple, graph.pagerank(follows, tol=0.1).collect()))
    monkeypatch.setattr(graph, "PIECE_EDGES", 100)
    lists = graph.Adjacency.lists(graph.directed_edges(follows), 4)
    sizes = [len(r["dsts"]) for r in lists.edges.where("src = 0").collect()]
    assert len(sizes) == 5 and sum(sizes) == 499 and max(sizes) < 200
    assert lists.edges.where("src > 0").count() == 399
    lists.release()
    assert dict(map(tuple, graph.pagerank(follows, tol=0.1).collect())) == pytest.approx(whole, rel=1e-9)


def test_sketches_of_earlier_steps_leave_the_disk(spark):
    root = Path(urlparse(checkpoint_root(spark)).path)
    before = set(root.glob("rdd-*"))
    chain = spark.createDataFrame([(i, i + 1) for i in range(5)], EDGES)
    assert graph.neighbourhood_sizes(chain) == [(1, 5), (2, 9), (3, 12), (4, 14), (5, 15)]
    assert len(set(root.glob("rdd-*")) - before) < 3 and not list(root.glob("output/reach-*"))


def test_numbers_run_on_where_a_group_spans_ranges(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 3 > 0, "common").when(F.col("id") % 2 > 0, F.concat(F.lit("w"), "id"))
        .alias("word"), F.col("id"))
    numbered = number_within_groups(rows, ["word"], [F.desc("id")]).toPandas()
    for _, group in numbered.groupby("word", dropna=False):
        assert group.sort_values("id", ascending=False)["pos"].tolist() == list(range(1, len(group) + 1))
    assert len(numbered) == 20_000


@pytest.mark.parametrize("cell", [1, 60, 1800])
def test_transitions_of_a_busy_client(spark, cell):
    rng = random.Random(7)
    rows = [("busy" if rng.random() < 0.8 else f"c{rng.randrange(5)}", rng.randrange(90_000),
             rng.choice(["", "a", "b", "c", None]), str(rng.random())) for _ in range(1500)]
    transitions, sessions = Counter(), defaultdict(set)
    for client in {r[0] for r in rows}:
        last, host, session = None, None, 0
        for _, at, item, _ in sorted((r for r in rows if r[0] == client), key=lambda r: (r[1], r[3])):
            if last is not None and at - last > 100:
                host, session = None, session + 1
            if item:
                if host:
                    transitions[host, item] += 1
                    sessions[host, item].add((client, session))
                host = item
            last = at
    table = spark.createDataFrame(rows, "ip string, at long, host string, url string").withColumn(
        "ts", F.timestamp_add("SECOND", "at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")))
    got = session_transitions(table, "ip", "ts", "host", "url", gap_seconds=100, cell_seconds=cell)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == {
        pair: (n, len(sessions[pair])) for pair, n in transitions.items()}


def test_transitions_of_repeated_odd_and_hostless_lines(spark):
    def line(at, url, agent="X/1", ip="10.0.0.1"):
        return f"{ip} 20260101{at} {url} 10 200 {agent}"
    lines = [line("100000", "http://a.ru/1"), line("100000", "http://a.ru/1"),  # delivered twice
             line("100000", "http://a.ru/1", "Y/2"), line("100030", "http:///x"),
             line("101000", "http://b.ru/"), line("990000", "http://c.ru/"), "no log line",
             line("104500", "http://a.ru/2"), line("104501", "http://b.ru/", ip="10.0.0.2")]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = access.host_transitions_of(table).collect()
    assert sorted(map(tuple, got)) == [("a.ru", "a.ru", 1, 1), ("a.ru", "b.ru", 1, 1)]


def test_keywords_do_not_depend_on_which_words_are_common(spark, sf001):
    arts = corpus.articles(spark, sf001).where("line_id % 5 = 0")
    results = [set(map(tuple, corpus.article_keywords_of(arts, 5, common).collect()))
               for common in (1, 200, 10_000_000)]
    assert results[0] == results[1] == results[2]


def test_equal_scores_are_ranked_by_word(spark):
    arts = spark.createDataFrame([(1, "b a c"), (2, "c"), (3, "--")], "line_id long, text string")
    assert [tuple(r) for r in corpus.article_keywords_of(arts, 2).orderBy("line_id", "rank").collect()
            ] == [(1, 1, "a", 1.098612), (1, 2, "b", 1.098612), (2, 1, "c", 0.405465)]


def test_a_group_of_all_rows_arrives_in_batches(spark):
    def largest(key, batches):
        sizes = [len(batch) for batch in batches]
        yield pd.DataFrame({"k": [key[0]], "n": [sum(sizes)], "largest": [max(sizes)]})
    rows = spark.range(100_000).withColumn("k", F.lit(1))
    result, = stream_groups(rows, ["k"], largest, "k int, n long, largest long").collect()
    assert result["n"] == 100_000 and result["largest"] <= 10_000


@pytest.mark.parametrize("sexes,share", [(["x", None], 0.5), (["male"] * 20 + [None], 1.0)])
def test_visitors_without_both_labels_get_the_share_of_men(spark, sf001, sexes, share):
    visitors = spark.createDataFrame([(f"10.0.0.{i}", "B/1", s, 30) for i, s in enumerate(sexes)],
                                     "ip string, browser string, sex string, age int")
    weblog = spark.read.parquet(f"{sf001}/weblog.parquet")
    rows, report = learning.predict_sex_of(visitors, weblog)
    assert {r["p_male"] for r in rows.collect()} == {share}
    assert (report["heldout_rows"] == 0) == (report["heldout_accuracy"] is None)
