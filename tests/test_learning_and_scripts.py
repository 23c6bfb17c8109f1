"""Learned jobs meet their quality bars; user scripts agree with the built-in jobs."""

from __future__ import annotations

import math
import tracemalloc

import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.scripts import map_batches, reduce_groups, transform_rows
from quarry.plans import corpus, learning, scripts
from quarry.sources.tables import read_table

from .conftest import assert_same_rows


def test_visitor_sex_beats_the_majority_label(spark, data_root):
    data = f"{data_root}/sf0.1"
    predictions, report = learning.predict_sex_of(read_table(spark, data, "visitors"),
                                                  read_table(spark, data, "weblog"))
    assert report["heldout_accuracy"] >= report["heldout_majority_share"] + 0.05
    rows = predictions.collect()
    assert rows and all(0.0 <= r["p_male"] <= 1.0 for r in rows)
    assert all((r["sex"] == "male") == (r["p_male"] >= 0.5) for r in rows)
    visitors = read_table(spark, data, "visitors").where("ip IS NOT NULL")
    usable = visitors.where(F.col("sex").isin("male", "female")).select("ip").distinct()
    unlabeled = visitors.select("ip").distinct().join(usable, "ip", "left_anti")
    assert {r["ip"] for r in rows} == {r["ip"] for r in unlabeled.collect()}


def test_combiner_runs_before_the_shuffle_also_for_identical_rows(spark):
    df = spark.range(0, 40_000, 1, 4).selectExpr("'hot' AS k", "CAST(1 AS BIGINT) AS v")
    seen = spark.sparkContext.accumulator(0)

    def total(g: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [g["k"].iloc[0]], "v": [int(g["v"].sum())]})

    def last(g: pd.DataFrame) -> pd.DataFrame:
        seen.add(len(g))
        return total(g)
    out = reduce_groups(df, ["k"], last, "k STRING, v BIGINT", combine=total).collect()
    assert [tuple(r) for r in out] == [("hot", 40_000)]
    assert seen.value == 4  # one row of each task


def test_word_vectors_place_collocated_words_close(spark):
    # A made-up corpus: 'alpha beta' always occur together, 'gamma' never near them.
    texts = ["alpha beta " * 5 + "delta epsilon " * 5, "gamma zeta " * 8 + "eta theta " * 3] * 60
    arts = spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)],
                                 "line_id BIGINT, article_id STRING, text STRING")
    vecs = {r["word"]: r["vector"] for r in
            learning.word_vectors_of(arts, size=16, min_count=2, partitions=1).collect()}

    def cos(a, b):
        va, vb = vecs[a], vecs[b]
        dot = sum(x * y for x, y in zip(va, vb))
        return dot / math.sqrt(sum(x * x for x in va) * sum(y * y for y in vb))
    assert cos("alpha", "beta") > cos("alpha", "gamma")


def test_mapper_script_matches_word_counts(spark, sf001):
    mapped = scripts.transform_rows_with_script(spark, sf001)
    counted = mapped.groupBy("word").agg(F.sum("one").alias("cnt"))
    assert_same_rows(counted.collect(), corpus.word_counts(spark, sf001).collect())


def test_transform_rows_emits_zero_or_more_rows(spark):
    df = spark.createDataFrame([("a b c",), ("",), ("d",)], "s STRING")
    out = transform_rows(df, lambda r: ((w, len(w)) for w in r["s"].split()), "w STRING, n INT")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 1), ("c", 1), ("d", 1)]


def test_results_of_one_record_are_not_held_together(spark):
    def numbers(record):
        tracemalloc.start()
        for i in range(300_000):
            yield (1_000_000_000 + i,)
        yield (tracemalloc.get_traced_memory()[1],)
        tracemalloc.stop()
    rows = [r["n"] for r in transform_rows(spark.range(1), numbers, "n BIGINT").collect()]
    assert rows[:-1] == list(range(1_000_000_000, 1_000_300_000))
    assert rows[-1] < 10_000_000  # bytes at the peak


def test_map_batches(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    out = map_batches(df, lambda b: b.assign(y=b["x"] * 2), "x BIGINT, y BIGINT")
    assert sorted(r["y"] for r in out.collect()) == [2 * i for i in range(10)]


def test_reducer_with_and_without_combiner_agree(spark):
    rows = [("hot", i % 3) for i in range(500)] + [("cold", 1), ("cold", 2)]
    df = spark.createDataFrame(rows, "k STRING, v BIGINT")

    def total(g: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [g["k"].iloc[0]], "v": [int(g["v"].sum())]})
    plain = reduce_groups(df, ["k"], total, "k STRING, v BIGINT").collect()
    combined = reduce_groups(df, ["k"], total, "k STRING, v BIGINT", combine=total).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, combined)) == [("cold", 3), ("hot", 499)]
