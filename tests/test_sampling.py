"""Laws of the seeded random jobs: permutations, batches, samples. They must not depend on how
the input is partitioned or ordered. The ids below are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.sampling import (bernoulli_sample, positions_by_key, random_batches,
                                       random_order, sample_per_group)
from quarry.plans import ids

IDS = [f"{i:018x}" for i in range(3000)] + ["00000000000000000a"] * 400 + ["ABC"] * 3


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame([(i,) for i in IDS], "id STRING")


def _shuffled(df):
    return df.repartition(7).orderBy(F.rand(3))


def test_clean_ids(spark):
    raw = spark.createDataFrame([(" a1 ",), ("\tb2",), ("",), ("   ",), ("C3",), ("c3",)],
                                "id STRING")
    assert sorted(r["id"] for r in ids.clean_ids(raw).collect()) == ["C3", "a1", "b2", "c3"]


def test_random_order_is_a_permutation_independent_of_layout(feed):
    first = {(r["id"], r["pos"]) for r in random_order(feed, ["id"], 42).collect()}
    again = {(r["id"], r["pos"]) for r in random_order(_shuffled(feed), ["id"], 42).collect()}
    other = {(r["id"], r["pos"]) for r in random_order(feed, ["id"], 43).collect()}
    assert sorted(p for _, p in first) == list(range(1, len(IDS) + 1))
    assert Counter(i for i, _ in first) == Counter(IDS)
    assert first == again
    assert first != other


def test_positions_across_several_buckets(spark):
    df = spark.range(5000).withColumn("key", F.xxhash64("id"))
    got = positions_by_key(df, "key", ["id"], rows_per_bucket=300).collect()
    by_key = sorted(got, key=lambda r: (r["key"], r["id"]))
    assert [r["pos"] for r in by_key] == list(range(1, 5001))


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 500])
def test_batches_hold_every_id_once(feed, rows_per_bucket):
    batches = random_batches(feed, "id", 42, 1, 5, rows_per_bucket).collect()
    members = [i for b in batches for i in b["ids"].split(",")]
    assert Counter(members) == Counter(IDS)
    assert all(1 <= b["n"] <= 5 and b["n"] == len(b["ids"].split(",")) for b in batches)
    assert len({b["batch"] for b in batches}) == len(batches)
    sizes = Counter(b["n"] for b in batches)
    assert all(sizes[s] > len(batches) / 10 for s in range(1, 6))


def test_batches_do_not_depend_on_layout_but_on_seed(feed):
    def rows(df, seed):
        return sorted(tuple(r) for r in random_batches(df, "id", seed).collect())
    assert rows(feed, 42) == rows(_shuffled(feed), 42)
    assert rows(feed, 42) != rows(feed, 7)


def test_empty_and_tiny_feeds(spark):
    empty = spark.createDataFrame([], "id STRING")
    assert random_batches(empty, "id", 42).count() == 0
    one = spark.createDataFrame([("x",)], "id STRING")
    assert [tuple(r) for r in random_batches(one, "id", 42).collect()] == [(1, 1, "x")]


def test_bernoulli_sample(feed):
    n, f = len(IDS), 0.05
    kept = [r["id"] for r in bernoulli_sample(feed, ["id"], f, 42).collect()]
    assert abs(len(kept) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert not Counter(kept) - Counter(IDS)
    again = [r["id"] for r in bernoulli_sample(_shuffled(feed), ["id"], f, 42).collect()]
    assert sorted(kept) == sorted(again)


def test_sample_per_group(spark):
    rows = [(d, f"r{i % 7}") for d in (1, 2, 3) for i in range(40 * d)] + [(None, "x")]
    df = spark.createDataFrame(rows, "day INT, v STRING")
    got = sample_per_group(df, "day", 50, 7).collect()
    per_day = Counter(r["day"] for r in got)
    assert per_day == {1: 40, 2: 50, 3: 50}
    assert not Counter(tuple(r) for r in got) - Counter(rows)
    again = sample_per_group(df.repartition(5), "day", 50, 7).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
