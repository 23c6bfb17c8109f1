"""What each stage of the corpus pipeline keeps, on small made-up tables with null and shared ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A toxic text holds the word 'vileword'; item 1 of the benchmark is prose(900)."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(i) + " vileword" * (i % 4 == 0), "en", "web", 0) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 40))], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, stage, rows):
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], SCHEMA)
    result = STAGES[stage](spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=str)


def test_toxic_rows_go_by_themselves(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = STAGES["toxicity"](spark, docs, folder)
    assert {r["doc_id"] for r in left.collect()} == {i for i in range(400) if i % 4}
    odd = [(None, prose(1000) + " vileword"), (7, prose(1001) + " vileword"), (7, prose(1002)),
           (None, None), (8, "")]
    both = spark.createDataFrame([(i, t, "x", None, 0) for i, t in odd], SCHEMA).union(docs)
    left = STAGES["toxicity"](spark, both, folder).where("lang = 'x'")
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(7, odd[2][1]), (None, None), (8, "")}


def test_one_row_of_each_text_stays(spark, folder):
    rows = [(1, "a b"), (2, "a b"), (2, "a b"), (2, "c"), (None, "c"), (3, None), (4, "")]
    assert kept(spark, folder, "exact copies", rows) == [(2, "a b"), (2, "c"), (4, "")]


def test_one_row_of_each_group_of_near_copies_stays(spark, folder):
    text = prose(1)
    near = text.rsplit(" ", 1)[0] + " other"
    group = [(1, text), (2, near), (None, near + " end")]
    others = [(2, prose(2)), (3, ""), (None, prose(3)), (4, None)]
    left = kept(spark, folder, "near copies", group + others)
    assert len(left) == 5 and set(others) < set(left)


def test_rows_with_benchmark_items_go_by_themselves(spark, folder):
    leak = f"{prose(5)} {prose(900, 40)} {prose(6)}"
    rows = [(1, leak), (1, prose(7)), (None, leak), (None, prose(8)), (2, None)]
    assert kept(spark, folder, "benchmark leaks", rows) == sorted(
        [(1, prose(7)), (None, prose(8)), (2, None)], key=str)


def test_a_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == {i for i in range(400) if i % 4}
    assert all(len(r["ids"]) > 60 for r in rows)
