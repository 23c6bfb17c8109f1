"""Prepare a text corpus for training: five stages, each over all that the one before it kept.

``STAGES`` names them in order. Each takes (spark, docs, data_dir) and returns a DataFrame; all
but the last return the columns of ``documents``. ``run`` writes the result of each stage as
Parquet into the session's shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.benchmark_leaks import read_benchmark, without_leaks
from quarry.llm.byte_tokens import encode_documents, ranks_path
from quarry.llm.exact_copies import without_copies
from quarry.llm.near_copies import without_near_copies
from quarry.llm.store import read_documents, stored
from quarry.llm.toxicity import fit_toxicity, read_labels, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5, by a model of all labelled documents."""
    return without_toxic(docs, fit_toxicity(docs, read_labels(spark, data_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each different text: the one with the largest id."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, read_benchmark(spark, data_dir))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document."""
    return encode_documents(docs, ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``: (doc_id, ids) of the documents that are kept."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
