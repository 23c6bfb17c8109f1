"""Passages that repeat across documents, by the hashes of all stretches of 50 words.

Equal stretches have equal hashes, so documents that share one meet whatever else they hold and
however many they are. Most stretches occur once; two passes keep them from being shuffled:

1. The key of a stretch is the smallest hash among its runs of 26 words (a minimiser). It depends
   on the stretch alone, and neighbouring stretches mostly have the same one, so a text has few
   different keys. Only keys that several documents hold can belong to a repeated stretch.
2. The stretches with such keys are grouped by their own hash. Those of several documents are
   repeated, and overlapping ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .store import read_documents, stored, texts_of
from .words import distinct, hash_words, mix

#: Words that a repeated passage has at least.
MIN_WORDS = 50
RUN = 26

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(count, _BASE, _U), np.full(count, _INVERSE, _U)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=_U), np.cumprod(down, dtype=_U)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and hashes of all stretches of MIN_WORDS words, in order."""
    if len(words) < MIN_WORDS:
        return words[:0], words[:0]
    up, down = _powers(1 << (len(words)).bit_length())
    total = np.concatenate((np.zeros(1, _U), np.cumsum(words * up[:len(words)], dtype=_U)))
    runs, whole = (mix((total[n:] - total[:-n]) * down[:len(words) - n + 1])
                   for n in (RUN, MIN_WORDS))
    return _smallest(runs, MIN_WORDS - RUN + 1), whole


def _keys(texts: DataFrame, kind: str) -> DataFrame:
    """(doc_id, key) for the different keys of each text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in hash_words(batch.column("text").to_pylist()):
                keys = stretches(words)[0]
                found.append(distinct(keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]))
            if found:
                rows = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)),
                     pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "key"])
    return texts.mapInArrow(find, f"doc_id {kind}, key long")


def _stretches_with(keyed: DataFrame, kind: str) -> DataFrame:
    """(doc_id, start, hash) for the stretches of each text whose key is among its ``keys``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words in enumerate(hash_words(batch.column("text").to_pylist())):
                keys, whole = stretches(words)
                wanted = batch.column("keys")[i].values.to_numpy().view(_U)
                starts = np.flatnonzero(np.isin(keys, wanted))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.full(len(starts), i))),
                     pa.array(starts.astype(np.int64)), pa.array(whole[starts].view(np.int64))],
                    ["doc_id", "start", "hash"])
    return keyed.mapInArrow(find, f"doc_id {kind}, start long, hash long")


def _in_several(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that several documents hold, with their smallest and largest id."""
    return (rows.groupBy(column).agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
            .where("lo != hi"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start_word, end_word, other_id): every longest stretch of ``docs`` (integer
    doc_id, text) that is covered by passages of 50 or more words found in other documents too.

    ``other_id`` is another document that holds a part of the stretch. Words are split at ASCII
    white space, A-Z lower-cased, counted from 0; the end is exclusive. Shorter, empty and null
    texts have no passages, rows with null ids are left out, and rows that share an id are one
    document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = texts_of(docs).where("doc_id IS NOT NULL")
    keys = stored(_keys(texts, kind), "keys")
    shared = stored(_in_several(keys, "key").select("key"), "shared-keys")
    chosen = keys.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    found = stored(_stretches_with(texts.join(chosen, "doc_id"), kind), "stretches")
    repeated = stored(_in_several(found, "hash"), "repeated-stretches")
    other = F.when(F.col("doc_id") == F.col("lo"), F.col("hi")).otherwise(F.col("lo"))

    by_start = Window.partitionBy("doc_id").orderBy("start")
    apart = F.when(F.col("start") - F.lag("start").over(by_start) <= MIN_WORDS, 0).otherwise(1)
    return (found.join(repeated, "hash").select("doc_id", "start", other.alias("other"))
            .withColumn("new", apart).withColumn("stretch", F.sum("new").over(by_start))
            .groupBy("doc_id", "stretch")
            .agg(F.min("start").alias("start_word"),
                 (F.max("start") + MIN_WORDS).alias("end_word"), F.min("other").alias("other_id"))
            .drop("stretch"))


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat passages of other documents."""
    return repeated_passages(read_documents(spark, data_dir))
