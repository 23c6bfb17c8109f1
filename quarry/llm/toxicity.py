"""Toxicity scores from a factorization machine over hashed terms.

A linear model weighs each term by itself. A factorization machine also learns a short vector
for each term, and the products of these vectors weigh pairs: an insult beside the mention of a
group counts for more than both apart. Texts are read whole; a term counts once for each text.
Terms are whole words and word beginnings, which catch the inflected and compound forms of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import filtered, read_documents, stored, texts_of
from .words import PUNCTUATION, distinct, hash_words

#: Labelled rows that the model is fitted on at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: Lengths in bytes of the word beginnings that are terms.
STEMS = (4, 6)
#: Terms of the model at most: those that tell the two labels apart best.
MODEL_TERMS = 2048
#: Evidence that a term needs: the log-likelihood ratio of its share of toxic texts against the
#: overall share. Terms by the hundred thousand are tried, so chance alone must rarely reach it.
MIN_EVIDENCE = 25.0


class ToxicityModel(NamedTuple):
    """terms: sorted hashes; weights and factors: one row for each term."""
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, words: np.ndarray) -> float:
        """Probability (0 to 1) that a text with these word hashes is toxic."""
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        found = distinct(at[self.terms[at] == words]) if len(self.terms) else at[:0]
        v = self.factors[found]
        pairs = (v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-(self.bias + self.weights[found].sum() + pairs))))


def _distinct_terms(texts: DataFrame) -> DataFrame:
    """(toxic, terms) with the distinct signed 64-bit term hashes of each text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [distinct(w.view(np.int64))
                     for w in hash_words(batch.column("text").to_pylist(), PUNCTUATION, STEMS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(terms, pa.list_(pa.int64()))],
                ["toxic", "terms"])
    return texts.select("toxic", "text").mapInArrow(hashed, "toxic double, terms array<long>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                 model_terms: int = MODEL_TERMS) -> ToxicityModel:
    """Fit on texts of ``docs`` whose ``labels`` (doc_id, toxic) are 0 or 1.

    Uses all labelled rows, or ``max_rows`` of them if there are more. Null labels and ids are
    ignored. Without both labels, the model gives every text the share of toxic rows."""
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
              .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = stored(_distinct_terms(texts_of(docs).join(F.broadcast(chosen), "doc_id")),
                  "toxicity-terms")
    total, toxic = rows.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    none = np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, 1))
    if not 0 < toxic < total:
        share = min(max(toxic / max(total, 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(none[0], float(np.log(share / (1 - share))), *none[1:])
    share = toxic / total

    def part(count, expected) -> F.Column:
        return F.when(count > 0, 2 * count * F.log(count / (F.col("n") * expected))).otherwise(0.0)

    evidence = part(F.col("hits"), share) + part(F.col("n") - F.col("hits"), 1 - share)
    best = (rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
            .agg(F.count("toxic").alias("n"), F.sum("toxic").alias("hits"))
            .where(evidence >= MIN_EVIDENCE).orderBy(evidence.desc(), "term").limit(model_terms))
    terms = np.sort(np.array([r["term"] for r in best.collect()], np.int64).view(np.uint64))
    if not len(terms):
        return ToxicityModel(none[0], float(np.log(share / (1 - share))), *none[1:])
    index = {int(t): i for i, t in enumerate(terms.view(np.int64))}

    @F.udf(VectorUDT())
    def vector(found):
        return Vectors.sparse(len(index), [(index[t], 1.0) for t in found if t in index])

    # Few rows: one task for each few thousand keeps the many short rounds of training short.
    data = stored(rows.select("toxic", vector("terms").alias("features"))
                  .coalesce(1 + int(total) // 5000), "toxicity-features")
    model = FMClassifier(labelCol="toxic", factorSize=4, maxIter=100, stepSize=0.1,
                         regParam=1e-3, initStd=0.01, seed=7).fit(data)
    return ToxicityModel(terms, model.intercept, model.linear.toArray(), model.factors.toArray())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text). Only the text counts: an empty
    text gets the model's prior, repeated rows get equal scores."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(w)
                      for w in hash_words(batch.column("text").to_pylist(), PUNCTUATION, STEMS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(scored, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    return filtered(docs, lambda texts: [model.score(words) < threshold for words in
                                         hash_words(texts, PUNCTUATION, STEMS)])


def fold() -> F.Column:
    """A fixed fifth of the documents, 0 to 4, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. Documents of fold 0 are held out: their labels are not used,
    so the accuracy on them is that on new texts."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_labels(spark, data_dir).where(fold() != 0))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
