"""Draw the documents that resemble a target corpus most, by importance resampling
(after Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Words are hashed to a fixed number of buckets. A bucket's gain is the logarithm of how much more
frequent it is in the target than in the documents; a document weighs the mean gain of its words,
looked up in one array. Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, each in proportion to its importance.

The draw needs no global sort. Scores are written once, then their cut-off is found by halving its
range: each step is an exact count over the stored scores. Documents that tie at the cut-off are
told apart by id in the same way. Only the drawn ones are sorted, in ranges, for their ranks.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import number_within_groups
from .store import read_documents, stored

#: Everything that separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Gains, weights and noise are whole thousandths.
SCALE = 1000


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _runs(words: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` consecutive words, joined by spaces."""
    def of(k: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))),
                          lambda i: i + (k - 1) <= F.size(words))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, k), " "))
    return F.concat(words, *[of(k) for k in range(2, longest + 1)]) if longest > 1 else words


def hashed_features(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """Add n_words and features, the bucket of every run of words; repeats are kept."""
    split = texts.withColumn("_words", _words(F.col("text")))
    return (split.withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("features", F.transform(
                _runs(F.col("_words"), longest_run),
                lambda run: (F.crc32(run) % buckets).cast("int"))).drop("_words", "text"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """For every bucket, how much it speaks for the target, from two tables with features. Both
    are counted whole; what reaches the driver are ``buckets`` numbers."""
    both = documents.select("features", F.lit(0).alias("t")).union(
        target.select("features", F.lit(1).alias("t")))
    counts = (both.select(F.explode("features").alias("bucket"), "t").groupBy("bucket")
              .agg(F.sum(1 - F.col("t")).cast("double").alias("s"),
                   F.sum("t").cast("double").alias("t")))
    counts = stored(counts, "bucket-counts")
    total = counts.agg(F.coalesce(F.sum("s"), F.lit(0.0)), F.coalesce(F.sum("t"), F.lit(0.0))).first()
    ratio = ((F.col("t") + 1) * F.lit(total[0] + buckets)) / (
        (F.col("s") + 1) * F.lit(total[1] + buckets))
    gains = [0] * buckets
    for row in counts.select("bucket", F.floor(SCALE * F.ln(ratio)).alias("gain")).collect():
        gains[row["bucket"]] = row["gain"]
    return gains


def score_documents(documents: DataFrame, gains: list[int], seed: int) -> DataFrame:
    """Add weight (mean gain of the features, 0 without any) and score (weight plus noise)."""
    # One string becomes one array constant in the plan, instead of a node for every bucket.
    gain = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")
    total = F.aggregate("features", F.lit(0).cast("long"), lambda sum_, b: sum_ + gain[b])
    weight = F.coalesce(F.floor(total / F.nullif(F.size("features"), F.lit(0))), F.lit(0))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return (documents.withColumn("weight", weight.cast("long"))
            .withColumn("score", F.col("weight") + F.floor(-SCALE * F.ln(-F.ln(uniform)))))


def smallest_reaching(lo: int, hi: int, wanted: int, count_up_to: Callable[[int], int]) -> int:
    """The smallest x in lo..hi with ``count_up_to(x) >= wanted``, by halving the range;
    ``count_up_to(hi)`` must reach it."""
    while lo < hi:
        middle = (lo + hi) // 2
        lo, hi = (lo, middle) if count_up_to(middle) >= wanted else (middle + 1, hi)
    return lo


def _drawn(rows: DataFrame, wanted: int) -> Column:
    """Condition for the ``wanted`` rows with the highest score, ties to the smaller doc_id."""
    if not wanted:
        return F.lit(False)
    ends = rows.agg(F.min("score"), F.max("score")).first()
    cut = -smallest_reaching(-ends[1], -ends[0], wanted,
                             lambda x: rows.where(F.col("score") >= -x).count())
    ties = rows.where(F.col("score") == cut)
    left = wanted - rows.where(F.col("score") > cut).count()
    first, last = ties.agg(F.min("doc_id"), F.max("doc_id")).first()
    last = smallest_reaching(first, last, left,
                             lambda x: ties.where(F.col("doc_id") <= x).count())
    return (F.col("score") > cut) | (F.col("score") == cut) & (F.col("doc_id") <= last)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                      longest_run: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``min_words`` words.

    ``docs`` has an integer doc_id and text, ``target`` a text; other columns are ignored. Returns
    for every row doc_id, n_features, weight, score and rank: 1, 2, 3, ... by score, null if not
    drawn. Null and empty texts have no words and weight 0. Rows without an id have no score and
    are never drawn. Where rows share an id and score at the cut-off, just as many of them are
    drawn as there is room for. Equal seeds and tables give equal draws; an empty table gives an
    empty result."""
    features = stored(hashed_features(docs.select("doc_id", "text"), longest_run, buckets),
                      "hashed-features")
    wanted = hashed_features(target.select("text"), longest_run, buckets)
    scored = stored(score_documents(features, bucket_gains(features, wanted, buckets), seed).select(
        "doc_id", F.size("features").cast("long").alias("n_features"), "weight", "score",
        (F.col("score").isNotNull() & (F.col("n_words") >= min_words)).alias("eligible")), "scores")
    eligible = scored.where("eligible")
    room = percent * eligible.count() // 100
    drawn = F.col("eligible") & F.coalesce(_drawn(eligible, room), F.lit(False))
    ranked = number_within_groups(scored.where(drawn).drop("eligible"), [],
                                  [F.desc("score"), F.asc("doc_id"), F.asc("n_features")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= room, F.col("rank")))
    return scored.where(~drawn).drop("eligible").withColumn(
        "rank", F.lit(None).cast("long")).union(ranked)


def target_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents that a draw by likeness to the benchmark's texts picks."""
    target = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return importance_sample(read_documents(spark, data_dir), target)
