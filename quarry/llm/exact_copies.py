"""Exact copies through an extendible-hash index of the texts, with DataFrame functions only.

Every text has a 64-bit key. A directory maps key prefixes to buckets; while a bucket holds more
entries than its capacity, the directory doubles and the bucket splits on one more bit. Copies
are merged before they are shuffled, so that a text with very many copies is one entry. Entries
with equal keys are chained, and a chain holds one entry for each different text: texts are
compared byte by byte, never by key alone. Each owner task writes a range of buckets to the
shared checkpoint folder, sorted by key, and documents look up their entry there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .store import read_documents, stored, texts_of

#: Key bits that the directory may use at most: it then has 65,536 slots of a few bytes.
MAX_DEPTH = 16
BUCKET_ENTRIES = 100_000


def _slot(depth: int) -> F.Column:
    """The first ``depth`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def directory(slots: dict[int, int], capacity: int = BUCKET_ENTRIES) -> list[tuple[int, int]]:
    """Slot -> bucket for entries counted by their first MAX_DEPTH bits, as a list of pairs.

    Splits overfull buckets until all fit or MAX_DEPTH is reached; ``2 ** depth`` slots result,
    and several slots share a bucket that needed fewer splits than the fullest one."""
    def inside(prefix: int, depth: int) -> int:
        shift = MAX_DEPTH - depth
        return sum(slots.get(s, 0) for s in range(prefix << shift, (prefix + 1) << shift))

    buckets, full, depth = [], [0], 0
    while full:
        splits = []
        for prefix in full:
            if depth < MAX_DEPTH and inside(prefix, depth) > capacity:
                splits += [2 * prefix, 2 * prefix + 1]
            else:
                buckets.append((prefix, depth))
        full, depth = splits, depth + bool(splits)
    ordered = sorted(buckets, key=lambda b: b[0] << (depth - b[1]))
    return [(slot, bucket) for bucket, (prefix, own) in enumerate(ordered)
            for slot in range(prefix << (depth - own), (prefix + 1) << (depth - own))]


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One entry per different text: bucket, key, chain (its place among texts with this key),
    text_sha256, keep_id (largest doc_id) and group_size (rows with this text)."""
    spark = docs.sparkSession
    entries = stored(
        texts_of(docs).groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-entries")
    counts = {r["slot"]: r["n"] for r in entries.groupBy(_slot(MAX_DEPTH).alias("slot"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = directory(counts, capacity)
    table = spark.createDataFrame(slots, "slot long, bucket int")
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    owned = (entries.withColumn("slot", _slot((len(slots) - 1).bit_length()))
             .join(F.broadcast(table), "slot").drop("slot")
             .repartitionByRange("bucket", "key"))
    return stored(owned.withColumn("chain", F.row_number().over(chain)), "text-index")


def exact_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Equal texts form a group, null counting as empty; the largest doc_id of a group is kept. A
    row with a null id is kept only if no row of its group has an id. Rows that repeat both id
    and text are one document stored twice: they get equal answers (``without_copies`` keeps
    one). An empty table gives an empty result."""
    copied = (build_index(docs, capacity).where("group_size > 1")
              .select("key", "text_sha256", "keep_id", "group_size"))
    rows = texts_of(docs).select("doc_id", F.xxhash64("text").alias("key"),
                                 F.sha2("text", 256).alias("text_sha256"))
    found = rows.join(copied, ["key", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, one of each, with all their columns."""
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    kept = (exact_copies(docs).where("kept").groupBy("doc_id", "text_sha256").count()
            .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")))
    return (docs.withColumn("_sha2", sha)
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha2") == F.col("_sha")))
            .dropDuplicates(["_id", "_sha"]).select(docs.columns))


def exact_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group of copies stays."""
    return exact_copies(read_documents(spark, data_dir))


#: DuckDB SQL for ``exact_copies_report``.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
