"""Seeded random orders, samples and batches that depend only on the seed and the data.

Identical rows cannot be told apart, so each copy is given an occurrence number first
(``expand_occurrences``); the random key of a copy is a hash of the seed, its values and that
number. Which physical copy receives which number does not matter, because the copies are equal.
Occurrence numbers are generated in chunks spread over tasks, so a value repeated a billion times
is not expanded by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash, unit_uniform
from .ranking import top_n_per_group

OCCURRENCE_CHUNK = 1_000_000
ROWS_PER_BUCKET = 1 << 20
MAX_BUCKET_BITS = 20


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def expand_occurrences(df: DataFrame, cols: list[str], occurrence_col: str = "occurrence",
                       chunk: int = OCCURRENCE_CHUNK) -> DataFrame:
    """One row per input row: the ``cols`` values plus an occurrence number 1..m among the m
    rows that share them. Counting is a partial aggregation, so hot values are cheap."""
    m = F.col("_m")
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    last_chunk = F.floor((m - 1) / F.lit(chunk)).cast("long")
    chunks = counted.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    # An explicit partition count keeps adaptive execution from merging the chunks back together.
    spread = chunks.repartition(_partitions(df), *cols, "_c")
    first = F.col("_c") * F.lit(chunk) + 1
    last = F.least(m, (F.col("_c") + 1) * F.lit(chunk))
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias(occurrence_col))


def occurrence_key(seed: int, cols: list[str], occurrence_col: str = "occurrence") -> Column:
    return seeded_hash(seed, *[F.col(c) for c in cols], F.col(occurrence_col))


def _bucket_bits(n: int, rows_per_bucket: int) -> int:
    bits = 0
    while (n >> bits) > rows_per_bucket and bits < MAX_BUCKET_BITS:
        bits += 1
    return bits


def key_bucket(key: Column, bits: int) -> Column:
    """The top ``bits`` bits of a signed 64-bit key; bucket order follows key order."""
    return F.shiftright(key, 64 - bits) if bits else F.lit(0).cast("long")


def positions_by_key(df: DataFrame, key: str, ties: list[str], pos_col: str = "pos",
                     rows_per_bucket: int = ROWS_PER_BUCKET, rows: int | None = None
                     ) -> DataFrame:
    """Number the rows 1..N in order of ``key`` (then ``ties``) without a single-task sort.

    Rows are cut into key-range buckets of about ``rows_per_bucket`` rows; each bucket is ranked
    in its own task, and a bucket's offset is the row count of the buckets before it. The bucket
    table has at most 2**20 rows, a proven bound for its broadcast. ``rows`` is the row count
    of ``df`` when the caller knows it more cheaply than by counting ``df``."""
    bits = _bucket_bits(df.count() if rows is None else rows, rows_per_bucket)
    bucketed = df.withColumn("_bucket", key_bucket(F.col(key), bits))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(key, *ties))
    return (bucketed.withColumn("_rank", rank)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(pos_col, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_rank", "_offset"))


def random_order(df: DataFrame, cols: list[str], seed: int, pos_col: str = "pos") -> DataFrame:
    """Give every row (copies included) a position 1..N in a seeded uniform permutation."""
    occ = expand_occurrences(df, cols)
    keyed = occ.withColumn("_key", occurrence_key(seed, cols))
    # One occurrence per input row: counting the input is a scan, not the expansion's shuffle.
    return positions_by_key(keyed, "_key", [*cols, "occurrence"], pos_col,
                            rows=df.count()).select(*cols, pos_col)


def bernoulli_sample(df: DataFrame, cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash."""
    occ = expand_occurrences(df, cols)
    keep = unit_uniform(occurrence_key(seed, cols)) < F.lit(fraction)
    return occ.where(keep).select(*cols)


def sample_per_group(df: DataFrame, group: str, n: int, seed: int) -> DataFrame:
    """``min(n, group size)`` rows of every non-NULL group, drawn uniformly without replacement
    among row occurrences. The per-group limit is applied before the shuffle too."""
    cols = df.columns
    occ = expand_occurrences(df.where(F.col(group).isNotNull()), cols)
    keyed = occ.withColumn("_key", occurrence_key(seed, cols))
    order = [F.col("_key"), *[F.col(c).asc_nulls_first() for c in cols], F.col("occurrence")]
    return top_n_per_group(keyed, [group], order, n, "_rank").select(*cols)


def random_batches(df: DataFrame, id_col: str, seed: int, lo: int = 1, hi: int = 5,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Shuffle the ids and cut them into consecutive batches of independent uniform size lo..hi.

    Ids are spread over key-range buckets that are shuffled and cut independently (only the last
    batch of a bucket may be short), so parallelism grows with the input. Batch g of bucket b has
    size ``lo + H(seed, b, g) mod (hi - lo + 1)``; a running sum of sizes turns batch numbers into
    position ranges, which are joined back to the shuffled positions."""
    occ = expand_occurrences(df, [id_col])
    keyed = occ.withColumn("_key", occurrence_key(seed, [id_col]))
    bits = _bucket_bits(df.count(), rows_per_bucket)
    keyed = keyed.withColumn("bucket", key_bucket(F.col("_key"), bits))
    in_bucket = Window.partitionBy("bucket")
    placed = keyed.withColumn(
        "pos", F.row_number().over(in_bucket.orderBy("_key", id_col, "occurrence"))
    ).withColumn("bucket_rows", F.count(F.lit(1)).over(in_bucket))
    span = hi - lo + 1
    size = (F.lit(lo) + F.pmod(seeded_hash(seed, F.col("bucket"), F.col("g")), F.lit(span))
            ).cast("int")
    candidates = placed.select("bucket", F.col("pos").alias("g"), "bucket_rows").withColumn(
        "size", size)
    running = F.sum("size").over(Window.partitionBy("bucket").orderBy("g").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    ranges = (candidates.withColumn("end", running)
              .withColumn("start", F.col("end") - F.col("size") + 1)
              .where(F.col("start") <= F.col("bucket_rows")))
    members = ranges.select(
        "bucket", "g",
        F.explode(F.sequence(F.col("start"), F.least(F.col("end"), F.col("bucket_rows")))
                  ).alias("pos"))
    batches = (members.join(placed.select("bucket", "pos", id_col), ["bucket", "pos"])
               .groupBy("bucket", "g")
               .agg(F.sort_array(F.collect_list(F.struct("pos", id_col))).alias("_members")))
    per_bucket = batches.groupBy("bucket").agg(F.max("g").alias("_batches"))
    # One row per bucket: at most 2**20 rows.
    offsets = per_bucket.select("bucket", F.coalesce(F.sum("_batches").over(
        Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_offset"))
    return (batches.join(F.broadcast(offsets), "bucket")
            .select((F.col("_offset") + F.col("g")).cast("long").alias("batch"),
                    F.size("_members").cast("int").alias("n"),
                    F.array_join(F.transform("_members", lambda m: m[id_col]), ",").alias("ids")))
