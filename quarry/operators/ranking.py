"""Sorting, top-k, previews, per-group top-n and row-count samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows under a total order, optionally numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of at most
    k rows per partition, so no task sees more than its own input and k rows."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # The window runs over at most k rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows of every group, numbered 1..n. Spark plans a rank filter over a
    window as a group limit applied before the shuffle as well as after it, so a huge group
    sends at most n rows per input partition."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def preview(df: DataFrame, n: int = 10, order: list[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order``."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def sample_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """A row-count sample taken before any join: the first ``n`` rows under ``order`` (all
    columns ascending, NULLs first, by default), so the sample is repeatable."""
    if order is None:
        order = [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


def sort_within_groups(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Co-locate each key's rows and sort them inside the partition (a secondary sort)."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def number_within_groups(df: DataFrame, keys: list[str], order: list[Column],
                         pos_col: str = "pos") -> DataFrame:
    """Number the rows of every group 1, 2, 3, ... under ``order``, however large a group is.

    Rows are dealt to ranges of (keys, order), so a group of a third of all rows spreads over a
    third of the ranges. Each range numbers its own rows. A group that began in an earlier range
    continues from its row count there; a range holds at most one such group, its first one, so
    the table of offsets has no more rows than there are ranges. Without ``keys``, all rows are
    one group. Null keys form a group; rows that tie under ``order`` are numbered in any order."""
    ranged = df.repartitionByRange(*[F.col(k) for k in keys], *order)
    placed = stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    counts = placed.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.sum("_rows").over(before)).where("_offset > 0")
               .select(F.col("_range").alias("_from"), "_offset",
                       *[F.col(k).alias(f"_from_{k}") for k in keys]))
    same = F.col("_range") == F.col("_from")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_from_{k}"))
    inside = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order))
    return (placed.withColumn("_place", inside).join(F.broadcast(offsets), same, "left")
            .select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_place"))
                    .cast("long").alias(pos_col)))
