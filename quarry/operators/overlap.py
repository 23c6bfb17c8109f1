"""Overlap of groups that share members, such as sites that share visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .ranking import top_n_per_group

#: Groups of one member that a task pairs at most with all its others, about.
PIECE_GROUPS = 10_000


def related_groups(members: DataFrame, group: str, member: str, k: int = 10,
                   piece: int = PIECE_GROUPS) -> DataFrame:
    """For each group the ``k`` others with the largest overlap: (group, rank, related, shared,
    overlap). ``shared`` counts common members, ``overlap`` divides it by the members of either.

    Repeated rows count once, and rows with a null are left out. A member of very many groups is
    cut into pieces: each piece meets all its groups in a task of its own, and pairs are counted
    there before they are shuffled."""
    rows = stored(members.select(F.col(group).alias("a"), F.col(member).alias("m"))
                  .dropna().distinct(), "memberships")
    sizes = stored(rows.groupBy("a").agg(F.count(F.lit(1)).alias("size")), "group-sizes")
    pieces = (rows.groupBy("m").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1")
              .select("m", F.ceil(F.col("groups") / piece).cast("int").alias("pieces")))
    dealt = rows.join(pieces, "m")
    left = dealt.select("m", "a", F.pmod(F.xxhash64("a"), F.col("pieces")).cast("int").alias("piece"))
    right = dealt.select("m", F.col("a").alias("b"),
                         F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    pairs = stored(left.join(right, ["m", "piece"]).where("a < b").groupBy("a", "b")
                   .agg(F.count(F.lit(1)).alias("shared")), "group-pairs")
    both = pairs.union(pairs.select("b", "a", "shared"))
    overlap = F.col("shared") / (F.col("size") + F.col("size_b") - F.col("shared"))
    scored = (both.join(sizes, "a").join(sizes.toDF("b", "size_b"), "b")
              .select("a", "b", "shared", overlap.alias("overlap")))
    return top_n_per_group(scored, ["a"], [F.desc("overlap"), F.asc("b")], k).select(
        F.col("a").alias(group), F.col("rank").cast("int").alias("rank"), F.col("b").alias("related"),
        "shared", "overlap")
