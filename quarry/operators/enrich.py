"""Joining log rows to the per-IP lookups (regions, visitor profiles) for the regional reports.

The report queries count joined rows, where repeated lookup rows multiply a log row. Rather than
materialising that product, each side is first collapsed per IP: log hits per (ip, keys), region
multiplicity per (ip, region), and per-IP counts of visitor rows by sex. A single hot IP becomes
one row before any shuffle by IP, so skew in the logs never reaches a join, and the counts are
the same as those of the row-level join (inner semantics: a log row needs a match on both sides).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_hits_per_ip(logs: DataFrame, keys: tuple[str, ...] = (), with_bytes: bool = False
                    ) -> DataFrame:
    """Rows per (ip, *keys) of log rows with a non-NULL ip (NULL never matches a lookup)."""
    aggs = [F.count(F.lit(1)).alias("hits")]
    if with_bytes:
        aggs.append(F.sum("size_").alias("bytes"))
    return logs.where(F.col("ip").isNotNull()).groupBy("ip", *keys).agg(*aggs)


def region_rows_per_ip(regions: DataFrame) -> DataFrame:
    """How many lookup rows map each ip to each region (NULL region kept as a value)."""
    return (regions.where(F.col("ip").isNotNull())
            .groupBy("ip", "region").agg(F.count(F.lit(1)).alias("region_rows")))


def visitor_rows_per_ip(visitors: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ip (and ``by`` columns): all profile rows, and those whose sex is exactly 'male' or
    exactly 'female'. Other spellings and NULL count only in ``profile_rows``."""
    sex = F.col("sex")
    return (visitors.where(F.col("ip").isNotNull())
            .groupBy("ip", *by)
            .agg(F.count(F.lit(1)).alias("profile_rows"),
                 F.sum(F.when(sex == "male", 1).otherwise(0)).cast("long").alias("male_rows"),
                 F.sum(F.when(sex == "female", 1).otherwise(0)).cast("long").alias("female_rows")))


def enrich_logs_inner(logs: DataFrame, regions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Row-level three-way inner join on ip; repeated lookup keys multiply rows. Use it for
    previews and small inputs; the reports use the collapsed form below."""
    return (logs.where(F.col("ip").isNotNull())
            .join(regions.where(F.col("ip").isNotNull()), "ip")
            .join(visitors.where(F.col("ip").isNotNull()), "ip"))


def enrich_logs_left(logs: DataFrame, regions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Row-level three-way left outer join on ip: every log row stays."""
    return logs.join(regions, "ip", "left").join(visitors, "ip", "left")


def sex_visits(joined: DataFrame, keys: list[str]) -> DataFrame:
    """Conditional counts over row-level joined rows: men and women visits per key."""
    return joined.groupBy(*keys).agg(
        F.sum(F.when(F.col("sex") == "male", 1).otherwise(0)).cast("long").alias("men"),
        F.sum(F.when(F.col("sex") == "female", 1).otherwise(0)).cast("long").alias("women"))
