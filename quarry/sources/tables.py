"""Explicit schemas of the stored tables and a reader that never infers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_lines": "line_id BIGINT, line STRING",
    "weblog": "ip STRING, http_ STRING, size_ INT, code INT, client_app STRING, date_ INT",
    "visitors": "ip STRING, browser STRING, sex STRING, age INT",
    "ip_regions": "ip STRING, region STRING",
    "subnets": "ip STRING, mask STRING",
    "id_feed": "id STRING",
    "article_lines": "line_id BIGINT, line STRING",
    "stop_words": "word STRING",
    "follows": "user_id BIGINT, follower_id BIGINT",
    "lookup_lines": "line_id BIGINT, source STRING, line STRING",
    "follow_lines": "line_id BIGINT, line STRING",
}

LOG_COLUMNS = ["ip", "http_", "size_", "code", "client_app", "date_"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
               ) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema; with ``spread_by``, make
    sure its rows reach every core before CPU-heavy per-row work (see ``spread``)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df, spread_by) if spread_by else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-distribute rows by ``key`` over all cores when the scan has fewer partitions than
    the cluster has cores (a small file of few row groups is read by a single task). Large
    inputs already have enough partitions and are returned unchanged, without a shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
