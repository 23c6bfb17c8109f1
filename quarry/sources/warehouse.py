"""The day-partitioned log table: partitioned writes, partition-pruned reads, text export and
named tables for SQL.

Loading a batch replaces only the days present in the batch (dynamic partition overwrite), and a
NULL day lands in Spark's default partition. Spark stages the new files and swaps partitions at
commit. A load that stops before the commit leaves every day as it was; one that stops during it can
leave some days replaced or missing until the same batch is run again, which gives the full table.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import delimited_line

log = logging.getLogger(__name__)


def write_partitioned(df: DataFrame, path: str, by: str = "date_", fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; other partitions are kept.

    The rebalance hint lets adaptive execution split a heavy day across several writers and
    merge light days, instead of one task per day or one file per task and day."""
    (df.hint("rebalance", by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(by)
       .format(fmt)
       .save(path))


def read_partitioned(spark: SparkSession, path: str, schema: str, fmt: str = "parquet"
                     ) -> DataFrame:
    """Read a partitioned table with its declared schema; filters on the partition column prune
    folders before any file is opened."""
    return spark.read.schema(schema).format(fmt).load(path)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the newest finished version of a table kept in versions, if there is one."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version-*/_SUCCESS")
    system = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((m.getPath().getParent().toString() for m in system.globStatus(marks) or []), default=None)


def write_version(df: DataFrame, table: str) -> None:
    """Replace the whole content of ``table`` at once; ``df`` may read the content it replaces.

    The rows go to a new folder, which counts from the moment Spark puts its ``_SUCCESS`` mark
    there. A write that stops earlier leaves the table as it was. Earlier versions stay on disk for
    readers that have begun; one writer at a time is assumed."""
    latest = latest_version(df.sparkSession, table)
    number = int(latest.rsplit("version-", 1)[1].split("-")[0]) + 1 if latest else 0
    df.write.parquet(f"{table}/version-{number:012d}-{uuid.uuid4().hex}")


def read_version(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest finished version of ``table``."""
    return spark.read.schema(schema).parquet(latest_version(spark, table) or table)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_text: str = "\\N") -> None:
    """Replace ``path`` with one text line per row, values joined by ``sep``."""
    (df.select(delimited_line([F.col(c) for c in df.columns], sep, null_text).alias("value"))
       .write.mode("overwrite").text(path))


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Create or replace a temporary view per table so SQL can name them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def preview_tables(spark: SparkSession, names: list[str], n: int = 10) -> dict[str, list]:
    """Up to ``n`` rows of each named table, logged and returned."""
    shown = {}
    for name in names:
        rows = spark.table(name).limit(n).collect()
        shown[name] = rows
        log.info("%s: %s", name, rows)
    return shown
