"""Exactly-once sinks for streaming aggregations, and reading their current state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import shuffle_partitions

BATCH_COL = "_batch"


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch's rows to ``sink/_batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COL}={batch_id}")
    return write


def run_updates(counts: DataFrame, sink: str, checkpoint: str, name: str | None = None,
                wait: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a batch-keyed sink until the available
    input is consumed (``wait``) or in the background. The state is split into
    ``state_partitions`` (one per core by default); a restarted query keeps its first count."""
    spark = counts.sparkSession
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    with shuffle_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
        query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def read_latest(spark: SparkSession, sink: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row of every key in a batch-keyed sink (NULL keys included)."""
    try:
        rows = spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL)))
    return rows.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", BATCH_COL)


def run_append(rows: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
               wait: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Append a stream to a parquet table; the file sink's log makes it exactly-once. Any state
    (such as seen keys) is split into ``state_partitions``, one per core by default."""
    spark = rows.sparkSession
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffle_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
        query = writer.start()
    if wait:
        query.awaitTermination()
    return query
