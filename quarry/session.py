"""Session helpers: a sensible local session and the shared folder for checkpoints and outputs.

Jobs that cut lineage or write results need a folder every executor can reach. That folder is the
cluster's ``spark.checkpoint.dir``; it is read from the session and never invented here, because a
machine-local folder does not survive the loss of an executor.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry",
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for one machine: few shuffle partitions, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        # In local mode the driver is the only machine, so its temporary folder is shared.
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when the session has none."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, fallback)
    return checkpoint_root(spark)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/output/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared checkpoint folder and read it back:
    later steps neither repeat the work nor depend on the executors that did it."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """The state of an iterated job, of which only the latest round stays on disk.

    ``put`` stores the next state as compressed Parquet in the session's shared checkpoint folder,
    has Spark drop the shuffle files of that step, and removes the state before, in a folder that
    this object made. Data frames over an earlier state can no longer be read."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.path = spark, name, None

    def put(self, df: DataFrame) -> DataFrame:
        path = output_dir(self.spark, self.name)
        with setting(self.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            df.write.option("compression", "zstd").parquet(path)
        self.clear()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the state that is left."""
        if self.path:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.path = None


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = 4_000_000) -> int:
    """Partitions for ``rows`` rows: about ``rows_per_partition`` each, at least one per core,
    and at most the session's shuffle width (which a cluster sets for its data sizes)."""
    cores = spark.sparkContext.defaultParallelism
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(cores, min(width, math.ceil(rows / rows_per_partition)))


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Temporarily set ``key`` of the session."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Temporarily set the shuffle width, e.g. while a streaming query starts: a stream fixes
    its number of state partitions at its first start."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
