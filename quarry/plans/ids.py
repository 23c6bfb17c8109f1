"""Jobs over the id feed: random order, random batches, Bernoulli samples and duplicates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import project_once
from ..functions.text import strip_ws
from ..operators.sampling import bernoulli_sample, random_batches, random_order
from ..session import checkpoint_root, output_dir
from ..sources.tables import read_table

log = logging.getLogger(__name__)


def clean_ids(feed: DataFrame) -> DataFrame:
    """Ids with surrounding whitespace removed; blank lines dropped; case kept."""
    return (project_once(feed, [], {"id": strip_ws(F.col("id"))})
            .where(F.col("id").isNotNull() & (F.col("id") != "")))


_SQL_IDS = ("ids AS (SELECT regexp_replace(id, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') "
            "AS id FROM id_feed), kept AS (SELECT id FROM ids WHERE id <> '')")


def _ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ids(read_table(spark, data_dir, "id_feed"))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring more than once, with their number of occurrences."""
    return (_ids(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_IDS_SQL = f"WITH {_SQL_IDS} SELECT id, count(*) AS copies FROM kept GROUP BY id HAVING count(*) > 1"


def random_id_order(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every id occurrence with its position 1..N in a seeded uniform permutation."""
    return random_order(_ids(spark, data_dir), ["id"], seed)


def sample_ids(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
               ) -> DataFrame:
    """Seeded Bernoulli sample of id occurrences."""
    return bernoulli_sample(_ids(spark, data_dir), ["id"], fraction, seed)


def shuffle_into_batches(spark: SparkSession, data_dir: str, seed: int = 42, lo: int = 1,
                         hi: int = 5, out: str | None = None, show: int = 50) -> DataFrame:
    """Shuffle the ids and cut them into comma-joined batches of random size lo..hi; write the
    batches as text lines (replacing the target folder) and log the first ``show``."""
    batches = random_batches(_ids(spark, data_dir), "id", seed, lo, hi)
    checkpoint_root(spark)
    batches = batches.checkpoint(eager=True)
    (batches.select(F.concat_ws("\t", F.col("batch").cast("string"), "ids"))
     .write.mode("overwrite").text(out or output_dir(spark, "id_batches")))
    if show:
        for row in batches.orderBy("batch").limit(show).collect():
            log.info("%s\t%s", row["batch"], row["ids"])
    return batches
