"""Reading the text tables, and picking their rows by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every row; a null text becomes the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


#: Ids that may be broadcast: a table of at most some 20 MB.
BROADCAST_IDS = 500_000


def restricted(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose ``column`` is in the only column of ``ids``. A short list of ids is
    sent to the rows; a long one is joined by shuffling both."""
    ids = stored(ids.toDF(column).distinct(), "ids")
    few = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")


#: Texts that ``filtered`` decides on at once.
SLICE_ROWS = 1000


def filtered(docs: DataFrame, keep: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts ``keep`` accepts. Each row is judged
    where it is read, so nothing is joined or shuffled, whatever its id."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                yield rows.filter(pa.array(keep(rows.column("text").to_pylist()), pa.bool_()))
    return docs.mapInArrow(judge, docs.schema)
