"""Running user-supplied Python over a table: per-record mappers and per-key reducers.

These are the extension points for logic that built-in functions cannot express. Rows travel
to Python in Arrow batches. Prefer built-in column functions wherever they suffice: every row
crossing into Python costs far more than a JVM expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _schema(schema: str | T.StructType) -> T.StructType:
    return T.DataType.fromDDL(schema) if isinstance(schema, str) else schema


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str | T.StructType) -> DataFrame:
    """Apply a vectorised pandas function to every Arrow batch of every partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, _schema(schema))


#: Records that are unpacked, and results that are passed on, at a time.
RECORDS, RESULTS = 500, 10_000


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), RECORDS):
            yield from batch.iloc[start:start + RECORDS].to_dict("records")


def transform_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]],
                   schema: str | T.StructType) -> DataFrame:
    """Call ``fn(record)`` for every row; it yields zero or more output tuples, typed by
    ``schema``. This is the shape of a streaming mapper script.

    Results are passed on as they come, so memory depends neither on how many records a batch has
    nor on how many results a record gives."""
    out_schema = _schema(schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = (out for record in _records(batches) for out in fn(record))
        while rows := list(islice(results, RESULTS)):
            yield pd.DataFrame.from_records(rows, columns=names)
    return df.mapInPandas(run, out_schema)


#: Combined rows that a task holds before it passes them on.
HELD_ROWS = 10_000


def reduce_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str | T.StructType, combine: Callable[[pd.DataFrame], pd.DataFrame]
                  | None = None) -> DataFrame:
    """Call ``fn(group)`` once per key group; it returns the group's output rows.

    A whole group is handed to Python at once, so it must fit in memory; ``stream_groups`` has no
    such limit. When the reduction is
    associative, pass ``combine``, a function whose result has the columns of its input. Each task
    then combines its rows batch by batch before anything is shuffled, and ``fn`` sees only a few
    rows per key and task, whatever share of all rows the key holds."""
    out_schema = _schema(schema)
    if combine is None:
        return df.groupBy(*keys).applyInPandas(fn, out_schema)

    def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            groups = pd.concat([*held, batch]).groupby(keys, dropna=False, sort=False)
            held = [combine(group) for _, group in groups]
            if sum(map(len, held)) > HELD_ROWS:
                yield pd.concat(held)
                held = []
        if held:
            yield pd.concat(held)
    return df.mapInPandas(combined, df.schema).groupBy(*keys).applyInPandas(fn, out_schema)


def stream_groups(df: DataFrame, keys: list[str],
                  fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterable[pd.DataFrame]],
                  schema: str | T.StructType) -> DataFrame:
    """Call ``fn(key, batches)`` once per key group; it yields the group's output batches.

    This is the shape of a streaming reducer script: the rows of a group arrive batch by batch, in
    no particular order, and ``fn`` keeps only what it needs of them. A group of any size thus takes
    the memory of one batch, though one task reads it all; where partial results can be merged,
    ``reduce_groups`` with a combiner spreads the work as well."""
    def run(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(key, batches)
    return df.groupBy(*keys).applyInPandas(run, _schema(schema))
