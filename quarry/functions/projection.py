"""Evaluate costly column expressions exactly once per row.

When a filter follows a projection, Spark's optimizer substitutes the projected expressions into
the filter, so a regex in a projected column runs once in the filter and again in the
projection (and, if the filter moves below a repartition, before the rows are spread). Columns
produced by a generator are not substituted: ``project_once`` emits the columns through
``inline`` of a one-element array, which keeps one evaluation per row without changing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """``df`` projected to ``keep`` plus ``computed`` columns, each evaluated once per row."""
    row = F.struct(*[c.alias(name) for name, c in computed.items()])
    return df.select(*keep, F.inline(F.array(row)))
