"""Running user-supplied scripts over tables, in the shape of streaming mappers and reducers.

The two jobs here are worked examples of the extension points in ``operators.scripts``: a
per-record mapper that splits corpus lines into words, and a per-key reducer with a combiner
that totals requests and bytes per day. Both have built-in equivalents (``word_counts``,
``distinct_ips_per_day``) that they can be checked against.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..operators.scripts import reduce_groups, transform_rows
from ..sources.tables import read_table

_LETTERS = re.compile("[A-Za-z]+")
_OUTER_WS = " \t\n\x0b\f\r"


def word_mapper(record: dict):
    """Mapper script: for a corpus line 'id<TAB>text' emit (article_id, word, 1) per ASCII
    letter run, lower-cased; a line without exactly two fields emits nothing."""
    fields = record["line"].strip(_OUTER_WS).split("\t")
    if len(fields) != 2:
        return
    for word in _LETTERS.findall(fields[1]):
        yield fields[0], word.lower(), 1


def transform_rows_with_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word mapper over every corpus line: zero or more typed rows per line."""
    lines = read_table(spark, data_dir, "article_lines")
    return transform_rows(lines, word_mapper, "article_id STRING, word STRING, one BIGINT")


def day_totals(group: pd.DataFrame) -> pd.DataFrame:
    """Reducer script: one row per day with its requests and known bytes."""
    known = group["size_"].dropna()
    return pd.DataFrame({"date_": [group["date_"].iloc[0]], "hits": [int(group["hits"].sum())],
                         "bytes": [int(known.sum()) if len(known) else None]})


def day_partials(group: pd.DataFrame) -> pd.DataFrame:
    """Combiner script: collapse a slice of one day's rows into a partial total with the same
    columns, so the reducer sees a few rows per day whatever the day's size."""
    known = group["size_"].dropna()
    return pd.DataFrame({"date_": [group["date_"].iloc[0]], "size_": [known.sum() if len(known) else None],
                         "hits": [int(group["hits"].sum())]})


def reduce_groups_with_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day reducer once per stored day (NULL day excluded), with its combiner."""
    weblog = read_table(spark, data_dir, "weblog")
    rows = weblog.where("date_ IS NOT NULL").selectExpr("date_", "CAST(size_ AS BIGINT) AS size_",
                                                         "CAST(1 AS BIGINT) AS hits")
    return reduce_groups(rows, ["date_"], day_totals, "date_ INT, hits BIGINT, bytes BIGINT",
                         combine=day_partials)


REDUCE_GROUPS_WITH_SCRIPT_SQL = """
SELECT date_, count(*) AS hits, CAST(sum(size_) AS BIGINT) AS bytes FROM weblog
WHERE date_ IS NOT NULL GROUP BY date_
"""
