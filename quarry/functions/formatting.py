"""Rendering of results as text: word lists, paths and delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count_list(entries: Column) -> Column:
    """Render an array of struct(word, cnt) as 'word:cnt;word:cnt;'."""
    return F.array_join(
        F.transform(entries, lambda e: F.concat(e["word"], F.lit(":"), e["cnt"].cast("string"),
                                                 F.lit(";"))), "")


def joined_path(path: Column, sep: str = ",") -> Column:
    """Render an array of vertex ids as '12,9,34'."""
    return F.array_join(F.transform(path, lambda v: v.cast("string")), sep)


def bigram_text(w1: Column, w2: Column) -> Column:
    """Render a pair as 'first_second'."""
    return F.concat(w1, F.lit("_"), w2)


def delimited_line(cols: list[Column], sep: str = "\t", null_text: str = "\\N") -> Column:
    """Join values with ``sep``; NULL becomes ``null_text`` (concat_ws alone would skip it)."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols])
