"""Every job that has a reference SQL constant returns the same rows as DuckDB running that SQL
over the same tables, on the regular test data and on the copy with nulls and repeats."""

from __future__ import annotations

import pytest

from quarry.plans import corpus, ids

from .conftest import assert_same_rows, duck

# Jobs whose row order is part of their result.
ORDERED = {"daily_hits", "anchored_bigram_counts", "top_anagram_classes", "npmi_collocations"}


@pytest.mark.parametrize("min_count", [5, 20])
def test_npmi_scores_at_lower_thresholds(spark, sf001, min_count):
    arts = corpus.articles(spark, sf001)
    stops = spark.read.parquet(f"{sf001}/stop_words.parquet")
    got = corpus.npmi_scores_of(arts, stops, min_count).collect()
    expected = duck(sf001).execute(
        f"WITH {corpus._npmi_sql(min_count)} SELECT bigram, cnt, npmi FROM sc").fetchall()
    assert len(expected) > 0
    assert_same_rows(got, expected)
