"""Likely misspellings, related groups and busiest windows on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from quarry.operators.overlap import related_groups
from quarry.operators.timeline import peak_rates
from quarry.plans.corpus import likely_misspellings_of


def _edits(word: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + c + b[1:] for a, b in cuts if b for c in "abc"}
            | {a + c + b for a, b in cuts for c in "abc"}) - {word}


def test_misspellings_of_short_and_long_words(spark):
    rng, counts = random.Random(4), {}
    for size in (3, 4, 5, 31, 32, 33, 34, 200):
        for _ in range(6):
            word = "".join(rng.choices("abc", k=size))
            counts[word] = rng.choice([300, 500])
            for slip in rng.sample(sorted(_edits(word)), 8):
                counts.setdefault(slip, rng.choice([1, 3, 4]))
    expected = set()
    for word, cnt in counts.items():
        near = [(-counts[w], w) for w in _edits(word) if len(w) >= 3 and counts.get(w, 0) >= 100 * cnt]
        if near and len(word) >= 3:
            expected.add((word, cnt, min(near)[1], -min(near)[0]))
    table = spark.createDataFrame(list(counts.items()), "word string, cnt long")
    assert {tuple(r) for r in likely_misspellings_of(table).collect()} == expected
    assert len(expected) > 200


def test_members_of_many_groups_are_counted_in_pieces(spark):
    rng = random.Random(5)
    rows = [(f"g{rng.randrange(40)}", f"m{int(rng.paretovariate(1)) % 30}") for _ in range(600)]
    rows += [(f"g{i}", "everywhere") for i in range(40)] + [(None, "m1"), ("g1", None)]
    table = spark.createDataFrame(rows, "site string, visitor string")
    whole = related_groups(table, "site", "visitor", 5).collect()
    assert len(whole) == 200
    assert sorted(related_groups(table, "site", "visitor", 5, piece=7).collect()) == sorted(whole)


def test_windows_start_at_any_second_and_pass_midnight(spark):
    start, rng = datetime(2026, 2, 5, 23, 40), random.Random(6)
    rows = [(f"10.0.0.{rng.randrange(3)}", start + timedelta(seconds=rng.randrange(3000)))
            for _ in range(500)]
    expected = set()
    for ip in {ip for ip, _ in rows}:
        times = sorted(t for i, t in rows if i == ip)
        peaks = [(sum(t <= u < t + timedelta(minutes=10) for u in times), t) for t in times]
        peak = max(n for n, _ in peaks)
        expected.add((ip, peak, min(t for n, t in peaks if n == peak), len(times)))
    table = spark.createDataFrame(rows, "ip string, ts timestamp_ntz")
    assert {tuple(r) for r in peak_rates(table, "ip", "ts").collect()} == expected
