"""Find short licence notices, also with small typing errors, by seeds and verification.

A notice of n letters that may hold k errors is cut into k + 1 pieces: with at most k errors, at
least one piece must occur unchanged (pigeonhole principle). One Aho-Corasick pass over the
normalised text finds all pieces. Only around such a seed is the whole notice matched, by the
``regex`` library with a bound on insertions, deletions and substitutions.

Words are runs of ASCII letters, digits and any characters beyond ASCII; A-Z is lower-cased.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import read_documents, texts_of

#: Phrases that are counted exactly, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl",
                "all rights reserved": "reserved"}
#: Further notices and their labels.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "creative-commons",
    "dedicated to the public domain": "public-domain",
    "proprietary and confidential": "proprietary",
}
#: Letters of a notice for each error it may hold.
LETTERS_PER_ERROR = 10

MATCHES = "array<struct<label:string,start_word:int,end_word:int,errors:int>>"

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))


class Notice(NamedTuple):
    phrase: str
    label: str
    errors: int


@cache
def _notices() -> tuple[list[Notice], list[regex.Pattern], ahocorasick.Automaton]:
    notices = [Notice(f" {phrase} ", label, len(phrase) // LETTERS_PER_ERROR)
               for phrase, label in (BASE_PHRASES | NOTICES).items()]
    patterns = [regex.compile(rf"(?b) (?:{regex.escape(n.phrase.strip())}){{e<={n.errors}}}(?: |(?<= ))")
                for n in notices]
    seeds: dict[str, list[tuple[int, int]]] = {}
    for i, notice in enumerate(notices):
        size, pieces = len(notice.phrase), notice.errors + 1
        cuts = [size * j // pieces for j in range(pieces + 1)]
        for a, b in zip(cuts, cuts[1:]):
            seeds.setdefault(notice.phrase[a:b], []).append((i, a))
    found = ahocorasick.Automaton()
    for seed, places in seeds.items():
        found.add_word(seed, (len(seed), places))
    found.make_automaton()
    return notices, patterns, found


def normalised(text: str | None) -> str:
    """The words of a text, each between single spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")
    return " " + " ".join(w.decode("utf-8", "surrogatepass") for w in words if w) + " "


def find_notices(text: str) -> list[tuple[str, int, int, int]]:
    """(label, first word, end word, errors) for each notice in a normalised text, in order.

    Exact occurrences are all reported. An inexact one is reported under ``<label>-variant``
    where it touches no exact or earlier occurrence of the same notice."""
    notices, patterns, seeds = _notices()
    exact: dict[int, set[int]] = {}
    near: dict[int, set[int]] = {}
    for last, (size, places) in seeds.iter(text):
        for i, offset in places:
            start = last - size + 1 - offset
            phrase = notices[i].phrase
            if start >= 0 and text.startswith(phrase, start):
                exact.setdefault(i, set()).add(start)
            elif notices[i].errors:
                near.setdefault(i, set()).add(start)
    out = [(i, start, start + len(notices[i].phrase), 0)
           for i, starts in exact.items() for start in starts]
    for i, starts in near.items():
        phrase, label, errors = notices[i]
        taken = sorted(exact.get(i, ()))
        end = at = 0  # end of the last inexact notice; place of the next exact one
        for start in sorted(starts):
            while at < len(taken) and taken[at] + len(phrase) <= start + 1:
                at += 1
            if start + 1 < end or at < len(taken) and taken[at] < start + len(phrase) - 1:
                continue
            lo, hi = max(0, start - errors), start + len(phrase) + errors
            if m := patterns[i].search(text, lo, hi):
                end = m.end()
                out.append((i, *m.span(), sum(m.fuzzy_counts)))
    rows, words, counted = [], 0, 0
    for i, start, end, errors in sorted(out, key=lambda o: (o[1], o[0])):
        words += text.count(" ", counted, start)
        counted = start
        label = notices[i].label + ("-variant" if errors else "")
        rows.append((label, words, words + text.count(" ", start, end) - 1, errors))
    return rows


def license_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, matches) for every row of ``docs`` (doc_id, text).

    ``matches`` lists label, first word, end word (exclusive) and errors. Texts without words
    have none; repeated rows are reported as often as they occur."""
    @F.pandas_udf(f"struct<n_words:bigint,matches:{MATCHES}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        plain = [normalised(t) for t in texts]
        return pd.DataFrame({
            "n_words": [p.count(" ") - 1 if len(p) > 2 else 0 for p in plain],
            "matches": [[dict(zip(("label", "start_word", "end_word", "errors"), m))
                         for m in find_notices(p)] for p in plain]})

    return texts_of(docs).select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def license_notices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: how often the basic phrases occur and where, all
    labels, and a score: 1 for an exact notice, less for each error of the best inexact one."""
    found = license_notices(read_documents(spark, data_dir))
    base = F.filter("matches", lambda m: m["label"].isin(*BASE_PHRASES.values()))
    starts = F.transform(base, lambda m: m["start_word"])

    def labels(matches) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches,
                                                                      lambda m: m["label"]))), ",")

    closest = F.array_max(F.transform("matches", lambda m: 1 - m["errors"] / LETTERS_PER_ERROR))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(closest, F.lit(0.0)).alias("score"))
