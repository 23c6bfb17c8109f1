"""Find personal data by anchor expansion.

One Aho-Corasick pass over a text reports its anchors: at-signs, plus signs, digits, URL schemes
and words that introduce an identifier. A small deterministic parser for the kind of anchor then
expands it to both sides and validates what it has found. Text without anchors costs one pass.

Kinds, in the order in which ties at one start are reported:

* ``email``, ``ip``, ``card`` (12 to 19 digits that pass the Luhn check), ``phone``
  (international, 9 to 15 digits);
* ``account``: the value after a cue such as "account no." or "IBAN": an IBAN that
  passes mod 97, or else a token with four or more digits;
* ``profile``: a URL that names a person (credentials, ``~name``, ``/users/name``, ``/@name``).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import read_documents, texts_of

KINDS = ["email", "ip", "card", "phone", "account", "profile"]
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|id))?[ :#=]{1,3}([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){4,33})",
                      re.ASCII | re.IGNORECASE)
_URL = re.compile(r"[^\s<>\"'|]+")
_PERSON_URL = re.compile(r"[^/]*@|[^/]+/(?:.*/)?(?:~\w|@\w|(?:users?|profile|people|in)/\w)")

SCHEMES = ["http://", "https://", "ftp://"]
#: In lower case; they are found in any case.
CUES = ["account", "acct", "iban", "ssn", "passport", "customer id", "user id"]
#: Lower-cases A-Z alone, so that all offsets stay.
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for char in "0123456789":
        found.add_word(char, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits_in(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def _account_end(text: str, at: int) -> tuple[int, int] | None:
    """The value that follows a cue ending at ``at``: an IBAN, or a token with four digits."""
    m = _ACCOUNT.match(text, at)
    if not m:
        return None
    start, value = m.start(1), m[1]
    plain = re.sub("[ -]", "", value).upper()
    if re.match(r"[A-Z]{2}[0-9]{2}", plain):
        for size in range(min(34, len(plain)), 14, -1):
            moved = plain[4:size] + plain[:4]
            if moved.isalnum() and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1:
                seen = end = 0
                while seen < size:
                    seen += value[end] not in " -"
                    end += 1
                return start, start + end
    token = value.split(" ")[0]
    return (start, start + len(token)) if len(_digits_in(token)) >= 4 else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text in code points, by start and then by kind.

    Within a kind, spans never overlap and the leftmost wins; a candidate that fails its
    validation is dropped and not tried again from inside. Null and empty texts have none. The time
    grows with the length of the text, also where one long word repeats an anchor."""
    out: list[tuple[str, int, int]] = []
    if not text:
        return out
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, size) in _anchors().iter(text.translate(_LOWER)):
        at = last - size + 1
        if anchor == "digit":
            if at >= done["card"]:
                m = _CARD.match(text, at)
                done["card"] = m.end() if m else at + 1
                if m and 12 <= len(digits := _digits_in(m[0])) <= 19 and _luhn(digits):
                    out.append(("card", at, m.end()))
            if at >= done["ip"]:
                m = _IP.match(text, at)
                done["ip"] = (m or _DIGITS.match(text, at)).end()
                if m and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups()):
                    out.append(("ip", at, m.end()))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                out.append(("email", start, m.end()))
        elif anchor == "plus":
            m = _PHONE.match(text, at)
            if m and 9 <= len(_digits_in(m[0])) <= 15:
                out.append(("phone", at, m.end()))
        elif anchor == "cue":
            if at >= done["account"] and not (at and text[at - 1].isalnum()):
                if found := _account_end(text, last + 1):
                    done["account"] = found[1]
                    out.append(("account", *found))
        elif at >= done["profile"]:
            if m := _URL.match(text, last + 1):
                done["profile"] = m.end()  # schemes inside a URL are part of it
                if _PERSON_URL.match(m[0]):
                    out.append(("profile", at, m.start() + len(m[0].rstrip(".,;:!?)"))))
    out.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return out


def spans_column() -> Callable:
    """A column function: text column -> array of (kind, start, end)."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)]
                          for t in texts], dtype=object)
    return spans


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text); clean rows have no spans.
    Repeated rows are reported as often as they occur; an empty table gives an empty result."""
    return texts_of(docs).select("doc_id", spans_column()("text").alias("spans"))


def _listing(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def _count(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, the full list of spans as text
    ``kind:start:end``, and a digest of the four basic kinds for comparing two runs."""
    found = personal_data(read_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listing(base), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"))
