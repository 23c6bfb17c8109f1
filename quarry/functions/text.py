"""Text normalisation and the three corpus tokenizers.

Character classes are ASCII throughout: a non-ASCII letter is never a word character, and
lower-casing touches only A-Z, so that no non-ASCII letter can turn into an ASCII one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the log and corpus formats define it: space, tab, LF, vertical tab, form feed, CR.
WS_CLASS = " \\t\\n\\x0B\\f\\r"
WS = f"[{WS_CLASS}]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Leading or trailing runs of anything but ASCII letters, digits and underscore.
_OUTER_NON_WORD = "^[^A-Za-z0-9_]+|[^A-Za-z0-9_]+\\z"


def ascii_lower(c: Column) -> Column:
    """Lower-case the ASCII letters only."""
    return F.translate(c, _UPPER, _LOWER)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (Spark's ``trim`` keeps tabs and newlines)."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+\\z", "")


def letter_words(text: Column) -> Column:
    """Maximal runs of ASCII letters, lower-cased; digits, punctuation and non-ASCII split words."""
    return F.regexp_extract_all(ascii_lower(text), F.lit("[a-z]+"), 0)


def _trimmed_lower(text: Column) -> Column:
    return F.regexp_replace(ascii_lower(text), _OUTER_NON_WORD, "")


def alpha_tokens(text: Column) -> Column:
    """Tokens for anchored bigrams: lower-case, trim non-word ends, delete everything but letters
    and whitespace, then split at every single space. Adjacent spaces leave empty tokens, which
    break pairs."""
    letters_only = F.regexp_replace(_trimmed_lower(text), f"[^A-Za-z{WS_CLASS}]", "")
    return F.split(letters_only, " ", -1)


def alnum_tokens(text: Column) -> Column:
    """Tokens for collocations: lower-case, trim non-word ends, split at single spaces, drop empty
    strings, then delete all but letters, digits and whitespace inside each token. A token that
    becomes empty stays, so it still separates its neighbours.

    Computed on the whole text: runs of spaces are collapsed (which is what dropping the empty
    strings does), and deleting characters never deletes a space, so splitting afterwards gives
    exactly one token per original token."""
    collapsed = F.regexp_replace(_trimmed_lower(text), " +", " ")
    deleted = F.regexp_replace(collapsed, f"[^A-Za-z0-9{WS_CLASS}]", "")
    # Trimming leaves nothing exactly when the text has no word character at all.
    return F.when(text.rlike("[A-Za-z0-9_]"), F.split(deleted, " ", -1)).otherwise(
        F.array().cast("array<string>"))


def adjacent_pairs(tokens: Column) -> Column:
    """Array of ``struct(w1, w2)`` for every adjacent pair, the last pair included."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n),
                      lambda a, b: F.struct(a.alias("w1"), b.alias("w2")))


def non_empty_pairs(tokens: Column) -> Column:
    """Adjacent pairs whose two tokens are both non-empty: an empty token is a barrier."""
    return F.filter(adjacent_pairs(tokens), lambda p: (p["w1"] != "") & (p["w2"] != ""))


def anagram_signature(word: Column) -> Column:
    """The word's letters in ascending order, repeats kept: 'stop' -> 'opst'."""
    return F.array_join(F.array_sort(F.split(word, "")), "")


def remove_listed(tokens: Column, words: list[str]) -> Column:
    """Drop tokens equal to one of ``words``, keeping order and repeats (unlike array_except)."""
    return F.filter(tokens, lambda t: ~t.isin(sorted(set(words)))) if words else tokens


def url_host(url: Column) -> Column:
    """The host of a URL, lower-cased: what stands between the first '://' and the next '/', '?',
    '#' or ':'. Empty if there is none."""
    return ascii_lower(F.regexp_extract(url, "(?s)^.*?://([^/?#:]*)", 1))
