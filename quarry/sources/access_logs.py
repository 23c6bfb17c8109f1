"""Access-log parsing: raw lines to typed log rows.

A line parses only if the whole line matches: an IPv4-looking address (octets not range-checked),
whitespace, a time of at least nine digits whose first eight are the day, whitespace, an http,
https or ftp URL, whitespace, size digits, whitespace, status digits, whitespace, and the client
agent up to the end. A line that does not match gives a row whose parsed columns are all NULL; a
number too large for INT makes only its own column NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import project_once
from ..functions.text import WS

_IP = "([0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3})"
_TIME = "([0-9]{8}[0-9]+)"
_URL = "((?:http|https|ftp)://[^ \\t\\n\\x0B\\f\\r]+)"
_NUM = "([0-9]+)"

# Whole-line pattern; (?s) lets the agent run to the true end even past a CR or LF.
LOG_PATTERN = f"(?s)^{_IP}{WS}+{_TIME}{WS}+{_URL}{WS}+{_NUM}{WS}+{_NUM}{WS}+(.*)\\z"

PARSED_COLUMNS = ["ip", "date_", "http_", "size_", "code", "client_app"]


def log_parts(line: Column) -> Column:
    """The six capture groups of a line as an array, from a single regex pass.

    The line is rewritten as its groups joined by single spaces; no group before the agent can
    hold a space, so a split with limit 6 restores them and leaves the agent whole. A line that
    does not match falls through to the second branch, whose groups are empty, so its first
    element is '' (a matching line always starts with a digit)."""
    rewritten = F.regexp_replace(line, f"{LOG_PATTERN}|^.*\\z", "$1 $2 $3 $4 $5 $6")
    return F.split(rewritten, " ", 6)


def fields_from_parts(parts: Column) -> dict[str, Column]:
    """Typed log columns (and ``ts``, the request time) from ``log_parts``; NULL when the line
    does not match, and a number too large for INT makes only its own column NULL. ``ts`` is a
    TIMESTAMP_NTZ when the time field has exactly 14 digits forming a valid yyyyMMddHHmmss
    date-time, else NULL."""
    ok = parts[0] != ""
    time = parts[1]

    def part(start: int, n: int) -> Column:
        return F.substring(time, start, n).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                                  part(13, 2).cast("decimal(16,6)"))
    return {
        "ip": F.when(ok, parts[0]),
        "date_": F.when(ok, F.substring(time, 1, 8).try_cast("int")),
        "http_": F.when(ok, parts[2]),
        "size_": F.when(ok, parts[3].try_cast("int")),
        "code": F.when(ok, parts[4].try_cast("int")),
        "client_app": F.when(ok, parts[5]),
        "ts": F.when(ok & (F.length(time) == 14) & (part(13, 2) <= 59), ts),
    }


def parse_log_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",),
                    with_time: bool = False) -> DataFrame:
    """One typed row per raw line; ``keep`` columns pass through (the line id by default), and
    ``with_time`` adds the request time ``ts``. The groups are extracted once per line into a
    column that every field then reads."""
    split = lines.select(*keep, log_parts(F.col(line_col)).alias("_parts"))
    fields = fields_from_parts(F.col("_parts"))
    names = PARSED_COLUMNS + (["ts"] if with_time else [])
    return project_once(split, list(keep), {c: fields[c] for c in names})


def parses(line: Column) -> Column:
    """True when the line matches the log format."""
    return line.rlike(LOG_PATTERN)


def read_access_logs(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw log text files (one line per record) into the six log columns."""
    lines = spark.read.schema("value STRING").text(path)
    return parse_log_lines(lines, line_col="value", keep=())
