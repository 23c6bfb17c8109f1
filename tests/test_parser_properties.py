"""The one-pass Spark log parser agrees with a direct reading of the line format in Python on
generated lines, dirty ones included. The lines are made up by a seeded generator."""

from __future__ import annotations

import random
import re

from quarry.sources.access_logs import parse_log_lines

WS = " \t\n\x0b\f\r"
LINE = re.compile(
    r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})[ \t\n\x0b\f\r]+([0-9]{8}[0-9]+)"
    r"[ \t\n\x0b\f\r]+((?:http|https|ftp)://[^ \t\n\x0b\f\r]+)[ \t\n\x0b\f\r]+([0-9]+)"
    r"[ \t\n\x0b\f\r]+([0-9]+)[ \t\n\x0b\f\r]+(.*)", re.DOTALL)



def random_line(rng: random.Random) -> str:
    def space():
        return "".join(rng.choice(WS) for _ in range(rng.choice([0, 1, 1, 1, 2, 3])))
    if rng.random() < 0.9:
        ip = ".".join(str(rng.randint(0, 999)) for _ in range(4))
    else:
        ip = rng.choice(["1,2.3.4", "1.2.3", "a.b.c.d", ""])
    time = str(rng.randint(10 ** 7, 10 ** 15)) if rng.random() < 0.9 else rng.choice(["2026", "x"])
    scheme = rng.choice(["http://", "https://", "ftp://", "http://", "HTTP://", "ftps://"])
    url = scheme + "".join(rng.choice("abc.ru/x?=#:") for _ in range(rng.randint(0, 12)))

    def number():
        return str(rng.randint(0, 10 ** 12)) if rng.random() < 0.9 else rng.choice(["-", "", "1e3"])
    agent = "".join(rng.choice("Ab/ (;).\u00e9\r\n\t") for _ in range(rng.randint(0, 12)))
    return "".join([space() if rng.random() < 0.2 else "", ip, space(), time, space(), url,
                    space(), number(), space(), number(), space(), agent])


def expected(line: str):
    m = LINE.fullmatch(line)
    if not m:
        return (None,) * 6
    def as_int(s):
        return int(s) if int(s) <= 2147483647 else None
    ip_, t, u, size, code, rest = m.groups()
    return (ip_, int(t[:8]), u, as_int(size), as_int(code), rest)


def test_parser_matches_the_format(spark):
    rng = random.Random(7)
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, line STRING")
    got = {r["line_id"]: (r["ip"], r["date_"], r["http_"], r["size_"], r["code"],
                          r["client_app"]) for r in parse_log_lines(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == expected(line), repr(line)
    parsed = sum(v[0] is not None for v in got.values())
    assert 300 < parsed < 2900
