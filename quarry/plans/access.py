"""Jobs over raw access-log lines: parsing, quarantine, warehouse loading and timeline checks."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import url_host
from ..functions.time import ntz_hour_as_utc_instant, ntz_seconds, utc_instant_as_ntz
from ..operators.timeline import peak_rates, prior_running_max, session_transitions, sessionize
from ..session import output_dir
from ..sources.access_logs import parse_log_lines, parses, read_access_logs
from ..sources.tables import LOG_COLUMNS, SCHEMAS, read_table
from ..sources.text import read_ip_regions, read_subnets, read_users
from ..sources.warehouse import (preview_tables, read_partitioned, read_version, register_tables,
                                 write_partitioned, write_version)

log = logging.getLogger(__name__)

# The same whole-line log pattern for DuckDB (RE2): '$' is the end of the text there.
_SQL_WS = "[ \\t\\n\\x0B\\f\\r]"
SQL_LOG_PATTERN = (
    "(?s)^([0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3})" + _SQL_WS + "+([0-9]{8}[0-9]+)"
    + _SQL_WS + "+((?:http|https|ftp)://[^ \\t\\n\\x0B\\f\\r]+)" + _SQL_WS + "+([0-9]+)"
    + _SQL_WS + "+([0-9]+)" + _SQL_WS + "+(.*)$")


def _sql_group(i: int) -> str:
    return f"regexp_extract(line, '{SQL_LOG_PATTERN}', {i})"


SQL_PARSED_LINES = f"""
SELECT line_id,
       CASE WHEN ok THEN {_sql_group(1)} END AS ip,
       CASE WHEN ok THEN CAST(substr({_sql_group(2)}, 1, 8) AS INTEGER) END AS date_,
       CASE WHEN ok THEN {_sql_group(3)} END AS http_,
       CASE WHEN ok THEN TRY_CAST({_sql_group(4)} AS INTEGER) END AS size_,
       CASE WHEN ok THEN TRY_CAST({_sql_group(5)} AS INTEGER) END AS code,
       CASE WHEN ok THEN {_sql_group(6)} END AS client_app,
       CASE WHEN ok AND length({_sql_group(2)}) = 14
            THEN try_strptime({_sql_group(2)}, '%Y%m%d%H%M%S') END AS ts,
       line
FROM (SELECT line_id, line, regexp_matches(line, '{SQL_LOG_PATTERN}') AS ok FROM access_lines)
"""


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per raw line (repeats included); unmatched lines keep only their id."""
    return parse_log_lines(read_table(spark, data_dir, "access_lines", spread_by="line_id"))


PARSE_ACCESS_LINES_SQL = f"""
SELECT line_id, ip, date_, http_, size_, code, client_app FROM ({SQL_PARSED_LINES})
"""


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged. A line whose number overflows still parses."""
    return lines.where(~parses(F.col("line"))).select("line_id", "line")


def reject_access_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None
                        ) -> DataFrame:
    """Write the unparsable lines to a quarantine folder, apart from the loaded rows."""
    bad = rejected_lines(read_table(spark, data_dir, "access_lines", spread_by="line_id"))
    bad.write.mode("overwrite").parquet(quarantine or output_dir(spark, "quarantine"))
    return bad


REJECT_ACCESS_LINES_SQL = f"""
SELECT line_id, line FROM ({SQL_PARSED_LINES}) WHERE ip IS NULL AND NOT regexp_matches(line, '{SQL_LOG_PATTERN}')
"""


def load_batch(lines: DataFrame, table: str) -> None:
    """Parse a batch of raw lines and load it into the day-partitioned table at ``table``,
    replacing exactly the days the batch contains (a NULL day included)."""
    write_partitioned(parse_log_lines(lines, keep=()).select(*LOG_COLUMNS), table)


def seed_log_table(spark: SparkSession, data_dir: str, table: str) -> None:
    """Create the day-partitioned log table at ``table`` from the stored rows of ``data_dir``."""
    write_partitioned(read_table(spark, data_dir, "weblog").select(*LOG_COLUMNS), table)


def load_access_logs(spark: SparkSession, data_dir: str, table: str | None = None,
                     preview: int = 10) -> DataFrame:
    """Load the raw-line batch of ``data_dir`` into the day-partitioned log table, expose logs,
    visitors, ip_regions and subnets as named tables, preview each, and return the table after
    the load. ``table`` is an existing table to load into; without it a fresh table is created
    from the stored rows first. Loading the same batch again gives the same table."""
    if table is None:
        table = output_dir(spark, "logs")
        seed_log_table(spark, data_dir, table)
    load_batch(read_table(spark, data_dir, "access_lines", spread_by="line_id"), table)
    logs = read_partitioned(spark, table, SCHEMAS["weblog"])
    names = register_tables(spark, {
        "logs": logs,
        "visitors": read_table(spark, data_dir, "visitors"),
        "ip_regions": read_table(spark, data_dir, "ip_regions"),
        "subnets": read_table(spark, data_dir, "subnets"),
    })
    if preview:
        preview_tables(spark, names, preview)
    return logs.select(*LOG_COLUMNS)


LOAD_ACCESS_LOGS_SQL = f"""
WITH p AS (SELECT ip, http_, size_, code, client_app, date_ FROM ({SQL_PARSED_LINES}))
SELECT ip, http_, size_, code, client_app, date_ FROM weblog
WHERE (date_ IS NOT NULL AND date_ NOT IN (SELECT date_ FROM p WHERE date_ IS NOT NULL))
   OR (date_ IS NULL AND NOT EXISTS (SELECT 1 FROM p WHERE date_ IS NULL))
UNION ALL SELECT * FROM p
"""


def timed_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with a client IP and a valid 14-digit request time (``ts``)."""
    parsed = parse_log_lines(lines, keep=("line_id", "line"), with_time=True)
    return (parsed.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
            .select("line_id", "line", "ip", "ts"))


def late_lines_by_day_of(lines: DataFrame) -> DataFrame:
    """Per day of request time: lines, lines arriving after a later-timed line (late), and the
    largest lateness in seconds."""
    kept = timed_lines(lines)
    with_prior = prior_running_max(kept, "line_id", "ts", "_prior")
    late = F.col("_prior") > F.col("ts")
    delay = F.when(late, ntz_seconds(F.col("_prior")) - ntz_seconds(F.col("ts")))
    ts = F.col("ts")
    day = (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")
    return (with_prior.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
                 F.coalesce(F.max(delay), F.lit(0)).cast("long").alias("max_delay_seconds")))


def late_lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_lines_by_day_of(read_table(spark, data_dir, "access_lines", spread_by="line_id"))


LATE_LINES_BY_DAY_SQL = f"""
WITH k AS (SELECT line_id, ts FROM ({SQL_PARSED_LINES}) WHERE ip IS NOT NULL AND ts IS NOT NULL),
     m AS (SELECT ts, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND 1 PRECEDING) AS prior FROM k)
SELECT CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS day, count(*) AS lines,
       CAST(sum(CASE WHEN prior > ts THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(coalesce(max(CASE WHEN prior > ts THEN date_diff('second', ts, prior) END), 0)
            AS BIGINT) AS max_delay_seconds
FROM m GROUP BY 1
"""


def sessionize_access_lines(spark: SparkSession, data_dir: str, gap_seconds: int = 1800
                            ) -> DataFrame:
    """Per client, visits separated by more than ``gap_seconds`` of inactivity; identical lines
    count once."""
    lines = read_table(spark, data_dir, "access_lines", spread_by="line_id").dropDuplicates(["line"])
    return sessionize(timed_lines(lines), "ip", "ts", gap_seconds)


SESSIONIZE_ACCESS_LINES_SQL = f"""
WITH k AS (SELECT DISTINCT line, ip, ts FROM ({SQL_PARSED_LINES}) WHERE ip IS NOT NULL AND ts IS NOT NULL),
     g AS (SELECT ip, ts, CASE WHEN date_diff('second', lag(ts) OVER (PARTITION BY ip ORDER BY ts), ts)
                                    <= 1800 THEN 0 ELSE 1 END AS new FROM k),
     s AS (SELECT ip, ts, sum(new) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
           FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits FROM s
GROUP BY ip, sid
"""


def peak_request_rates(spark: SparkSession, data_dir: str, window_seconds: int = 600) -> DataFrame:
    """Every client's busiest ten minutes, which may start at any second: crawlers stand out, and
    rate limits can be set above what people need. Identical lines count once."""
    lines = read_table(spark, data_dir, "access_lines", spread_by="line_id").dropDuplicates(["line"])
    return peak_rates(timed_lines(lines), "ip", "ts", window_seconds)


PEAK_REQUEST_RATES_SQL = f"""
WITH k AS (SELECT DISTINCT line, ip, ts FROM ({SQL_PARSED_LINES}) WHERE ip IS NOT NULL AND ts IS NOT NULL),
     w AS (SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW
                                         AND INTERVAL 599 SECONDS FOLLOWING) AS n FROM k)
SELECT ip, max(n) AS peak, arg_max(ts, (n, -epoch(ts))) AS peak_start, count(*) AS hits
FROM w GROUP BY ip
"""


def host_transitions_of(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often visitors go from one host to the next within a visit, and in how many visits.
    Identical lines count once; requests without a host are passed over."""
    parsed = parse_log_lines(lines.dropDuplicates(["line"]), keep=(), with_time=True)
    requests = (parsed.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
                .select("ip", "ts", "http_", url_host(F.col("http_")).alias("host")))
    return session_transitions(requests, "ip", "ts", "host", "http_", gap_seconds).toDF(
        "from_host", "to_host", "transitions", "sessions")


def host_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_transitions_of(read_table(spark, data_dir, "access_lines", spread_by="line_id"))


HOST_TRANSITIONS_SQL = f"""
WITH k AS (SELECT DISTINCT line, ip, ts, http_ FROM ({SQL_PARSED_LINES})
           WHERE ip IS NOT NULL AND ts IS NOT NULL),
     g AS (SELECT ip, ts, http_, CASE WHEN date_diff('second', lag(ts) OVER (PARTITION BY ip ORDER BY
                  ts, http_), ts) <= 1800 THEN 0 ELSE 1 END AS new FROM k),
     s AS (SELECT ip, ts, http_, sum(new) OVER (PARTITION BY ip ORDER BY ts, http_
                                                ROWS UNBOUNDED PRECEDING) AS sid FROM g),
     h AS (SELECT ip, sid, ts, http_,
                  translate(regexp_extract(http_, '(?s)^.*?://([^/?#:]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM s),
     t AS (SELECT ip, sid, host, lead(host) OVER (PARTITION BY ip, sid ORDER BY ts, http_) AS next
           FROM h WHERE host <> '')
SELECT host AS from_host, next AS to_host, count(*) AS transitions,
       count(DISTINCT ip || ' ' || CAST(sid AS VARCHAR)) AS sessions
FROM t WHERE next IS NOT NULL GROUP BY 1, 2
"""


def build_log_warehouse(spark: SparkSession, paths: dict[str, str], out: str,
                        preview: int = 10) -> dict[str, DataFrame]:
    """Build the warehouse from raw text files: ``paths`` names the text files (or folders) of
    ``logs``, ``visitors``, ``ip_regions`` and ``subnets``. Each becomes a table in a folder of its
    name under ``out``. Logs are partitioned by day, and only the days present are replaced; the
    others are replaced as a whole. All are exposed as named views, and ``preview`` rows of each
    are logged. Returns the stored tables."""
    write_partitioned(read_access_logs(spark, paths["logs"]).select(*LOG_COLUMNS), f"{out}/logs")
    tables = {"logs": read_partitioned(spark, f"{out}/logs", SCHEMAS["weblog"]).select(*LOG_COLUMNS)}
    for name, read in (("visitors", read_users), ("ip_regions", read_ip_regions),
                       ("subnets", read_subnets)):
        write_version(read(spark, paths[name]), f"{out}/{name}")
        tables[name] = read_version(spark, f"{out}/{name}", SCHEMAS[name])
    names = register_tables(spark, tables)
    if preview:
        preview_tables(spark, names, preview)
    return tables


def warehouse_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """What the tables of ``build_log_warehouse`` hold: rows, rows of lines that could not be read
    (unparsed) and distinct ips, for each table and, for logs, each day."""
    parts = [df.groupBy(F.lit(name).alias("table_name"),
                        (F.col("date_") if name == "logs" else F.lit(None).cast("int")).alias("date_"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ip").isNull()).alias("unparsed"),
                  F.countDistinct("ip").alias("ips")) for name, df in tables.items()]
    return reduce(DataFrame.union, parts)


def hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per clock hour of request time, over every parsed line
    with a client and a valid time (repeats counted): the batch form of the hourly stream."""
    timed = timed_lines(read_table(spark, data_dir, "access_lines", spread_by="line_id"))
    hour = utc_instant_as_ntz(ntz_hour_as_utc_instant(F.col("ts")))
    return timed.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("ip").alias("ips"))


HOURLY_HITS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, count(*) AS hits, count(DISTINCT ip) AS ips
FROM ({SQL_PARSED_LINES}) WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""


def sessions_per_day(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per day of session start: sessions, mean and longest session length in seconds, and
    mean requests per session, over the sessions of ``sessionize_access_lines``."""
    sessions = sessionize_access_lines(spark, data_dir, gap_seconds)
    start, end = F.col("session_start"), F.col("session_end")
    length = ntz_seconds(end) - ntz_seconds(start)
    day = (F.year(start) * 10000 + F.month(start) * 100 + F.dayofmonth(start)).cast("int")
    return sessions.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(length).alias("mean_seconds"),
        F.max(length).cast("long").alias("longest_seconds"),
        F.avg("hits").alias("mean_hits"))


SESSIONS_PER_DAY_SQL = f"""
WITH s AS ({SESSIONIZE_ACCESS_LINES_SQL})
SELECT CAST(strftime(session_start, '%Y%m%d') AS INTEGER) AS day, count(*) AS sessions,
       avg(date_diff('second', session_start, session_end)) AS mean_seconds,
       CAST(max(date_diff('second', session_start, session_end)) AS BIGINT) AS longest_seconds,
       avg(hits) AS mean_hits
FROM s GROUP BY 1
"""
