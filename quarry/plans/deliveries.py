"""Loading delivered text lines into typed tables: visitor, region and subnet lookups, and the
edges of the follower graph. A line that cannot be read never stops a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import project_once
from ..session import output_dir
from ..sources.tables import SCHEMAS, read_table
from ..sources.text import (PAIR_PATTERN, PAIR_SCHEMAS, USER_PATTERN, USER_SCHEMA, edge_columns,
                            regex_columns)
from ..sources.warehouse import preview_tables, read_version, register_tables, write_version

_FORMATS = {"visitors": (USER_PATTERN, USER_SCHEMA),
            "ip_regions": (PAIR_PATTERN, PAIR_SCHEMAS["region"]),
            "subnets": (PAIR_PATTERN, PAIR_SCHEMAS["mask"])}
_LOOKUP_COLUMNS = ["ip", "browser", "sex", "age", "region", "mask"]


def lookup_rows(lines: DataFrame) -> DataFrame:
    """One typed row per delivered line (line_id, source, line), read in the format of its source.
    Lines that do not match it, and lines of other sources, keep only their id and source."""
    values: dict[str, list] = {name: [] for name in _LOOKUP_COLUMNS}
    for source, (pattern, schema) in _FORMATS.items():
        line = F.when(F.col("source") == source, F.col("line"))
        names = [field.split()[0] for field in schema.split(", ")]
        for name, column in zip(names, regex_columns(line, pattern, schema)):
            values[name].append(column)
    return project_once(lines, ["line_id", "source"],
                        {name: F.coalesce(*found) for name, found in values.items()})


def load_lookup_tables(spark: SparkSession, data_dir: str, preview: int = 10) -> DataFrame:
    """Read the delivered lookup lines into typed rows. Each source also becomes a temporary view
    of its name with its own columns, and ``preview`` rows of each view are logged."""
    rows = lookup_rows(read_table(spark, data_dir, "lookup_lines"))
    names = register_tables(spark, {
        source: rows.where(F.col("source") == source)
                    .select(*[field.split()[0] for field in SCHEMAS[source].split(", ")])
        for source in _FORMATS})
    preview_tables(spark, names, preview)
    return rows


_SQL_WS = r"[ \t\n\x0B\f\r]+"
_SQL_IP = r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})"
_SQL_USER = (rf"(?s)^{_SQL_IP}{_SQL_WS}([A-Za-z0-9_]+/?[0-9]{{0,2}}\.?[0-9]?){_SQL_WS}"
             rf"([A-Za-z0-9_]+){_SQL_WS}(.*)$")
_SQL_PAIR = rf"(?s)^{_SQL_IP}{_SQL_WS}(.*)$"

LOAD_LOOKUP_TABLES_SQL = f"""
WITH m AS (SELECT *, source = 'visitors' AND regexp_matches(line, '{_SQL_USER}') AS is_user,
                  source IN ('ip_regions', 'subnets') AND regexp_matches(line, '{_SQL_PAIR}') AS is_pair
           FROM lookup_lines),
     f AS (SELECT *, regexp_extract(line, '{_SQL_USER}', 4) AS rest,
                  regexp_extract(line, '{_SQL_PAIR}', 2) AS pair FROM m)
SELECT line_id, source,
       CASE WHEN is_user OR is_pair THEN regexp_extract(line, '^{_SQL_IP}', 1) END AS ip,
       CASE WHEN is_user THEN regexp_extract(line, '{_SQL_USER}', 2) END AS browser,
       CASE WHEN is_user THEN regexp_extract(line, '{_SQL_USER}', 3) END AS sex,
       CASE WHEN is_user AND regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS INT) END AS age,
       CASE WHEN is_pair AND source = 'ip_regions' THEN pair END AS region,
       CASE WHEN is_pair AND source = 'subnets' THEN pair END AS mask
FROM f
"""


def merge_visitors(table: str, lines: DataFrame) -> None:
    """Bring the visitor profiles stored at ``table`` up to date with delivered ``lines`` (line_id,
    source, line): all rows of a delivered ip give way to its last line that can be read. Other
    rows stay, those without an ip and repeated ones included. Doing it again changes nothing, and
    a run that stops leaves the table as it was."""
    spark, columns = lines.sparkSession, ["ip", "browser", "sex", "age"]
    stored_rows = read_version(spark, table, SCHEMAS["visitors"])
    newest = (lookup_rows(lines.where("source = 'visitors'")).where("ip IS NOT NULL").groupBy("ip")
              .agg(F.max(F.struct("line_id", *columns[1:])).alias("last"))
              .select("ip", *[f"last.{c}" for c in columns[1:]]))
    write_version(stored_rows.join(newest, "ip", "left_anti").select(columns).union(newest), table)


def refresh_visitors(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Update the visitor table at ``table`` with the delivered lookup lines and return it. Without
    ``table``, a new one is first made from the stored visitors."""
    if table is None:
        table = output_dir(spark, "visitors")
        write_version(read_table(spark, data_dir, "visitors"), table)
    merge_visitors(table, read_table(spark, data_dir, "lookup_lines"))
    return read_version(spark, table, SCHEMAS["visitors"])


REFRESH_VISITORS_SQL = f"""
WITH d AS (SELECT ip, browser, sex, age FROM ({LOAD_LOOKUP_TABLES_SQL})
           WHERE source = 'visitors' AND ip IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ip ORDER BY line_id DESC) = 1)
SELECT ip, browser, sex, age FROM visitors WHERE ip IS NULL OR ip NOT IN (SELECT ip FROM d)
UNION ALL SELECT * FROM d
"""


def load_follow_edges(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Read the delivered follower lines into edges (follower follows user), repeats included.

    One pass writes every line once under ``out``: edges in the folder ``kind=edge``, and lines
    that hold none, unchanged, in ``kind=set_aside``. Returns the edges as written."""
    lines = read_table(spark, data_dir, "follow_lines")
    rows = project_once(lines, ["line_id", "line"], edge_columns(F.col("line")))
    is_edge = F.col("user_id").isNotNull() & F.col("follower_id").isNotNull()
    out = out or output_dir(spark, "follow_edges")
    (rows.select("line_id", *[F.when(is_edge, F.col(c)).alias(c) for c in ("user_id", "follower_id")],
                 F.when(~is_edge, F.col("line")).alias("line"),
                 F.when(is_edge, "edge").otherwise("set_aside").alias("kind"))
     .write.mode("overwrite").partitionBy("kind").parquet(out))
    written = spark.read.schema(
        "line_id BIGINT, user_id BIGINT, follower_id BIGINT, line STRING, kind STRING").parquet(out)
    return written.where("kind = 'edge'").select("line_id", "user_id", "follower_id")


LOAD_FOLLOW_EDGES_SQL = r"""
WITH f AS (SELECT line_id, regexp_extract(string_split(line, chr(9))[1], '^[\s\x0B]*([+-]?[0-9]+)[\s\x0B]*$', 1) AS u,
                  regexp_extract(string_split(line, chr(9))[2], '^[\s\x0B]*([+-]?[0-9]+)[\s\x0B]*$', 1) AS v
           FROM follow_lines)
SELECT line_id, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(v AS BIGINT) AS follower_id FROM f
WHERE TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(v AS BIGINT) IS NOT NULL
"""
