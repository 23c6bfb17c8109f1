"""Schema-on-read text sources: line files, regex tables and the corpus and edge formats.

Each reader takes raw text and returns typed columns with an explicit schema. A regex table turns
capture group n into column n; a line that does not match the whole pattern gives all-NULL
columns, and a value that does not fit its type gives NULL for that column alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.projection import project_once
from ..functions.text import WS, strip_ws

IP = "([0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3})"
_NAME = "[A-Za-z0-9_]+"
# A browser is a name, then optionally a slash and a version such as 5, 12.1 or .4.
BROWSER = f"({_NAME}/?[0-9]{{0,2}}[.]?[0-9]?)"
USER_PATTERN = f"(?s)^{IP}{WS}+{BROWSER}{WS}+({_NAME}){WS}+(.*)\\z"
PAIR_PATTERN = f"(?s)^{IP}{WS}+(.*)\\z"

USER_SCHEMA = "ip STRING, browser STRING, sex STRING, age INT"
PAIR_SCHEMAS = {"region": "ip STRING, region STRING", "mask": "ip STRING, mask STRING"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.schema("value STRING").text(path)


def whole_number(text: Column, kind: str | T.DataType) -> Column:
    """An optional sign and ASCII digits as a number; NULL for other text or a value too large."""
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast(kind))


def regex_columns(line: Column, pattern: str, schema: str | T.StructType) -> list[Column]:
    """Typed columns from capture groups; all NULL unless the whole line matches."""
    struct = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    ok = line.rlike(pattern)
    cols = []
    for i, field in enumerate(struct.fields, start=1):
        raw = F.regexp_extract(line, pattern, i)
        value = raw
        if isinstance(field.dataType, T.IntegralType):
            value = whole_number(raw, field.dataType)
        elif not isinstance(field.dataType, T.StringType):
            value = raw.try_cast(field.dataType)
        cols.append(F.when(ok, value).alias(field.name))
    return cols


def regex_table(lines: DataFrame, pattern: str, schema: str | T.StructType,
                line_col: str = "value") -> DataFrame:
    return lines.select(*regex_columns(F.col(line_col), pattern, schema))


def read_regex_table(spark: SparkSession, path: str, pattern: str,
                     schema: str | T.StructType) -> DataFrame:
    """Scan text files, turning the pattern's groups into typed columns."""
    return regex_table(read_lines(spark, path), pattern, schema)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Visitor profiles: ip, browser (name with optional version), sex, age."""
    return read_regex_table(spark, path, USER_PATTERN, USER_SCHEMA)


def read_ip_regions(spark: SparkSession, path: str) -> DataFrame:
    """IP and region; the region is the rest of the line and may contain spaces."""
    return read_regex_table(spark, path, PAIR_PATTERN, PAIR_SCHEMAS["region"])


def read_subnets(spark: SparkSession, path: str) -> DataFrame:
    """Network address and mask."""
    return read_regex_table(spark, path, PAIR_PATTERN, PAIR_SCHEMAS["mask"])


def split_article_lines(lines: DataFrame, line_col: str = "line",
                        keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Corpus lines 'id<TAB>text' to (article_id, text). The line is stripped of outer
    whitespace and must then have exactly two tab-separated fields; otherwise it is dropped."""
    fields = F.split(strip_ws(F.col(line_col)), "\t", -1)
    return (project_once(lines, list(keep), {"_f": fields})
            .where(F.size("_f") == 2)
            .select(*keep, F.col("_f")[0].alias("article_id"), F.col("_f")[1].alias("text")))


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Scan corpus text files into (article_id, text)."""
    return split_article_lines(read_lines(spark, path), line_col="value", keep=())


def edge_columns(line: Column) -> dict[str, Column]:
    """The first two tab-separated fields as account ids, without the whitespace around them; NULL
    where a field is missing or is no 64-bit whole number."""
    fields = F.split(line, "\t", -1)
    return {name: whole_number(strip_ws(F.get(fields, F.lit(i))), "bigint")
            for i, name in enumerate(["user_id", "follower_id"])}


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated 'user<TAB>follower' lines; a line is the edge follower -> user. A bad
    integer fails the job (ANSI cast); extra fields are ignored."""
    parts = F.split(F.col("value"), "\t")
    return read_lines(spark, path).select(parts[0].cast("long").alias("user_id"),
                                          parts[1].cast("long").alias("follower_id"))
