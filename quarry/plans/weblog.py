"""Reports over the stored day-partitioned log table (``weblog``) and its lookups.

The regional reports count joined rows (visits), where a repeated lookup row multiplies a log
row. They collapse each table per IP before joining (see ``operators.enrich``), which gives the
same counts as the row-level join while keeping the hottest client to a single row per shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import delimited_line
from ..functions.projection import project_once
from ..functions.text import strip_ws, url_host
from ..operators.enrich import (enrich_logs_left, log_hits_per_ip, region_rows_per_ip,
                                sex_visits, visitor_rows_per_ip)
from ..operators.overlap import related_groups
from ..operators.ranking import sample_rows, top_k, top_n_per_group
from ..operators.sampling import sample_per_group
from ..operators.subnets import hits_per_network, longest_prefix_match
from ..session import output_dir
from ..sources.tables import LOG_COLUMNS, read_table
from ..sources.warehouse import write_delimited


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --- requests per day ------------------------------------------------------------------------

def daily_hits_of(weblog: DataFrame) -> DataFrame:
    """Requests per day (rows with an ip), busiest first; a NULL day is a day of its own."""
    return (weblog.groupBy("date_").agg(F.count("ip").alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc_nulls_last("date_")))


def daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_hits_of(*_tables(spark, data_dir, "weblog"))


DAILY_HITS_SQL = """
SELECT date_, count(ip) AS cnt FROM weblog GROUP BY date_ ORDER BY cnt DESC, date_ ASC NULLS LAST
"""


def hits_by_day_and_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (day, status code); NULL day or code are groups of their own."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    return weblog.groupBy("date_", "code").agg(F.count(F.lit(1)).alias("hits"))


HITS_BY_DAY_AND_CODE_SQL = """
SELECT date_, code, count(*) AS hits FROM weblog GROUP BY date_, code
"""


def distinct_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct client IPs per day."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    return (weblog.where(F.col("date_").isNotNull()).groupBy("date_")
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("ip").alias("ips")))


DISTINCT_IPS_PER_DAY_SQL = """
SELECT date_, count(*) AS hits, count(DISTINCT ip) AS ips FROM weblog
WHERE date_ IS NOT NULL GROUP BY date_
"""


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's requests with a status code of 400 or more."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    return (weblog.where(F.col("date_").isNotNull()).groupBy("date_")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.sum(F.when(F.col("code") >= 400, 1).otherwise(0)).cast("long").alias("errors"))
            .withColumn("error_share", F.col("errors") / F.col("hits")))


ERROR_RATE_BY_DAY_SQL = """
SELECT date_, count(*) AS hits,
       CAST(sum(CASE WHEN code >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       sum(CASE WHEN code >= 400 THEN 1 ELSE 0 END) / count(*) AS error_share
FROM weblog WHERE date_ IS NOT NULL GROUP BY date_
"""


def new_vs_returning_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: IPs seen for the first time, and IPs already seen on an earlier day.

    Rows are collapsed to distinct (ip, day) pairs first, so each IP has at most one row per
    day before its first day is found."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    pairs = (weblog.where(F.col("ip").isNotNull() & F.col("date_").isNotNull())
             .select("ip", "date_").distinct())
    first = F.min("date_").over(Window.partitionBy("ip"))
    return (pairs.withColumn("_first", first).groupBy("date_")
            .agg(F.sum(F.when(F.col("date_") == F.col("_first"), 1).otherwise(0)).cast("long")
                 .alias("new_ips"),
                 F.sum(F.when(F.col("date_") > F.col("_first"), 1).otherwise(0)).cast("long")
                 .alias("returning_ips")))


NEW_VS_RETURNING_IPS_PER_DAY_SQL = """
WITH pairs AS (SELECT DISTINCT ip, date_ FROM weblog WHERE ip IS NOT NULL AND date_ IS NOT NULL),
     first AS (SELECT ip, min(date_) AS first_day FROM pairs GROUP BY ip)
SELECT p.date_,
       CAST(sum(CASE WHEN p.date_ = f.first_day THEN 1 ELSE 0 END) AS BIGINT) AS new_ips,
       CAST(sum(CASE WHEN p.date_ > f.first_day THEN 1 ELSE 0 END) AS BIGINT) AS returning_ips
FROM pairs p JOIN first f ON p.ip = f.ip GROUP BY p.date_
"""


def weblog_day_range_of(weblog: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Stored rows of days first_day..last_day; on a day-partitioned table the filter prunes
    folders, on a file it is pushed into the scan."""
    return weblog.where(F.col("date_").between(first_day, last_day))


def weblog_day_range(spark: SparkSession, data_dir: str, first_day: int = 20260205,
                     last_day: int = 20260209) -> DataFrame:
    return weblog_day_range_of(*_tables(spark, data_dir, "weblog"), first_day, last_day)


WEBLOG_DAY_RANGE_SQL = """
SELECT ip, http_, size_, code, client_app, date_ FROM weblog
WHERE date_ BETWEEN 20260205 AND 20260209
"""


def dedupe_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored rows; NULL equals NULL, so all-NULL rows collapse into one."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    return weblog.select(*LOG_COLUMNS).distinct()


DEDUPE_WEBLOG_SQL = """
SELECT DISTINCT ip, http_, size_, code, client_app, date_ FROM weblog
"""


def rewrite_urls_of(weblog: DataFrame, old: str = ".ru/", new: str = ".com/",
                    literal: bool = False) -> DataFrame:
    """Replace every non-overlapping occurrence of ``old`` in the URL, literally and
    case-sensitively, left to right; other columns are untouched.

    ``literal=True`` reproduces the original row script word for word instead: each row is
    written as tab-separated text (NULL as \\N), split at every run of whitespace, the
    replacement is applied to the second word (the day, so no URL changes), and the first six
    words are read back as strings; an agent keeps only its first word."""
    if not literal:
        return weblog.withColumn("http_", F.replace(F.col("http_"), F.lit(old), F.lit(new))
                                 ).select(*LOG_COLUMNS)
    order = ["ip", "date_", "http_", "size_", "code", "client_app"]
    line = strip_ws(delimited_line([F.col(c) for c in order]))
    words = weblog.select(F.split(line, "[ \t\n\x0B\f\r]+").alias("_w"))

    def word(i: int):
        w = F.when(F.size("_w") > i, F.col("_w")[i])
        w = F.replace(w, F.lit(old), F.lit(new)) if i == 1 else w
        return F.when(w != "\\N", w).alias(order[i])
    return words.select(*[word(i) for i in range(6)]).select(*LOG_COLUMNS)


def rewrite_log_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return rewrite_urls_of(*_tables(spark, data_dir, "weblog"))


REWRITE_LOG_URLS_SQL = """
SELECT ip, replace(http_, '.ru/', '.com/') AS http_, size_, code, client_app, date_ FROM weblog
"""


def weblog_text_lines(weblog: DataFrame) -> DataFrame:
    """One tab-separated line per row: NULL as \\N, integers in decimal, strings as stored."""
    return weblog.select(delimited_line([F.col(c) for c in LOG_COLUMNS]).alias("value"))


def export_weblog_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the stored table as tab-separated text, replacing the target folder."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    write_delimited(weblog.select(*LOG_COLUMNS), out or output_dir(spark, "weblog_text"))
    return weblog_text_lines(weblog)


EXPORT_WEBLOG_TEXT_SQL = """
SELECT concat_ws(chr(9), coalesce(ip, '\\N'), coalesce(http_, '\\N'),
                 coalesce(CAST(size_ AS VARCHAR), '\\N'), coalesce(CAST(code AS VARCHAR), '\\N'),
                 coalesce(client_app, '\\N'), coalesce(CAST(date_ AS VARCHAR), '\\N')) AS value
FROM weblog
"""


# --- clients and URLs --------------------------------------------------------------------------

def _requests_with_ip(weblog: DataFrame) -> int:
    """Number of stored rows with an ip: one scalar, computed by one aggregation."""
    return weblog.where(F.col("ip").isNotNull()).count()


def top_ips(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k busiest client IPs, ranked, with their share of all requests that have an IP."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    hits = log_hits_per_ip(weblog)
    total = _requests_with_ip(weblog)
    best = top_k(hits, [F.desc("hits"), F.asc("ip")], k, "rank")
    return best.select(F.col("rank").cast("int"), "ip", "hits",
                       (F.col("hits") / F.lit(total)).alias("share"))


TOP_IPS_SQL = """
WITH h AS (SELECT ip, count(*) AS hits FROM weblog WHERE ip IS NOT NULL GROUP BY ip),
     n AS (SELECT sum(hits) AS n FROM h)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, hits,
       hits / n AS share
FROM h, n ORDER BY hits DESC, ip LIMIT 20
"""


def top_urls_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most requested URLs of each day, ranked by hits then URL."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    counts = (weblog.where(F.col("date_").isNotNull() & F.col("http_").isNotNull())
              .groupBy("date_", "http_").agg(F.count(F.lit(1)).alias("hits")))
    ranked = top_n_per_group(counts, ["date_"], [F.desc("hits"), F.asc("http_")], k)
    return ranked.select("date_", F.col("rank").cast("int"), "http_", "hits")


TOP_URLS_PER_DAY_SQL = """
WITH c AS (SELECT date_, http_, count(*) AS hits FROM weblog
           WHERE date_ IS NOT NULL AND http_ IS NOT NULL GROUP BY date_, http_),
     r AS (SELECT date_, CAST(row_number() OVER (PARTITION BY date_ ORDER BY hits DESC, http_)
                              AS INTEGER) AS rank, http_, hits FROM c)
SELECT * FROM r WHERE rank <= 10
"""

def url_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per URL host (between the first '://' and the next '/', '?', '#' or
    ':'), hosts compared case-insensitively."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    hosts = project_once(weblog.where(F.col("http_").contains("://")), ["size_"],
                         {"host": url_host(F.col("http_"))})
    return (hosts.where(F.col("host") != "")
            .groupBy("host").agg(F.count(F.lit(1)).alias("hits"),
                                 F.sum("size_").cast("long").alias("bytes")))


URL_HOST_TRAFFIC_SQL = """
WITH h AS (SELECT translate(regexp_extract(http_, '(?s)^.*?://([^/?#:]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                  size_ FROM weblog WHERE contains(http_, '://'))
SELECT host, count(*) AS hits, CAST(sum(size_) AS BIGINT) AS bytes FROM h
WHERE host <> '' GROUP BY host
"""


def related_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each site the ``k`` others whose visitors overlap most with its own."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    visits = project_once(weblog.where(F.col("http_").contains("://")), ["ip"],
                          {"host": url_host(F.col("http_"))}).where(F.col("host") != "")
    return related_groups(visits, "host", "ip", k)


RELATED_HOSTS_SQL = """
WITH h AS (SELECT DISTINCT translate(regexp_extract(http_, '(?s)^.*?://([^/?#:]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, ip
           FROM weblog WHERE contains(http_, '://') AND ip IS NOT NULL),
     v AS (SELECT * FROM h WHERE host <> ''),
     n AS (SELECT host, count(*) AS n FROM v GROUP BY host),
     p AS (SELECT a.host, b.host AS related, count(*) AS shared FROM v a JOIN v b
           ON a.ip = b.ip AND a.host <> b.host GROUP BY ALL),
     o AS (SELECT p.*, shared / (x.n + y.n - shared) AS overlap FROM p JOIN n x ON p.host = x.host
           JOIN n y ON p.related = y.host),
     r AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY overlap DESC, related)
                             AS INTEGER) AS rank, related, shared, overlap FROM o)
SELECT * FROM r WHERE rank <= 10
"""


def approx_distinct_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client IPs per day (HyperLogLog++, 1% standard error)."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    return (weblog.where(F.col("date_").isNotNull()).groupBy("date_")
            .agg(F.approx_count_distinct("ip", 0.01).cast("long").alias("ips_estimate")))


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of response size per day; each is one of the
    day's values, with a rank error below 1/10000 of the day's count."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    q = F.percentile_approx("size_", [0.5, 0.95], 10000)
    return (weblog.where(F.col("date_").isNotNull() & F.col("size_").isNotNull())
            .groupBy("date_").agg(q.alias("_q"))
            .select("date_", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95")))


def approx_top_ips(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Client IPs with at least ``support`` of all requests that have an IP.

    The per-IP counts come from a partial (map-side) aggregation, so each task ships at most
    one row per IP it saw and a hot IP is never concentrated; the counts are exact, which is
    within any stated error."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    threshold = support * _requests_with_ip(weblog)
    return (log_hits_per_ip(weblog).where(F.col("hits") >= F.lit(threshold))
            .select("ip", F.col("hits").alias("hits_estimate")))


def sample_weblog_per_day(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 7
                          ) -> DataFrame:
    """A seeded uniform sample of min(n, day rows) stored rows per day."""
    (weblog,) = _tables(spark, data_dir, "weblog")
    return sample_per_group(weblog.select(*LOG_COLUMNS), "date_", n, seed)


# --- regional reports --------------------------------------------------------------------------

def region_visits_by_sex_of(weblog: DataFrame, regions: DataFrame, visitors: DataFrame,
                            by_day: bool = False) -> DataFrame:
    """Male and female visits per region (and day): joined rows whose sex is exactly 'male'
    or 'female'. A region with only other values still appears, with zeros."""
    keys = ("date_",) if by_day else ()
    weight = F.col("hits") * F.col("region_rows")
    joined = (log_hits_per_ip(weblog, keys).join(region_rows_per_ip(regions), "ip")
              .join(visitor_rows_per_ip(visitors), "ip"))
    return joined.groupBy("region", *keys).agg(
        F.sum(weight * F.col("male_rows")).cast("long").alias("men"),
        F.sum(weight * F.col("female_rows")).cast("long").alias("women"))


def region_visits_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_visits_by_sex_of(*_tables(spark, data_dir, "weblog", "ip_regions", "visitors"))


REGION_VISITS_BY_SEX_SQL = """
SELECT r.region,
       CAST(sum(CASE WHEN v.sex = 'male' THEN 1 ELSE 0 END) AS BIGINT) AS men,
       CAST(sum(CASE WHEN v.sex = 'female' THEN 1 ELSE 0 END) AS BIGINT) AS women
FROM weblog l JOIN ip_regions r ON l.ip = r.ip JOIN visitors v ON l.ip = v.ip
GROUP BY r.region
"""


def region_visits_by_sex_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_visits_by_sex_of(*_tables(spark, data_dir, "weblog", "ip_regions", "visitors"),
                                   by_day=True).select("region", "date_", "men", "women")


REGION_VISITS_BY_SEX_AND_DAY_SQL = """
SELECT r.region, l.date_,
       CAST(sum(CASE WHEN v.sex = 'male' THEN 1 ELSE 0 END) AS BIGINT) AS men,
       CAST(sum(CASE WHEN v.sex = 'female' THEN 1 ELSE 0 END) AS BIGINT) AS women
FROM weblog l JOIN ip_regions r ON l.ip = r.ip JOIN visitors v ON l.ip = v.ip
GROUP BY r.region, l.date_
"""


def region_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's visits (joined rows, as in the regional report) per day, and its share of
    that day's joined visits; NULL region and NULL day are groups of their own. The day total
    is a window over the day's regions, one row per region, never over log rows."""
    weblog_, regions, visitors = _tables(spark, data_dir, "weblog", "ip_regions", "visitors")
    joined = (log_hits_per_ip(weblog_, ("date_",)).join(region_rows_per_ip(regions), "ip")
              .join(visitor_rows_per_ip(visitors), "ip"))
    visits = joined.groupBy("region", "date_").agg(
        F.sum(F.col("hits") * F.col("region_rows") * F.col("profile_rows")).cast("long")
        .alias("visits"))
    day_total = F.sum("visits").over(Window.partitionBy("date_"))
    return visits.withColumn("share", F.col("visits") / day_total)


REGION_SHARE_BY_DAY_SQL = """
WITH v AS (SELECT r.region, l.date_, count(*) AS visits
           FROM weblog l JOIN ip_regions r ON l.ip = r.ip JOIN visitors p ON l.ip = p.ip
           GROUP BY r.region, l.date_)
SELECT region, date_, visits, visits / sum(visits) OVER (PARTITION BY date_) AS share FROM v
"""


def region_visitors_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct male and female visitors (IPs) per region, as opposed to visits."""
    weblog, regions, visitors = _tables(spark, data_dir, "weblog", "ip_regions", "visitors")
    ips = weblog.where(F.col("ip").isNotNull()).select("ip").distinct()
    pairs = regions.where(F.col("ip").isNotNull()).select("ip", "region").distinct()
    joined = ips.join(pairs, "ip").join(visitor_rows_per_ip(visitors), "ip")
    return joined.groupBy("region").agg(
        F.sum(F.when(F.col("male_rows") > 0, 1).otherwise(0)).cast("long").alias("men"),
        F.sum(F.when(F.col("female_rows") > 0, 1).otherwise(0)).cast("long").alias("women"))


REGION_VISITORS_BY_SEX_SQL = """
SELECT r.region,
       count(DISTINCT CASE WHEN v.sex = 'male' THEN l.ip END) AS men,
       count(DISTINCT CASE WHEN v.sex = 'female' THEN l.ip END) AS women
FROM weblog l JOIN ip_regions r ON l.ip = r.ip JOIN visitors v ON l.ip = v.ip
GROUP BY r.region
"""


def visits_by_region_and_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per (region, browser) over the same joins as the regional report."""
    weblog, regions, visitors = _tables(spark, data_dir, "weblog", "ip_regions", "visitors")
    browsers = (visitors.where(F.col("ip").isNotNull()).groupBy("ip", "browser")
                .agg(F.count(F.lit(1)).alias("browser_rows")))
    joined = (log_hits_per_ip(weblog).join(region_rows_per_ip(regions), "ip")
              .join(browsers, "ip"))
    return joined.groupBy("region", "browser").agg(
        F.sum(F.col("hits") * F.col("region_rows") * F.col("browser_rows")).cast("long")
        .alias("visits"))


VISITS_BY_REGION_AND_BROWSER_SQL = """
SELECT r.region, v.browser, count(*) AS visits
FROM weblog l JOIN ip_regions r ON l.ip = r.ip JOIN visitors v ON l.ip = v.ip
GROUP BY r.region, v.browser
"""


def bytes_by_region_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows and bytes served per (region, day); bytes is NULL when no size is known."""
    weblog, regions = _tables(spark, data_dir, "weblog", "ip_regions")
    joined = (log_hits_per_ip(weblog, ("date_",), with_bytes=True)
              .join(region_rows_per_ip(regions), "ip"))
    return joined.groupBy("region", "date_").agg(
        F.sum(F.col("hits") * F.col("region_rows")).cast("long").alias("hits"),
        F.sum(F.col("bytes") * F.col("region_rows")).cast("long").alias("bytes"))


BYTES_BY_REGION_AND_DAY_SQL = """
SELECT r.region, l.date_, count(*) AS hits, CAST(sum(l.size_) AS BIGINT) AS bytes
FROM weblog l JOIN ip_regions r ON l.ip = r.ip GROUP BY r.region, l.date_
"""


def sampled_region_visits_of(weblog: DataFrame, regions: DataFrame, visitors: DataFrame,
                             rows: tuple[int, int, int] = (7065, 6092, 6015)) -> DataFrame:
    """The regional report on fixed-size samples taken before joining (the first rows of each
    table in all-column order, NULLs first), with left joins: log rows without a region form
    the NULL-region group. The samples are bounded by ``rows``, so the joins are small."""
    logs = sample_rows(weblog.select(*LOG_COLUMNS), rows[0])
    reg = sample_rows(regions.select("ip", "region"), rows[1])
    vis = sample_rows(visitors.select("ip", "browser", "sex", "age"), rows[2])
    return sex_visits(enrich_logs_left(logs, reg, vis), ["region"])


def sampled_region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_region_visits_of(*_tables(spark, data_dir, "weblog", "ip_regions", "visitors"))


SAMPLED_REGION_VISITS_SQL = """
WITH l AS (SELECT * FROM weblog ORDER BY ip NULLS FIRST, http_ NULLS FIRST, size_ NULLS FIRST,
                  code NULLS FIRST, client_app NULLS FIRST, date_ NULLS FIRST LIMIT 7065),
     r AS (SELECT * FROM ip_regions ORDER BY ip NULLS FIRST, region NULLS FIRST LIMIT 6092),
     v AS (SELECT * FROM visitors ORDER BY ip NULLS FIRST, browser NULLS FIRST, sex NULLS FIRST,
                  age NULLS FIRST LIMIT 6015)
SELECT r.region,
       CAST(sum(CASE WHEN v.sex = 'male' THEN 1 ELSE 0 END) AS BIGINT) AS men,
       CAST(sum(CASE WHEN v.sex = 'female' THEN 1 ELSE 0 END) AS BIGINT) AS women
FROM l LEFT JOIN r ON l.ip = r.ip LEFT JOIN v ON l.ip = v.ip GROUP BY r.region
"""


# --- lookup data quality -----------------------------------------------------------------------

def visitor_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs with two or more distinct (browser, sex, age) profiles, NULL equal to NULL."""
    (visitors,) = _tables(spark, data_dir, "visitors")
    profiles = (visitors.where(F.col("ip").isNotNull())
                .groupBy("ip", "browser", "sex", "age").agg(F.count(F.lit(1)).alias("_n")))
    return (profiles.groupBy("ip").agg(F.sum("_n").cast("long").alias("rows"),
                                       F.count(F.lit(1)).alias("profiles"))
            .where(F.col("profiles") >= 2))


VISITOR_PROFILE_CONFLICTS_SQL = """
WITH p AS (SELECT ip, browser, sex, age, count(*) AS n FROM visitors WHERE ip IS NOT NULL
           GROUP BY ip, browser, sex, age)
SELECT ip, CAST(sum(n) AS BIGINT) AS rows, count(*) AS profiles FROM p GROUP BY ip
HAVING count(*) >= 2
"""


def ip_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs mapped to two or more distinct non-NULL regions (compared exactly)."""
    (regions,) = _tables(spark, data_dir, "ip_regions")
    pairs = (regions.where(F.col("ip").isNotNull()).groupBy("ip", "region")
             .agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy("ip").agg(F.sum("_n").cast("long").alias("rows"),
                                    F.count("region").alias("regions"))
            .where(F.col("regions") >= 2))


IP_REGION_CONFLICTS_SQL = """
SELECT ip, count(*) AS rows, count(DISTINCT region) AS regions FROM ip_regions
WHERE ip IS NOT NULL GROUP BY ip HAVING count(DISTINCT region) >= 2
"""


# --- networks ----------------------------------------------------------------------------------

def hits_per_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows inside each valid listed network (nested networks each count a row)."""
    subnets, weblog = _tables(spark, data_dir, "subnets", "weblog")
    return hits_per_network(weblog, subnets)


def longest_prefix_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid client IP with its most specific containing network and its row count."""
    weblog, subnets = _tables(spark, data_dir, "weblog", "subnets")
    return longest_prefix_match(weblog, subnets)


# Shared DuckDB fragments: 32-bit address of a valid dotted quad, and valid networks.
_SQL_QUAD = "'^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$'"


def _sql_addr(col: str) -> str:
    o = [f"CAST(regexp_extract({col}, {_SQL_QUAD}, {i}) AS BIGINT)" for i in range(1, 5)]
    valid = " AND ".join(f"{x} <= 255" for x in o)
    return (f"CASE WHEN regexp_matches({col}, {_SQL_QUAD}) THEN CASE WHEN {valid} THEN "
            f"{o[0]} * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END END")


_SQL_NETWORKS = f"""
nets0 AS (SELECT {_sql_addr('ip')} AS addr, {_sql_addr('mask')} AS m, mask FROM subnets),
nets1 AS (SELECT addr,
            CASE WHEN m IS NOT NULL AND ((4294967295 - m) & (4294967296 - m)) = 0
                 THEN 32 - bit_count(4294967295 - m)
                 WHEN regexp_matches(mask, '^/[0-9]{{1,2}}$')
                      AND CAST(substr(mask, 2) AS INTEGER) <= 32
                 THEN CAST(substr(mask, 2) AS INTEGER) END AS prefix
          FROM nets0),
nets AS (SELECT DISTINCT addr & (4294967296 - (CAST(1 AS BIGINT) << (32 - prefix))) AS net,
                CAST(prefix AS INTEGER) AS prefix
         FROM nets1 WHERE addr IS NOT NULL AND prefix IS NOT NULL),
ips AS (SELECT ip, {_sql_addr('ip')} AS addr, count(*) AS hits FROM weblog GROUP BY ip)
"""


def _sql_quad_text(col: str) -> str:
    return (f"concat_ws('.', CAST(({col} >> 24) & 255 AS VARCHAR), "
            f"CAST(({col} >> 16) & 255 AS VARCHAR), CAST(({col} >> 8) & 255 AS VARCHAR), "
            f"CAST({col} & 255 AS VARCHAR))")


HITS_PER_SUBNET_SQL = f"""
WITH {_SQL_NETWORKS}
SELECT {_sql_quad_text('n.net')} AS network, n.prefix,
       CAST(coalesce(sum(i.hits), 0) AS BIGINT) AS hits
FROM nets n LEFT JOIN ips i
  ON i.addr IS NOT NULL AND (i.addr & (4294967296 - (CAST(1 AS BIGINT) << (32 - n.prefix)))) = n.net
GROUP BY n.net, n.prefix
"""

LONGEST_PREFIX_SUBNET_SQL = f"""
WITH {_SQL_NETWORKS},
best AS (SELECT i.ip, max(n.prefix) AS prefix FROM ips i JOIN nets n
           ON (i.addr & (4294967296 - (CAST(1 AS BIGINT) << (32 - n.prefix)))) = n.net
         WHERE i.addr IS NOT NULL GROUP BY i.ip)
SELECT i.ip,
       CASE WHEN b.prefix IS NOT NULL THEN {_sql_quad_text(
           "(i.addr & (4294967296 - (CAST(1 AS BIGINT) << (32 - b.prefix))))")} END AS network,
       CAST(b.prefix AS INTEGER) AS prefix, CAST(i.hits AS BIGINT) AS hits
FROM ips i LEFT JOIN best b ON i.ip = b.ip WHERE i.addr IS NOT NULL AND i.ip IS NOT NULL
"""
