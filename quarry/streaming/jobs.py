"""Streaming ingest and running counts over arriving access lines, corpus lines and edges.

Each ``*_stream`` function turns a streaming DataFrame into the stream to run; each job with the
signature ``(spark, data_dir, work=None)`` reads a stored table as an unbounded file source, runs
its query until the available input is consumed, and returns the current result. Passing the
same ``work`` folder again resumes from the recorded progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import bigram_text
from ..functions.text import adjacent_pairs, alpha_tokens, letter_words
from ..functions.time import ntz_as_utc_instant, utc_instant_as_ntz
from ..operators.enrich import region_rows_per_ip, visitor_rows_per_ip
from ..plans.access import SQL_PARSED_LINES
from ..session import output_dir
from ..sources.access_logs import parse_log_lines
from ..sources.tables import SCHEMAS, read_table
from ..sources.text import split_article_lines
from .sinks import read_latest, run_append, run_updates

# Lookup sides up to this many rows are broadcast to every micro-batch; larger ones are joined
# by key (adaptive execution does not re-plan streaming batches).
BROADCAST_LOOKUP_ROWS = 2_000_000


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 files_per_batch: int | None = None, source: str | None = None,
                 spread_by: str | None = None) -> DataFrame:
    """An unbounded parquet file source with the declared schema of ``table``: either the
    folder ``source``, whose files all hold rows of the table, or the file ``<table>.parquet``
    of ``data_dir``. New files are picked up as they arrive, ``files_per_batch`` at a time.

    With ``spread_by``, each micro-batch is hash-distributed over all cores before CPU-heavy
    parsing or tokenizing; a batch of few large files would otherwise be read by few tasks."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source is None:
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    stream = reader.parquet(source or data_dir)
    if spread_by:
        stream = stream.repartition(spark.sparkContext.defaultParallelism, spread_by)
    return stream


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return work or output_dir(spark, job)


# --- stream definitions ------------------------------------------------------------------------

def parsed_stream(lines: DataFrame) -> DataFrame:
    """Typed log rows with their line id; unmatched lines keep only the id."""
    return parse_log_lines(lines)


def daily_hits_stream(lines: DataFrame) -> DataFrame:
    """Running requests (rows with an ip) per day; a late line counts in its own day."""
    return parse_log_lines(lines).groupBy("date_").agg(F.count("ip").alias("cnt"))


def _lookup(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_LOOKUP_ROWS else df


def region_visits_stream(lines: DataFrame, regions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Running male and female visits per region: each parsed line joined to the static
    lookups collapsed per ip (region rows and visitor rows by sex)."""
    rows = parse_log_lines(lines, keep=()).where(F.col("ip").isNotNull()).select("ip")
    joined = (rows.join(_lookup(region_rows_per_ip(regions)), "ip")
              .join(_lookup(visitor_rows_per_ip(visitors)), "ip"))
    return joined.groupBy("region").agg(
        F.sum(F.col("region_rows") * F.col("male_rows")).cast("long").alias("men"),
        F.sum(F.col("region_rows") * F.col("female_rows")).cast("long").alias("women"))


def hourly_client_stream(lines: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Running requests per (clock hour, client) in event time.

    The watermark is the latest request time seen minus ``lateness``. An hour stays open until the
    watermark has passed its end, so every line that is at most ``lateness`` late counts. Times
    are read as UTC instants, so hours follow the log's clock."""
    parsed = parse_log_lines(lines, keep=(), with_time=True)
    requests = (parsed.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
                .select("ip", ntz_as_utc_instant(F.col("ts")).alias("time")))
    return (requests.withWatermark("time", lateness)
            .groupBy(F.window("time", "1 hour").alias("hour"), "ip")
            .agg(F.count(F.lit(1)).alias("hits"))
            .select(utc_instant_as_ntz(F.col("hour.start")).alias("window_start"), "ip", "hits"))


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running occurrences of every word (ASCII letter runs, lower-cased)."""
    arts = split_article_lines(lines)
    return (arts.select(F.explode(letter_words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def anchored_bigrams_stream(lines: DataFrame, anchor: str = "narodnaya") -> DataFrame:
    """Running counts of pairs starting with ``anchor`` (letters-only tokens)."""
    tokens = split_article_lines(lines).select(alpha_tokens(F.col("text")).alias("t"))
    pairs = F.filter(adjacent_pairs(F.col("t")), lambda p: (p["w1"] == anchor) & (p["w2"] != ""))
    return (tokens.select(F.explode(pairs).alias("p"))
            .select(bigram_text(F.col("p.w1"), F.col("p.w2")).alias("bigram"))
            .groupBy("bigram").agg(F.count(F.lit(1)).alias("cnt")))


def follow_edges_stream(follows: DataFrame) -> DataFrame:
    """Each distinct non-loop follow edge once; the seen edges are the stream's state."""
    return (follows.where(F.col("user_id") != F.col("follower_id"))
            .dropDuplicates(["user_id", "follower_id"]))


# --- jobs --------------------------------------------------------------------------------------

def streaming_load_access_logs(spark: SparkSession, data_dir: str, work: str | None = None,
                               files_per_batch: int | None = None, source: str | None = None
                               ) -> DataFrame:
    """Continuously parse arriving access lines into a date_-partitioned table. The file sink
    records which batches it committed, so a restart neither loses nor repeats a line."""
    work = _work(spark, "stream_logs", work)
    lines = table_stream(spark, data_dir, "access_lines", files_per_batch, source, "line_id")
    run_append(parsed_stream(lines), f"{work}/table", f"{work}/checkpoint", ["date_"])
    schema = "line_id BIGINT, ip STRING, http_ STRING, size_ INT, code INT, client_app STRING, date_ INT"
    return (spark.read.schema(schema).parquet(f"{work}/table")
            .select("line_id", "ip", "date_", "http_", "size_", "code", "client_app"))


def streaming_daily_hits(spark: SparkSession, data_dir: str, work: str | None = None,
                         files_per_batch: int | None = None, source: str | None = None
                               ) -> DataFrame:
    """Running requests per day over the access-line stream."""
    work = _work(spark, "stream_daily_hits", work)
    lines = table_stream(spark, data_dir, "access_lines", files_per_batch, source, "line_id")
    run_updates(daily_hits_stream(lines), f"{work}/sink", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/sink", "date_ INT, cnt BIGINT", ["date_"])


def streaming_region_visits(spark: SparkSession, data_dir: str, work: str | None = None,
                            files_per_batch: int | None = None, source: str | None = None
                               ) -> DataFrame:
    """Running male and female visits per region over the access-line stream."""
    work = _work(spark, "stream_region_visits", work)
    lines = table_stream(spark, data_dir, "access_lines", files_per_batch, source, "line_id")
    counts = region_visits_stream(lines, read_table(spark, data_dir, "ip_regions"),
                                  read_table(spark, data_dir, "visitors"))
    run_updates(counts, f"{work}/sink", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/sink", "region STRING, men BIGINT, women BIGINT",
                       ["region"])


def streaming_hourly_hits(spark: SparkSession, data_dir: str, work: str | None = None,
                          files_per_batch: int | None = None, source: str | None = None,
                          lateness: str = "4 days"
                          ) -> DataFrame:
    """Requests and distinct clients per event-time hour, allowing ``lateness``."""
    work = _work(spark, "stream_hourly_hits", work)
    lines = table_stream(spark, data_dir, "access_lines", files_per_batch, source, "line_id")
    run_updates(hourly_client_stream(lines, lateness), f"{work}/sink", f"{work}/checkpoint")
    per_client = read_latest(spark, f"{work}/sink",
                             "window_start TIMESTAMP_NTZ, ip STRING, hits BIGINT",
                             ["window_start", "ip"])
    return per_client.groupBy("window_start").agg(F.sum("hits").cast("long").alias("hits"),
                                                  F.count(F.lit(1)).alias("ips"))


def streaming_word_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                          files_per_batch: int | None = None, source: str | None = None
                               ) -> DataFrame:
    """Running word frequencies over the corpus-line stream."""
    work = _work(spark, "stream_word_counts", work)
    lines = table_stream(spark, data_dir, "article_lines", files_per_batch, source, "line_id")
    run_updates(word_counts_stream(lines), f"{work}/sink", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/sink", "word STRING, cnt BIGINT", ["word"])


def streaming_anchored_bigrams(spark: SparkSession, data_dir: str, work: str | None = None,
                               files_per_batch: int | None = None, source: str | None = None,
                               anchor: str = "narodnaya"
                               ) -> DataFrame:
    """Running counts of pairs starting with ``anchor`` over the corpus-line stream."""
    work = _work(spark, "stream_anchored_bigrams", work)
    lines = table_stream(spark, data_dir, "article_lines", files_per_batch, source, "line_id")
    run_updates(anchored_bigrams_stream(lines, anchor), f"{work}/sink", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/sink", "bigram STRING, cnt BIGINT", ["bigram"])


def streaming_follower_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                              files_per_batch: int | None = None, source: str | None = None
                               ) -> DataFrame:
    """Running distinct-follower counts: the stream appends each new distinct edge once (its
    state is the set of edges seen), and the counts are read from the appended edges."""
    work = _work(spark, "stream_follower_counts", work)
    edges = table_stream(spark, data_dir, "follows", files_per_batch, source)
    run_append(follow_edges_stream(edges), f"{work}/edges", f"{work}/checkpoint")
    seen = spark.read.schema(SCHEMAS["follows"]).parquet(f"{work}/edges")
    return (seen.groupBy(F.col("user_id").alias("vertex"))
            .agg(F.count(F.lit(1)).alias("followers")))


# --- reference SQL: the final result of each stream equals a batch query -----------------------

STREAMING_DAILY_HITS_SQL = f"""
SELECT date_, count(ip) AS cnt FROM ({SQL_PARSED_LINES}) GROUP BY date_
"""

STREAMING_REGION_VISITS_SQL = f"""
SELECT r.region,
       CAST(sum(CASE WHEN v.sex = 'male' THEN 1 ELSE 0 END) AS BIGINT) AS men,
       CAST(sum(CASE WHEN v.sex = 'female' THEN 1 ELSE 0 END) AS BIGINT) AS women
FROM ({SQL_PARSED_LINES}) l JOIN ip_regions r ON l.ip = r.ip JOIN visitors v ON l.ip = v.ip
GROUP BY r.region
"""

STREAMING_HOURLY_HITS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, count(*) AS hits, count(DISTINCT ip) AS ips
FROM ({SQL_PARSED_LINES}) WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

STREAMING_FOLLOWER_COUNTS_SQL = """
SELECT user_id AS vertex, count(DISTINCT follower_id) AS followers FROM follows
WHERE user_id <> follower_id GROUP BY user_id
"""
