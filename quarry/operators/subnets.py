"""Matching client IPs to listed networks (a range join) with equi-joins only.

An address lies in network/p exactly when ``address & mask(p) == network``. The listed networks
use at most 33 distinct prefix lengths, so every address is expanded once per prefix length that
occurs, and matched on (network, prefix) with an ordinary equi-join: no cross join, no pairwise
comparison, and the expansion factor is bounded by 33 whatever the data size. Addresses are
collapsed to one row per distinct IP before the expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.projection import project_once
from ..functions.ipv4 import long_to_quad, mask_to_prefix, network_of, quad_to_long


def valid_networks(subnets: DataFrame) -> DataFrame:
    """Distinct (network, prefix, net) of subnet rows with a valid address and mask; ``net`` is
    the network as a 32-bit value, with the host bits cleared."""
    parsed = subnets.select(quad_to_long(F.col("ip")).alias("_addr"),
                            mask_to_prefix(F.col("mask")).alias("prefix"))
    return (parsed.where(F.col("_addr").isNotNull() & F.col("prefix").isNotNull())
            .select(network_of(F.col("_addr"), F.col("prefix")).alias("net"), "prefix")
            .distinct()
            .withColumn("network", long_to_quad(F.col("net"))))


def _prefix_lengths(networks: DataFrame) -> list[int]:
    # At most 33 values (0..32): a proven bound for collecting them.
    return sorted(r[0] for r in networks.select("prefix").distinct().collect())


#: Networks with a shorter prefix are joined by broadcast: there are fewer than 2^16 of them, while
#: one of them may hold most addresses. A longer prefix holds at most 2^16 distinct addresses.
WIDE_PREFIX = 16


def candidate_matches(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """(address columns..., net, prefix) for every listed network containing the address.
    ``addresses`` must have distinct values in a 32-bit ``addr`` column, so no join key has more
    than 2^16 rows in one task."""
    prefixes = _prefix_lengths(networks)
    if not prefixes:
        return addresses.select("*", F.lit(None).cast("long").alias("net"),
                                F.lit(None).cast("int").alias("prefix")).where(F.lit(False))
    expanded = addresses.withColumn(
        "prefix", F.explode(F.array(*[F.lit(p) for p in prefixes]))
    ).withColumn("net", network_of(F.col("addr"), F.col("prefix")))
    listed, wide = networks.select("net", "prefix"), F.col("prefix") < WIDE_PREFIX
    narrow_matches = expanded.where(~wide).join(listed.where(~wide), ["net", "prefix"])
    if prefixes[0] >= WIDE_PREFIX:
        return narrow_matches
    return narrow_matches.unionByName(
        expanded.where(wide).join(F.broadcast(listed.where(wide)), ["net", "prefix"]))


def ip_hits(logs: DataFrame) -> DataFrame:
    """Distinct valid client IPs of the logs with their row counts and 32-bit values. Rows are
    counted per IP first, so each distinct IP is validated once, however many rows it has; the
    validity filter sits behind a generator so it is not pushed back below the count."""
    per_ip = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"))
    return (project_once(per_ip, ["ip", "hits"], {"addr": quad_to_long(F.col("ip"))})
            .where(F.col("addr").isNotNull()))


def hits_per_network(logs: DataFrame, subnets: DataFrame) -> DataFrame:
    """Log rows per listed network; nested networks each count a row, empty ones show 0."""
    networks = valid_networks(subnets)
    matched = (candidate_matches(ip_hits(logs), networks)
               .groupBy("net", "prefix").agg(F.sum("hits").alias("hits")))
    return (networks.join(matched, ["net", "prefix"], "left")
            .select("network", "prefix", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


def longest_prefix_match(logs: DataFrame, subnets: DataFrame) -> DataFrame:
    """Each valid client IP with its most specific containing network (NULL if none)."""
    networks = valid_networks(subnets)
    ips = ip_hits(logs)
    best = (candidate_matches(ips.select("ip", "addr"), networks)
            .groupBy("ip").agg(F.max("prefix").alias("prefix")))
    return (ips.join(best, "ip", "left")
            .select("ip",
                    F.when(F.col("prefix").isNotNull(),
                           long_to_quad(network_of(F.col("addr"), F.col("prefix")))
                           ).alias("network"),
                    F.col("prefix").cast("int").alias("prefix"),
                    F.col("hits").cast("long").alias("hits")))
