"""Per-client sessions and arrival lateness, computed without one task per hot client.

Sessions: any two requests less than ``gap`` apart belong to the same session, so all requests of
one client inside one gap-wide time slot are a single session fragment. Collapsing requests to
(client, slot) fragments is a partial aggregation; only fragments are ordered per client, and
their number is bounded by the time span (one per slot), however many requests a client makes.

Lateness: the latest time among all earlier arrivals is a running maximum in arrival order. It is
computed in two levels: a maximum per block of consecutive arrival numbers, a running maximum
over the (few) blocks, and a running maximum inside each block seeded with the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import ntz_seconds, utc_instant_as_ntz


def sessionize(events: DataFrame, client: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: client, session_start, session_end, hits.

    A session is a maximal run of a client's requests, sorted by time, in which each request is
    at most ``gap_seconds`` after the previous one."""
    secs = F.col("_secs")
    fragments = (events.select(client, ts, ntz_seconds(F.col(ts)).alias("_secs"))
                 .groupBy(client, F.floor(secs / gap_seconds).alias("_slot"))
                 .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                      F.min("_secs").alias("_first_s"), F.max("_secs").alias("_last_s"),
                      F.count(F.lit(1)).alias("_hits")))
    per_client = Window.partitionBy(client).orderBy("_slot")
    starts = F.when(
        F.col("_first_s") - F.lag("_last_s").over(per_client) <= gap_seconds, 0).otherwise(1)
    numbered = (fragments.withColumn("_new", starts)
                .withColumn("_session", F.sum("_new").over(
                    per_client.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(client, "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_hits").cast("long").alias("hits"))
            .drop("_session"))


def session_transitions(events: DataFrame, client: str, ts: str, item: str, ties: str,
                        gap_seconds: int = 1800, cell_seconds: int = 60) -> DataFrame:
    """(source, target, transitions, sessions): how often one ``item`` follows another within a
    session (see ``sessionize``), and in how many sessions.

    Requests are ordered by time, then by ``ties``. Those with an empty or null item keep a session
    together but are passed over, so that their neighbours follow each other. Requests without a
    client or a time are left out.

    A client's requests are ordered only inside short cells of time. Each cell then hands its last
    item on to the client's next cell that has one, so a client with a third of all requests is
    split over as many tasks as there are cells. Requests are moved to their cells once: the cells
    and the steps inside them are both made from there."""
    secs = F.col("_secs")
    named = F.coalesce(F.col(item), F.lit("")) != ""
    cell = F.floor(secs / min(cell_seconds, gap_seconds))
    rows = (events.select(F.col(client).alias("_client"), ntz_seconds(F.col(ts)).alias("_secs"),
                          F.col(ties).alias("_ties"), F.when(named, F.col(item)).alias("target"))
            .withColumn("_cell", cell).where("_client IS NOT NULL AND _cell IS NOT NULL")
            .repartition("_client", "_cell"))

    place = F.when(F.col("target").isNotNull(), F.struct("_secs", "_ties", "target"))
    cells = rows.groupBy("_client", "_cell").agg(
        F.min("_secs").alias("_first_s"), F.max("_secs").alias("_last_s"),
        F.max(place)["target"].alias("_last"), F.count("target").alias("_named"))
    per_client = Window.partitionBy("_client").orderBy("_cell")
    new = F.when(F.col("_first_s") - F.lag("_last_s").over(per_client) <= gap_seconds, 0).otherwise(1)
    cells = cells.withColumn("_new", new).withColumn("_session", F.sum("_new").over(
        per_client.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = Window.partitionBy("_client", "_session").orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1)
    # A cell without an item before it or a second one of its own has no step to offer.
    cells = (cells.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
             .where("_named > 0 AND (_before IS NOT NULL OR _named > 1)")
             .select("_client", "_cell", "_session", "_before"))

    in_cell = Window.partitionBy("_client", "_cell").orderBy("_secs", "_ties").rowsBetween(
        Window.unboundedPreceding, -1)
    steps = (rows.withColumn("_source", F.last("target", ignorenulls=True).over(in_cell))
             .where("target IS NOT NULL"))
    return (steps.join(cells, ["_client", "_cell"])
            .withColumn("source", F.coalesce("_source", "_before")).where("source IS NOT NULL")
            .groupBy("_client", "_session", "source", "target").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("source", "target")
            .agg(F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("sessions")))


def peak_rates(events: DataFrame, client: str, ts: str, window_seconds: int = 600) -> DataFrame:
    """Per client: peak, the most events within ``window_seconds`` from one of its events on, the
    earliest such event's time (peak_start), and hits, the number of all its events.

    Events of one second are counted together first. Time is then cut into cells as long as the
    window, and each second is also copied to the cell before its own, so every window lies inside
    the cell where it starts, and a busy client is split over as many tasks as it has cells."""
    seconds = (events.groupBy(F.col(client).alias("_client"), ntz_seconds(F.col(ts)).alias("_secs"))
               .agg(F.count(F.lit(1)).alias("_n")))
    own = F.floor(F.col("_secs") / window_seconds)
    ahead = (Window.partitionBy("_client", "_cell").orderBy("_secs")
             .rangeBetween(Window.currentRow, window_seconds - 1))
    starts = (seconds.withColumn("_cell", F.explode(F.array(own - 1, own)))
              .withColumn("_peak", F.sum("_n").over(ahead)).where(F.col("_cell") == own))
    best = starts.groupBy("_client").agg(
        F.max(F.struct("_peak", (-F.col("_secs")).alias("_before"))).alias("_best"),
        F.sum("_n").alias("hits"))
    return best.select(F.col("_client").alias(client), F.col("_best._peak").alias("peak"),
                       utc_instant_as_ntz(F.timestamp_seconds(-F.col("_best._before"))).alias("peak_start"),
                       "hits")


def prior_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      block: int = 1_000_000) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows with a smaller ``order_col``
    (NULL for the first row). ``order_col`` must be unique."""
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    block_max = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    # The block table has one row per million rows; its window runs in one task by design.
    before = block_max.select("_block", F.max("_bmax").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    inside = F.max(value_col).over(Window.partitionBy("_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1))
    return (blocked.join(F.broadcast(before), "_block")
            .withColumn(out_col, F.greatest(inside, F.col("_carry")))
            .drop("_block", "_carry"))
