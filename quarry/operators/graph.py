"""Follower-graph algorithms as iterated DataFrame joins.

A ``follows`` row (user_id, follower_id) is the directed edge follower -> user. Every iterative
algorithm here persists its edge list once, partitioned by source vertex, and cuts lineage after
each round with a reliable checkpoint in the session's shared checkpoint folder, so plans stay
small and a lost executor never forces a replay of earlier rounds. Frontiers are never forced
into a broadcast: hubs can make them large, and adaptive execution broadcasts them when small.

The edges of a hub are cut into pieces of bounded size that lie in different partitions
(``Adjacency``). What is sent along them is repeated once for each piece.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import joined_path
from ..session import Rounds, checkpoint_root, partitions_for, stored
from .ranking import number_within_groups

#: Edges of one vertex that lie together at most, about. A graph of n edges has at most
#: n / PIECE_EDGES vertices with more, which bounds every broadcast of them.
PIECE_EDGES = 1_000_000


def _partitions(follows: DataFrame) -> int:
    """Partitions for edge-sized data: sized to the edge count (see ``partitions_for``)."""
    return partitions_for(follows.sparkSession, follows.count())


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_edges(follows: DataFrame) -> DataFrame:
    """Distinct (user_id, follower_id) rows, self-loops included."""
    return follows.select("user_id", "follower_id").distinct()


def directed_edges(follows: DataFrame) -> DataFrame:
    """Distinct edges src -> dst (follower -> user) without self-loops."""
    return (follows.where(F.col("user_id") != F.col("follower_id"))
            .select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
            .distinct())


def all_vertices(follows: DataFrame) -> DataFrame:
    """Every id in any row, self-loops included."""
    return (follows.select(F.col("user_id").alias("vertex"))
            .union(follows.select(F.col("follower_id").alias("vertex"))).distinct())


def hubs(edges: DataFrame, column: str, limit: int) -> DataFrame:
    """(vertex, pieces) of the vertices that stand in ``column`` of more than ``limit`` edges."""
    rows = F.count(F.lit(1))
    return _cut(edges.groupBy(F.col(column).alias("vertex")).agg(
        F.ceil(rows / limit).cast("int").alias("pieces")).where("pieces > 1"))


def _piece_of(value: str, pieces: str) -> F.Column:
    """The piece, from 0, that an edge to ``value`` belongs to."""
    return F.coalesce(F.pmod(F.xxhash64(value), F.col(pieces)), F.lit(0)).cast("int")


def _all_pieces(pieces: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(pieces, F.lit(1)) - 1))


def _in_pieces(edges: DataFrame, partitions: int, limit: int | None) -> tuple[DataFrame, DataFrame | None]:
    """``edges`` with their piece, partitioned by (src, piece), and the hubs, if there are any."""
    large = hubs(edges, "src", limit or PIECE_EDGES)
    if large.isEmpty():
        placed, large = edges.withColumn("piece", F.lit(0)), None
    else:
        placed = (edges.join(F.broadcast(large.withColumnRenamed("vertex", "src")), "src", "left")
                  .withColumn("piece", _piece_of("dst", "pieces")).drop("pieces"))
    return placed.repartition(partitions, "src", "piece"), large


class Adjacency(NamedTuple):
    """Edges (src, piece, dst, ...), cached and partitioned by (src, piece), and the hubs."""
    edges: DataFrame
    hubs: DataFrame | None

    @classmethod
    def of(cls, edges: DataFrame, partitions: int, limit: int | None = None) -> Adjacency:
        """Cache ``edges`` (src, dst, ...); a lost cache block is recomputed from its table."""
        placed, large = _in_pieces(edges, partitions, limit)
        placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
        placed.count()
        return cls(placed, large)

    @classmethod
    def lists(cls, edges: DataFrame, partitions: int, limit: int | None = None) -> Adjacency:
        """The same with one row (src, piece, dsts) for each piece. Joins then sort and compare a row
        for each vertex instead of one for each edge."""
        placed, large = _in_pieces(edges, partitions, limit)
        listed = (placed.groupBy("src", "piece").agg(F.collect_list("dst").alias("dsts"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        listed.count()
        return cls(listed, large)

    def leaving(self, rows: DataFrame) -> DataFrame:
        """Every row of ``rows`` (vertex, ...) with each edge that leaves its vertex."""
        if self.hubs is None:
            rows = rows.withColumn("piece", F.lit(0))
        else:
            rows = rows.join(F.broadcast(self.hubs), "vertex", "left").select(
                *rows.columns, _all_pieces("pieces").alias("piece"))
        return rows.withColumnRenamed("vertex", "src").join(self.edges, ["src", "piece"])

    def release(self) -> None:
        self.edges.unpersist()


def persisted_edges(follows: DataFrame) -> Adjacency:
    """The distinct edges by source, so that repeated joins shuffle only the other side."""
    return Adjacency.of(directed_edges(follows), _partitions(follows))


def degree_counts(follows: DataFrame) -> DataFrame:
    """Per vertex of a non-loop edge: distinct followers (in-degree) and followed (out-degree).
    Each edge contributes one row to each endpoint, and one aggregation counts both."""
    e = directed_edges(follows)
    ends = e.select(F.col("dst").alias("vertex"), F.lit(1).alias("i"), F.lit(0).alias("o")).union(
        e.select(F.col("src").alias("vertex"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    return ends.groupBy("vertex").agg(F.sum("i").cast("long").alias("followers"),
                                      F.sum("o").cast("long").alias("following"))


def mutual_pairs(follows: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) with an edge in each direction."""
    e = directed_edges(follows)
    up = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    down = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"),
                                                       F.col("src").alias("b"))
    return up.join(down, ["a", "b"])


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _levels(start: DataFrame, edges: Adjacency, max_hops: int | None = None) -> list[DataFrame]:
    """The vertices of ``start``, those one edge further, and so on, each (vertex, hops).

    Each level is the distinct out-neighbours of the previous level that no earlier level
    holds; it is checkpointed once, and the visited set is the union of the levels."""
    frontier = _cut(start.select("vertex", F.lit(0).alias("hops")))
    levels = [frontier]
    while max_hops is None or len(levels) <= max_hops:
        frontier = _cut(edges.leaving(frontier.select("vertex"))
                        .select(F.col("dst").alias("vertex")).distinct()
                        .join(_union_all(levels).select("vertex"), "vertex", "left_anti")
                        .withColumn("hops", F.lit(len(levels))))
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return levels


def bfs_levels(follows: DataFrame, source: int, max_hops: int | None = None) -> DataFrame:
    """(vertex, hops) for every vertex reachable from ``source``; hops 0 for the source."""
    edges = persisted_edges(follows)
    start = follows.sparkSession.createDataFrame([(source,)], "vertex BIGINT")
    levels = _levels(start, edges, max_hops)
    edges.release()
    return _union_all(levels)


def _expand_paths(frontier: DataFrame, edges: Adjacency, keys: list[str]) -> DataFrame:
    """Extend every (keys, vertex, path) by one edge; keep the smallest path per new vertex.
    All paths of one level have the same length, so the array minimum is the numerically
    smallest vertex sequence."""
    return (edges.leaving(frontier)
            .select(*keys, F.col("dst").alias("vertex"),
                    F.array_append(F.col("path"), F.col("dst")).alias("path"))
            .groupBy(*keys, "vertex").agg(F.min("path").alias("path")))


def shortest_path(follows: DataFrame, source: int, target: int, max_hops: int | None = None
                  ) -> DataFrame:
    """One row (hops, path) for the fewest-edge path from source to target, the smallest vertex
    sequence among ties, or no row if the target is unreachable."""
    spark = follows.sparkSession
    start = spark.createDataFrame([(source, [source])], "vertex BIGINT, path ARRAY<BIGINT>")
    none = start.where(F.lit(False)).select(F.lit(0).alias("hops"),
                                            joined_path(F.col("path")).alias("path"))
    if source == target:
        return start.select(F.lit(0).alias("hops"), joined_path(F.col("path")).alias("path"))
    edges = persisted_edges(follows)
    frontier = _cut(start)
    levels = [frontier.select("vertex")]
    hop = 0
    result = none
    while max_hops is None or hop < max_hops:
        hop += 1
        frontier = _cut(_expand_paths(frontier, edges, [])
                        .join(_union_all(levels), "vertex", "left_anti"))
        seen = frontier.agg(F.count(F.lit(1)).alias("n"),
                            F.max((F.col("vertex") == target).cast("int")).alias("hit")).first()
        if seen["hit"]:
            result = frontier.where(F.col("vertex") == target).select(
                F.lit(hop).alias("hops"), joined_path(F.col("path")).alias("path"))
            break
        if not seen["n"]:
            break
        levels.append(frontier.select("vertex"))
    edges.release()
    return result


def shortest_paths_many(follows: DataFrame, pairs: DataFrame, max_hops: int | None = None
                        ) -> DataFrame:
    """Breadth-first search from all sources of ``pairs`` (source, target) at once.

    The frontier is keyed by (source, vertex); a source leaves the search as soon as all of its
    targets are found. One row (source, target, hops, path) per reachable pair."""
    wanted = _cut(pairs.select(F.col("source").cast("long"),
                               F.col("target").cast("long").alias("vertex")).distinct())
    edges = persisted_edges(follows)
    frontier = _cut(wanted.select("source").distinct().select(
        "source", F.col("source").alias("vertex"), F.array(F.col("source")).alias("path")))
    levels = [frontier.select("source", "vertex")]

    def reached(front: DataFrame, hops: int) -> DataFrame:
        return front.join(open_pairs, ["source", "vertex"]).select(
            "source", F.col("vertex").alias("target"), F.lit(hops).alias("hops"), "path")

    open_pairs = wanted
    found = [_cut(reached(frontier, 0))]
    hop = 0
    while max_hops is None or hop < max_hops:
        open_pairs = _cut(open_pairs.join(
            found[-1].select("source", F.col("target").alias("vertex")), ["source", "vertex"],
            "left_anti"))
        if open_pairs.isEmpty():
            break
        hop += 1
        live = frontier.join(open_pairs.select("source").distinct(), "source", "left_semi")
        frontier = _cut(_expand_paths(live, edges, ["source"])
                        .join(_union_all(levels), ["source", "vertex"], "left_anti"))
        if frontier.isEmpty():
            break
        found.append(_cut(reached(frontier, hop)))
        levels.append(frontier.select("source", "vertex"))
    edges.release()
    return _union_all(found).select("source", "target", F.col("hops").cast("int").alias("hops"),
                      joined_path(F.col("path")).alias("path"))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's closed neighbourhood."""
    sym = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(
        low.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return (moved.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())


def connected_components(follows: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(vertex, component) with the smallest vertex id of each weakly connected component.

    Alternates the large-star and small-star rounds of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds, until the edge set
    stops changing. At that point every vertex points at its component's minimum."""
    e = _cut(follows.where(F.col("user_id") != F.col("follower_id"))
             .select(F.greatest("user_id", "follower_id").alias("u"),
                     F.least("user_id", "follower_id").alias("v")).distinct())
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        nxt = _cut(_small_star(_large_star(e)))
        changed = (nxt.withColumn("_side", F.lit(1)).union(e.withColumn("_side", F.lit(2)))
                   .groupBy("u", "v").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") == 1))
        e = nxt
        if changed.isEmpty():
            break
    labels = e.groupBy("u").agg(F.min("v").alias("component"))
    return (all_vertices(follows).join(labels, F.col("vertex") == F.col("u"), "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


def pagerank(follows: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             max_iter: int = 500) -> DataFrame:
    """PageRank with rank flowing along follower -> user edges; dangling rank is spread evenly.

    Power iteration until the largest relative change of any rank is below ``tol``; the
    contraction factor is ``damping``, so the remaining error is at most about
    ``tol * damping / (1 - damping)`` relative. Each vertex keeps one list of those it follows,
    cached and partitioned by source, so an iteration shuffles only the rank vector and the
    per-target sums. Each iteration's ranks are stored with the previous ones beside them, and one
    small aggregate over them gives both the convergence test and the dangling mass."""
    followed = Adjacency.lists(directed_edges(follows), _partitions(follows))
    out_deg = followed.edges.groupBy(F.col("src").alias("vertex")).agg(F.sum(F.size("dsts")).alias("out"))
    vertices = stored(all_vertices(follows).join(out_deg, "vertex", "left"), "vertices")
    n = vertices.count()
    state = vertices.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = state.where("out IS NULL").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        share = (F.col("rank") / F.col("out")).alias("share")
        flow = (followed.leaving(state.where("out IS NOT NULL").select("vertex", share))
                .select(F.explode("dsts").alias("vertex"), "share")
                .groupBy("vertex").agg(F.sum("share").alias("inflow")))
        spread_mass = base + damping * dangling_mass / n
        state = stored(state.join(flow, "vertex", "left").select(
            "vertex", "out", F.col("rank").alias("prev"),
            (F.lit(spread_mass) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
            .alias("rank")), "ranks")
        stats = state.agg(
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("out").isNull(), F.col("rank")).otherwise(0.0)).alias("dm")).first()
        dangling_mass = stats["dm"] or 0.0
        state = state.select("vertex", "out", "rank")
        if stats["change"] is None or stats["change"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_iter} iterations")
    followed.release()
    return state.select("vertex", "rank")


def two_hop_reach(follows: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated number of distinct vertices, other than itself, that each vertex with an
    out-edge reaches in one or two hops.

    Each vertex gets a HyperLogLog sketch of its out-neighbours; a vertex's two-hop set is the
    union of its own sketch and its out-neighbours' sketches. Sketch unions are mergeable, so
    the per-vertex work is proportional to its out-degree and never materialises the two-hop
    pairs. The vertex itself is in the set exactly when it has a mutual follower, which is
    checked exactly and subtracted."""
    e = directed_edges(follows)
    own = e.groupBy("src").agg(F.hll_sketch_agg("dst", lg_k).alias("own"))
    neigh = own.select(F.col("src").alias("dst"), F.col("own").alias("theirs"))
    second = (e.join(neigh, "dst").groupBy("src")
              .agg(F.hll_union_agg("theirs").alias("second")))
    in_cycle = mutual_pairs(follows)
    selfish = in_cycle.select(F.col("a").alias("src")).union(
        in_cycle.select(F.col("b").alias("src"))).distinct().withColumn("self_in", F.lit(1))
    sketch = F.when(F.col("second").isNull(), F.col("own")).otherwise(
        F.hll_union("own", "second"))
    estimate = F.hll_sketch_estimate(sketch) - F.coalesce("self_in", F.lit(0))
    return (own.join(second, "src", "left").join(selfish, "src", "left")
            .select(F.col("src").alias("vertex"),
                    F.greatest(estimate, F.lit(1)).cast("long").alias("reach_estimate")))


def _trimmed(edges: DataFrame) -> DataFrame:
    """Without edges that lie on no cycle because nothing enters their source or nothing leaves
    their target; repeated while it removes a tenth of the edges."""
    n = edges.count()
    while n:
        entered = edges.select(F.col("dst").alias("src")).distinct()
        left = edges.select(F.col("src").alias("dst")).distinct()
        edges = _cut(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi")
                     .select("src", "dst"))
        before, n = n, edges.count()
        if n > 0.9 * before:
            break
    return edges


def _smallest_source(edges: Adjacency) -> DataFrame:
    """(vertex, origin) with the smallest vertex from which each vertex can be reached, itself
    included. Only vertices whose origin has changed tell their neighbours."""
    ends = edges.edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    state = _cut(ends.select("vertex", F.col("vertex").alias("origin"), F.lit(True).alias("new")))
    while not state.where("new").isEmpty():
        told = (edges.leaving(state.where("new").select("vertex", "origin"))
                .groupBy(F.col("dst").alias("vertex")).agg(F.min("origin").alias("other")))
        state = _cut(state.join(told, "vertex", "left").select(
            "vertex", F.least("origin", "other").alias("origin"),
            F.coalesce(F.col("other") < F.col("origin"), F.lit(False)).alias("new")))
    return state.select("vertex", "origin")


def strongly_connected_components(follows: DataFrame) -> DataFrame:
    """(vertex, component) with the smallest vertex of each strongly connected component.

    Forward, every vertex learns the smallest vertex that reaches it. All members of a component
    learn the same one, so edges between vertices with different ones lie in no component.
    Backward along the remaining edges, whatever reaches such a smallest vertex forms its
    component with it. The rest, without these, goes through the same steps again. Edges that lie
    on no cycle are trimmed first; most vertices outside the largest component leave that way."""
    partitions = _partitions(follows)
    edges, found = _cut(directed_edges(follows)), []
    while not (edges := _trimmed(edges)).isEmpty():
        forward = Adjacency.of(edges, partitions)
        origin = _smallest_source(forward)
        inner = _cut(edges.join(origin.toDF("src", "_a"), "src").join(origin.toDF("dst", "_b"), "dst")
                     .where("_a = _b").select("src", "dst"))
        backward = Adjacency.of(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                                partitions)
        members = _union_all(_levels(origin.where("vertex = origin"), backward)).select("vertex")
        found.append(_cut(members.join(origin, "vertex")))
        edges = _cut(inner.join(members.withColumnRenamed("vertex", "src"), "src", "left_anti")
                     .select("src", "dst"))
        forward.release()
        backward.release()
    vertices = all_vertices(follows)
    if not found:
        return vertices.withColumn("component", F.col("vertex"))
    return vertices.join(_union_all(found), "vertex", "left").select(
        "vertex", F.coalesce("origin", "vertex").alias("component"))


def triangle_counts(follows: DataFrame) -> DataFrame:
    """(vertex, degree, triangles, clustering) of every vertex with a neighbour; direction,
    repeats and self-loops do not count.

    Each link points from its end with fewer neighbours to the one with more (ties by id). Then no
    vertex has more than sqrt(2 * links) links that leave it, so the pairs of these stay few even
    where a vertex has a third of all links. A pair that is a link itself closes a triangle."""
    links = _cut(follows.where(F.col("user_id") != F.col("follower_id"))
                 .select(F.least("user_id", "follower_id").alias("a"),
                         F.greatest("user_id", "follower_id").alias("b")).distinct())
    degrees = _cut(links.select(F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex")
                   .agg(F.count(F.lit(1)).alias("degree")))
    ends = (links.join(degrees.toDF("a", "_a"), "a").join(degrees.toDF("b", "_b"), "b")
            .select(F.struct(F.col("_a").alias("degree"), F.col("a").alias("id")).alias("x"),
                    F.struct(F.col("_b").alias("degree"), F.col("b").alias("id")).alias("y")))
    aimed = _cut(ends.select(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high")))
    corners = (aimed.withColumnRenamed("high", "second")
               .join(aimed.withColumnRenamed("high", "third"), "low").where("second < third"))
    closed = corners.join(aimed.toDF("second", "third"), ["second", "third"])
    counts = (closed.select(F.explode(F.array("low.id", "second.id", "third.id")).alias("vertex"))
              .groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")))
    pairs = F.col("degree") * (F.col("degree") - 1)
    return (degrees.join(counts, "vertex", "left")
            .select("vertex", "degree", F.coalesce("triangles", F.lit(0)).alias("triangles"))
            .withColumn("clustering", F.try_divide(2 * F.col("triangles"), pairs)))


def _two_steps(first: DataFrame, second: DataFrame, limit: int) -> DataFrame:
    """(a, c, ...) for every path a -> b -> c to another account, with an edge of ``first`` and then
    one of ``second``, whose further columns stay.

    An account in the middle of very many paths has the edges that reach it and those that leave it
    cut into pieces, and each piece of the one meets each piece of the other in a task of its own."""
    reached, leaving = hubs(first, "dst", limit), hubs(second, "src", limit)
    cells = _cut(reached.withColumnRenamed("pieces", "_in").join(
        leaving.withColumnRenamed("pieces", "_out"), "vertex", "full"))

    def dealt(rows: DataFrame, end: str, own: str, other: str) -> DataFrame:
        return rows.join(F.broadcast(cells), "vertex", "left").select(
            *rows.columns, _piece_of(end, own).alias(own), _all_pieces(other).alias(other))

    return (dealt(first.select(F.col("src").alias("a"), F.col("dst").alias("vertex")), "a", "_in", "_out")
            .join(dealt(second.withColumnsRenamed({"src": "vertex", "dst": "c"}), "c", "_out", "_in"),
                  ["vertex", "_in", "_out"]).where("a != c").drop("vertex", "_in", "_out"))


#: An account that follows more others than this is a wide one for ``follow_suggestions``.
WIDE = 30
#: Accounts that are taken at a time from the list of those whom a single wide account follows.
BLOCK = 16


def suggestion_paths(edges: DataFrame, k: int, limit: int, wide: int) -> DataFrame:
    """(a, c, paths, lone): what tells the best ``k`` suggestions c for every account a. The paths from
    a to c number the sum of ``paths``, and one more if any row is ``lone``.

    Where a famous account follows thousands of others, most of these have no second follower that
    is wide. To a follower of the famous one, such a lone account is worth one path, and among those
    worth no more the smallest ids win. Only ``k`` - 1 better suggestions, the follower itself and
    the accounts it follows already can stand before a suggestion in that list, so its beginning is
    enough. Lone accounts that a also reaches through others are looked up apart. All other paths are
    walked one by one."""
    following = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    lone = _cut(edges.join(following.where(F.col("n") > wide), "src", "left_semi").groupBy("dst")
                .agg(F.min("src").alias("owner"), F.count(F.lit(1)).alias("n")).where("n = 1")
                .select("owner", "dst"))
    walked = _two_steps(edges, edges.join(lone.withColumnRenamed("owner", "src"), ["src", "dst"],
                                          "left_anti").select("src", "dst"), limit)
    block = F.floor((F.col("pos") - 1) / BLOCK).alias("block")
    listed = number_within_groups(lone, ["owner"], [F.asc("dst")]).select(
        F.struct("owner", block).alias("src"), "dst")
    lists = lone.groupBy("owner").agg(F.count(F.lit(1)).alias("size"))
    last = F.floor(F.least(F.col("n") + k, F.col("size") - 1) / BLOCK)
    asked = (edges.withColumnRenamed("dst", "owner").join(lists, "owner").join(following, "src")
             .select("src", "owner", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
             .select("src", F.struct("owner", "block").alias("dst")))
    others = edges.join(lone, "dst").where("src != owner").select("src", "dst", "owner")
    also = _two_steps(edges, others, limit).join(edges.toDF("a", "owner"), ["a", "owner"], "left_semi")
    return (walked.select("a", "c", F.lit(1).alias("paths"), F.lit(False).alias("lone"))
            .union(_two_steps(asked, listed, limit).union(also.select("a", "c"))
                   .select("a", "c", F.lit(0), F.lit(True))))


def follow_suggestions(follows: DataFrame, k: int = 10, limit: int = PIECE_EDGES, wide: int = WIDE
                       ) -> DataFrame:
    """(vertex, rank, suggestion, common): for every vertex the ``k`` others, not followed yet, that
    most of those it follows do follow; ties by id.

    The result is exact; ``suggestion_paths`` says which two-step paths need no walk. Counts are
    summed before they are ranked, and only the best ``k`` of each task are shuffled for the ranking."""
    edges = _cut(directed_edges(follows).select("src", "dst"))
    rows = suggestion_paths(edges, k, limit, wide).withColumn("followed", F.lit(False)).union(
        edges.select("src", "dst", F.lit(0), F.lit(False), F.lit(True)))
    new = (rows.groupBy("a", "c").agg((F.sum("paths") + F.max("lone").cast("int")).alias("common"),
                                      F.max("followed").alias("followed")).where("NOT followed"))
    best = Window.partitionBy("a").orderBy(F.desc("common"), F.asc("c"))
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("a").alias("vertex"), "rank", F.col("c").alias("suggestion"), "common"))


def neighbourhood_sizes(follows: DataFrame, lg_k: int = 12) -> list[tuple[int, int]]:
    """(hops, pairs): about how many ordered pairs of accounts are joined by a path of at most
    that many edges, for 1, 2, 3, ... hops until the number no longer grows.

    Every account has a HyperLogLog sketch of the accounts that reach it. Each step sends the
    sketches that have grown along their edges once and merges them where they arrive, so memory stays
    at one sketch of at most 2 ** ``lg_k`` bytes for each account, however many pairs there are. Only
    the sketches of the latest step stay on disk."""
    edges, rounds = persisted_edges(follows), Rounds(follows.sparkSession, "reach")
    ends = edges.edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    size = F.hll_sketch_estimate("sketch")
    state = rounds.put(ends.groupBy("vertex").agg(F.hll_sketch_agg("vertex", lg_k).alias("sketch"))
                       .withColumns({"size": size, "grown": F.lit(True)}))
    accounts, sizes, last = state.count(), [], 0
    while accounts:
        sent = edges.leaving(state.where("grown").select("vertex", "sketch")).select(
            F.col("dst").alias("vertex"), "sketch", F.lit(0).cast("long").alias("size"))
        state = rounds.put(
            state.select("vertex", "sketch", "size").union(sent).groupBy("vertex")
            .agg(F.hll_union_agg("sketch").alias("sketch"), F.max("size").alias("before"))
            .select("vertex", "sketch", size.alias("size"), (size != F.col("before")).alias("grown")))
        pairs = state.agg(F.sum("size")).first()[0] - accounts
        if pairs <= last:
            break
        sizes.append((len(sizes) + 1, pairs))
        last = pairs
    rounds.clear()
    edges.release()
    return sizes


def greedy_cover(follows: DataFrame, k: int = 10) -> list[tuple[int, int, int, int]]:
    """Up to ``k`` accounts (rank, vertex, new_followers, reached), chosen one after another: each
    time the one with the most followers whom no earlier choice reaches, ties by vertex.

    After each choice the edges of the followers it reaches are dropped, so every step reads fewer
    edges. Only one row for each choice comes to the driver."""
    left, chosen, reached = _cut(directed_edges(follows)), [], 0
    while len(chosen) < k:
        best = (left.groupBy("dst").agg(F.count(F.lit(1)).alias("new"))
                .orderBy(F.desc("new"), "dst").first())
        if best is None:
            break
        reached += best["new"]
        chosen.append((len(chosen) + 1, best["dst"], best["new"], reached))
        if len(chosen) < k:
            left = _cut(left.join(left.where(F.col("dst") == best["dst"]).select("src"), "src", "left_anti"))
    return chosen
