"""The prefix trie of a set of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns. The trie is never walked. Whole conversations that
are equal collapse to one weighted sequence first, so ten thousand copies cost as much as one. A
sequence that is a proper prefix of another is no leaf; an anti-join finds the leaves. Every
sequence then emits its prefixes with its weight, and one aggregation makes the nodes.

Sums over subtrees need no recursion either. A node belongs to the sequence with the smallest
conversation id among those through it, so each sequence owns all its nodes from some depth on.
What a subtree holds is the sum, over the sequences through its top, of what they own below it.

Turns are told apart by two 64-bit hashes of all turns up to them; sequences that agree in both
are taken to be equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

#: Ids that one piece of an end list holds.
PIECE = 4096
NODE = ["depth", "hash_a", "hash_b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, depth (1, 2, ...), hashes of the turns up to it, chars up to it and its
    own. Sums of hashes that depend on the depth identify a sequence."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select("conv_id", "turn", "role", "text",
                          F.row_number().over(order).cast("long").alias("depth"))

    def running(salt: int) -> Column:
        # Decimals do not overflow; the sum's remainder is the hash of the sequence.
        turn = F.xxhash64(F.lit(salt), "depth", role, text)
        return F.pmod(F.sum(turn.cast("decimal(20,0)")).over(so_far), F.lit(1 << 62)).cast("long")

    chars = F.length(text).cast("long")
    return placed.select("conv_id", "depth", running(1).alias("hash_a"), running(2).alias("hash_b"),
                         chars.alias("chars"), F.sum(chars).over(so_far).alias("chars_to_here"))


def weighted_sequences(prefixes: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct whole conversations, and the list of conversations for each.

    The first table has depth, hash_a, hash_b, conv_id (the smallest) and weight. The second has
    the node, piece and conv_ids, sorted: pieces of at most PIECE ids, in ascending order."""
    last = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    whole = (prefixes.withColumn("_n", F.row_number().over(last)).where("_n = 1")
             .select("conv_id", *NODE))
    ends = stored(conversations.join(whole, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in NODE)), "ends")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"),
                                        F.count(F.lit(1)).alias("weight"))
    # Ids are dealt to pieces by ranges of equal width, so no task gathers a long list.
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / PIECE).alias("piece"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids")))
    return sequences, pieces


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text), and its end lists.

    ``conversations`` (conv_id) lists the conversations; those without turns end at the root. By
    default it is every conv_id of ``turns``. A node has depth (0 for the root) and two hashes,
    which name it in both tables, conv_id (its smallest member), parent_conv_id (null for the
    root), n_convs, n_children, n_leaves and saved_chars: the characters that need not be
    processed again in its subtree if shared turns are processed once.

    The second table has, for each node where conversations end, pieces of at most 4,096 of their
    ids. Turns are ordered by turn (nulls first), then role and text; null roles and texts are
    empty. Rows without a conv_id are ignored. An empty table has no nodes."""
    turns = turns.where("conv_id IS NOT NULL")
    prefixes = stored(_prefixes(turns), "prefixes")
    ids = (prefixes if conversations is None else conversations.where("conv_id IS NOT NULL"))
    sequences, pieces = weighted_sequences(prefixes, ids.select("conv_id").distinct())
    sequences = stored(sequences, "sequences")

    # The prefixes of one conversation for each distinct sequence, the root included.
    root = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"),
                            *(F.lit(0).cast("long").alias(c) for c in
                              ("hash_a", "hash_b", "chars", "chars_to_here")))
    up = Window.partitionBy("conv_id").orderBy("depth")
    steps = stored(
        prefixes.join(sequences.select("conv_id"), "conv_id", "left_semi").union(
            root.select(prefixes.columns))
        .join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
        .withColumn("parent_a", F.lag("hash_a").over(up))
        .withColumn("parent_b", F.lag("hash_b").over(up)), "steps")
    inner = steps.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    steps = steps.join(leaves, "conv_id", "left")

    nodes = stored(steps.groupBy(*NODE, "parent_a", "parent_b").agg(
        F.min("conv_id").alias("owner"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves")), "nodes")
    # A sequence owns its nodes from this depth on.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("own_from"))
    before = F.col("chars_to_here") - F.col("chars")  # characters above the node
    spans = steps.join(owned, "conv_id", "left").groupBy("conv_id").agg(
        F.max("chars_to_here").alias("total"),
        F.max(F.when(F.col("depth") == F.col("own_from"), before)).alias("not_owned"))
    below = (steps.join(spans, "conv_id").groupBy(*NODE).agg(F.sum(
        F.col("weight") * (F.col("total") - before)
        - (F.col("total") - F.greatest(before, F.coalesce("not_owned", "total")))
    ).alias("saved_chars")))

    above = F.col("depth") - 1
    children = nodes.where("depth > 0").groupBy(
        above.alias("depth"), F.col("parent_a").alias("hash_a"), F.col("parent_b").alias("hash_b")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("parent_a"),
                           F.col("hash_b").alias("parent_b"), F.col("owner").alias("parent_conv_id"))
    trie = (nodes.join(below, NODE).join(children, NODE, "left")
            .join(parents, ["depth", "parent_a", "parent_b"], "left")
            .select(*NODE, F.col("owner").alias("conv_id"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    F.col("n_leaves").cast("long").alias("n_leaves"), "saved_chars"))
    return trie, pieces


def end_digests(pieces: DataFrame) -> DataFrame:
    """The SHA-256 of each node's whole end list, as decimal ids joined by commas. Pieces arrive
    sorted and are digested one by one, so a list of any length needs little memory."""
    texts = pieces.select(*NODE, "piece", F.array_join("conv_ids", ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            rows = zip(*(batch.column(c).to_pylist() for c in NODE), batch.column("ids").to_pylist())
            for *key, ids in rows:
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(*node, state.hexdigest())])

    def _digests(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            [*NODE, "ends_sha256"])

    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
            .mapInArrow(digest, "depth long, hash_a long, hash_b long, ends_sha256 string"))


def trie_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of ``prefix_trie``, with a digest of the ids that end there."""
    trie, pieces = prefix_trie(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    return trie.join(end_digests(pieces), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
