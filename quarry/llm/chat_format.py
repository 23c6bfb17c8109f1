"""Chat transcripts from reply trees: one training text for each chosen branch.

Messages form trees: each has an id and the id of the message it answers. Iterative self-joins
on the parent double their reach in each round, so a branch of n messages takes log2(n) rounds.
They give every message its depth, the score of its branch and its offset in the formatted text.
The leaves of each tree are then ranked by score, and each chosen leaf walks back to its root
over the same joins. Very long conversations are put together piece by piece.

Format: ``<|turn|>role<|text|>text<|end|>`` for each message. Where a role or a text holds a
control string itself, of this format or another common one, a backslash after its first
character breaks it up; ``parse_chat`` takes it out again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings that never appear unbroken inside a role or text.
CONTROL = [TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
           "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
#: Messages that are joined into one piece of a conversation.
PIECE = 512

_REST = "|".join(sorted({re.sub(r"([|\[\]/<>])", r"\\\1", c[1:]) for c in CONTROL}))
_ESCAPE = rf"([<\[])(\\*)(?={_REST})"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_REST})")


def escaped(text: F.Column) -> F.Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"$1\\$2")


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def parse_chat(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = (turn.removesuffix(END).split(TEXT, 1) for turn in text.split(TURN)[1:])
    return [(unescaped(role), unescaped(body)) for role, body in turns]


def _branches(turns: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """For every message the sums over its branch up to the root: messages, score and characters.
    Also, for each round, its ancestor at distance 1, 2, 4, ...

    A round adds the sums of the ancestor reached so far, which doubles the reach. Only messages
    that have not reached their root yet take part in it. Messages whose parents form a cycle
    never reach one and are left out."""
    sums = ["depth", "total", "span"]
    climbing = turns.select("tree_id", "message_id", F.col("parent_id").alias("up"),
                            F.lit(1).cast("long").alias("depth"),
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
                            F.col("chars").alias("span"))
    rooted = climbing.where("up IS NULL")
    climbing = climbing.where("up IS NOT NULL")
    jumps: list[DataFrame] = []
    rounds = turns.count().bit_length() + 1
    while len(jumps) < rounds and not climbing.isEmpty():
        jumps.append(climbing.select("message_id", "up"))
        above = rooted.union(climbing).select(F.col("message_id").alias("up"),
                                              F.col("up").alias("next"),
                                              *(F.col(c).alias(f"more_{c}") for c in sums))
        moved = stored(climbing.join(above, "up", "left").select(
            "tree_id", "message_id", F.col("next").alias("up"),
            *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums)), "branches")
        rooted = rooted.union(moved.where("up IS NULL"))
        climbing = moved.where("up IS NOT NULL")
    return rooted.drop("up"), jumps


def format_chats(messages: DataFrame, branches: int = 1, learn_from: str = "assistant"
                 ) -> DataFrame:
    """Format the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has tree_id, message_id (unique), parent_id (null for a root), role, text and
    score. Returns tree_id, branch (1 has the largest sum of scores, ties by message_id), n_turns,
    formatted, and loss_mask: start and end, in code points, of each text by ``learn_from``.
    Null roles and texts count as empty, null scores as 0. A message whose parent is missing is a
    root. Other columns are ignored; an empty table gives an empty result."""
    turns = stored(
        messages.select(
            "tree_id", "message_id", "parent_id", "score",
            F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)).alias("head"),
            escaped(F.col("text")).alias("body"), F.col("role").eqNullSafe(learn_from).alias("learn"))
        .withColumn("chars", (F.length("head") + F.length("body") + len(END)).cast("long")), "turns")
    rooted, jumps = _branches(turns)

    best = Window.partitionBy("tree_id").orderBy(F.col("total").desc(), "message_id")
    answered = turns.where("parent_id IS NOT NULL").select(F.col("parent_id").alias("message_id"))
    chosen = (rooted.join(answered, "message_id", "left_anti")
              .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches))
    path = chosen.select("branch", "message_id")
    for jump in reversed(jumps):
        both = F.array_compact(F.array("message_id", "up"))
        path = path.join(jump, "message_id", "left").select(
            "branch", F.explode(both).alias("message_id"))

    start = F.col("span") - F.col("chars") + F.length("head")
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("text"), F.when(
        F.col("learn"), F.struct(start.alias("start"), (start + F.length("body")).alias("end"))
    ).alias("learn"))
    pieces = (path.join(rooted.select("message_id", "depth", "span"), "message_id")
              .join(turns.select("tree_id", "message_id", "head", "body", "learn", "chars"),
                    "message_id")
              .groupBy("tree_id", "branch", F.floor((F.col("depth") - 1) / PIECE).alias("piece"))
              .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .select("tree_id", "branch", F.struct(
                  "piece", F.size("turns").cast("long").alias("n"),
                  F.array_join("turns.text", "").alias("text"),
                  F.filter("turns.learn", lambda s: s.isNotNull()).alias("learn")).alias("part")))
    return (pieces.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list("part")).alias("p"))
            .select("tree_id", "branch",
                    F.aggregate("p.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_turns"),
                    F.array_join("p.text", "").alias("formatted"),
                    F.flatten("p.learn").alias("loss_mask")))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of conversations without branches (conv_id, turn, role, text), as trees: every row
    answers the one before it by turn; rows with equal turns follow by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return rows.select(
        F.col("conv_id").alias("tree_id"), F.struct("conv_id", "n").alias("message_id"),
        F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))
