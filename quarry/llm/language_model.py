"""Text likelihood under a hidden Markov model that is trained on the whole corpus.

The hidden states move from word to word, and each state has its own probabilities for classes of
words; within its class, a word has its share of the corpus counts. So the model has few
parameters for each state, whatever the vocabulary, and still uses the count of every word.

* Training: Baum-Welch. Each partition runs the forward-backward recursion over its texts, cut
  into stretches of 64 words, and adds up expected counts. Their sum over all partitions gives
  the next parameters. A first guess comes from a few texts, the final rounds see all of them.
* Scoring: the scaled forward recursion over the whole text gives its exact likelihood.

Word counts grow with the corpus and are never gathered in one place: they are joined to blocks
of documents of bounded size, one table of the block's own words for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .store import read_documents, stored, texts_of
from .words import hash_words, mix

STATES = 4
#: Word classes, chosen by hash: a frequent word dominates its class.
CLASSES = 4096
#: Texts that the first guess is made from, and its rounds.
FIRST_TEXTS = 1000
FIRST_ROUNDS = 12
#: Rounds of Baum-Welch over all training texts.
ROUNDS = 2
STRETCH = 64
#: Characters of text in a block of documents, about.
BLOCK_CHARS = 8_000_000

#: Texts that a task handles at once.
ROWS = 512

_U = np.uint64
#: The token that ends every text.
END = _U(0x656E64)


class Chain(NamedTuple):
    """start: per state; move: state x state; emit: class x state. Rows of ``move`` and columns of
    ``emit`` sum to 1."""
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _classes(tokens: np.ndarray) -> np.ndarray:
    return (mix(tokens) >> _U(52)).astype(np.int64)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, END after each text, and the number of tokens of each."""
    found = [np.append(w, END) for w in hash_words(texts)]
    return np.concatenate(found or [np.zeros(0, _U)]), np.array([len(w) for w in found], np.int64)


def _stretches(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the stretches that texts of these sizes are cut into."""
    counts = -(-sizes // length)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (np.cumsum(sizes) - sizes)[text] + number * length
    return start, np.minimum(length, sizes[text] - number * length)


def expected_counts(tokens: np.ndarray, sizes: np.ndarray, chain: Chain) -> Chain:
    """The counts that forward-backward expects for starts, moves and emissions."""
    start, size = _stretches(sizes, STRETCH)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    classes = _classes(tokens)
    live = [int(np.searchsorted(-size, -t, side="left")) for t in range(STRETCH + 1)]
    steps = [chain.emit[classes[start[:live[t + 1] or 0] + t]] if t < STRETCH else None
             for t in range(STRETCH)]
    forward, scale = [], []
    for t, seen in enumerate(steps):
        n = len(seen)
        now = (chain.start if t == 0 else forward[-1][:n] @ chain.move) * seen
        total = now.sum(axis=1, keepdims=True)
        forward.append(now / total)
        scale.append(total)
    moves, emit = np.zeros_like(chain.move), np.zeros_like(chain.emit)
    backward = np.ones_like(forward[0])
    for t in range(STRETCH - 1, -1, -1):
        n = len(steps[t])
        if not n:
            continue
        state = forward[t] * backward[:n]
        state /= state.sum(axis=1, keepdims=True)
        at = classes[start[:n] + t]
        for k in range(STATES):
            emit[:, k] += np.bincount(at, state[:, k], CLASSES)
        if t:
            ahead = steps[t] * backward[:n] / scale[t]
            moves += chain.move * (forward[t - 1][:n].T @ ahead)
            backward[:n] = ahead @ chain.move.T
    return Chain(state.sum(axis=0) if len(start) else np.zeros(STATES), moves, emit)


def _normalised(counts: Chain) -> Chain:
    start, move, emit = (c + s for c, s in zip(counts, (1.0, 1.0, 0.01)))
    return Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True),
                 emit / emit.sum(axis=0))


def _first_guess(texts: list[str | None]) -> Chain:
    rng = np.random.default_rng(5)
    tokens, sizes = _tokens(texts)
    move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    chain = Chain(np.full(STATES, 1 / STATES), move,
                  _normalised(Chain(np.ones(1), np.ones((1, 1)),
                                    rng.random((CLASSES, STATES)))).emit)
    for _ in range(FIRST_ROUNDS if len(tokens) else 0):
        chain = _normalised(expected_counts(tokens, sizes, chain))
    return chain


def _all_counts(texts: DataFrame, chain: Chain) -> Chain:
    """Expected counts of all ``texts``, summed over partitions."""
    shapes = [part.shape for part in chain]
    cuts = np.cumsum([part.size for part in chain])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cuts[-1])
        for batch in batches:
            for part in range(0, batch.num_rows, ROWS):
                tokens, sizes = _tokens(batch.column("text").slice(part, ROWS).to_pylist())
                total += np.concatenate([c.ravel() for c in expected_counts(tokens, sizes, chain)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = texts.select("text").mapInArrow(run, "total binary").rdd.map(
        lambda r: np.frombuffer(r["total"]))
    total = parts.treeReduce(np.add) if parts.getNumPartitions() else np.zeros(cuts[-1])
    return Chain(*(p.reshape(s) for p, s in zip(np.split(total, cuts[:-1]), shapes)))


def train(texts: DataFrame) -> Chain:
    """Fit the hidden states on ``texts`` (doc_id, text)."""
    few = texts.orderBy(F.xxhash64("doc_id"), "doc_id").select(F.substring("text", 1, 20_000))
    chain = _first_guess([r[0] for r in few.limit(FIRST_TEXTS).collect()])
    for _ in range(ROUNDS):
        chain = _normalised(_all_counts(texts, chain))
    return chain


def log_likelihoods(tokens: np.ndarray, sizes: np.ndarray, chain: Chain) -> np.ndarray:
    """log10 probability of each text's sequence of word classes, by the forward recursion.

    Long texts are cut into stretches that run side by side: each carries one row for every state
    it may begin in, and the stretches of a text are then multiplied in order."""
    length = 256
    start, size = _stretches(sizes, length)
    order = np.argsort(-size, kind="stable")
    classes = _classes(tokens)
    rows = np.tile(np.eye(STATES), (len(start), 1, 1))
    logs = np.zeros(len(start))
    live = np.searchsorted(-size[order], -np.arange(length), side="left")
    first = np.append(0, np.cumsum(sizes)[:-1]) if len(sizes) else sizes
    opening = np.isin(start, first)
    sorted_start, sorted_opening = start[order], opening[order]
    for t in range(int(size.max(initial=0))):
        n = live[t]
        now = rows[:n]
        moved = now @ chain.move
        if t == 0:
            moved[sorted_opening[:n]] = chain.start
        moved *= chain.emit[classes[sorted_start[:n] + t]][:, None, :]
        if t % 8 == 7 or t == length - 1:
            total = moved.sum(axis=(1, 2))
            moved /= total[:, None, None]
            logs[:n] += np.log10(total)
        rows[:n] = moved
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    rows, logs = rows[back], logs[back]
    counts = -(-sizes // length)
    offsets = np.cumsum(counts) - counts
    state, result = np.full((len(sizes), STATES), 1 / STATES), np.zeros(len(sizes))
    by_count = np.argsort(-counts, kind="stable")
    for number in range(int(counts.max(initial=0))):
        n = int(np.searchsorted(-counts[by_count], -number, side="left"))
        text = by_count[:n]
        stretch = offsets[text] + number
        now = np.einsum("ij,ijk->ik", state[text], rows[stretch])
        total = now.sum(axis=1)
        state[text] = now / total[:, None]
        result[text] += np.log10(total) + logs[stretch]
    return result


def fold() -> F.Column:
    """A fixed fifth of the documents, 0 to 4, by their id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))


def score_texts(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score.

    The model learns from rows that are not ``held_out``. Words are split at ASCII white space,
    A-Z lower-cased, and an end follows the last word, so an empty or null text has one token.
    ``n_known`` counts tokens with a training count, ``base_score`` is the log10 probability
    under smoothed single-word frequencies, ``score`` that under the hidden Markov model.
    Repeated rows are scored as often as they occur."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = texts_of(docs).withColumn("held_out", held_out)
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)),
                                             F.lit(blocks)).cast("int"))
    chain = train(texts.where("NOT held_out"))

    def vocabulary(key, rows):
        words, counts = np.zeros(0, _U), np.zeros(0, np.int64)
        for batch in rows.to_batches(ROWS):
            tokens, sizes = _tokens(batch.column("text").to_pylist())
            used = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), sizes)
            words, place = np.unique(np.concatenate((words, tokens)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, used)), len(words)).astype(np.int64)
        return pa.table({"block": np.full(len(words), key[0].as_py(), np.int32),
                         "word": words.view(np.int64), "own": counts})

    own = texts.select("block", "held_out", "text").groupBy("block").applyInArrow(
        vocabulary, "block int, word long, own long")
    word = Window.partitionBy("word")
    counted = stored(own.select("block", "word", F.sum("own").over(word).alias("n"), (
        F.row_number().over(word.orderBy("block")) == 1).alias("first")), "word-counts")
    classes = np.zeros((CLASSES, 2))

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, 2))
        for batch in batches:
            at = _classes(batch.column("word").to_numpy().view(_U))
            n = batch.column("n").to_numpy()
            total[:, 0] += np.bincount(at, n, CLASSES)
            total[:, 1] += np.bincount(at, n > 0, CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = counted.where("first").select("word", "n").mapInArrow(by_class, "total binary").rdd.map(
        lambda r: np.frombuffer(r["total"]).reshape(CLASSES, 2))
    if parts.getNumPartitions():
        classes = parts.treeReduce(np.add)
    tokens_n, words_n = (int(x) for x in classes.sum(axis=0))
    model = spark.sparkContext.broadcast((chain, classes))  # about 200 KB

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        chain, classes = model.value
        words, counts = known.column("word").to_numpy().view(_U), known.column("n").to_numpy()
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        kind = _classes(words)
        base = np.log10((counts + 0.5) / (tokens_n + 0.5 * (words_n + 1)))
        share = np.log10((counts + 0.5) / (classes[kind, 0] + 0.5 * (classes[kind, 1] + 1)))
        out = []
        for batch in docs.to_batches(ROWS):
            tokens, sizes = _tokens(batch.column("text").to_pylist())
            at, first = np.searchsorted(words, tokens), np.cumsum(sizes) - sizes
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((counts[at] > 0).astype(np.int64), first),
                "train_tokens": np.full(len(sizes), tokens_n),
                "base_score": np.add.reduceat(base[at], first),
                "score": np.add.reduceat(share[at], first) + log_likelihoods(tokens, sizes, chain)}))
        return pa.concat_tables(out)

    return (texts.groupBy("block").cogroup(counted.select("block", "word", "n").groupBy("block"))
            .applyInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                 "train_tokens long, base_score double, score double"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document; fold 1 is held out from training to judge the model."""
    return score_texts(read_documents(spark, data_dir), fold() == 1)
