"""Pack documents into training sequences of a fixed length, related documents side by side
(after Shi et al., "In-Context Pretraining", 2023, with BM25 in place of dense retrieval).

Every document is tokenized once and stored as binary ids. Documents are dealt to shards by a
min-hash of their tokens, so that similar ones tend to meet. Each shard has an inverted index with
BM25 weights, whose document frequencies are those of the whole corpus. A seed document opens a
window. The index ranks the shard's unused documents by their likeness to the seed, and they fill
the window in this order. The last one is cut at the window's end and its rest is the next seed.

Windows are full, so nothing is padded. Only where a task runs out of documents is its last window
cut into shorter ones, with powers of two as lengths.
"""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from ..session import partitions_for
from .byte_tokens import PATTERN, Transducer, read_ranks
from .store import read_documents, stored, texts_of
from .words import distinct, mix

RANKS_FILE = "byte_bpe_50k.tiktoken"
WINDOW = 2048
#: Token id after each document.
END = 1
#: Documents and tokens that one shard's index holds at most (one longer document fits too).
SHARD_DOCS = 1024
SHARD_TOKENS = 1 << 22
#: Tokens that one task packs, shard after shard.
TASK_TOKENS = 1 << 23
#: Texts that a worker tokenizes at once.
SLICE_ROWS = 200
K1, B = 1.2, 0.75


def _has_long_gap(text: str, block: int = 500) -> bool:
    """Whether one of the text's blocks is all white space, as in every run of two blocks."""
    return any(text[i:i + block].isspace() for i in range(0, len(text), block))


class Tokenizer:
    """Token ids of whole texts. The fast encoder cannot read very long runs of white space, so
    texts that hold one are encoded by the transducer, with the same result."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks, self._patient = ranks, None
        self._fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                       special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if _has_long_gap(text):
            self._patient = self._patient or Transducer(self._ranks)
            return self._patient.encode(text)
        return np.frombuffer(array("I", self._fast.encode_ordinary(text)), np.uint32)


def tokenized(docs: DataFrame, vocabulary: dict[bytes, int], end: int, width: str) -> DataFrame:
    """(doc_id, n, ids, likeness) of every row of ``docs``: the number of tokens with the end
    token, their ids as numbers of type ``width``, and the min-hash of the different ones."""
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary))
    order = mix(np.arange(1 << 17, dtype=np.uint64)).view(np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last = shared.value, np.array([end], width)
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                found = [np.append(tokenizer.encode(t).astype(width), last)
                         for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(map(len, found), pa.int64()),
                     pa.array([ids.tobytes() for ids in found], pa.binary()),
                     pa.array([order[ids].min() for ids in found], pa.int64())],
                    ["doc_id", "n", "ids", "likeness"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(encode, f"doc_id {kind}, n long, ids binary, likeness long")


def document_frequencies(encoded: DataFrame, width: str) -> np.ndarray:
    """For every token id, how many documents hold it. Each task sends one row per token it saw;
    the result is as long as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 17, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                seen[distinct(np.frombuffer(ids.as_buffer(), width))] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["token", "docs"])

    rows = (encoded.select("ids").mapInArrow(count, "token long, docs long")
            .groupBy("token").agg(F.sum("docs").alias("docs")).toPandas())
    frequencies = np.zeros(1 << 17, np.int64)
    frequencies[rows["token"]] = rows["docs"]
    return frequencies


class ShardIndex:
    """An inverted index of a shard's documents with BM25 weights."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        lengths = np.array([len(t) for t in texts])
        doc = np.repeat(np.arange(len(texts)), lengths)
        # One number for each (token, document), so that one sort groups the postings.
        pairs, times = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + doc,
                                 return_counts=True)
        token, doc = np.divmod(pairs, len(texts))
        # A token that tells nothing, or that no other document holds, ranks no neighbour.
        useful = ((rarity > 0) & (np.bincount(token, minlength=len(rarity)) > 1))[token]
        token, self._doc, times = token[useful], doc[useful], times[useful]
        damping = K1 * (1 - B + B * lengths[self._doc] / mean_length)
        self._weight = rarity[token] * times * (K1 + 1) / (times + damping)
        self._starts = np.searchsorted(token, np.arange(len(rarity) + 1))
        self._size = len(texts)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the different tokens of ``query``."""
        terms = distinct(query)
        starts = self._starts[terms]
        sizes = self._starts[terms + 1] - starts
        starts, sizes = starts[sizes > 0], sizes[sizes > 0]
        if not len(sizes):
            return np.zeros(self._size)
        # Places of all postings in one array: steps of one, and a jump to each next list.
        steps = np.ones(sizes.sum(), np.int64)
        steps[0] = starts[0]
        steps[np.cumsum(sizes)[:-1]] = starts[1:] - starts[:-1] - sizes[:-1] + 1
        at = np.cumsum(steps)
        return np.bincount(self._doc[at], self._weight[at], self._size)


class Packer:
    """Fills windows from shard after shard; an open window stays open for the next shard."""

    def __init__(self, window: int, rarity: np.ndarray, mean_length: float):
        self._window, self._rarity, self._mean = window, rarity, mean_length
        self._open: list[tuple] = []  # pieces: doc_id, start, ids, tokens of the document
        self._held = 0
        self._seed: np.ndarray | None = None

    def _add(self, doc_id, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Put a whole document into the open window and as many further ones as it needs."""
        at = 0
        while at < len(ids):
            if not self._held:
                self._seed = ids
            part = ids[at:at + self._window - self._held]
            self._open.append((doc_id, at, part, len(ids)))
            self._held += len(part)
            at += len(part)
            if self._held == self._window:
                yield self._open
                self._open, self._held = [], 0

    def pack(self, doc_ids: list, texts: list[np.ndarray]) -> Iterator[list[tuple]]:
        """Windows that are filled while the documents of one shard are used up."""
        index = ShardIndex(texts, self._rarity, self._mean)
        unused = np.ones(len(texts), bool)
        while unused.any():
            if self._held:
                scores = np.where(unused, index.scores(self._seed), -1.0)
                ranked = np.argsort(-scores, kind="stable")[:np.count_nonzero(unused)]
            else:
                ranked = [int(np.argmax(unused))]
            for i in ranked:
                unused[i] = False
                filled = list(self._add(doc_ids[i], texts[i]))
                yield from filled
                if filled or len(ranked) == 1:
                    break

    def close(self) -> Iterator[list[tuple]]:
        """The open window, cut into windows with powers of two as lengths."""
        pieces, left = self._open, self._held
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, start, ids, total = pieces[0]
                window.append((doc_id, start, ids[:room], total))
                pieces = ([(doc_id, start + room, ids[room:], total)] if len(ids) > room else []
                          ) + pieces[1:]
                room -= len(window[-1][2])
            yield window


def _shards(batches: Iterator[pa.RecordBatch], width: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, texts, tokens = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
            doc_ids.append(doc_id)
            texts.append(np.frombuffer(ids, width))
            tokens += len(texts[-1])
            if len(texts) == SHARD_DOCS or tokens >= SHARD_TOKENS:
                yield doc_ids, texts
                doc_ids, texts, tokens = [], [], 0
    if texts:
        yield doc_ids, texts


def pack_documents(docs: DataFrame, ranks_file: str, window: int = WINDOW, end: int = END
                   ) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``window`` tokens.

    Returns one row per piece of a document: doc_id, start (tokens of its document before it),
    length, ids (little-endian 32-bit numbers), doc_tokens (with the end token), sequence_id and
    offset, its place in the sequence. Each token lies in exactly one piece. A null or empty text
    is its end token alone. Rows that repeat an id are packed as often as they occur; null ids stay
    null. Very long documents run through several sequences. An empty table gives an empty
    result."""
    spark = docs.sparkSession
    vocabulary = read_ranks(ranks_file)
    # Between the steps, ids take two bytes where they fit.
    width = "<u2" if max(end, *vocabulary.values()) < 1 << 16 else "<u4"
    encoded = stored(tokenized(docs, vocabulary, end, width), "token-ids")
    count, tokens = encoded.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    mean = tokens / max(count, 1)
    seen = document_frequencies(encoded, width)
    # Tokens that half of the documents hold tell nothing: their weight is 0.
    rarity = spark.sparkContext.broadcast(
        np.maximum(np.log((count - seen + 0.5) / (seen + 0.5)), 0.0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = (f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    schema = to_arrow_schema(DataType.fromDDL(pieces))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, rarity.value, mean)
        numbers = itertools.count(TaskContext.get().partitionId() << 40)

        def rows(windows: Iterator[list[tuple]]) -> pa.RecordBatch:
            out = []
            for parts in windows:
                number, offset = next(numbers), 0
                for doc_id, start, ids, total in parts:
                    out.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                    offset += len(ids)
            columns = list(zip(*out)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema)

        for doc_ids, texts in _shards(batches, width):
            yield rows(packer.pack(doc_ids, texts))
        yield rows(packer.close())

    # Ties in likeness are broken by id, so a large group of copies spreads over several tasks.
    tasks = partitions_for(spark, tokens, TASK_TOKENS)
    dealt = encoded.repartitionByRange(tasks, "likeness", "doc_id")
    return dealt.select("doc_id", "ids").mapInArrow(pack, pieces)


def packing_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids. The rank file is
    read from ``folder``, which defaults to the folder TOKENIZER_DIR names."""
    ranks_file = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_documents(read_documents(spark, data_dir), ranks_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
