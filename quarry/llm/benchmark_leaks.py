"""Benchmark passages in training documents, also paraphrased ones, by latent semantic retrieval.

1. Documents are cut into short overlapping passages. Their TF-IDF weights over the benchmark's
   vocabulary form a matrix with one row for each passage of the corpus.
2. A randomised singular value decomposition finds its main directions: every partition
   multiplies its passages with a narrow random matrix, and only the small products are summed.
3. Passages and pieces of benchmark items are compared by cosine in these directions; a
   candidate must then hold most of the piece's own TF-IDF weight.
4. For a close pair, the stretch of the document around the passage decides that has the longest
   common subsequence of words with the whole item, among those of at most one and a half item
   lengths. A rewording that keeps fewer words must also hold the answer: the ``answer`` column of
   the benchmark where it has one, else the item's last quarter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import filtered, read_documents, texts_of
from .words import PUNCTUATION, distinct, hash_words

#: Words of a passage, and the distance between the starts of two passages.
STRIDE = 16
PASSAGE = 2 * STRIDE
#: Directions that the decomposition keeps.
RANK = 64
#: Texts that a task handles at once.
ROWS = 256
#: Cosine from which a passage is a candidate, and the share of the TF-IDF weight of the item's
#: piece that a candidate must hold.
MIN_COSINE = 0.35
MIN_HELD = 0.5
#: Share of an item's words, in order, that proves a leak alone, or together with the answer.
EXACT_SHARE = 0.8
PARAPHRASE_SHARE = 0.6
#: Length of the longest stretch that counts as a rewording, in item lengths.
STRETCH = 1.5
#: Terms in more than this share of passages are left out, but for the rarest ones of each item.
COMMON = 0.005
RAREST = 8
#: Known terms that a passage needs to be compared at all.
MIN_TERMS = 2


class Item(NamedTuple):
    item_id: int
    words: np.ndarray
    answer: np.ndarray


class Query(NamedTuple):
    """What tasks need to search: bounded by the size of the benchmark, not of the corpus."""
    terms: np.ndarray
    directions: np.ndarray
    pieces: np.ndarray
    held: np.ndarray
    owners: np.ndarray
    items: list[Item]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, 64 cells at a time in Python's big integers."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a.tolist()):
        places[word] |= 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


def _aligned(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch in one array. Each text starts at a multiple of PASSAGE, with at least
    STRIDE empty places before the next one, so that no passage holds words of two texts."""
    words = list(hash_words(texts, PUNCTUATION))
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum((sizes + STRIDE + PASSAGE - 1) // PASSAGE * PASSAGE)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    flat = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for start, found in zip(starts, words):
        flat[start:start + len(found)] = found
    return flat, starts


def _known(words: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are in the sorted ``terms``, and which terms they are."""
    slots = np.zeros(1 << 20, bool)
    slots[(terms >> np.uint64(44)).astype(np.int64)] = True
    place = np.flatnonzero(slots[(words >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(terms, words[place])
    at[at == len(terms)] = 0
    right = terms[at] == words[place]
    return place[right], at[right]


def _grouped(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows``, which are sorted, and the sum of ``values`` over each."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sums, sizes = values[starts], np.diff(starts, append=len(rows))
    if sizes.max(initial=0) > PASSAGE:
        return rows[starts], np.add.reduceat(values, starts, axis=0)
    for n in range(1, sizes.max(initial=0)):  # quicker than reduceat for many short groups
        longer = np.flatnonzero(sizes > n)
        sums[longer] += values[starts[longer] + n]
    return rows[starts], sums


def _summed(texts: DataFrame, width: int, add) -> np.ndarray:
    """Sum over all partitions of the arrays that ``add(total, words)`` fills."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            for part in range(0, batch.num_rows, ROWS):
                add(total, _aligned(batch.column("text").slice(part, ROWS).to_pylist())[0])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = texts.select("text").mapInArrow(run, "total binary").rdd.map(
        lambda r: np.frombuffer(r["total"]))
    return parts.treeReduce(np.add) if parts.getNumPartitions() else np.zeros(width)


def _decompose(texts: DataFrame, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The main directions of the passage-term matrix A: an orthonormal basis of A'(A R) for a
    random R. Passages are added up where they lie."""
    size, rank = len(terms), min(RANK, len(terms))
    start = np.random.default_rng(11).standard_normal((size, rank)).astype(np.float32)
    start *= weights[:, None]

    def add(total: np.ndarray, words: np.ndarray) -> None:
        place, term = _known(words, terms)
        rows, latent = _grouped(place // PASSAGE, start[term])
        order = np.argsort(term, kind="stable")
        of = np.searchsorted(rows, place[order] // PASSAGE)
        found, sums = _grouped(term[order], latent[of])
        total.reshape(size, rank)[found] += sums * weights[found][:, None]

    total = _summed(texts, size * rank, add).reshape(size, rank)
    return np.linalg.qr(total)[0].astype(np.float32)


def _benchmark_items(benchmark: DataFrame) -> list[Item]:
    """The items with words, hashed. The benchmark is the query set: it is read to the driver."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).collect()
    texts = hash_words([r["text"] for r in rows], PUNCTUATION)
    answers = hash_words([r["answer"] for r in rows], PUNCTUATION)
    return [Item(r["item_id"], w, a if len(a) else w[-max(1, len(w) // 4):])
            for r, w, a in zip(rows, texts, answers) if len(w)]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _prepare(texts: DataFrame, items: list[Item]) -> Query:
    every = np.unique(np.concatenate([i.words for i in items]))

    def count(total: np.ndarray, words: np.ndarray) -> None:
        place, term = _known(words, every)
        pairs = distinct(place // PASSAGE * len(every) + term)
        total[:-1] += np.bincount(pairs % len(every), minlength=len(every))
        total[-1] += len(words) // PASSAGE

    counts = _summed(texts, len(every) + 1, count)
    passages, counts = max(counts[-1], 1), counts[:-1]
    useful = counts <= COMMON * passages
    for item in items:
        own = np.unique(np.searchsorted(every, item.words))
        own = own[counts[own] > 0]  # a term that no passage holds finds none
        useful[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    terms = every[useful]
    weights = np.log((passages + 1) / (counts[useful] + 1)).astype(np.float32) + 1e-3
    directions = _decompose(texts, terms, weights) * weights[:, None]
    held, owners = [], []
    for n, item in enumerate(items):
        place, term = _known(item.words, terms)
        for start in range(0, max(1, len(item.words) - PASSAGE + STRIDE // 2), STRIDE // 2):
            inside = (place >= start) & (place < start + PASSAGE)
            if inside.any():
                piece = np.bincount(term[inside], minlength=len(terms)) * weights ** 2
                held.append((piece / piece.sum()).astype(np.float32))
                owners.append(n)
    held = np.array(held)
    pieces = _unit((held > 0).astype(np.float32) @ directions)
    return Query(terms, directions, pieces, held, np.array(owners), items)


def _candidates(words: np.ndarray, query: Query) -> Iterator[tuple[int, int, float]]:
    """(place, item, cosine) for passages close to a piece of an item."""
    place, term = _known(words, query.terms)
    rows = distinct(np.concatenate((place // STRIDE, place // STRIDE - 1)))
    rows = rows[rows >= 0]
    lo = np.searchsorted(place, rows * STRIDE)
    size = np.searchsorted(place, rows * STRIDE + PASSAGE) - lo
    rows, lo, size = (x[size >= MIN_TERMS] for x in (rows, lo, size))
    for block in range(0, len(rows), 4096):
        first, count = lo[block:block + 4096], size[block:block + 4096]
        # A passage is two strides long: each stride is added up once, for both its passages.
        seen = slice(first[0], first[-1] + count[-1])
        strides, sums = _grouped(place[seen] // STRIDE, query.directions[term[seen]])
        sums = np.concatenate((sums, np.zeros_like(sums[:1])))
        here = rows[block:block + 4096]
        at = [np.searchsorted(strides, r) for r in (here, here + 1)]
        at = [np.where(np.append(strides, -1)[a] == r, a, len(strides))
              for a, r in zip(at, (here, here + 1))]
        cosines = _unit(sums[at[0]] + sums[at[1]]) @ query.pieces.T
        r, p = np.divmod(np.flatnonzero(cosines >= MIN_COSINE), len(query.pieces))
        if not len(r):
            continue
        weight = query.held[np.repeat(p, count[r]), term[_ranges(first[r], count[r])]]
        good = np.add.reduceat(weight, np.cumsum(count[r]) - count[r]) >= MIN_HELD
        for i, j in zip(r[good], p[good]):
            yield int(rows[block + i]) * STRIDE, int(query.owners[j]), float(cosines[i, j])


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] numbers), first[1], ..."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def _search(texts: list[str | None], query: Query
            ) -> Iterator[tuple[int, int, float, float, int, int]]:
    """(text, item_id, cosine, share, start, end) for the benchmark items that texts hold; of
    several places of an item in a text, the one with the largest share."""
    words, starts = _aligned(texts)
    best: dict[tuple[int, int], tuple[float, float, int, int]] = {}
    tried = set()
    for place, n, cosine in _candidates(words, query):
        item = query.items[n]
        size = len(item.words)
        text = int(np.searchsorted(starts, place, side="right")) - 1
        if (n, text, place // size) in tried:
            continue
        first, last = starts[text], starts[text + 1] if text + 1 < len(starts) else len(words)
        block, longest = place // size * size, int(STRETCH * size) + 2
        lo, hi = max(first, block - longest), min(last, block + size + PASSAGE + longest)
        tried.add((n, text, place // size))
        share = common_subsequence(item.words, words[lo:hi]) / size
        if share < PARAPHRASE_SHARE or (text, n) in best and best[text, n][1] >= share:
            continue
        common, lo, hi = _best_stretch(item, words, lo, hi, longest)
        if common and ((text, n) not in best or best[text, n][1] < common / size):
            lo, hi = _tighten(item.words, words, lo, hi)
            best[text, n] = cosine, common / size, int(lo - first), int(hi - first)
    for (text, n), found in best.items():
        yield text, query.items[n].item_id, *found


def _best_stretch(item: Item, words: np.ndarray, start: int, end: int, longest: int
                  ) -> tuple[int, int, int]:
    """(common words, start, end) of the stretch of ``longest`` words that has the most words of
    the item in order, among those that prove a leak; (0, start, start) if none does."""
    size = len(item.words)
    best, most, at = (0, start, start), int(PARAPHRASE_SHARE * size) - 1, start
    while end - at > most:
        stretch = words[at:min(at + longest, end)]
        common = common_subsequence(item.words, stretch)
        if common > most and common / size >= PARAPHRASE_SHARE and (
                common / size >= EXACT_SHARE
                or common_subsequence(item.answer, stretch) / len(item.answer) >= EXACT_SHARE):
            best, most = (common, at, at + len(stretch)), common
        # One word further on, a stretch has at most one common word more.
        at += max(1, most - common + 1)
    return best


def _tighten(item: np.ndarray, words: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """The shortest stretch from ``start`` on that keeps the whole common subsequence."""
    whole = common_subsequence(item, words[start:end])
    lo, hi = start, end
    while lo < hi:  # smallest end
        middle = (lo + hi) // 2
        if common_subsequence(item, words[start:middle]) >= whole:
            hi = middle
        else:
            lo = middle + 1
    end, lo, hi = lo, start, lo
    while lo < hi:  # largest start
        middle = (lo + hi + 1) // 2
        if common_subsequence(item, words[middle:end]) >= whole:
            lo = middle
        else:
            hi = middle - 1
    return lo, end


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, share, start_word, end_word) for every item of ``benchmark``
    (item_id, text, perhaps answer) that a row of ``docs`` (doc_id, text) holds.

    ``share`` is the part of the item's words found in order. Words are runs of letters, digits
    and non-ASCII characters, A-Z lower-cased. Texts and items without words match nothing;
    repeated rows are reported as often as they occur."""
    texts = texts_of(docs)
    doc, item = (t.schema[c].dataType.simpleString()
                 for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = (f"doc_id {doc}, item_id {item}, cosine double, share double, start_word int, "
              "end_word int")
    items = _benchmark_items(benchmark)
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    query: Broadcast[Query] = docs.sparkSession.sparkContext.broadcast(_prepare(texts, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[part + text], *hit) for part in range(0, len(ids), ROWS)
                    for text, *hit in _search(
                        batch.column("text").slice(part, ROWS).to_pylist(), query.value)]
            if rows:
                types = (batch.schema.field("doc_id").type, pa.int64(), pa.float64(),
                         pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["doc_id", "item_id", "cosine", "share", "start_word", "end_word"])

    return texts.mapInArrow(search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``benchmark_leaks`` finds no item."""
    items = _benchmark_items(benchmark)
    if not items:
        return docs
    query = docs.sparkSession.sparkContext.broadcast(_prepare(texts_of(docs), items))

    def clean(texts: list[str | None]) -> list[bool]:
        found = {text + part for part in range(0, len(texts), ROWS)
                 for text, *_ in _search(texts[part:part + ROWS], query.value)}
        return [i not in found for i in range(len(texts))]
    return filtered(docs, clean)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def benchmark_leaks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
