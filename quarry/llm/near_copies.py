"""Near copies: an exact similarity join of word-shingle sets that treats small and large sets
differently (after Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees",
SIGMOD 2018, here for the Jaccard coefficient).

Two sets link when their Jaccard coefficient is at least 0.75. All shingles have one global
order, rare ones first. Linked sets must share their first two common shingles within a short
prefix of each. So

* small sets are joined on all two-element subsets of that prefix: few keys, and very selective;
* large sets would have too many subsets. Their prefix shingles go to inverted lists, which are
  scanned for partners.

The size that separates them is the one with the lowest estimated cost. Shingle frequencies only
order the shingles, so a fixed table of counters is enough, and no link depends on its errors.

Groups of copies never become all their pairs. Equal sets are one set. In each list, all sets are
first compared with one pivot, the set made up most of shared shingles. Links then merge sets
into components, and only pairs in one list but in different components are left to check. All
pairs are filtered by a bound on their difference, from parity sketches that grow with the sets,
before whole sets are compared. Every possible link is thus either checked or lies within one
component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import Rounds, setting
from .store import read_documents, restricted, stored, texts_of
from .words import distinct, hash_words, mix, shingle_hashes, whole_groups

SHINGLE_WORDS = 5
#: Counters for shingle frequencies: 4 MB, whatever the size of the corpus.
COUNTERS = 1 << 20
#: Set sizes up to this may count as small.
LARGEST_SMALL = 64
#: Cost of an entry in an inverted list, which is scanned, relative to that of a subset key.
SCAN_COST = 4
#: Tables of counters that one task adds up.
TABLES_AT_ONCE = 8
#: Bits of the sketches that are compared within lists.
SKETCH_BITS = 2048
#: Parts in which the join keys are grouped and the sets of their lists compared, one after the
#: other. The shuffle files of only one are on disk at a time.
KEY_PARTS = 4
#: Members of a list that one task compares at once.
BLOCK = 4096

_U = np.uint64


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for words in hash_words(batch.column("text").to_pylist()):
        yield distinct(shingle_hashes(words, SHINGLE_WORDS))


def _prefix(size):
    """How many of a set's first shingles must hold the first one shared with a linked set."""
    return size - (3 * size + 3) // 4 + 1


def _sum_of(tables: Iterable[np.ndarray]) -> np.ndarray:
    """The sum of tables of counters, which stop at 2 ** 31: enough to order by."""
    total = np.zeros(COUNTERS + LARGEST_SMALL + 1, np.uint32)
    for table in tables:
        total = np.minimum(total + np.minimum(table, np.uint32(1 << 31) - np.uint32(1)), np.uint32(1 << 31))
    return total


def _frequencies(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For the first bits of shingle hashes, how many texts have them, and how many small sets
    of each size there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS + LARGEST_SMALL + 1, np.uint32)
        for batch in batches:
            for shingles in _shingle_sets(batch):
                counts[(shingles >> _U(44)).astype(np.int64)] += 1
                if len(shingles) <= LARGEST_SMALL:
                    counts[COUNTERS + len(shingles)] += 1
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (value for batch in batches for value in batch.column("counts"))
        total = _sum_of(np.frombuffer(value.as_buffer(), np.uint32) for value in rows)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    # Each step adds up a few tables in a task, until the driver gets only one.
    parts = texts.select("text").mapInArrow(count, "counts binary")
    tables = parts.rdd.getNumPartitions()
    while tables > 1:
        tables = -(-tables // TABLES_AT_ONCE)
        parts = parts.repartition(tables).mapInArrow(add, "counts binary")
    counts = _sum_of(np.frombuffer(r["counts"], np.uint32) for r in parts.collect())
    return counts[:COUNTERS], counts[COUNTERS:].astype(np.int64)


def small_boundary(sizes: np.ndarray) -> int:
    """The largest size of a small set, by cost; ``sizes[n]`` is the number of sets of size n.
    Sets between 3/4 of the boundary and the boundary may link to small and large ones and so
    pay for both."""
    size = np.arange(len(sizes))
    prefix = _prefix(size)
    subsets, scans = prefix * (prefix + 1) // 2, SCAN_COST * prefix
    cost = [(sizes * subsets)[:b + 1].sum() + (sizes * scans)[4 * size > 3 * b].sum()
            for b in range(1, len(sizes))]
    return 1 + int(np.argmin(cost))


def _keys(first: np.ndarray, n: int, boundary: int) -> np.ndarray:
    """Join keys of a set of ``n`` shingles from its first ones in the global order."""
    keys = []
    if n <= boundary:
        i, j = np.triu_indices(len(first), 1)
        keys.append(mix(mix(first[i]) + mix(first[j])))
    if 4 * n > 3 * boundary:
        keys.append(first[:_prefix(n)])
    return np.concatenate(keys).view(np.int64)


def parity_sketches(shingles: np.ndarray) -> tuple[bytes, bytes | None]:
    """Parities of the numbers of shingles in SKETCH_BITS classes and, for a set that needs more
    to be told apart, in two to four times as many classes as it has shingles."""
    width = max(SKETCH_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    places = (mix(shingles) & _U(width - 1)).astype(np.int64)
    wide = np.packbits((np.bincount(places, minlength=width) & 1).astype(bool))
    narrow = np.bitwise_xor.reduce(wide.reshape(-1, SKETCH_BITS // 8), axis=0)
    return narrow.tobytes(), wide.tobytes() if width > SKETCH_BITS else None


def _sketches(texts: DataFrame, kind: str) -> DataFrame:
    """Per row: set size, digest of the set, share of rare shingles in hundredths of a logarithm,
    both parity sketches, join keys."""
    counts, sizes = _frequencies(texts)
    boundary = small_boundary(sizes)
    shared = texts.sparkSession.sparkContext.broadcast(np.minimum(counts, np.uint32((1 << 24) - 1)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            rows = []
            for shingles in _shingle_sets(batch):
                n = len(shingles)
                if not n:
                    rows.append((0, None, 0, None, None, []))
                    continue
                seen = counts[(shingles >> _U(44)).astype(np.int64)]
                seen = np.maximum(seen, 1)
                order = seen.astype(_U) << _U(40) | shingles & _U((1 << 40) - 1)
                wanted = min(_prefix(n) + 1, n)
                first = np.argpartition(order, wanted - 1)[:wanted]
                first = shingles[first[np.argsort(order[first])]]
                digest = blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((n, digest, -round(100 * float(np.log(seen).mean())),
                             *parity_sketches(shingles), _keys(first, n, boundary)))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, (
                    pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary(),
                    pa.list_(pa.int64())))],
                ["doc_id", "n", "digest", "rarity", "bits", "wide", "keys"])

    return texts.mapInArrow(sketch, f"doc_id {kind}, n long, digest binary, rarity int, "
                                    "bits binary, wide binary, keys array<long>")


def _linked(pairs: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have a Jaccard coefficient of 0.75 or more."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in _shingle_sets(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())],
                                             ["doc_id", "set"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), _U) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")))
    whole = stored(restricted(texts, needed).mapInArrow(sets, f"doc_id {kind}, set binary"),
                   "shingle-sets")
    both = (pairs.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b"))
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _may_link(bits: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets may have a Jaccard coefficient of 0.75, by their parity sketches. Sketches
    differ in no more bits than the sets have elements that are not common, and linked sets have
    at most a seventh of their summed sizes of those."""
    return 7 * np.bitwise_count(bits ^ other).sum(axis=-1).astype(np.int64) <= sizes


def _plausible(pairs: DataFrame, single: DataFrame, kind: str) -> DataFrame:
    """The pairs (a, b) that may link by their parity sketches, compared at the narrower width."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            bits = [batch.column(c).to_pylist() for c in ("bits_a", "bits_b")]
            sizes = batch.column("sizes").to_numpy()
            widths = np.array([min(len(a), len(b)) for a, b in zip(*bits)], np.int64)
            for width in distinct(widths):
                rows = np.flatnonzero(widths == width)
                a, b = (np.stack([np.bitwise_xor.reduce(np.frombuffer(side[i], _U).reshape(
                    -1, width // 8), axis=0) for i in rows]) for side in bits)
                keep[rows] = _may_link(a, b, sizes[rows])
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sketch = single.select("doc", "n", F.coalesce("wide", "bits"))
    return (pairs.join(sketch.toDF("a", "n_a", "bits_a"), "a")
            .join(sketch.toDF("b", "n_b", "bits_b"), "b")
            .select("a", "b", "bits_a", "bits_b", (F.col("n_a") + F.col("n_b")).alias("sizes"))
            .mapInArrow(check, f"a {kind}, b {kind}"))


def _components(links: DataFrame) -> DataFrame:
    return stored(connected_components(links.select(
        F.col("a").alias("user_id"), F.col("b").alias("follower_id"))), "components").toDF(
        "doc", "component")


def _across(lists: DataFrame, kind: str) -> DataFrame:
    """Pairs in one list that lie in different components and may link by size and sketch."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "cell"]):
            docs, sizes, parts, keys, cells = (
                table.column(c).to_numpy() for c in ("doc", "n", "component", "key", "cell"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), _U).reshape(
                len(docs), -1)
            new = (keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1])
            bounds = np.concatenate(([0], np.flatnonzero(new) + 1, [len(docs)]))
            for start, end in zip(bounds, bounds[1:]):
                for i in range(start, end - 1):
                    rest = slice(i + 1, end)
                    may = (parts[rest] != parts[i]) & (4 * sizes[rest] >= 3 * sizes[i]) & (
                        3 * sizes[rest] <= 4 * sizes[i])
                    j = np.flatnonzero(may) + i + 1
                    j = j[_may_link(bits[j], bits[i], sizes[j] + sizes[i])]
                    if len(j):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(docs[j], docs[i])),
                             pa.array(np.maximum(docs[j], docs[i]))], ["a", "b"])

    return (lists.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(scan, f"a {kind}, b {kind}").distinct())


def _in_part(number: int) -> Column:
    return F.pmod("key", F.lit(KEY_PARTS)) == number


def _lists(single: DataFrame) -> DataFrame:
    """The sets that share each join key, with their place in the key's list and its pivot. Keys of
    one set only are left out: most of them, so what is grouped is far more than what stays."""
    by_key = Window.partitionBy("key").orderBy("rarity", "doc")

    def part(number: int) -> DataFrame:
        keys = single.select(F.explode("keys").alias("key"), "doc", "n", "rarity").where(
            _in_part(number))
        return stored(
            keys.select("key", "doc", "n", F.row_number().over(by_key).alias("place"),
                        F.first("doc").over(by_key).alias("pivot"),
                        F.first("n").over(by_key).alias("pivot_n"),
                        F.lead("doc").over(by_key).alias("next"))
            .where("place > 1 OR next IS NOT NULL").drop("next"), "shingle-lists")

    return reduce(DataFrame.union, map(part, range(KEY_PARTS)))


def _open_lists(labelled: DataFrame, single: DataFrame) -> DataFrame:
    """The lists that hold sets of several components, with the sets' sketches. A long list is dealt
    to cells, one for each two of its blocks."""
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("lo"),
                                         F.max("component").alias("hi"), F.max("place").alias("size"))
             .where("lo != hi").select("key", F.floor((F.col("size") - 1) / BLOCK).alias("last")))
    own = F.floor((F.col("place") - 1) / BLOCK)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), "last"), lambda other: F.concat_ws(
        ":", F.least(own, other), F.greatest(own, other)))
    return (labelled.join(mixed, "key").select("key", "doc", "n", "component",
                                               F.explode(cells).alias("cell"))
            .join(single.select("doc", "bits").repartition("doc").distinct(), "doc"))


def near_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (integer doc_id, text): doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to, its own included.

    Words are split at ASCII white space, A-Z lower-cased. A text with fewer than five words has
    its whole sequence as its one shingle. Texts without words have none and link with nothing.
    Rows with a null id take part in no link. An empty table gives an empty result.

    Each step is stored, and Spark then drops the files that the step shuffled."""
    with setting(docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return _near_copies(docs)


def _near_copies(docs: DataFrame) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = texts_of(docs)
    all_sketches = Rounds(docs.sparkSession, "shingle-sketches")
    sketches = all_sketches.put(_sketches(texts, kind))
    named = sketches.where("n > 0 AND doc_id IS NOT NULL")
    classes = stored(named.groupBy("digest").agg(F.min("doc_id").alias("doc")), "shingle-classes")
    # Stored, so that the long list of ids goes through the driver once and not in every step.
    single = stored(restricted(named, classes.select("doc")).drop("digest")
                    .withColumnRenamed("doc_id", "doc"), "single-sketches")
    sizes = stored(sketches.select("doc_id", "n", "digest"), "set-sizes")
    all_sketches.clear()

    lists = _lists(single)
    pairs = (lists.where("doc != pivot AND 4 * n >= 3 * pivot_n AND 3 * n <= 4 * pivot_n")
             .select(F.least("pivot", "doc").alias("a"), F.greatest("pivot", "doc").alias("b"))
             .distinct())
    pairs = stored(_plausible(pairs, single, kind), "pairs-with-pivots")
    links = stored(_linked(pairs, texts, kind), "links-to-pivots")

    parts = _components(links)
    labelled = stored(lists.select("key", "doc", "n", "place").join(parts, "doc", "left")
                      .withColumn("component", F.coalesce("component", "doc")), "labelled-lists")
    across = reduce(DataFrame.union, (
        stored(_across(_open_lists(labelled.where(_in_part(number)), single), kind), "pairs-across")
        for number in range(KEY_PARTS))).distinct()
    across = stored(_plausible(across, single, kind), "plausible-pairs-across")
    more = stored(_linked(across, texts, kind), "links-across")
    found = _components(links.union(more))

    answer = stored(classes.join(found, "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component")), "class-components")
    return sizes.join(answer, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are alone, and one of each group of near
    copies: the one that a hash of id and text picks, so rows with null and shared ids are judged
    like all others. Rows that repeat both id and text stay or go together. Only the hashes of the
    rows that go are joined to the texts."""
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    groups = near_copies(docs.select(key.alias("doc_id"), "text"))
    others = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_key"))
                    .distinct(), "near-copies")
    return docs.join(others, key == F.col("_key"), "left_anti")


def near_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_documents(spark, data_dir))
