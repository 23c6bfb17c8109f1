"""Byte-level BPE encoding as a finite-state transducer, and streaming decoding.

Byte-pair encoding merges neighbours in the order of their ranks. Its result can also be read
from left to right: a token may follow another exactly if no merge would have crossed their
border, and for every text exactly one path of tokens satisfies that at each border. The
transducer follows all paths that are still possible. As soon as they agree on the next tokens,
it emits them, which happens at the latest when the longest token that fits has been read. Sets
of paths become numbered states when they first occur (lazy determinisation), so frequent
character sequences cost one table look-up for each byte.

Pieces of text are independent of each other, so the transducer reads the pieces of many texts side
by side, with one array operation for each step of all their paths. Only a few very long pieces are
read alone, through the numbered states.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import read_documents, texts_of
from .words import distinct, mix

#: Split pattern of the rank files, published with them: no token crosses its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Bounds of the tables that a worker keeps between texts. Full tables start again empty.
MAX_STATES = 50_000
MAX_PAIRS = 200_000
#: Places for pairs of tokens that are looked up many at once. A pair may displace another.
PAIR_PLACES = 1 << 20
#: Characters that are encoded at once, about. Longer texts are cut between two pieces.
SLICE_CHARS = 1 << 18
#: Pieces that are read alone: the longest ones, and any with more bytes than this.
FEW_PIECES, LONG_PIECE = 32, 1000
#: Rows that a worker turns into Python objects at once; Spark hands it 10,000 by default.
SLICE_ROWS = 500

_NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank from a file with ``base64 rank`` on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


#: Classes of characters in the split pattern. END stands between two texts.
END, SPACE, LETTER, NUMBER, OTHER = range(5)


@cache
def _classes() -> np.ndarray:
    """The class of every character, by code point."""
    characters = "".join(map(chr, range(0x110000)))
    classes = np.full(len(characters), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            classes[run.start():run.end()] = kind
    return classes


def _piece_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the matches of the split pattern begin, each END included. ``codes`` are the code
    points of texts with an END after each."""
    starts = np.append(True, classes[1:] != classes[:-1])
    solid = classes[1:] > SPACE
    # The last of several white-space characters is left to what follows; a space joins it.
    starts[:-1] |= (classes[:-1] == SPACE) & solid
    starts[1:] &= ~((codes[:-1] == ord(" ")) & solid)
    quotes = np.flatnonzero((codes[:-1] == ord("'")) & starts[:-1] & (classes[1:] == LETTER))
    first, second = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = True
    starts[quotes[long] + 3] = True
    return starts


@cache
def _border() -> regex.Pattern:
    """Characters that begin a match of the split pattern whatever stands before or after."""
    return regex.compile(r"(?<=\S)\s|(?<=\p{L})\P{L}")


def _sections(text: str) -> Iterator[str]:
    """A text in sections of about SLICE_CHARS that are split and encoded independently."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        border = _border().search(text, start + SLICE_CHARS)
        if not border:
            break
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


_BYTES = mix(np.arange(1, 257))
_WEIGHTS = mix(np.arange(1, LONG_PIECE + 1)) | np.uint64(1)


def _each_byte(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the pieces, the start of its piece and its place in it."""
    before = np.cumsum(lengths, dtype=np.int32) - lengths
    return np.repeat(starts, lengths), (
        np.arange(lengths.sum(), dtype=np.int32) - np.repeat(before, lengths))


def _overlaid(nodes: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
    """For each node, the offset of its row of 256 places, when the rows of all nodes lie over each
    other in one array and no two of the given places coincide. ``nodes`` are sorted, none is left out."""
    first, width = np.flatnonzero(np.diff(nodes, prepend=-1)), np.bincount(nodes)
    offsets, at = np.zeros(len(width), np.int32), 0
    taken = np.zeros(256 * (1 + np.count_nonzero(width > 1)) + len(nodes), bool)
    for node in np.argsort(-width, kind="stable")[:np.count_nonzero(width > 1)].tolist():
        row = bytes_[first[node]:first[node] + width[node]]
        while taken[at + row].any():
            at += 1
        taken[at + row] = True
        offsets[node] = at
    # Rows with a single place fill the gaps, from 255 on, so that no offset is negative.
    single = np.flatnonzero(width == 1)
    offsets[single] = np.flatnonzero(~taken[255:])[:len(single)] + 255 - bytes_[first[single]]
    return offsets


class Tokens:
    """The tree of all tokens as arrays. Nodes that have others below them come first. Most have few,
    so their rows share one array, in which each place names the node that it belongs to."""

    def __init__(self, follow: dict[int, int], ends: dict[int, int], tokens: dict[int, bytes]):
        keys = np.fromiter(follow, np.int64, len(follow))
        below = np.fromiter(follow.values(), np.int64, len(follow))
        inner = distinct(keys >> 8)
        self.inner = len(inner)
        number = np.full(len(follow) + 1, -1)
        number[inner] = np.arange(len(inner))
        number[number < 0] = np.arange(len(inner), len(number))
        order = np.argsort(number[keys >> 8], kind="stable")
        nodes, bytes_ = number[keys >> 8][order], (keys & 255)[order]
        self.row = _overlaid(nodes, bytes_)
        places = self.row[nodes] + bytes_
        self.owner = np.full(int(self.row.max()) + 256, -1, np.int32)
        self.below = np.zeros(len(self.owner), np.int32)
        self.owner[places], self.below[places] = nodes, number[below][order]
        self.token = np.full(len(number), -1, np.int32)
        for node, token in ends.items():
            self.token[number[node]] = token
        self.size = np.zeros(max(tokens) + 1, np.int32)
        for token, data in tokens.items():
            self.size[token] = len(data)
        self.pairs = np.full(PAIR_PLACES, -1, np.int64)  # known pairs by hash, twice, plus 1 if apart

    def follow(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The nodes that these bytes lead to; 0: no token goes on."""
        places = self.row[nodes] + data
        return self.below[places] * (self.owner[places] == nodes)

    def found(self, data: np.ndarray, start: np.ndarray, limit: np.ndarray) -> list[np.ndarray]:
        """(start, end, token) of all tokens in ``data`` that begin at a ``start`` and end within its
        ``limit``."""
        parts, end, nodes = [], start, np.zeros(len(start), np.int32)
        while len(start):
            nodes = self.follow(nodes, data[end])
            end = end + 1
            tokens = self.token[nodes]
            whole = np.flatnonzero(tokens >= 0)
            parts.append((start[whole], end[whole], tokens[whole]))
            on = np.flatnonzero((nodes > 0) & (nodes < self.inner) & (end < limit))
            start, end, limit, nodes = start[on], end[on], limit[on], nodes[on]
        return [np.concatenate(column) for column in zip(*parts)]


class Transducer:
    """Encodes texts by merge ranks; ids are ranks. A worker unpickles a broadcast encoder once, so
    the states that it has numbered serve all later tasks too."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._next: dict[int, int] = {}
        self._ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._next.setdefault(node << 8 | byte, len(self._next) + 1)
            self._ends[node] = rank
        self._inner = {move >> 8 for move in self._next}
        self._right: dict[int, list[int]] = {}
        self._left: dict[int, list[int]] = {}
        self._apart: dict[int, bool] = {}
        self._tree: Tokens | None = None  # made by each worker
        self._reset()

    def _reset(self) -> None:
        start = ((-1, 0, ()),)
        self._numbers = {start: 0}
        self._states = [start]
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one, or None for a single byte."""
        parts = [bytes([b]) for b in self.tokens[token]]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, _NEVER), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                raise ValueError(f"token {token} cannot be reached by merges")
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at the right (1) or left (0) edge while ``token`` is built."""
        known = self._right if side else self._left
        if token not in known:
            halves = self._last_merge(token)
            known[token] = [*(self._edge(halves[side], side) if halves else []), token]
        return known[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens while both are built."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        apart = True
        while apart:
            across = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], _NEVER)
            up_left = a[i + 1] if i + 1 < len(a) else _NEVER
            up_right = b[j + 1] if j + 1 < len(b) else _NEVER
            # Of equal merges, the leftmost comes first.
            if across < up_left and across <= up_right and across != _NEVER:
                apart = False
            elif up_left == up_right == _NEVER:
                break
            elif up_left <= up_right:
                i += 1
            else:
                j += 1
        if len(self._apart) >= MAX_PAIRS:
            self._apart.clear()
        self._apart[left << 32 | right] = apart
        return apart

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that all paths agree on after one more byte."""
        paths, ended = [], False
        follow, ends, apart = self._next, self._ends, self._apart
        for last, node, pending in self._states[state]:
            node = follow.get(node << 8 | byte)
            if node is None:
                continue
            if node in self._inner:
                paths.append((last, node, pending))
            # Only one path of whole tokens leads here; once it is found, no other can end.
            token = None if ended else ends.get(node)
            if token is not None:
                free = last < 0 or apart.get(last << 32 | token)
                if free or free is None and self._stay_apart(last, token):
                    paths.append((token, 0, (*pending, token)))
                    ended = True
        sure = paths[0][2]
        if sure:
            for path in paths:
                while path[2][:len(sure)] != sure:
                    sure = sure[:-1]
        key = tuple([(last, node, pending[len(sure):]) for last, node, pending in paths]
                    if sure else paths)
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self._states)
            self._states.append(key)
        move = self._moves[state << 8 | byte] = number, sure
        return move

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern. A piece that is a token itself is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self._states) > MAX_STATES:
            self._reset()
        out: list[int] = []
        state, moves = 0, self._moves
        for byte in piece:
            move = moves.get(state << 8 | byte) or self._move(state, byte)
            state = move[0]
            if move[1]:
                out += move[1]
        return [*out, *next(pending for _, node, pending in self._states[state] if not node)]

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for many pairs of tokens."""
        pairs, known = left.astype(np.int64) << 32 | right, self._tree.pairs
        places = (mix(pairs) & np.uint64(PAIR_PLACES - 1)).astype(np.int64)
        entries = known[places]
        new = np.flatnonzero(entries >> 1 != pairs)
        if len(new):
            wanted = distinct(pairs[new])
            apart = np.array([self._stay_apart(p >> 32, p & 0xFFFFFFFF) for p in wanted.tolist()])
            entries[new] = pairs[new] << 1 | apart[np.searchsorted(wanted, pairs[new])]
            known[places[new]] = entries[new]
        return (entries & 1).astype(bool)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each byte of ``data``, the token that begins there, or -1. Pieces are not empty; equal
        ones, by a 64-bit hash, are encoded once."""
        tree = self._tree = self._tree or Tokens(self._next, self._ends, self.tokens)
        out = np.full(len(data), -1, np.int32)
        most = np.sort(lengths)[-FEW_PIECES - 1] if len(lengths) > FEW_PIECES else 0
        alone = lengths > min(most, LONG_PIECE)
        for start, length in zip(starts[alone].tolist(), lengths[alone].tolist()):
            ids = self.encode_piece(data[start:start + length].tobytes())
            out[start + np.cumsum([0, *tree.size[ids[:-1]]])] = ids
        starts, lengths = starts[~alone].astype(np.int32), lengths[~alone].astype(np.int32)
        if len(starts):
            first, inside = _each_byte(starts, lengths)
            hashes = np.add.reduceat(_BYTES[data[first + inside]] * _WEIGHTS[inside],
                                     np.cumsum(lengths) - lengths)
            _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
            self._follow_paths(data, starts[one], lengths[one], out)
            out[first + inside] = out[np.repeat(starts[one][which], lengths) + inside]
        return out

    def _follow_paths(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                      out: np.ndarray) -> None:
        """Write the tokens of these pieces into ``out``, each where it begins."""
        tree = self._tree
        first, inside = _each_byte(starts, lengths)
        begin, end, token = tree.found(data, first + inside, first + np.repeat(lengths, lengths))
        place = np.zeros(len(data), np.uint16)
        place[first + inside] = inside
        # The last token on the one path to each border. A token from the piece's start is a path.
        last = np.full(len(data) + 1, -1, np.int32)
        whole = place[begin] == 0
        last[end[whole]] = token[whole]
        rest = np.flatnonzero(last[end] < 0)
        steps = place[end[rest] - 1]
        rest = rest[np.argsort(steps, kind="stable")]
        begin, end, token = begin[rest], end[rest], token[rest]
        bounds = np.cumsum(np.bincount(steps, minlength=1)).tolist()
        for i, j in zip([0, *bounds], bounds):
            if i < j:
                follows = self._all_apart(last[begin[i:j]], token[i:j])
                last[end[i:j][follows]] = token[i:j][follows]
        ends = starts + lengths
        while len(ends):
            token = last[ends]
            ends = ends - tree.size[token]
            out[ends] = token
            more = ends > starts
            starts, ends = starts[more], ends[more]

    def _encode_slice(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        joined = "\0".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        classes = _classes()[codes]
        borders = np.cumsum([len(t) + 1 for t in texts]) - 1
        classes[borders] = END
        starts = np.flatnonzero(_piece_starts(codes, classes))
        solid = classes[starts] != END
        if len(data) > len(codes):
            places = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
            starts, borders = places[starts], places[borders]
        lengths = np.diff(starts, append=len(data))
        out = self._encode_pieces(data, starts[solid], lengths[solid])
        found = np.flatnonzero(out >= 0)
        return np.split(out[found], np.searchsorted(found, borders))[:-1]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each whole text, in order. Each match of the split pattern is encoded by
        itself."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size < SLICE_CHARS:
                continue
            if len(text) > SLICE_CHARS:
                yield from self._encode_slice(waiting[:-1])
                parts = [ids for part in _sections(text) for ids in self._encode_slice([part])]
                yield np.concatenate(parts)
            else:
                yield from self._encode_slice(waiting)
            waiting, size = [], 0
        yield from self._encode_slice(waiting)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one whole text."""
        return next(self.encode_all([text]))


def decode_stream(ids: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text of a stream of id blocks. A character whose bytes are split between tokens or blocks
    appears once it is complete; bytes that are no UTF-8 become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield state.decode(b"".join(map(tokens.__getitem__, block.tolist())))
    yield state.decode(b"", final=True)


def by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of every token, at the place of its rank."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text). Empty and null texts have no ids;
    repeated rows are encoded as often as they occur."""
    encoder = docs.sparkSession.sparkContext.broadcast(Transducer(read_ranks(ranks_file)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder.value
        for batch in _slices(batches):
            ids = list(codec.encode_all(batch.column("text").to_pylist()))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str, block: int = 65_536) -> DataFrame:
    """(doc_id, ids, text): decodes ``ids`` block by block; null ids give the empty text."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = by_rank(ranks.value)
        for batch in _slices(batches):
            texts = []
            for row in batch.column("ids"):
                ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                texts.append("".join(decode_stream(
                    (ids[i:i + block] for i in range(0, len(ids), block)), tokens)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {kind}, ids array<int>, text string")


def token_digests(docs: DataFrame, ranks_file: str, block: int = 65_536) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs`` (doc_id, text): the
    SHA-256 of its ids in decimal, joined by commas, and of the text that they decode to.

    Texts are encoded, decoded again and digested in one pass, so ids never leave the worker."""
    encoder = docs.sparkSession.sparkContext.broadcast(Transducer(read_ranks(ranks_file)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, tokens = encoder.value, by_rank(encoder.value.ranks)
        decimals = list(map(str, range(len(tokens))))
        for batch in _slices(batches):
            rows = []
            for ids in codec.encode_all(batch.column("text").to_pylist()):
                decoded = sha256()
                for part in decode_stream(
                        (ids[i:i + block] for i in range(0, len(ids), block)), tokens):
                    decoded.update(part.encode())
                listed = ",".join(map(decimals.__getitem__, ids.tolist()))
                rows.append((len(ids), sha256(listed.encode()).hexdigest(), decoded.hexdigest()))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_tokens_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, a digest of its ids, and a digest of the text that the ids
    decode to, which equals the digest of the original text."""
    return token_digests(read_documents(spark, data_dir), ranks_path())
