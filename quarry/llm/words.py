"""Fast word hashing for whole texts: lower-case A-Z, split at ASCII white space, 64-bit hashes.

Everything works on the UTF-8 bytes of many texts at once with numpy, in slices of bounded size,
so that one very long text needs no more memory than many short ones. Two words with equal
64-bit hashes are taken to be equal; among ten billion distinct words about three pairs collide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once. Texts are never cut inside a word.
SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\r\x0b\x0c"

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64): spreads every input bit over the whole result."""
    x = np.asarray(x, _U)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _weight(offset: np.ndarray) -> np.ndarray:
    return mix(offset.astype(_U) * _U(0x9E3779B97F4A7C15) + _U(1)) | _U(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted. For integers this is several times faster than np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = mix(_LOWER.astype(_U) + _U(0x5851F42D4C957F2D))
#: For each byte, whether it separates words: white space only, or all but ASCII letters, ASCII
#: digits and the bytes of other characters.
WHITE = np.isin(np.arange(256), list(WHITE_SPACE))
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_WEIGHTS = _weight(np.arange(4096))


def _hash_slice(data: np.ndarray, separators: np.ndarray, stems: tuple[int, ...]
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``, which ends at a word's end. Each word
    has one hash, and one more for each length in ``stems``."""
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, _U), starts
    letters = np.flatnonzero(inside)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    offset = letters - np.repeat(starts, lengths)
    weight = _WEIGHTS[offset] if lengths.max() <= len(_WEIGHTS) else _weight(offset)
    parts = _BYTE[data[letters]] * weight
    hashes = [mix(np.add.reduceat(parts, first) + lengths.astype(_U))]
    for size in stems:
        hashes.append(mix(np.add.reduceat(parts * (offset < size), first) + _U(size << 40)))
    return np.stack(hashes, axis=1).ravel(), np.repeat(starts, len(hashes))


def _slices(texts: Iterable[str | None]) -> Iterator[tuple[bytes, list[int]]]:
    """Joined UTF-8 pieces of about SLICE_BYTES, and for each text that ends in a piece its end."""
    parts: list[bytes] = []
    size, ends = 0, []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass") + b" "
        at = 0
        while len(data) - at > SLICE_BYTES:
            cut = max(data.rfind(bytes([c]), at, at + SLICE_BYTES) for c in WHITE_SPACE)
            if cut < 0:  # one word longer than a slice: take it whole
                cut = min(x for c in WHITE_SPACE if (x := data.find(bytes([c]), at)) >= 0)
            parts.append(data[at:cut + 1])
            yield b"".join(parts), ends
            parts, size, ends, at = [], 0, [], cut + 1
        parts.append(data[at:])
        size += len(data) - at
        ends.append(size)
        if size >= SLICE_BYTES:
            yield b"".join(parts), ends
            parts, size, ends = [], 0, []
    if parts:
        yield b"".join(parts), ends


def hash_words(texts: Iterable[str | None], separators: np.ndarray = WHITE,
               stems: tuple[int, ...] = ()) -> Iterator[np.ndarray]:
    """One array of word hashes for each text, in order; a null text counts as empty.

    With ``stems``, each word also has the hash of its first bytes, for each of these lengths."""
    carried: list[np.ndarray] = []
    for data, ends in _slices(texts):
        hashes, starts = _hash_slice(np.frombuffer(data, np.uint8), separators, stems)
        at = 0
        for stop in np.searchsorted(starts, ends):
            carried.append(hashes[at:stop])
            at = stop
            yield carried[0] if len(carried) == 1 else np.concatenate(carried)
            carried = []
        if at < len(hashes):
            carried.append(hashes[at:])


#: An odd multiplier that keeps the order of words in a run's hash.
_SPREAD = _U(0x9E3779B97F4A7C15)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words, in order; a shorter text is one run, an empty one none."""
    n = len(words)
    if not n:
        return words
    width = min(k, n)
    out = np.full(n - width + 1, width, _U)
    for j in range(width):
        out = out * _SPREAD + words[j:n - width + 1 + j]
    return mix(out)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold only whole groups, from batches sorted by ``keys``: the last group of a
    batch waits for the next one. Memory is that of one batch and one group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = {k: batch.column(k)[-1] for k in keys}
        changed = np.zeros(batch.num_rows, bool)
        for k in keys:
            column = batch.column(k).to_numpy(zero_copy_only=False)
            changed |= column != last[k].as_py()
        cut = int(np.flatnonzero(changed)[-1]) + 1 if changed.any() else 0
        first = waiting and all(waiting[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if waiting and not first:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
