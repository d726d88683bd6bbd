"""Words of whole text columns as numpy arrays, for use inside Spark tasks.

A column of texts becomes flat arrays: the text each word belongs to, where it
starts and ends, and a 64-bit hash of its lower-cased bytes. Everything works
on the column's UTF-8 bytes at once, so no Python object is made per word.
Only A-Z are lower-cased. A null text has no words.

Two different words share a hash with a chance of about 2**-64, so among n
distinct words the chance of any clash is about n**2 / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SEGMENT = 1 << 19
FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)
SHINGLE_WORDS = 5


def _bytes_where(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


#: Bytes of words made of digits, letters and any character beyond ASCII.
ALPHANUMERIC = _bytes_where(lambda b: chr(b).isalnum() if b < 128 else True)
#: Bytes of words separated by white space only.
NOT_SPACE = _bytes_where(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)

_exact = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=U64)
_values = _exact.copy()
_values[ord("A") : ord("Z") + 1] = _values[ord("a") : ord("z") + 1]


def _powers(base: int) -> np.ndarray:
    steps = np.full(SEGMENT + 1, base, dtype=U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_up, _down = _powers(FACTOR), _powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Words(NamedTuple):
    texts: int
    text: np.ndarray  #: index of each word's text
    start: np.ndarray  #: of each word, in `data`
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  #: words before each text, and in all
    offsets: np.ndarray  #: where each text begins in `data`
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def string(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode()


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _values) -> np.ndarray:
    out = np.empty(len(start), dtype=U64)
    at = 0
    while at < len(start):
        stop = int(np.searchsorted(end, start[at] + SEGMENT, "right"))
        if stop <= at:  # one word longer than a segment
            total = 0
            for k, lo in enumerate(range(start[at], end[at], SEGMENT)):
                part = values[data[lo : min(lo + SEGMENT, end[at])]]
                total += int(np.sum(part * _up[: len(part)], dtype=U64)) * pow(FACTOR, k * SEGMENT, 1 << 64)
            out[at] = total % (1 << 64)
            at += 1
            continue
        lo = start[at]
        sums = np.zeros(end[stop - 1] - lo + 1, dtype=U64)
        np.cumsum(values[data[lo : end[stop - 1]]] * _up[: len(sums) - 1], out=sums[1:])
        begin = start[at:stop] - lo
        out[at:stop] = (sums[end[at:stop] - lo] - sums[begin]) * _down[begin]
        at = stop
    return mix(out)


def spans(texts: pa.Array, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, where each text begins in them, and the start
    and end of every word; `kind` tells which bytes belong to words."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    low = int(offsets[0])
    offsets = offsets - low
    data = np.frombuffer(buffer, dtype=np.uint8)[low : low + int(offsets[-1])] if offsets[-1] else np.zeros(0, np.uint8)
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return data, offsets, np.flatnonzero(opens), np.flatnonzero(closes) + 1


def split(texts: pa.Array, kind: np.ndarray = ALPHANUMERIC, fold: bool = True) -> Words:
    """The words of every text; `kind` tells which bytes belong to words. With
    `fold`, words that differ in the case of A-Z have the same hash."""
    data, offsets, start, end = spans(texts, kind)
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(len(texts), text, start, end, hashes_of_spans(data, start, end, fold), first, offsets, data)


def hashes_of_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of stretches of bytes, in their order, as `split` gives them to words."""
    return _hashes(data, start, end, _values if fold else _exact)


def hash_of(words: Iterable[str]) -> np.ndarray:
    """Hashes of single words, equal to those that `split` gives them."""
    found = [x.encode() for x in words]
    ends = np.cumsum([len(x) for x in found], dtype=np.int64)
    data = np.frombuffer(b"".join(found), dtype=np.uint8)
    return _hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if found else np.zeros(0, U64)


def shingles(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of `length` words. A text of fewer words, but
    not none, is one shingle."""
    counts = words.counts()
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(words.texts), runs)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[text]
    last = words.first[text + 1]
    total = np.zeros(len(text), dtype=U64)
    for k in range(length):
        at = begin + k
        there = at < last
        total = total * U64(FACTOR) + np.where(there, words.hash[np.where(there, at, 0)] if len(words.hash) else U64(0), U64(k + 1))
    return text, mix(total)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with about `size` bytes of text
    (or one longer text), so that a task's memory does not follow the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths + 1024) // size  # many short texts count too
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)
