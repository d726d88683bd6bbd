"""Packing documents into training sequences by minimum bin slack.

Each document is encoded and closed by an end token. Whole windows are cut off
its front; what remains is shorter than a window. The remainders are put
together window by window: the longest one opens the window, and a subset-sum
over the lengths still to be placed, kept as the bits of one integer, finds
the multiset that fills the rest as closely as possible. A gap that no subset
fills is closed by cutting a further remainder. What is left over at the end
of a block of documents is cut into sequences whose lengths are powers of two,
which need no padding.

A task packs blocks of about `BLOCK_BYTES` of text as they stream through it,
so nothing is shuffled, and memory depends on the block alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.encoding import encoder, vocabulary_file
from saleboard.llm.tables import read
from saleboard.llm.words import pieces

WINDOW = 2048
END_ID = 1
BLOCK_BYTES = 4 << 20
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def closest_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths of a multiset within `counts` (copies of each length) whose sum
    is the largest that is at most `room`."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room:
            break
    left, taken = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken.append(length)
            left -= length
    return taken


def fill_windows(lengths: Iterable[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every item, each shorter
    than a window, exactly once. All sequences are full but the last ones,
    whose lengths are powers of two."""
    waiting: dict[int, list[tuple[int, int]]] = {}
    for item, length in enumerate(lengths):
        waiting.setdefault(length, []).append((item, 0))
    total = sum(k * len(v) for k, v in waiting.items())
    counts = {k: len(v) for k, v in waiting.items()}

    def take(length: int) -> tuple[int, int, int]:
        item, start = waiting[length].pop()
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return item, start, length

    sequences = []
    while total >= window:
        longest = max(counts)
        sequence = [take(longest)]
        sequence += [take(x) for x in closest_fill(counts, window - longest)]
        if gap := window - sum(x[2] for x in sequence):
            item, start, length = take(min(x for x in counts if x > gap))
            sequence.append((item, start, gap))
            waiting.setdefault(length - gap, []).append((item, start + gap))
            counts[length - gap] = counts.get(length - gap, 0) + 1
        sequences.append(sequence)
        total -= window
    rest = [take(x) for x in sorted(counts, reverse=True) for _ in range(counts[x])]
    size = 1 << total.bit_length() >> 1
    while rest:
        sequence, room = [], size
        while room:
            item, start, length = rest.pop(0)
            sequence.append((item, start, min(length, room)))
            if length > room:
                rest.insert(0, (item, start + room, length - room))
            room -= sequence[-1][2]
        sequences.append(sequence)
        total -= size
        size = 1 << total.bit_length() >> 1
    return sequences


def _packed(batches: Iterable[pa.RecordBatch], path: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, sequence_id = encoder(path).ids_of, TaskContext.get().partitionId() << 40
    for batch in pieces(batches, size=BLOCK_BYTES):
        ids, bounds = encode(batch.column("text"), end_id)
        sizes = np.diff(bounds)
        rows = [(doc, k * window, window, sequence_id + n, 0) for n, (doc, k) in enumerate((d, k) for d, size in enumerate(sizes.tolist()) for k in range(size // window))]
        sequence_id += len(rows)
        rest = np.flatnonzero(sizes % window)
        begins = (sizes // window * window)[rest].tolist()
        for sequence in fill_windows((sizes % window)[rest].tolist(), window):
            offset = 0
            for item, start, length in sequence:
                rows.append((int(rest[item]), begins[item] + start, length, sequence_id, offset))
                offset += length
            sequence_id += 1
        doc, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*rows))
        lows = bounds[doc] + start
        little = ids.astype("<u4", copy=False)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(doc)),
                pa.array(start),
                pa.array([little[lo : lo + n].tobytes() for lo, n in zip(lows.tolist(), length.tolist())], pa.binary()),
                pa.array(sizes[doc]),
                pa.array(sequence),
                pa.array(offset),
            ],
            ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )


def pack(documents: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents in their sequences. `ids` holds the piece's
    token ids as little-endian unsigned 32-bit numbers; `start` counts the ids
    of the document before it. A null or empty text is its end token alone; a
    null doc_id is kept. An empty table gives no pieces."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda x: _packed(x, vocabulary, window, end_id), PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048
    tokens and a checksum of its ids."""
    return digest(pack(read(spark, folder, "documents"), vocabulary_file()))


def digest(packed: DataFrame) -> DataFrame:
    """The pieces with length and CRC-32 in place of their ids."""
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
