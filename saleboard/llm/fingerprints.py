"""Document fingerprints: the smallest hashes of a text's shingles.

A sketch keeps the `SIZE` smallest 48-bit hashes of the distinct five-word
shingles. Sketches of parts merge into the sketch of the whole, and they
estimate how many distinct shingles a text has, how much two texts resemble
each other, and how much of one is contained in the other. A text with fewer
than `SIZE` distinct shingles is described exactly.

A text of one to four words is one shingle; a null or empty text, or one
without words, has an empty sketch. Two empty sketches are alike.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.tables import read
from saleboard.llm.words import U64, pieces, shingles, split

SIZE = 128
SPACE = 1 << 48
#: Bytes of text that one range of ids holds, about, and the most ranges there
#: are. In a larger table each range holds more; its rows stream through a task.
RANGE_BYTES, MOST_RANGES = 8 << 20, 20_000


def sketches(texts: pa.Array, size: int = SIZE) -> list[np.ndarray]:
    """The sorted smallest hashes of each text."""
    text, hashes = shingles(split(texts))
    found = np.unique((text.astype(U64) << U64(48)) | (hashes >> U64(16)))
    bounds = np.searchsorted(found >> U64(48), np.arange(len(texts) + 1).astype(U64))
    found &= U64(SPACE - 1)
    return [found[lo : min(hi, lo + size)] for lo, hi in zip(bounds, bounds[1:])]


def merge(sketches: Iterable[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The sketch of all texts together."""
    return np.unique(np.concatenate([np.zeros(0, U64), *sketches]))[:size]


def distinct_count(sketch: np.ndarray, size: int = SIZE) -> float:
    """How many distinct shingles there are, about."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * SPACE / (float(sketch[-1]) + 1)


def _shared(a: np.ndarray, b: np.ndarray, size: int) -> tuple[int, np.ndarray]:
    """How many hashes of the union's sketch are in both, and that sketch."""
    union = merge((a, b), size)
    common = np.intersect1d(a, b, assume_unique=True)
    return int(np.searchsorted(common, union[-1], "right")) if len(union) else 0, union


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The Jaccard similarity of the two shingle sets, about."""
    both, union = _shared(a, b, size)
    return both / len(union) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The share of a's shingles that b has too, about."""
    both, union = _shared(a, b, size)
    if not len(a):
        return 1.0
    return min(1.0, both / len(union) * distinct_count(union, size) / distinct_count(a, size))


def to_text(sketch: np.ndarray) -> str:
    """Six bytes a hash, in base 64."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    part = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.concatenate([np.zeros((len(part), 2), np.uint8), part], axis=1).copy().view(">u8").ravel().astype(U64)


def _fingerprints(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rest = [c for c in batch.schema.names if c != "text"]
        found = [to_text(x) for x in sketches(batch.column("text"), size)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(found, pa.string())], [*rest, "fingerprint"])


def fingerprints(rows: DataFrame, size: int = SIZE) -> DataFrame:
    """The rows with `fingerprint` in place of `text`."""
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    return rows.mapInArrow(lambda x: _fingerprints(x, size), f"{kept}fingerprint string")


def followed_by_next(documents: DataFrame) -> DataFrame:
    """The documents (doc_id, text) laid out so that each is followed, in its
    partition, by the next one in ascending order of ids: sorted ranges of ids,
    with the first document of the following range repeated at the end
    (`tail`). The first document of all follows the last.

    Spark's range partitioning of the ids says where the ranges start. Equal ids
    share a range and stand in the order of their texts, null ids first."""
    number = F.coalesce("doc_id", F.lit(-(1 << 63)))
    total, size = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = max(1, min((size or 0) // RANGE_BYTES, total, MOST_RANGES))
    ranges = documents.select(number.alias("number")).repartitionByRange(parts, "number").withColumn("part", F.spark_partition_id())
    starts = ranges.groupBy("part").agg(F.min("number").alias("start")).collect()
    starts = np.sort(np.array([x["start"] for x in starts], dtype=np.int64))

    @F.pandas_udf("array<struct<part long, tail boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        part = np.searchsorted(starts, ids, "right") - 1
        first = starts[part] == ids
        return pd.Series([[(p, False), ((p - 1) % len(starts), True)] if f else [(p, False)] for p, f in zip(part.tolist(), first)])

    placed = documents.select("doc_id", "text", number.alias("number"), F.explode(places(number)).alias("place"))
    placed = placed.select("doc_id", "text", "number", "place.part", "place.tail")
    return placed.repartition(parts, "part").sortWithinPartitions("part", "tail", "number", "text").select("doc_id", "text", "tail")


def _with_next(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text and its edited form. The rows come in order;
    the last of a batch waits for the next one."""
    waiting = None
    for batch in pieces(batches):
        ids, texts, tails = (batch.column(c).to_pylist() for c in ("doc_id", "text", "tail"))
        if waiting:
            ids, texts, tails = ([first, *rest] for first, rest in zip(waiting, (ids, texts, tails)))
        texts = [x or "" for x in texts]
        waiting = (ids[-1], texts[-1], tails[-1])
        at = [k for k in range(len(ids) - 1) if not tails[k]]
        edited = []
        for k in at:
            cut = len(texts[k]) // 4
            edited.append(texts[k][: len(texts[k]) - cut] + texts[k + 1][:cut])
        own, new = sketches(pa.array(texts, pa.large_string()), size), sketches(pa.array(edited, pa.large_string()), size)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[k] for k in at], pa.int64()),
                pa.array([len(texts[k]) for k in at], pa.int64()),
                pa.array(edited, pa.string()),
                pa.array([to_text(own[k]) for k in at], pa.string()),
                pa.array([to_text(x) for x in new], pa.string()),
                pa.array([resemblance(own[k], x, size) for k, x in zip(at, new)], pa.float64()),
                pa.array([resemblance(own[k], own[k + 1], size) for k in at], pa.float64()),
            ],
            ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


EDITED = (
    "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def edited_fingerprints(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """For each document its fingerprint, and that of an edited form in which
    the last quarter of its characters gives way to the beginning of the next
    document, with the resemblance of the text to both."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return followed_by_next(rows).mapInArrow(lambda x: _with_next(x, size), EDITED)


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document's fingerprint follows an edit of its text, and how
    far it is from an unrelated text."""
    found = edited_fingerprints(read(spark, folder, "documents"))
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")
