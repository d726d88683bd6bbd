"""Near-duplicate texts by ProbMinHash signatures, banding and verification.

A text is a bag of five-word shingles, each weighted by how often it occurs.
The likeness of two texts is their probability Jaccard: the chance that both
draw the same shingle when each shingle "arrives" after an exponential time
whose rate is its weight. For texts without repeated shingles this is the
ordinary Jaccard similarity.

Signatures follow that picture: the arrivals of each shingle fall into random
registers, each register keeps its earliest shingle, and a shingle stops as
soon as its next arrival is later than every register's. Texts that agree on a
whole band of registers are compared exactly, and texts at or above the
threshold are linked. Groups are the connected parts of these links.

Equal texts are one node from the start. A large bucket is never expanded into
all its pairs: its texts are first compared with one of them, and those that
stay apart from others are compared block by block inside the tasks, which
return only links that join groups. No candidate is capped. With 32 bands of 7
registers, two texts of likeness 0.8 share a band with a probability of 0.9995,
of 0.85 with more than 0.99999.

A null text counts as empty; texts without any word are grouped only with
equal texts. A text of one to four words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.graph import components
from saleboard.llm.tables import free_name, read, stored, text_key
from saleboard.llm.words import U64, mix, pieces, shingles, split

THRESHOLD = 0.8
BANDS, ROWS = 32, 7
#: How far the share of equal registers may fall below the likeness: over five
#: standard errors of 224 registers.
MARGIN = 0.15
#: Texts of a bucket that are compared with as many others at a time, about.
BLOCK = 512


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of the distinct shingles of every text, ordered
    by text and shingle. A shingle is known by 48 bits of its hash."""
    text, hashes = shingles(split(texts))
    found, counts = np.unique((text.astype(U64) << U64(48)) | (hashes >> U64(16)), return_counts=True)
    return (found >> U64(48)).astype(np.int64), found & U64((1 << 48) - 1), counts


def signatures(n: int, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """The earliest shingle of each of `size` registers, for `n` texts. Texts
    without shingles keep zeros."""
    earliest, winner = np.full(n * size, np.inf), np.zeros(n * size, dtype=U64)
    latest = np.full(n, np.inf)
    time, drawn, block = np.zeros(len(text)), 0, 1
    while len(text):
        steps = np.arange(drawn + 1, drawn + block + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)
        random = mix(shingle[:, None] + steps)
        times = time[:, None] + np.cumsum(-np.log(((random >> U64(11)) + U64(1)) * 2.0**-53), axis=1) / weight[:, None]
        register = (mix(random) % U64(size)).astype(np.int64) + (text * size)[:, None]
        row, column = np.nonzero(times < latest[text][:, None])
        at, when = register[row, column], times[row, column]
        np.minimum.at(earliest, at, when)
        first = when == earliest[at]
        winner[at[first]] = shingle[row[first]]
        latest = earliest.reshape(n, size).max(axis=1)
        time, drawn = times[:, -1], drawn + block
        going = time < latest[text]
        text, shingle, weight, time = text[going], shingle[going], weight[going], time[going]
        block = min(2 * block, 64)
    return winner.reshape(n, size)


def _bands(batches: Iterable[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        text, shingle, weight = weighted_shingles(batch.column("text"))
        some = np.unique(text)
        found = signatures(len(some), np.searchsorted(some, text), shingle, weight, bands * rows)
        total = np.broadcast_to(np.arange(1, bands + 1, dtype=U64), (len(some), bands)).copy()
        for k in range(rows):
            total = mix(total) + found[:, k::rows]
        keys = batch.column("key").to_numpy()[some]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, bands)), pa.array(mix(total).ravel().view(np.int64))], ["key", "band"])


def likeness(x_ids: np.ndarray, x: np.ndarray, y_ids: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard of two weighted sets of distinct ids."""
    ids = np.union1d(x_ids, y_ids)
    if not len(ids):
        return 1.0
    a, b = np.zeros(len(ids)), np.zeros(len(ids))
    a[np.searchsorted(ids, x_ids)] = x
    b[np.searchsorted(ids, y_ids)] = y
    with np.errstate(divide="ignore"):
        order = np.argsort(a / b, kind="stable")
    a, b = a[order], b[order]
    above = np.cumsum(a[::-1])[::-1]  # of this ratio of weights or a higher one
    below = np.cumsum(b) - b
    both = (a > 0) & (b > 0)
    return float(np.sum(1 / (above[both] / a[both] + below[both] / b[both])))


def _verified(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text_a"):
        sides = []
        for name in ("text_a", "text_b"):
            text, shingle, count = weighted_shingles(batch.column(name))
            sides.append((np.searchsorted(text, np.arange(batch.num_rows + 1)), shingle, count))
        (p, s, c), (q, t, d) = sides
        alike = []
        for i in range(batch.num_rows):
            x, y = slice(p[i], p[i + 1]), slice(q[i], q[i + 1])
            alike.append(likeness(s[x], c[x], t[y], d[y]) >= threshold)
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are alike."""
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(lambda x: _verified(x, threshold), "a long, b long"), "links")


def text_groups(documents: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key, part) for every distinct text that is near another one: texts of
    one group have the same `part`. `documents` needs a column `text`; the
    keys are those of `text_key`."""
    keyed = documents.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    every = stored(keyed.mapInArrow(lambda x: _bands(x, bands, rows), "key long, band long").distinct(), "bands")
    buckets = every.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    members = stored(every.join(buckets, "band"), "buckets")
    texts = stored(
        keyed.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "texts"
    )

    # Each text with the lowest text that it shares a band with.
    pairs = members.groupBy(F.col("key").alias("a")).agg(F.min("low").alias("b")).where("a > b")
    links = _links(pairs, texts, threshold)
    # Then bucket mates that are still apart.
    mates = _mates(members.select("key", "band"), components(links), texts, bands * rows)
    more = mates.mapInArrow(lambda x: _linked(x, threshold), "a long, b long")
    return components(links.unionByName(stored(more, "links")))


def _signed(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = signatures(batch.num_rows, *weighted_shingles(batch.column("text")), size)
        rows = pa.array([x.tobytes() for x in found.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text"), rows], ["key", "text", "signature"])


def _mates(members: DataFrame, parts: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The texts of buckets that hold several parts, with signatures of `size`
    registers, sorted for `_linked`. Other texts get no second signature. A
    bucket is split into blocks, and any two of its blocks meet in one place, so
    that a large bucket spreads over many tasks."""
    placed = stored(members.join(parts, "key", "left").withColumn("part", F.coalesce("part", "key")), "placed")
    buckets = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("part").alias("one"), F.max("part").alias("other")).where("one < other")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    split_up = placed.join(buckets.select("band", blocks), "band").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    met = split_up.select("key", "part", "band", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    met = stored(met.select("key", "part", "band", "block", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y")), "met")
    apart = texts.join(met.select("key").distinct(), "key", "left_semi")
    signed = apart.mapInArrow(lambda x: _signed(x, size), "key long, text string, signature binary")
    return met.join(signed, "key").repartition("band", "x", "y").sortWithinPartitions("band", "x", "y", "block")


def _linked(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links that connect the parts of each two blocks as far as their texts are
    alike. The rows come sorted; the last two blocks wait for their other rows."""
    waiting = None
    for batch in chain(batches, [None]):
        some = [x for x in (waiting, batch) if x is not None and x.num_rows]
        if not some:
            continue
        table = pa.Table.from_batches(some).combine_chunks()
        band, x, y = (table.column(c).to_numpy() for c in ("band", "x", "y"))
        new = np.flatnonzero((np.diff(band) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)) + 1
        bounds = [0, *new.tolist(), table.num_rows]
        if batch is not None:
            bounds.pop()
            waiting = table.slice(bounds[-1]).to_batches()[0]
        links = [pair for lo, hi in zip(bounds, bounds[1:]) for pair in _connect(table.slice(lo, hi - lo), threshold)]
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _connect(rows: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """Links between the parts of two blocks, or within one: the likeliest pairs
    by signature are compared first, and only while their parts are apart."""
    x, y, block, key, part = (rows.column(c).to_numpy() for c in ("x", "y", "block", "key", "part"))
    found = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(key), -1)
    middle = 0 if x[0] == y[0] else int(np.searchsorted(block, y[0]))
    pairs = []
    for i in range(middle or len(key)):
        first = max(i + 1, middle)
        alike = (found[first:] == found[i]).mean(axis=1)
        pairs += [(-alike[j], i, first + j) for j in np.flatnonzero((alike >= threshold - MARGIN) & (part[first:] != part[i])).tolist()]
    if not pairs:
        return []
    text, shingle, count = weighted_shingles(rows.column("text").chunk(0))
    bounds = np.searchsorted(text, np.arange(len(key) + 1))
    sets = [(shingle[lo:hi], count[lo:hi]) for lo, hi in zip(bounds, bounds[1:])]
    leader, links = {p: p for p in part.tolist()}, []

    def lead(p: int) -> int:
        while leader[p] != p:
            leader[p] = leader[leader[p]]
            p = leader[p]
        return p

    for _, i, j in sorted(pairs):
        one, other = lead(int(part[i])), lead(int(part[j]))
        if one != other and likeness(*sets[i], *sets[j]) >= threshold:
            leader[one] = other
            links.append((int(key[i]), int(key[j])))
    return links


def with_groups(documents: DataFrame, parts: DataFrame) -> DataFrame:
    """The document ids with their text's `key` and its group's `part`."""
    ids = documents.select("doc_id", text_key().alias("key"))
    return ids.join(parts, "key", "left").withColumn("part", F.coalesce("part", "key"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near-duplicates: `group_id` is the
    group's smallest doc_id (null if it has none), `group_size` counts its
    documents. A document without copies is a group of its own."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    placed = stored(with_groups(documents, text_groups(documents)), "placed")
    groups = placed.groupBy("part").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return placed.join(groups, "part").select("doc_id", "group_id", "group_size")


def one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the
    smallest doc_id stays (any one of equal rows). Rows without doc_id come
    last. All columns are kept."""
    placed = stored(with_groups(documents, text_groups(documents)), "placed")
    # Of repeated rows (same id and text) one is kept by numbering within them only.
    best = placed.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("best"), F.count("*").alias("n"))
    own_id, own_key = free_name(documents, "_id"), free_name(documents, "_key")
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (text_key() == F.col(own_key))
    kept = stored(best.select(F.col("best.doc_id").alias(own_id), F.col("best.key").alias(own_key)), "kept")
    rows = documents.join(kept, same, "left_semi")
    repeated = placed.groupBy("doc_id", "key").count().where("count > 1").select(F.col("doc_id").alias(own_id), F.col("key").alias(own_key))
    repeated = stored(repeated, "repeated")
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, same, "left_semi")
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    once = once.groupBy(F.col("doc_id").alias(own_id), text_key().alias(own_key)).agg(F.first(whole).alias("row")).select("row.*")
    return rows.join(repeated, same, "left_anti").unionByName(once)
