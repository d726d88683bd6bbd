"""Ranked lexical search over a length-stratified index.

A document's score for a query sums, over the query's terms with repeats,

    w * (10**9 * tf div (1000 * tf + 8 * m))

where w is the term's weight, floor(1000 * ln((2N + 2) / (2df + 1))), tf counts
the term in the document, and m, the length normaliser, is 25 + 75 * n * N div L
for a document of n terms, N documents with terms and L terms in all. All but w
is integer arithmetic, so scores do not depend on how the work is divided.

Documents of equal m form a stratum. Within a stratum a posting's impact depends
on its tf alone, so postings are kept by (term, tf) and each impact is computed
once. A stratum is stored in blocks of at most `BLOCK` documents, each a row of
its own, so a length that many documents share spreads over many tasks. The
highest tf of each term bounds what a stratum can score: the strata with the
highest bounds are visited first, and of the others only those whose bound
reaches the lowest score that is still among the best.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
lower-cased. They are known by 64-bit hashes. A null or empty text has no terms
and is never found. Repeated documents are found each on their own; a query
without terms finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleboard.llm.tables import read, small, stored
from saleboard.llm.words import pieces, split
from saleboard.sources.local import small_frame

BLOCK = 1024
#: Queries that are answered in one pass over the index.
TOGETHER = 500
#: Documents of the most promising strata that are scored first, about.
FIRST_DOCUMENTS = 20_000

COUNTED = "doc_id long, n long, terms array<long>, counts array<int>"
BLOCKS = "m long, docs array<long>, terms array<long>, tfs array<int>, sizes array<int>, places array<int>"


class Index(NamedTuple):
    blocks: DataFrame  #: one row for each block of a stratum, see `BLOCKS`
    strata: DataFrame  #: (m, term, tf, df): each term's highest tf and its documents
    documents: int  #: that have terms


def _lists(flat: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, kind))


def _counted(batches: Iterable[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = split(batch.column("text"))
        text, term = words.text, words.hash.view(np.int64)
        if wanted is not None:
            there = np.isin(term, wanted)
            text, term = text[there], term[there]
        order = np.lexsort((term, text))
        text, term = text[order], term[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(term) != 0)])[: len(term)])
        bounds = np.searchsorted(text[new], np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(words.counts(), pa.int64()),
                _lists(term[new], bounds, pa.int64()),
                _lists(np.diff(new, append=len(term)), bounds, pa.int32()),
            ],
            ["doc_id", "n", "terms", "counts"],
        )


def _block(m: int, rows: pa.Table) -> list:
    """The postings of documents of one stratum, by term and tf."""
    terms = rows.column("terms").combine_chunks()
    size = np.diff(terms.offsets.to_numpy())
    term = terms.flatten().to_numpy()
    tf = rows.column("counts").combine_chunks().flatten().to_numpy()
    place = np.repeat(np.arange(rows.num_rows), size)
    order = np.lexsort((place, tf, term))
    term, tf, place = term[order], tf[order], place[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(tf) != 0)])[: len(term)])
    return [m, rows.column("doc_id").to_pylist(), term[new], tf[new], np.diff(new, append=len(term)), place]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows that come sorted by m. The last stratum of a batch waits
    for more of its rows, at most `BLOCK` of them."""
    schema = pa.schema(
        [("m", pa.int64()), ("docs", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64()))]
        + [(x, pa.list_(pa.int32())) for x in ("tfs", "sizes", "places")]
    )
    waiting: list[pa.RecordBatch] = []

    def made(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        m = table.column("m").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(m)) + 1).tolist(), len(m)]
        cuts = [k for lo, hi in zip(edges, edges[1:]) for k in range(lo, hi, BLOCK)] + [len(m)]
        if not last:
            cuts.pop()
        found = [_block(int(m[lo]), table.slice(lo, hi - lo)) for lo, hi in zip(cuts, cuts[1:])]
        columns = [pa.array(list(x), f.type) for x, f in zip(zip(*found), schema)] if found else [pa.array([], f.type) for f in schema]
        return pa.RecordBatch.from_arrays(columns, schema=schema), table.slice(cuts[-1])

    for batch in batches:
        if batch.num_rows:
            done, rest = made(pa.Table.from_batches([*waiting, batch]), last=False)
            waiting = rest.combine_chunks().to_batches()
            yield done
    if waiting:
        yield made(pa.Table.from_batches(waiting), last=True)[0]


def build_index(documents: DataFrame, terms: np.ndarray | None = None) -> Index:
    """The index of every document (doc_id, text), over all terms or only over
    those whose hashes are given. Lengths and document counts cover all texts
    and terms either way."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = stored(rows.mapInArrow(lambda x: _counted(x, terms), COUNTED), "counted").where("n > 0")
    number, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"25L + (75L * n * {number}L) div {max(length, 1)}L")
    placed = counted.where(F.size("terms") > 0).select(m.alias("m"), "doc_id", "terms", "counts")
    # The hash spreads a length that many documents share over several ranges.
    ranges = placed.repartitionByRange("m", F.xxhash64("doc_id", "terms")).sortWithinPartitions("m")
    blocks = stored(ranges.mapInArrow(_blocks, BLOCKS), "blocks")
    groups = blocks.select("m", F.explode(F.arrays_zip("terms", "tfs", "sizes")).alias("x"))
    strata = groups.groupBy("m", F.col("x.terms").alias("term")).agg(F.max("x.tfs").alias("tf"), F.sum("x.sizes").alias("df"))
    return Index(blocks, stored(strata, "strata"), number)


class Queries(NamedTuple):
    """Some queries as a table: how often query `query[i]` has term `term[i]`."""

    count: int
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray


def queries_of(texts: list[str | None]) -> Queries:
    words = split(pa.array(texts, pa.string()))
    pairs, times = np.unique(np.stack([words.text, words.hash.view(np.int64)]), axis=1, return_counts=True)
    return Queries(len(texts), pairs[0], pairs[1], times)


def _impact(tf: np.ndarray, m: int) -> np.ndarray:
    return 10**9 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 8 * m)


def _best(batches: Iterable[pa.RecordBatch], queries: Queries, terms: np.ndarray, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among the blocks of this task. Scores
    stay far below 2**53, so sums of doubles are exact."""
    table = np.zeros((queries.count, len(terms)))
    table[queries.query, np.searchsorted(terms, queries.term)] = queries.times * weights[np.searchsorted(terms, queries.term)]
    best: list[list[tuple[int, int, int | None]]] = [[] for _ in range(queries.count)]
    for batch in batches:
        for i in range(batch.num_rows):
            m, visitors = batch.column("m")[i].as_py(), batch.column("visitors")[i].values.to_numpy()
            docs = batch.column("docs")[i].values
            term, tf, size, place = (batch.column(c)[i].values.to_numpy() for c in ("terms", "tfs", "sizes", "places"))
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            known = terms[at] == term
            impacts = np.zeros((len(terms), len(docs)))
            there = np.repeat(known, size)
            impacts[np.repeat(at, size)[there], place[there]] = np.repeat(_impact(tf, m), size)[there]
            used = np.unique(at[known])
            scores = table[np.ix_(visitors, used)] @ impacts[used]
            ids = docs.to_pylist()
            for q, row in zip(visitors.tolist(), scores):
                lowest = -best[q][-1][0] if len(best[q]) == k else 1
                found = np.flatnonzero(row >= lowest)
                if len(found) > k:  # all that tie with the k-th stay
                    found = found[row[found] >= np.partition(row[found], -k)[-k]]
                if len(found):
                    new = [(-int(row[j]), ids[j] is None, ids[j] or 0) for j in found.tolist()]
                    best[q] = sorted(best[q] + new)[:k]
    rows = [(q, None if none else doc, -score) for q, found in enumerate(best) for score, none, doc in found]
    columns = zip(*rows) if rows else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])


def search(index: Index, texts: list[str | None], k: int = 10) -> DataFrame:
    """(query, rank, doc_id, score): the `k` documents with the highest scores
    above 0 for each text, known by its place in the list. Equal scores stand in
    the order of doc_id, a missing one last."""
    spark = index.blocks.sparkSession
    queries = queries_of(texts)
    terms = np.unique(queries.term)
    wanted = F.broadcast(small_frame(spark, [(x,) for x in terms.tolist()], "term long"))
    strata = index.strata.join(wanted, "term")
    df = dict(strata.groupBy("term").agg(F.sum("df")).collect())  # a row for each term of the queries
    weights = np.array([np.floor(1000 * np.log((2 * index.documents + 2) / (2 * df.get(x, 0) + 1))) for x in terms.tolist()])

    # What each stratum can score at most for each query.
    rows = zip(queries.query.tolist(), queries.term.tolist(), (queries.times * weights[np.searchsorted(terms, queries.term)]).tolist())
    asked = F.broadcast(small_frame(spark, [(q, t, int(w)) for q, t, w in rows], "query int, term long, weight long"))
    most = F.sum(F.expr("weight * ((1000000000L * tf) div (1000L * tf + 8L * m))"))
    bounds = strata.join(asked, "term").groupBy("query", "m").agg(most.alias("bound"), F.max("df").alias("docs")).where("bound > 0")
    before = Window.partitionBy("query").orderBy(F.desc("bound"), "m").rowsBetween(Window.unboundedPreceding, -1)
    bounds = stored(bounds.withColumn("before", F.coalesce(F.sum("docs").over(before), F.lit(0))), "bounds")

    def visited(visits: DataFrame) -> DataFrame:
        visitors = small(stored(visits.groupBy("m").agg(F.sort_array(F.collect_list("query")).alias("visitors")), "visits"))
        found = index.blocks.join(visitors, "m")
        return stored(found.mapInArrow(lambda x: _best(x, queries, terms, weights, k), "query int, doc_id long, score long"), "found")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = visited(bounds.where(F.col("before") < FIRST_DOCUMENTS))
    lowest = ranked(first).where(F.col("rank") == k).select("query", F.col("score").alias("lowest"))
    rest = bounds.where(F.col("before") >= FIRST_DOCUMENTS).join(F.broadcast(lowest), "query", "left")
    second = visited(rest.where(F.col("bound") >= F.coalesce("lowest", F.lit(1))))
    return ranked(first.unionByName(second)).select("query", "rank", "doc_id", "score")


def search_table(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the best documents for every row of
    `queries` (item_id, text), which are answered some at a time. The index
    holds the terms of all queries, or all terms if there are many queries."""
    spark = documents.sparkSession
    asked = stored(queries.select(F.col("item_id").cast("long").alias("item_id"), "text"), "queries")
    few = asked.limit(TOGETHER + 1).collect()
    terms = np.unique(queries_of([x["text"] for x in few]).term) if len(few) <= TOGETHER else None
    index = build_index(documents, terms)
    rows, answers = iter(few) if terms is not None else asked.toLocalIterator(), None
    while some := list(islice(rows, TOGETHER)):
        ids = F.broadcast(small_frame(spark, [(k, x["item_id"]) for k, x in enumerate(some)], "query int, item_id long"))
        found = search(index, [x["text"] for x in some], k).join(ids, "query").select("item_id", "rank", "doc_id", "score")
        answers = found if answers is None else answers.unionByName(found)
    return answers if answers is not None else small_frame(spark, [], "item_id long, rank int, doc_id long, score long")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item: where its subject comes
    up in the corpus, even in other words than the item's own."""
    return search_table(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
