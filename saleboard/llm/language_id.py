"""Language identification by fusing several kinds of evidence.

A text's own evidence is a naive Bayes likelihood over letter trigrams, learned
from all labelled documents. It is combined with what is known beside the text:
the language that the markup declares, the suffix of the address, and how often
the host was seen with each language. Host counts are smoothed towards those of
the host's domain, and these towards the whole collection, so a host with few
pages says little. All these tables come from grouped counts over the data.

`und` (undetermined) stands for a text without letters, or whose letters fit
evenly spread trigrams better than any known language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.tables import free_name, read, small, stored
from saleboard.llm.words import ALPHANUMERIC, pieces

TRIGRAMS = 1 << 14
#: A label is a language if its texts have at least this many trigrams, about
#: ten sentences, however many texts have other labels.
LEAST_TRIGRAMS = 500
#: Added to each trigram's count.
ADDED = 0.5
#: Trigrams after which more text adds little certainty: neighbours depend on each other.
SATURATION = 200
#: Pseudo-counts with which a host leans on its domain, and a domain on all.
SMOOTHING = 5.0
#: How much rarer an undetermined text is than one in a known language (natural log).
RARE = 5.0
UNDETERMINED = "und"

_letters = np.where(ALPHANUMERIC, np.arange(256), 0).astype(np.uint32)
_letters[ord("0") : ord("9") + 1] = 0
_letters[ord("A") : ord("Z") + 1] += 32


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every trigram of lower-cased letter bytes that has at
    most one separator."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    b = _letters[np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]]]
    edges = (offsets - offsets[0])[1:-1]
    edges = edges[(edges > 0) & (edges < len(b))]
    a, c = np.concatenate([[np.uint32(0)], b[:-1]]), np.concatenate([b[1:], [np.uint32(0)]])
    a[edges], c[edges - 1] = 0, 0
    at = np.flatnonzero((b > 0) & ((a > 0) | (c > 0)))
    mixed = (a[at] * np.uint32(0x9E3779B1)) ^ (b[at] * np.uint32(0x85EBCA77)) ^ (c[at] * np.uint32(0xC2B2AE3D))
    text = np.repeat(np.arange(len(column)), np.diff(offsets))[at]
    return text, ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)


def _trigram_counts(batches: Iterable[pa.RecordBatch], labels: list[str]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(labels) * TRIGRAMS, dtype=np.int64)
    for batch in pieces(batches):
        label = pc.index_in(batch.column("lang"), pa.array(labels, pa.string())).to_numpy(zero_copy_only=False)
        text, bucket = trigrams(batch.column("text"))
        total += np.bincount(label[text].astype(np.int64) * TRIGRAMS + bucket, minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])


def _smoothed(table: np.ndarray) -> np.ndarray:
    """Counts by language and trigram with `ADDED` for each trigram. A language
    with fewer trigrams than that adds up to gets only as many as it has, and
    these lean on all languages' counts, so that it attracts neither short texts
    of a large one nor texts of no language."""
    own, every = table.sum(axis=1, keepdims=True), table.sum(axis=0) + ADDED
    added = np.minimum(own, ADDED * TRIGRAMS)
    even = added / (ADDED * TRIGRAMS)
    return table + added * (even / TRIGRAMS + (1 - even) * every / every.sum())


def learn(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, `und` last, and the log-probability of each trigram
    bucket in each. `documents` has `text` and the label `lang`; rows without
    a label are left out. Without any label, all texts are undetermined."""
    labelled = documents.select("text", "lang").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"))  # no text has more trigrams than bytes
    labels = sorted(r[0] for r in sizes.where(F.col("size") >= LEAST_TRIGRAMS).collect())
    table = np.zeros((len(labels), TRIGRAMS))
    if labels:
        cells = labelled.where(F.col("lang").isin(labels)).mapInArrow(lambda x: _trigram_counts(x, labels), "cell long, n long")
        found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
        table.ravel()[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    own = table.sum(axis=1)
    enough = own >= LEAST_TRIGRAMS
    labels = [x for x, some in zip(labels, enough) if some]
    table = np.concatenate([_smoothed(table[enough]), np.ones((1, TRIGRAMS))])
    return [*labels, UNDETERMINED], np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _evidence(batches: Iterable[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        text, bucket = trigrams(batch.column("text"))
        n = np.bincount(text, minlength=batch.num_rows)
        sums = np.stack([np.bincount(text, row[bucket], minlength=batch.num_rows) for row in table], axis=1).astype(float)
        sums *= (SATURATION / (SATURATION + n))[:, None]
        sums[:, -1] -= RARE
        sums[n == 0, :-1] = -1e3
        lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(table), pa.int32()), pa.array(sums.ravel()))
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), lists], [*rest, "evidence"])


def text_evidence(rows: DataFrame, table: np.ndarray) -> DataFrame:
    """The rows with `evidence`, the log-likelihood of each language, in place
    of `text`."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(lambda x: _evidence(x, table), f"{kept}, evidence array<double>")


def _best(scores: str, languages: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, F.array_max(scores)).cast("int"))


def _log_shares(rows: DataFrame, key: str, languages: list[str]) -> DataFrame:
    """(key, log P(key | language) for each language), from the languages that
    the texts alone suggest; each value counts once more than seen."""
    every = rows.agg(*[F.sum((F.col("by_text") == x).cast("long")).alias(f"n{i}") for i, x in enumerate(languages)]).first()
    shares = [F.log((F.sum((F.col("by_text") == x).cast("long")) + 1) / ((every[i] or 0) + 50)) for i, x in enumerate(languages)]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*shares).alias(f"{key}_evidence"))


def _host_priors(rows: DataFrame, languages: list[str]) -> DataFrame:
    """(host, log P(language | host)), smoothed by domain and collection."""
    count = [F.sum((F.col("by_text") == x).cast("double")).alias(f"n{i}") for i, x in enumerate(languages)]
    hosts = rows.where("host is not null").groupBy("host", "domain").agg(*count, F.count("*").alias("n"))
    domains = hosts.groupBy("domain").agg(*[F.sum(f"n{i}").alias(f"d{i}") for i in range(len(languages))], F.sum("n").alias("d"))
    every = rows.agg(*count, F.count("*").alias("n")).first()
    overall = [((every[i] or 0) + 1) / ((every["n"] or 0) + len(languages)) for i in range(len(languages))]
    domain = [(F.col(f"d{i}") + SMOOTHING * p) / (F.col("d") + SMOOTHING) for i, p in enumerate(overall)]
    prior = [F.log((F.col(f"n{i}") + SMOOTHING * p) / (F.col("n") + SMOOTHING)) for i, p in enumerate(domain)]
    return hosts.join(domains, "domain").select("host", F.array(*prior).alias("host_evidence"))


def identify(rows: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """The rows with `language`, its `probability`, and the language `by_text`
    alone, in place of `text`. Besides the text the columns `declared`,
    `suffix`, `host` and `domain` count as evidence; each may be null."""
    scored = text_evidence(rows, table).withColumn("by_text", _best("evidence", languages))
    scored = stored(scored, "evidence")
    for key in ("declared", "suffix"):
        scored = scored.join(small(stored(_log_shares(scored, key, languages), key)), key, "left")
    scored = scored.join(small(stored(_host_priors(scored, languages), "hosts")), "host", "left")
    total = F.col("evidence")
    for extra in ("declared_evidence", "suffix_evidence", "host_evidence"):
        total = F.when(F.col(extra).isNull(), total).otherwise(F.zip_with(total, extra, lambda a, b: a + b))
    scored = scored.withColumn("total", total)
    odds = F.aggregate("total", F.lit(0.0), lambda sum, x: sum + F.exp(x - F.array_max("total")))
    return scored.withColumns({"language": _best("total", languages), "probability": 1 / odds}).drop(
        "evidence", "total", "declared_evidence", "suffix_evidence", "host_evidence"
    )


def visible_text(html: str | Column) -> Column:
    """The text of a page without its tags, scripts, styles and comments."""
    bare = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&#?\w+;", " ")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as rows for `identify`. The declared language
    is the first subtag of the root element's `lang`."""
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)), F.lit(""))
    return pages.select(
        "page_id",
        declared.alias("declared"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
        host.alias("host"),
        F.substring_index(host, ".", -3).alias("domain"),
        visible_text("html").alias("text"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page in `pages`, with its probability. Trigrams
    are learned from `documents`."""
    languages, table = learn(read(spark, folder, "documents"))
    found = identify(page_evidence(read(spark, folder, "pages")), languages, table)
    return found.select("page_id", "language", "probability", "by_text", "declared", "host")


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all columns. What goes
    are texts without letters and texts that fit no language of the labelled
    documents. The source stands for the host, the label for the markup."""
    languages, table = learn(documents)
    own = F.monotonically_increasing_id()  # only ties a row to its verdict within one stored table
    row = free_name(documents, "_row")
    rows = stored(documents.withColumn(row, own), "documents")
    evidence = rows.select(
        F.col(row).alias("row"), F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"), F.lit("all").alias("domain"), "text"
    )
    rejected = stored(identify(evidence, languages, table).where(F.col("language") == UNDETERMINED).select(F.col("row").alias(row)), "rejected")
    return rows.join(small(rejected), row, "left_anti").drop(row)
