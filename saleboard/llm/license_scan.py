"""License notices in texts by an exact set-similarity join.

Known notices are templates. A block of text, by default a line, matches a
template if it contains at least `CONTAINMENT` of the template's distinct
words. The search for such pairs is exact but looks at few of them: words are
ordered by how many blocks of the whole corpus hold them, rarest first, and

- prefix filter: a match must share one of the template's rarest words, as
  many as may be missing and one more,
- length filter: a block with fewer distinct words than needed can't match,
- position filter: if the first shared word stands late in the template's
  order, too few words are left to reach the threshold.

The pairs that remain are compared word by word.

A notice may also be wrapped over several lines. Lines next to each other can
hold the same words by chance, so there the template's words must stand close
together and in its order. Matches of one label that overlap are reported once.

Fixed phrases, whose words
must stand next to each other, are reported beside the templates.

Words are runs of ASCII digits and letters and of characters beyond ASCII, with
A-Z lower-cased. A null text counts as empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.tables import read
from saleboard.llm.words import U64, Words, hash_of, pieces, split

CONTAINMENT = 0.8
LINE_BREAK = 10

#: Label and words of phrases that are looked for as they stand.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Label and text of common notices.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("creative-commons", "Licensed under CC BY 4.0"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("copyright", "All rights reserved"),
)


class Template(NamedTuple):
    label: str
    words: np.ndarray  #: distinct hashes, the rarest in the corpus first
    needed: int  #: how many of them a block must have
    ordered: np.ndarray  #: the same hashes as they first stand in the template
    reach: int  #: words within which a wrapped notice must stand

    @property
    def prefix(self) -> np.ndarray:
        return self.words[: len(self.words) - self.needed + 1]


def _blocks(words: Words) -> np.ndarray:
    """The number of each word's line, over all texts."""
    lines = np.concatenate([[0], np.cumsum(words.data == LINE_BREAK)])
    return lines[words.start] + words.text


def _known(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in a sorted list, or -1."""
    place = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[place] == hashes, place, -1)


def _frequencies(batches: Iterable[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(known), dtype=np.int64)
    for batch in pieces(batches):
        words = split(batch.column("text"))
        place = _known(words.hash, known)
        at = np.flatnonzero(place >= 0)
        pairs = np.unique(_blocks(words)[at] * len(known) + place[at])
        total += np.bincount(pairs % len(known), minlength=len(known))
    yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["word", "blocks"])


def ordered_templates(documents: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> list[Template]:
    """The templates with their words in the order of the corpus, counted over
    the blocks of all documents. Templates without words are left out."""
    texts = [(label, split(pa.array([text])).hash) for label, text in templates]
    hashes = [(label, *np.unique(x, return_index=True), len(x)) for label, x in texts if len(x)]
    known = np.unique(np.concatenate([np.zeros(0, U64), *(x for _, x, _, _ in hashes)]))
    if not len(known):
        return []
    counts = documents.select("text").mapInArrow(lambda x: _frequencies(x, known), "word long, blocks long")
    blocks = {r[0]: r[1] for r in counts.groupBy("word").agg(F.sum("blocks")).collect()}
    seen = np.array([blocks.get(x, 0) for x in known.view(np.int64).tolist()])
    return [
        Template(label, x[np.lexsort((x, seen[np.searchsorted(known, x)]))], int(np.ceil(containment * len(x) - 1e-9)), x[np.argsort(first)], int(n / containment))
        for label, x, first, n in hashes
    ]


def template_matches(words: Words, templates: list[Template]) -> list[tuple[int, int, int, str, float]]:
    """(text, first word, last word, label, containment) of every block that
    matches a template. The words are the first and last one of the template
    in the block, counted within the text."""
    if not templates or not len(words.hash):
        return []
    block = _blocks(words)
    rare = np.unique(np.concatenate([t.prefix for t in templates]))
    hit = np.flatnonzero(_known(words.hash, rare) >= 0)
    found = []
    for number in np.unique(block[hit]).tolist():
        lo, hi = np.searchsorted(block, [number, number + 1])
        own = set(words.hash[lo:hi].tolist())
        for label, order, needed, *_ in templates:
            if len(own) < needed:
                continue
            order = order.tolist()
            first = next((k for k, x in enumerate(order) if x in own), len(order))
            if len(order) - first < needed:
                continue
            both = sum(x in own for x in order[first:])
            if both >= needed:
                at = np.flatnonzero(np.isin(words.hash[lo:hi], np.array(order, U64))) + lo
                text = int(words.text[lo])
                found.append((text, int(at[0] - words.first[text]), int(at[-1] - words.first[text]), label, both / len(order)))
    return found


def wrapped_matches(words: Words, templates: list[Template]) -> list[tuple[int, int, int, str, float]]:
    """The same for notices that go on over line breaks."""
    if not templates or not len(words.hash):
        return []
    block, found = _blocks(words), []
    known = np.unique(np.concatenate([t.ordered for t in templates]))
    place = _known(words.hash, known)
    some = np.flatnonzero(place >= 0)
    for label, _, needed, ordered, reach in templates:
        rank = np.full(len(known), -1)
        rank[np.searchsorted(known, ordered)] = np.arange(len(ordered))
        ranks = rank[place[some]]
        at, ranks = some[ranks >= 0], ranks[ranks >= 0]
        first, last = at[: max(len(at) - needed + 1, 0)], at[needed - 1 :]
        near = (last - first < reach) & (words.text[first] == words.text[last])
        stops = np.minimum(first + reach, words.first[words.text[first] + 1])
        near &= block[first] != block[stops - 1]
        for k in np.flatnonzero(near).tolist():
            # The longest run of rising ranks is what stands in the template's order.
            tails: list[int] = []
            end = k
            for i in range(k, int(np.searchsorted(at, stops[k]))):
                j = bisect_left(tails, ranks[i])
                if j == len(tails):
                    end = i
                tails[j : j + 1] = [ranks[i]]
            if len(tails) >= needed and block[at[k]] != block[at[end]]:
                text = int(words.text[at[k]])
                found.append((text, int(at[k] - words.first[text]), int(at[end] - words.first[text]), label, len(tails) / len(ordered)))
    return found


def without_overlaps(matches: list[tuple[int, int, int, str, float]]) -> list[tuple[int, int, int, str, float]]:
    """Of matches with the same text and label that share words, the fullest
    one, and of these the shortest."""
    kept: dict[tuple[int, str], list[tuple[int, int, tuple]]] = {}
    for match in sorted(matches, key=lambda x: (-x[4], x[2] - x[1], x)):
        others = kept.setdefault((match[0], match[3]), [])
        k = bisect_left(others, (match[1],))
        if (k == 0 or others[k - 1][1] < match[1]) and (k == len(others) or others[k][0] > match[2]):
            others.insert(k, (match[1], match[2], match))
    return [x[2] for others in kept.values() for x in others]


def phrase_matches(words: Words, phrases: Iterable[tuple[str, str]]) -> list[tuple[int, int, str]]:
    """(text, first word, label) of every place where a phrase's words stand
    one after another."""
    found = []
    for label, phrase in phrases:
        wanted = hash_of(phrase.split())
        n = len(words.hash) - len(wanted) + 1
        if n <= 0:
            continue
        here = words.text[:n] == words.text[len(wanted) - 1 :]
        for k, x in enumerate(wanted):
            here &= words.hash[k : k + n] == x
        at = np.flatnonzero(here)
        found += [(int(t), int(w), label) for t, w in zip(words.text[at], at - words.first[words.text[at]])]
    return found


SPANS = "spans array<struct<label string, kind string, first_word long, last_word long, containment double>>"
_SPAN = pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64())])


def _scanned(batches: Iterable[pa.RecordBatch], templates: list[Template], phrases: tuple[tuple[str, str], ...]) -> Iterator[pa.RecordBatch]:
    sizes = {phrase: len(phrase.split()) for _, phrase in phrases}
    size_of = {label: sizes[phrase] for label, phrase in phrases}
    for batch in pieces(batches):
        words = split(batch.column("text"))
        spans: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        for text, first, label in phrase_matches(words, phrases):
            spans[text].append((label, "phrase", first, first + size_of[label] - 1, 1.0))
        for text, first, last, label, share in without_overlaps(template_matches(words, templates) + wrapped_matches(words, templates)):
            spans[text].append((label, "template", first, last, share))
        columns = [batch.column("doc_id"), pa.array(words.counts()), pa.array([sorted(x) for x in spans], pa.list_(_SPAN))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "spans"])


def scan(documents: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, phrases: Iterable[tuple[str, str]] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, n_words, spans) of every document: all phrases and matching
    templates with their place in words. Documents without any have no spans."""
    ordered, phrases = ordered_templates(documents, templates, containment), tuple(phrases)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda x: _scanned(x, ordered, phrases), f"doc_id long, n_words long, {SPANS}")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of every document: the phrases' places and labels,
    and with them the labels of the templates that match. The score is
    the best containment found, 0 without any."""
    found = scan(read(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"] == "phrase")

    def joined(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["first_word"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda x: x["containment"])), F.lit(0.0)).alias("score"),
    )
