"""Ranked search against a plain scoring of every document."""

import math
import re
from collections import Counter

import pytest

from saleboard.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(documents, items, k=10):
    """(item, rank, doc_id, score), by scoring all documents for all items."""
    found = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    found = [(doc_id, tf, tf.total()) for doc_id, tf in found if tf]
    number, length = len(found), sum(n for _, _, n in found)
    df = Counter(t for _, tf, _ in found for t in tf)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, tf, n in found:
            m = 100 - 75 + (75 * n * number) // length
            score = 0
            for t in terms_of(text):
                if tf[t]:
                    w = math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1)))
                    score += w * ((10**9 * tf[t]) // (1000 * tf[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item, r + 1, x[3], -x[0]) for r, x in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.mark.parametrize("first, together", [(20_000, 500), (1, 500), (1, 3)])
def test_equals_scoring_every_document(spark, prose, monkeypatch, first, together):
    """Also with blocks of a few documents, so that strata are split, with one
    stratum visited first, so that the bounds decide, and with queries in turns."""
    monkeypatch.setattr(ls, "BLOCK", 4)
    monkeypatch.setattr(ls, "FIRST_DOCUMENTS", first)
    monkeypatch.setattr(ls, "TOGETHER", together)
    texts = [prose(5 + 7 * (k % 11), k) for k in range(150)] + [prose(30, 1).upper(), None, "", "...", "baran " * 300]
    documents = [(k, x) for k, x in enumerate(texts)] + [(3, texts[3]), (3, texts[4]), (None, texts[5])]
    items = [(k, prose(6 + k, 500 + k)) for k in range(6)] + [(9, "baran baran Batel"), (9, "unheard of"), (None, "baran"), (7, None)]
    found = ls.search_table(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert rows_of(found) == plain_search(documents, items)


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    items = [(1, "a short text"), (2, "你好 ñandú"), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert rows_of(ls.search_table(odd_documents, benchmark)) == plain_search(documents, items)
    assert ls.search_table(no_documents, benchmark).isEmpty()
    assert ls.search_table(odd_documents, benchmark.limit(0)).isEmpty()


def test_registered_search_over_stored_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(c, "text").collect()]
                        for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert rows_of(ls.benchmark_search(spark, folder)) == plain_search(documents, items)
