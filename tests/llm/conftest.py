"""Small corpora for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, part string, word string, score string"


@pytest.fixture()
def odd_documents(spark):
    """Nulls, empty texts, repeated rows and ids, a very long text, and columns
    whose names the operators use themselves."""
    long = "one long text that goes on " * 20_000
    rows = [
        (1, None, "en", "a", 0),
        (2, "", "en", "a", 0),
        (3, "a short text", "en", None, 12),
        (3, "a short text", "en", None, 12),
        (4, "a short text", None, "b", 12),
        (None, "no id but words enough to be a shingle of five", "en", "b", 0),
        (None, None, None, None, None),
        (5, long, "en", "c", len(long)),
        (6, " \n\t ...", "en", "c", 7),
        (7, "ÀÉ ñandú 你好 straße", "xx", "c", 20),
    ]
    return spark.createDataFrame([(*r, "k", "p", "w", "s") for r in rows], ODD_SCHEMA)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


@pytest.fixture()
def prose():
    """prose(n, seed): a text of n words from a small vocabulary."""
    words = [a + b for a in "ba de fi go lu ma ne po ri su".split() for b in "ran tel mis dor kun vel sha pim".split()]

    def make(n: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(words, k=n))

    return make


@pytest.fixture()
def texts_frame(spark):
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
