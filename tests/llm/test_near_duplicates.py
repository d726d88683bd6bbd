from collections import Counter

import numpy as np
import pyarrow as pa

from saleboard.llm import near_duplicates as near
from saleboard.llm.graph import components
from saleboard.llm.words import mix


def plain_likeness(a: list[int], b: list[int]) -> float:
    x, y = Counter(a), Counter(b)
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in every) for i in every if x[i] and y[i])


def test_likeness_equals_its_definition_and_signatures_estimate_it():
    random = np.random.default_rng(1)
    for _ in range(3):
        a, b = random.integers(0, 30, 40), random.integers(5, 35, 40)
        (x, c), (y, d) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        exact = plain_likeness(a.tolist(), b.tolist())
        assert abs(near.likeness(x, c, y, d) - exact) < 1e-9
        text = np.repeat([0, 1], [len(x), len(y)])
        one, two = near.signatures(2, text, mix(np.concatenate([x, y]).astype(np.uint64)), np.concatenate([c, d]), 4000)
        assert abs((one == two).mean() - exact) < 0.04


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 150), (150, 200)]
    found = {r.key: r.part for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 1), **dict.fromkeys(range(100, 130), 100), 150: 150, 200: 150}


def test_groups_equal_those_of_all_pairs(spark, texts_frame, prose):
    texts = []
    for seed in range(12):
        words = prose(150, seed).split()
        texts.append(" ".join(words))
        for edit in range(seed % 5):
            copy = list(words)
            for k in range(edit + 1):
                copy[(37 * k + 11 * edit) % 150] = "edited"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "tiny", "tiny", ""]
    frame = texts_frame(texts)
    placed = near.with_groups(frame, near.text_groups(frame)).toPandas().set_index("doc_id")["part"]
    sets = []
    for x in texts:
        _, ids, counts = near.weighted_shingles(pa.array([x]))
        sets.append((ids, counts))
    leader = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                alike = texts[i] == texts[j] or (len(sets[i][0]) and len(sets[j][0]) and near.likeness(*sets[i], *sets[j]) >= near.THRESHOLD)
                if alike:
                    leader[i] = leader[j] = min(leader[i], leader[j])
    for i in range(len(texts)):
        for j in range(i):
            assert (placed[i] == placed[j]) == (leader[i] == leader[j]), (i, j)


def test_a_large_bucket_is_linked_block_by_block(monkeypatch, texts_frame, prose):
    monkeypatch.setattr(near, "BLOCK", 8)
    base = prose(200, 1).split()
    copies = [" ".join([*base[:k], "edited", *base[k + 1 :]]) for k in range(0, 200, 4)]
    frame = texts_frame(copies)
    assert near.with_groups(frame, near.text_groups(frame)).select("part").distinct().count() == 1


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = near.one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    # Null, empty and wordless texts: the first two are equal; " ..." is a text of its own.
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5, 6, 7]
    assert near.one_per_group(no_documents).count() == 0
