"""Operators whose results can be worked out one text at a time."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from saleboard.llm import decontamination as overlap
from saleboard.llm import fingerprints, license_scan, packing, token_lengths
from saleboard.llm.encoding import Encoder, vocabulary_file
from saleboard.llm.words import hash_of, split

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def test_words_equal_the_pattern(monkeypatch):
    monkeypatch.setattr("saleboard.llm.words.SEGMENT", 16)  # words and texts then cross segments
    texts = ["Hello, Wörld a-b", "", None, "x" * 50 + " y", "ÀÉ THE the", "9 9", "a\x00b"]
    found = split(pa.array(texts))
    expected = [words_of(x) for x in texts]
    assert found.counts().tolist() == [len(x) for x in expected]
    assert (found.hash == hash_of([w for x in expected for w in x])).all()


def test_benchmark_passages_equal_a_search_of_all_windows(spark, prose, odd_documents, no_documents):
    items = [(k, prose(8 + 3 * k, 100 + k)) for k in range(6)] + [(9, "Only FOUR words here"), (None, "..."), (3, None)]
    texts = [prose(60, k) for k in range(30)]
    texts += [prose(5, k) + "! " + items[k % 6][1].upper()[: 60 + 9 * k] + " " + prose(9, k) for k in range(12)]
    texts += ["x only four words here only four words here", texts[31], None, ""]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index, matches = overlap.search(documents, benchmark)
    hits = {(r.key, r.position) for r in matches.collect()}
    ids = {(r.key, r.item_id) for r in matches.collect()}
    keys = {r.doc_id: r.key for r in index.where("leads").collect()}
    assert len(keys) == len(texts)
    some = 0
    for doc_id, text in enumerate(texts):
        own, hit, found = words_of(text), set(), set()
        for item, passage in items:
            wanted = words_of(passage)
            n = min(10, len(wanted))
            for a in range(len(wanted) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b : b + n] == wanted[a : a + n]:
                        hit |= set(range(b, b + n))
                        found.add(item)
        assert {p for k, p in hits if k == keys[doc_id]} == hit
        assert {i for k, i in ids if k == keys[doc_id]} == found
        some += bool(hit)
    assert some > 5
    kept = overlap.without_benchmark(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns and kept.count() == 10
    assert overlap.without_benchmark(odd_documents, benchmark.limit(0)).count() == 10
    assert overlap.without_benchmark(no_documents, benchmark).count() == 0


def test_words_near_each_other_are_found_in_any_order(spark):
    items = overlap.item_words(spark.createDataFrame([(1, "rare gem")], "item_id long, text string"))
    documents = spark.createDataFrame([(1, "gem " + "x " * 5 + "rare"), (2, "gem " + "x " * 50 + "rare"), (3, "gem")], "doc_id long, text string")
    items = items.selectExpr("*", "xxhash64(word) as term")
    index = overlap.build_index(documents, items.select("word", "term").distinct())
    near = overlap.proximity_matches(items.drop("word"), index, within=10)
    assert [r.doc_id for r in index.where("leads").join(near, "key").collect()] == [1]


def test_passages_with_changed_words_are_counted_as_near(spark, prose, scratch):
    item = "which curious heron crossed the frozen estuary before the lighthouse keeper unexpectedly awoke"
    changed = "which curious heron left the frozen river before the lighthouse keeper awoke"
    texts = [prose(20, 1) + " " + changed, prose(20, 3), "the heron " + prose(40, 4) + " keeper curious"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "words that never occur")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: (r.n_items, r.n_near_items) for r in overlap.benchmark_overlap(spark, scratch).collect()}
    assert found == {0: (0, 1), 1: (0, 0), 2: (0, 0)}


def test_packing_is_complete_and_leaves_no_padding(odd_documents, no_documents, texts_frame, prose):
    texts = [prose(k * 7 % 900, k) for k in range(150)] + ["it's <|endoftext|> ½ É é \x01", None]
    pieces = packing.pack(texts_frame(texts), vocabulary_file()).toPandas()
    pieces["n"] = pieces["ids"].str.len() // 4
    encode = Encoder(vocabulary_file()).tokenizer.encode
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == [*encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == (own["n"].cumsum() - own["n"]).tolist() and set(own["doc_tokens"]) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own["n"].sum()
        assert own["offset"].tolist() == (own["n"].cumsum() - own["n"]).tolist()
        assert total <= 2048 and total & (total - 1) == 0
    odd = packing.pack(odd_documents, vocabulary_file()).where("start = 0")
    assert odd.count() == 10 and packing.pack(no_documents, vocabulary_file()).count() == 0


def test_a_word_is_encoded_once_whatever_its_case_and_punctuation(prose):
    words = sorted(set(prose(500, 1).split()))
    texts = [form(x) for x in words for form in (str, str.upper, str.title, "({})".format, "{},".format, "{}-5".format)]
    # Made up: apostrophes, marks and added tokens that reach across such cuts.
    texts += ["Don't", "rock'N'roll", "A\u030aE\u0301 e=\u0338", "x<|endoftext|>Y<|ENDOFTEXT|>", "a\x01B\x1cC\u00a0d", "", None]
    encoder = Encoder(vocabulary_file())
    ids, bounds = encoder.ids_of(pa.array(texts), 1)
    for text, lo, hi in zip(texts, bounds, bounds[1:]):
        assert ids[lo:hi].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert len(encoder.lengths) < len(words) + 30


def test_the_last_stage_keeps_the_token_ids(spark, texts_frame):
    text = "a text to train on"
    name, stage = corpus_pipeline.STAGES[-1]
    pieces = sorted(stage(spark, texts_frame([text]), "").collect(), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
    assert name == "packing" and ids == [*Encoder(vocabulary_file()).tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_the_closest_fill_equals_a_search_of_all_subsets():
    random = np.random.default_rng(2)
    for _ in range(30):
        lengths = random.integers(1, 30, 9).tolist()
        room = int(random.integers(1, 90))
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums}
        taken = packing.closest_fill(dict(Counter(lengths)), room)
        assert sum(taken) == max(s for s in sums if s <= room) and not Counter(taken) - Counter(lengths)


def test_totals_for_every_context_limit(odd_documents, no_documents):
    encode = Encoder(vocabulary_file()).tokenizer.encode
    sizes = [len(encode(r.text or "", add_special_tokens=False).ids) for r in odd_documents.collect()]
    rows = token_lengths.with_running_sums(token_lengths.length_histogram(odd_documents, vocabulary_file())).collect()
    assert {r.length for r in rows} == set(sizes)
    for r in rows:
        assert r.documents == sizes.count(r.length) and r.documents_longer == sum(x > r.length for x in sizes)
        assert r.tokens_within == sum(x for x in sizes if x <= r.length)
        assert r.tokens_truncated == sum(min(x, r.length) for x in sizes)
        assert abs(r.share_within - sum(x <= r.length for x in sizes) / len(sizes)) < 1e-12
    assert token_lengths.with_running_sums(token_lengths.length_histogram(no_documents, vocabulary_file())).count() == 0


def test_license_notices_equal_a_comparison_of_all_lines(odd_documents, no_documents, texts_frame, prose):
    lines = ["Released under the MIT license!", "released the mit", "Work licensed under GNU General Public License version 3", "All rights reserved", "CC BY all", "by cc"]
    texts = [prose(6, k) + "\n" + "\n".join(lines[k % 6 :]) for k in range(12)] + [prose(30, 1)]
    found = {r.doc_id: r for r in license_scan.scan(texts_frame(texts)).collect()}
    for doc_id, text in enumerate(texts):
        own, expected = words_of(text), set()
        for label, template in license_scan.TEMPLATES:
            wanted = set(words_of(template))
            if any(len(wanted & set(words_of(line))) >= 0.8 * len(wanted) - 1e-9 for line in text.split("\n")):
                expected.add(label)
        phrases = [(k, label) for label, x in license_scan.PHRASES for k in range(len(own)) if own[k : k + len(x.split())] == x.split()]
        assert {s.label for s in found[doc_id].spans if s.kind == "template"} == expected
        assert sorted((s.first_word, s.label) for s in found[doc_id].spans if s.kind == "phrase") == sorted(phrases)
        assert found[doc_id].n_words == len(own)
    assert license_scan.scan(odd_documents).where("size(spans) = 0").count() == 10 and license_scan.scan(no_documents).count() == 0


def test_notices_wrapped_over_lines_are_found_once(texts_frame, prose):
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"
    narrow = "Released\nunder the\nMIT\nLicense"
    whole = "Released under the MIT License\nby the authors"
    scattered = "the license\nis under the desk\nand mit was released"
    texts = [prose(9, 1) + "\n" + x for x in (bsd, mpl, narrow, whole, scattered, bsd + "\n" + prose(9, 2) + "\n" + bsd)]
    found = {r.doc_id: [(s.label, s.first_word, s.last_word, s.containment) for s in r.spans] for r in license_scan.scan(texts_frame(texts)).collect()}
    assert found[0] == [("bsd", 9, 22, 1.0)] and found[1] == [("mpl-2.0", 9, 25, 1.0)]
    assert found[2] == found[3] == [("mit", 9, 13, 1.0)] and found[4] == []
    assert [x[1] for x in found[5]] == [9, 34]


def test_sketches_merge_and_estimate(prose):
    a, b = prose(400, 1), prose(400, 2)
    one, two, both = fingerprints.sketches(pa.array([a, b, a + ". " + b]))
    merged = fingerprints.merge([one, two])
    assert fingerprints.resemblance(merged, both) > 0.95 and fingerprints.resemblance(one, two) < 0.05
    assert abs(fingerprints.distinct_count(both) / 796 - 1) < 0.3 and fingerprints.containment(one, both) > 0.7
    assert (fingerprints.from_text(fingerprints.to_text(one)) == one).all()


def test_each_text_meets_the_next_one(monkeypatch, spark, prose, odd_documents, no_documents):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 500)  # many ranges
    rows = [(7 * k % 101, prose(k % 30, k) + "é") for k in range(100)]
    found = fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ordered = [text for _, text in sorted(rows)]
    following = dict(zip(ordered, [*ordered[1:], ordered[0]]))
    texts = dict(rows)
    assert len(found) == 100
    for r in found:
        text = texts[r.doc_id]
        cut = len(text) // 4
        assert hashlib.sha256(r.edited.encode()).digest() == hashlib.sha256((text[: len(text) - cut] + following[text][:cut]).encode()).digest()
    assert fingerprints.edited_fingerprints(odd_documents).count() == 10
    assert fingerprints.edited_fingerprints(no_documents).count() == 0


def test_edits_follow_the_order_of_very_large_ids(spark, prose, monkeypatch):
    """Ids beyond 2**53, which doubles can not tell apart, over many ranges."""
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 900)
    draw = random.Random(8)
    ids = [draw.randrange(1 << 62) for _ in range(90)] + [(1 << 60) + k for k in range(10)]
    texts = dict(zip(ids, (prose(20 + k % 50, k) for k in range(100))))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert fingerprints.followed_by_next(frame).rdd.getNumPartitions() > 20
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(frame).collect()}
    order = sorted(ids)
    expected = {}
    for one, following in zip(order, order[1:] + order[:1]):
        cut = len(texts[one]) // 4
        expected[one] = texts[one][: len(texts[one]) - cut] + texts[following][:cut]
    assert {k: r.edited for k, r in found.items()} == expected
    for k, r in found.items():  # these texts have fewer shingles than a sketch holds, so likeness is exact
        a, b = ({tuple(words_of(x)[i : i + 5]) for i in range(len(words_of(x)) - 4)} for x in (texts[k], r.edited))
        assert abs(r.near_edited - len(a & b) / len(a | b)) < 1e-12
