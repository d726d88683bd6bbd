import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saleboard.llm import class_model, language_id, quality, toxicity
from saleboard.llm.words import NOT_SPACE, hash_of, split


def test_disguised_words_are_restored(texts_frame, prose):
    # Insults spelled out for the test only.
    corpus = [prose(50, k) + " you idiot what a moron and a loser" for k in range(30)]
    model = toxicity.character_model(texts_frame(corpus))
    for spelling, word in (("1d10t", "idiot"), ("i d i o t", "idiot"), ("m.o.r.o.n", "moron"), ("l0s3r", "loser"), ("idiiiiot", "idiot")):
        assert toxicity.restore(spelling, model).replace(" ", "") == word


def test_slight_disguises_are_seen_through(texts_frame, prose):
    # Insults spelled out for the test only.
    corpus = [prose(50, k) + " you idiot what a stupid ass and trash" for k in range(30)]
    model = toxicity.character_model(texts_frame(corpus))
    for spelling, word in (("idio7", "idiot"), ("a$$", "ass"), ("stuupid", "stupid"), ("id.iot", "idiot"), ("tra sh", "trash"), ("Id iot", "idiot")):
        _, found = toxicity.word_sets(pa.array([f"what a {spelling} you"]), model)
        assert int(hash_of([word])[0] >> np.uint64(16)) in found.tolist(), spelling


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, prose, odd_documents, no_documents):
    # Made-up insults, some disguised.
    texts = [(k, prose(40, k) + (" you idiot you moron" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = toxicity.character_model(frame)
    lexicon = toxicity.learn(frame.where("doc_id < 300"), model)
    assert all((r.score >= 0.7) == bool(r.label) for r in toxicity.score(frame.where("doc_id >= 300"), model, lexicon).collect())
    hidden = spark.createDataFrame([(1, prose(40, 999) + " you 1d10t you m0r0n")], "doc_id long, text string")
    assert toxicity.score(hidden, model, lexicon).first().score >= 0.7
    odd = toxicity.score(odd_documents.select("doc_id", "text"), model, lexicon).collect()
    assert len(odd) == 10 and all(0 <= r.score < 0.7 for r in odd)
    empty = toxicity.learn(no_documents.selectExpr("text", "1 as label"), toxicity.character_model(no_documents))
    assert 0 <= toxicity.score(hidden, model, empty).first().score <= 1


def test_a_large_lexicon_is_joined_and_keeps_every_word(monkeypatch, spark, prose):
    # Made-up words stand for 5,500 insults, each in three toxic texts.
    rude = [" ".join(f"zq{k}x{i}" for i in range(100)) for k in range(55)]
    rows = [(k, prose(30, k) + " " + (rude[k // 3] if k < 165 else ""), int(k < 165)) for k in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.character_model(frame)
    held = toxicity.learn(frame, model)
    assert len(held.words) >= 5500
    monkeypatch.setattr(toxicity, "HELD", 10)
    joined = toxicity.learn(frame, model)
    assert joined.table.count() == len(held.words)
    some = frame.where("doc_id < 300")
    one, two = ({r.doc_id: r.score for r in toxicity.score(some, model, x).collect()} for x in (held, joined))
    assert len(one) == 300 and one.keys() == two.keys() and all(abs(one[k] - two[k]) < 1e-6 for k in one)


def test_quality_is_told_apart_on_held_out_rows(spark, prose, odd_documents):
    rows = [(k, prose(30, k).upper().replace(" ", "!! ") if k % 3 == 0 else prose(30, k) + ".", int(k % 3 != 0)) for k in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_documents(frame.where("doc_id < 450"))
    found = quality.score(frame.where("doc_id >= 450"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.label) for r in found]) > 0.97
    assert quality.score(odd_documents.select("doc_id", "text"), model).where("score between 0 and 1").count() == 10
    untaught = quality.fit_documents(frame.where("doc_id < 0"))
    assert abs(quality.score(frame.limit(1), untaught).first().score - 0.5) < 0.1


def test_the_pairs_of_a_factorisation_machine():
    random = np.random.default_rng(0)
    x, factors, linear = random.normal(size=(4, 6)), random.normal(size=(6, 3)), random.normal(size=6)
    model = quality.Model(0.5, linear, factors, np.zeros(6), np.ones(6))
    every = [0.5 + r @ linear + sum(r[i] * r[j] * (factors[i] @ factors[j]) for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(model.raw(x)[0], every)


def test_word_frequencies_equal_a_plain_count(monkeypatch, spark, prose, odd_documents):
    monkeypatch.setattr(class_model, "FREQUENT", 20)  # so that most words are joined
    monkeypatch.setattr(class_model, "OWN", 10)
    rows = [(k, prose(k % 40, k) + (f" Word{k}" if k % 3 else "")) for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    train = frame.where("doc_id < 150")
    model = class_model.learn(train)

    def tokens(text):
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]

    counts = Counter(x for r in train.collect() for x in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (total, distinct)
    texts = Counter()
    for r in frame.collect():
        own = tokens(r.text)
        score = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in own)
        texts[(r.doc_id, len(own), sum(counts[x] > 0 for x in own), round(score, 4))] += 1
    found = class_model.score(frame, model).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == texts
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_classes_find_words_that_follow_alike():
    # Two kinds of words that always alternate, and an end.
    bigrams = np.zeros((21, 21))
    bigrams[:10, 10:20], bigrams[10:20, :10] = np.random.default_rng(4).integers(1, 30, (2, 10, 10))
    own = class_model.cluster(bigrams, classes=3)
    assert len(set(own[:10])) == len(set(own[10:20])) == 1 and own[0] != own[10]


def test_gains_of_a_move_equal_the_recomputed_objective():
    random = np.random.default_rng(5)
    bigrams, own, classes = random.integers(0, 4, (12, 12)), random.integers(0, 4, 12), 4

    def objective(own):
        table = class_model.class_table(bigrams, own, classes)
        return sum(np.sum(sign * x * np.log(np.maximum(x, 1))) for x, sign in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))

    near = [(np.bincount(own, np.where(np.arange(12) == x, 0, row), classes)) for pairs in (bigrams, bigrams.T) for x, row in enumerate(pairs)]
    found = class_model.gains(class_model.class_table(bigrams, own, classes), own, np.array(near[:12]), np.array(near[12:]), np.diag(bigrams))
    for x in range(12):
        every = [objective(np.where(np.arange(12) == x, c, own)) for c in range(classes)]
        assert np.allclose(found[x] - found[x, 0], np.array(every) - every[0])


def test_class_scores_equal_a_plain_calculation(monkeypatch, spark, prose, odd_documents, no_documents):
    monkeypatch.setattr(class_model, "FREQUENT", 15)
    monkeypatch.setattr(class_model, "OWN", 10)
    rows = [(k, prose(k % 30, k) + f" Word{k % 40}", "mine") for k in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, known string").unionByName(odd_documents.select("doc_id", "text", F.lit("odd").alias("known")))
    train = frame.where("doc_id < 90")
    model = class_model.learn(train)
    words = model.vocabulary
    classes = {r.word: r["class"] for r in words.words.collect()} | dict(zip(words.frequent.view(np.int64).tolist(), words.classes.tolist()))

    def tokens(text):
        found = split(pa.array([text]), NOT_SPACE)
        unseen = words.endings[class_model._endings(found)]
        return [*((h, classes.get(h, int(u))) for h, u in zip(found.hash.view(np.int64).tolist(), unseen)), ("end", 63)]

    texts = [tokens(r.text) for r in train.collect()]
    counts, size, width = Counter(h for t in texts for h, _ in t), Counter(c for t in texts for _, c in t), Counter(c for _, c in {x for t in texts for x in t})
    steps = Counter((a, b) for t in texts for (_, a), (_, b) in zip([t[-1], *t], t))
    leaving, total = Counter(), sum(counts.values())
    for (a, _), n in steps.items():
        leaving[a] += n

    def probability(a, h, c):
        step = (steps[a, c] + (size[c] + 1) / (total + 64)) / (leaving[a] + 1)
        n = counts[h] + 0.1
        return 0.95 * step * n / (size[c] + 0.1 * (width[c] + 1)) + 0.05 * n / (total + 0.1 * (len(counts) + 1))

    wanted = Counter((r.doc_id, r.known, round(sum(math.log10(probability(a, h, c)) for (_, a), (h, c) in zip([("end", 63), *t], t)), 3)) for r in frame.collect() for t in [tokens(r.text)])
    assert Counter((r.doc_id, r.known, round(r.score, 3)) for r in class_model.score(frame, model).collect()) == wanted
    nothing = class_model.learn(no_documents)
    assert class_model.score(no_documents, model).count() == 0
    assert all(math.isfinite(r.score) for r in class_model.score(frame.select("text"), nothing).collect())


def test_rare_words_join_the_class_of_their_neighbours(monkeypatch, spark):
    # Made-up words: l0 to l9 and r0 to r9 take turns, and rare words stand in the places of either.
    monkeypatch.setattr(class_model, "OWN", 20)
    random_ = random.Random(3)
    left, right = [f"l{k}" for k in range(10)], [f"r{k}" for k in range(10)]
    texts = [" ".join(x for _ in range(30) for x in (random_.choice(left), random_.choice(right))) for _ in range(60)]
    texts += [f"l1 r2 new{k} r3 l4 r5 l1 odd{k} l2 r2" for k in range(12) for _ in range(4)]
    words = class_model.learn_words(spark.createDataFrame([(x,) for x in texts], "text string"))
    found = {r.word: r["class"] for r in words.words.collect()}
    new, odd = ({found[int(h)] for h in hash_of([f"{kind}{k}" for k in range(12)]).view(np.int64)} for kind in ("new", "odd"))
    assert not new & odd


def test_languages_from_texts_and_markup(spark, odd_documents, no_documents):
    english, german = "the weather is nice and the children play in the garden", "das wetter ist schön und die kinder spielen im garten"
    labelled = spark.createDataFrame([(english, "en"), (german, "de")] * 20, "text string, lang string")
    languages, table = language_id.learn(labelled)
    assert languages == ["de", "en", "und"]

    def page(text, declared=None, host="x.example.com"):
        return (0, f"https://{host}/a", f"<html{f' lang={chr(34)}{declared}{chr(34)}' if declared else ''}><script>var x=1</script><p>{text}</p></html>")

    pages = [page(english, "en")] * 20 + [page(german, "de", "y.example.de")] * 20 + [page("in", "de", "y.example.de"), page("123"), (1, None, None)]
    rows = language_id.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = language_id.identify(rows, languages, table).groupBy("language").count().collect()
    assert dict(found) == {"en": 20, "de": 21, "und": 2}

    kept = language_id.in_known_language(odd_documents)
    assert kept.columns == odd_documents.columns and {3, 4, 5} <= {r.doc_id for r in kept.collect()}
    assert kept.where("text is null or text = ''").count() == 0
    assert language_id.in_known_language(no_documents).count() == 0


def test_a_rare_language_stays_among_many_texts(spark):
    english, welsh = "the weather is nice and the children play in the garden", "mae'r tywydd yn braf ac mae'r plant yn chwarae yn yr ardd"
    rows = [(english, "en")] * 15_000 + [(" ".join([welsh] * 5), "cy")] * 3 + [("hello", "typo")]
    documents = spark.createDataFrame([(*r, "a") for r in rows], "text string, lang string, source string")
    languages, table = language_id.learn(documents)
    assert languages == ["cy", "en", "und"]
    texts = spark.createDataFrame([(1, "mae'r plant yn yr ardd"), (2, "the children in the garden"), (3, "zxqj vkqz wqxj " * 9)], "id long, text string")
    found = {r.id: languages[int(np.argmax(r.evidence))] for r in language_id.text_evidence(texts, table).collect()}
    assert found == {1: "cy", 2: "en", 3: "und"}


def test_held_out_rows_follow_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", quality.is_held_out("id").alias("held_out")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows)


def all_readings(text, letters):
    """Every reading of a spelling with its cost apart from the model's."""
    found = [("", 0.0)]
    for k, x in enumerate(text):
        if "a" <= x <= "z":
            options = [(x, 0)]
            if k and text[k - 1] == x:
                options.append(("", 0 if text[k - 2 : k] == 2 * x else toxicity.DROP_REPEATED))
        elif letters and x in toxicity.LOOKALIKES:
            options = [(c, toxicity.SWAP) for c in toxicity.LOOKALIKES[x]]
        else:
            options = [(" ", 0), ("", toxicity.DROP_BETWEEN), *((c, toxicity.SWAP) for c in toxicity.LOOKALIKES.get(x, ""))]
        found = [(r if c == " " and r[-1:] in ("", " ") else r + c, cost + more) for r, cost in found for c, more in options]
    return found


@pytest.mark.parametrize("letters", [False, True])
def test_restored_spellings_equal_a_search_of_all_readings(letters):
    """Made-up spellings of up to seven characters."""
    draw = random.Random(6)
    counts = np.random.default_rng(6).integers(0, 9, (toxicity.SYMBOLS,) * 4).astype(float)
    model = toxicity.smoothed(counts)

    def likelihood(reading):
        state, total = (0, 0, 0), 0.0
        for x in reading:
            symbol = 0 if x == " " else ord(x) - 96
            total += model[(*state, symbol)]
            state = (0, 0, 0) if symbol == 0 else (*state[1:], symbol)
        return total + (model[(*state, 0)] if state[2] else 0)

    for _ in range(300):
        text = "".join(draw.choices("abllo01$|.-", k=draw.randint(1, 7)))
        best = max(all_readings(text, letters), key=lambda x: likelihood(x[0]) - x[1])
        assert toxicity.restore(text, model, letters) == best[0].strip(), text


def test_a_very_long_spelling_takes_time_in_proportion():
    model = toxicity.smoothed(np.ones((toxicity.SYMBOLS,) * 4))

    def seconds(n):
        start = time.process_time()
        assert len(toxicity.restore("a1b$" * n, model)) <= 4 * n
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 12 * seconds(10_000)
