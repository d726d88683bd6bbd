"""Toxicity scores that see through disguised spelling.

An insult may be written with look-alike characters, blanks or dots between
its letters, or letters drawn out. Such spellings are treated as text that went
through a noisy channel: every character opens a few readings (a digit may
stand for a letter, a blank may be noise, a repeated letter may count once),
and a Viterbi search takes the path through this lattice that is likeliest
under a character model of the corpus. Plain words are left as they are.

Which words are toxic is learned from labelled texts: words whose share of
toxic texts is too high to be chance get a weight. The weights of those that a
text has, in plain or restored form, are added up, and a logistic curve fitted
to the labelled texts turns the sum into a probability: harmless texts too hold
such a word now and then.

A null or empty text has no words and gets the score of a text without toxic
words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.quality import is_held_out, labelled_documents
from saleboard.llm.tables import read, stored
from saleboard.llm.words import NOT_SPACE, U64, Words, hash_of, hashes_of_spans, pieces, split

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}
#: Marks that change no reading when they stand around a spelling.
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in LOOKALIKES)
#: Costs of reading a character as other than itself (natural log).
SWAP, DROP_REPEATED, DROP_BETWEEN = 0.7, 0.7, 0.5
#: States of the character model: word border, a-z, anything else.
SYMBOLS, BORDER, OTHER = 28, 0, 27
#: Restored spellings that a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Toxic words that every task may hold; more are joined to the texts' words.
HELD = 200_000
LEAST_TEXTS = 3

_symbol = np.zeros(256, dtype=np.int64)
_symbol[128:] = OTHER
_symbol[ord("a") : ord("z") + 1] = _symbol[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_is_letter = (_symbol > 0) & (_symbol < OTHER)
_stands_for = np.array([chr(b) in LOOKALIKES for b in range(256)])
_blank = ~NOT_SPACE


def _character_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**4, dtype=np.int64)
    for batch in pieces(batches):
        data = split(batch.column("text"), NOT_SPACE).data
        symbols = np.concatenate([np.zeros(3, np.int64), _symbol[data]])
        c, b, a, x = symbols[:-3], symbols[1:-2], symbols[2:-1], symbols[3:]
        b = np.where(a == BORDER, BORDER, b)
        c = np.where(b == BORDER, BORDER, c)
        twice = (x == BORDER) & (a == BORDER)
        total += np.bincount((((c * SYMBOLS + b) * SYMBOLS + a) * SYMBOLS + x)[~twice], minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["code", "n"])


def character_model(documents: DataFrame) -> np.ndarray:
    """log P(character | the three before it in its word), from every text."""
    found = documents.select("text").mapInArrow(_character_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    four = np.zeros(SYMBOLS**4)
    four[found["code"].to_numpy(np.int64)] = found["n"]
    return smoothed(four.reshape((SYMBOLS,) * 4))


def smoothed(four: np.ndarray) -> np.ndarray:
    """Log-probabilities from counts of four characters in a row, each length
    leaning on the next shorter one."""
    model = np.full(SYMBOLS, 1 / SYMBOLS)
    for counts in (four.sum(axis=(0, 1, 2)), four.sum(axis=(0, 1)), four.sum(axis=0), four):
        model = (counts + 5 * model) / (counts.sum(axis=-1, keepdims=True) + 5)
    return np.log(model)


def restore(text: str, model: np.ndarray, letters: bool = False) -> str:
    """The likeliest plain reading of a disguised spelling, in lower case. With
    `letters`, every look-alike is read as a letter.

    The model sees three characters back, so one path for each three last ones is
    kept: that is exact. A path is its last character and the path before it, so
    the time grows in proportion to the spelling."""
    paths: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
    text = text.lower()
    for k, x in enumerate(text):
        code = ord(x) - 96 if "a" <= x <= "z" else OTHER if ord(x) > 127 else BORDER
        options = [(code, 0.0)]
        if letters and x in LOOKALIKES:
            options = [(ord(c) - 96, SWAP) for c in LOOKALIKES[x]]
        elif code == BORDER:
            options += [(ord(c) - 96, SWAP) for c in LOOKALIKES.get(x, "")] + [(None, DROP_BETWEEN)]
        elif k and text[k - 1] == x:
            options.append((None, DROP_REPEATED if text[k - 2 : k] != 2 * x else 0.0))
        new: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
        for state, (sum_, path) in paths.items():
            c, b, a = state
            row = model[state].tolist()
            for symbol, cost in options:
                if symbol is None or symbol == BORDER == a:
                    after, total, then = state, sum_ - cost, path
                else:
                    total = sum_ - cost + row[symbol]
                    after = (0, 0, 0) if symbol == BORDER else (b, a, symbol)
                    then = (" " if symbol == BORDER else x if symbol == OTHER else chr(symbol + 96), path)
                if after not in new or new[after][0] < total:
                    new[after] = (total, then)
        paths = new
    ends = ((total + (float(model[(*state, BORDER)]) if state[2] else 0.0), path) for state, (total, path) in paths.items())
    _, path = max(ends, key=lambda x: x[0])
    found = []
    while path:
        character, path = path
        found.append(character)
    return "".join(reversed(found)).strip()


def disguised(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """(text, spelling) of every stretch that may hide a word: a token with a
    look-alike beside a letter, a doubled letter, or a mark between letters; and
    four or more single characters between blanks."""
    tokens = split(texts, NOT_SPACE)
    data = np.concatenate([tokens.data, np.full(4, 32, np.uint8)])
    n = len(tokens.data)
    letter, alike, blank = _is_letter[data], _stands_for[data], _blank[data]
    folded = data | 32
    mark = ~letter & ~blank & (data < 128)
    odd = (alike[:n] & letter[1 : n + 1]) | (letter[:n] & alike[1 : n + 1])
    odd |= letter[:n] & (folded[:n] == folded[1 : n + 1])
    odd |= letter[:n] & mark[1 : n + 1] & letter[2 : n + 2]
    sums, letters, readable = (np.concatenate([[0], np.cumsum(x)]) for x in (odd, letter[:n], letter[:n] | alike[:n]))
    some = (sums[tokens.end] > sums[tokens.start]) & (letters[tokens.end] > letters[tokens.start]) & (readable[tokens.end] - readable[tokens.start] >= 3)
    chosen = np.flatnonzero(some)
    # Once in a text is enough.
    _, once = np.unique((tokens.text[chosen].astype(U64) << U64(48)) | (tokens.hash[chosen] >> U64(16)), return_index=True)
    chosen = chosen[once]
    text, start, end = tokens.text[chosen], tokens.start[chosen], tokens.end[chosen]

    single = (tokens.end - tokens.start == 1) & (letter[tokens.start] | alike[tokens.start])
    follows = np.zeros(len(single), bool)
    follows[1:] = single[1:] & single[:-1] & (tokens.text[1:] == tokens.text[:-1])
    first = np.flatnonzero(single & ~follows)
    last = np.flatnonzero(single & ~np.concatenate([follows[1:], [False]])) if len(single) else first
    long = last - first >= 3
    first, last = first[long], last[long]
    text = np.concatenate([text, tokens.text[first]])
    start, end = np.concatenate([start, tokens.start[first]]), np.concatenate([end, tokens.end[last]])
    return text, [tokens.data[lo:hi].tobytes().decode().lower().strip(MARKS) for lo, hi in zip(start.tolist(), end.tolist())]


def rejoined(words: Words, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every two words with one blank between them that are
    likelier one word under the character model. As the blank alone is in
    doubt, only the three characters after it count."""
    data = words.data
    one, two = words.start[:-1], words.start[1:]
    stop, end = words.end[:-1], words.end[1:]
    some = np.flatnonzero((words.text[:-1] == words.text[1:]) & (two == stop + 1) & _blank[data[stop]]) if len(one) else np.zeros(0, np.int64)
    text, one, two, stop, end = words.text[some], one[some], two[some], stop[some], end[some]
    joined = [np.where(stop - k >= one, _symbol[data[stop - k]], BORDER) for k in (3, 2, 1)]
    apart = [np.zeros(len(some), np.int64)] * 3
    gain = -DROP_BETWEEN - model[(*joined, BORDER)]
    for k in range(3):
        x = np.where(two + k < end, _symbol[data[np.minimum(two + k, len(data) - 1)]], BORDER)
        gain += np.where(two + k <= end, model[(*joined, x)] - model[(*apart, x)], 0)
        joined, apart = [*joined[1:], x], [*apart[1:], x]
    better = gain > 0
    solid = np.concatenate([[0], np.cumsum(~_blank[data])])
    return text[better], hashes_of_spans(data[~_blank[data]], solid[one[better]], solid[end[better]])


_restored: dict[str, np.ndarray] = {}


def word_sets(texts: pa.Array, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct words of each text, plain and restored."""
    if len(_restored) > REMEMBERED:
        _restored.clear()
    words = split(texts)
    text, spellings = disguised(texts)
    whole, joined = rejoined(words, model)
    for x in set(spellings) - _restored.keys():
        plain = restore(x, model)
        # A blank kept within a stretched word would hide it.
        readings = [*plain.split(), plain.replace(" ", "")] if " " in plain else plain.split()
        # At the end of a short word, a look-alike is likelier a mark: 'a$$' may be 'a'.
        if not LOOKALIKES.keys().isdisjoint(x):
            readings += restore(x, model, letters=True).split()
        _restored[x] = hash_of(readings)
    found = [_restored[x] for x in spellings]
    text = np.concatenate([words.text, whole, np.repeat(text, [len(x) for x in found])]).astype(U64)
    hashes = np.concatenate([words.hash, joined, *found])
    # Texts are few in a piece, so 16 bits hold their number and 48 the hash.
    pairs = np.unique((text << U64(48)) | (hashes >> U64(16)))
    return (pairs >> U64(48)).astype(np.int64), pairs & U64((1 << 48) - 1)


def _word_texts(batches: Iterable[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, size=16 << 20):
        text, words = word_sets(batch.column("text"), model)
        label = batch.column("label").to_numpy()[text]
        found, place, n = np.unique(words, return_inverse=True, return_counts=True)
        toxic = np.bincount(place, label, minlength=len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(toxic), pa.array(n)], ["word", "toxic", "texts"])


class Lexicon(NamedTuple):
    words: np.ndarray  #: sorted hashes
    weights: np.ndarray
    base: float  #: log odds of a text without any of them
    slope: float = 1.0  #: how much the log odds rise with the sum of weights
    table: DataFrame | None = None  #: (word, weight), in place of arrays that would be too large


def learn(labelled: DataFrame, model: np.ndarray) -> Lexicon:
    """Words that set toxic texts apart, from rows (text, label). A word's
    evidence is its log-likelihood ratio; it must exceed what the best of as
    many harmless words would reach by chance."""
    labelled = labelled.where("label in (0, 1)").select("text", F.col("label").cast("long").alias("label"))
    texts, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    clean = texts - toxic
    base = float(np.log((toxic + 0.5) / (clean + 0.5)))
    counts = labelled.mapInArrow(lambda x: _word_texts(x, model), "word long, toxic long, texts long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    counts = stored(counts.where(F.col("texts") >= LEAST_TEXTS), "words")
    share = toxic / max(texts, 1)
    found = counts.where(F.col("toxic") > share * F.col("texts"))
    rest = F.col("texts") - F.col("toxic")
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (F.col("texts") * F.lit(max(share, 1e-9))))
        + F.when(rest > 0, rest * F.log(rest / (F.col("texts") * F.lit(max(1 - share, 1e-9))))).otherwise(0.0)
    )
    least = 2 * float(np.log(max(counts.count(), 2)))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((rest + 0.5) / (clean + 1))
    best = stored(found.where(ratio > least).select("word", weight.alias("weight")), "lexicon")
    if best.count() > HELD:
        return calibrated(labelled, model, Lexicon(np.zeros(0, U64), np.zeros(0), base, table=best))
    held = best.toArrow().to_pandas().sort_values("word")
    return calibrated(labelled, model, Lexicon(held["word"].to_numpy(np.int64).astype(U64), held["weight"].to_numpy(float), base))


def calibrated(labelled: DataFrame, model: np.ndarray, lexicon: Lexicon) -> Lexicon:
    """The lexicon with the logistic curve that fits rows (text, label) best."""
    if lexicon.table is not None:
        sums = _joined_sums(labelled, model, lexicon.table)
    elif len(lexicon.words):
        sums = labelled.mapInArrow(lambda x: _scored(x, model, lexicon, raw=True), "label long, score double")
    else:
        return lexicon
    seen = sums.groupBy(F.round("score", 1).alias("sum")).agg(F.sum("label").alias("ones"), F.count("*").alias("n")).toArrow().to_pandas()
    x = np.stack([np.ones(len(seen)), seen["sum"].to_numpy(float)], axis=1)
    ones, n, fit = seen["ones"].to_numpy(float), seen["n"].to_numpy(float), np.array([lexicon.base, 1.0])
    for _ in range(50):  # Newton steps, with a slight pull towards the start
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (n * p - ones) + 0.1 * (fit - [lexicon.base, 1.0])
        fit = fit - np.clip(np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope), -1, 1)
    return lexicon._replace(base=float(fit[0]), slope=float(fit[1]))


def _scored(batches: Iterable[pa.RecordBatch], model: np.ndarray, lexicon: Lexicon, raw: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        total = np.zeros(batch.num_rows)
        if len(lexicon.words):
            text, words = word_sets(batch.column("text"), model)
            place = np.minimum(np.searchsorted(lexicon.words, words), len(lexicon.words) - 1)
            there = lexicon.words[place] == words
            total += np.bincount(text[there], lexicon.weights[place[there]], minlength=batch.num_rows)
        rest = [c for c in batch.schema.names if c != "text"]
        scores = pa.array(total if raw else 1 / (1 + np.exp(-np.clip(lexicon.base + lexicon.slope * total, -30, 30))))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), scores], [*rest, "score"])


def _with_words(batches: Iterable[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        text, words = word_sets(batch.column("text"), model)
        bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(words.astype(np.int64)))
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), lists], [*rest, "_words"])


def _joined_sums(rows: DataFrame, model: np.ndarray, table: DataFrame) -> DataFrame:
    """The rows with `score`, the sum of their words' weights, in place of `text`."""
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    split_up = rows.mapInArrow(lambda x: _with_words(x, model), f"{kept}_words array<long>")
    split_up = stored(split_up.withColumn("_row", F.monotonically_increasing_id()), "text_words")
    sums = split_up.select("_row", F.explode("_words").alias("word")).join(table, "word").groupBy("_row").agg(F.sum("weight").alias("_sum"))
    return split_up.join(sums, "_row", "left").select(*[c for c in rows.columns if c != "text"], F.coalesce("_sum", F.lit(0.0)).alias("score"))


def score(rows: DataFrame, model: np.ndarray, lexicon: Lexicon) -> DataFrame:
    """The rows with `score`, the probability of being toxic, in place of
    `text`."""
    if lexicon.table is not None:
        odds = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), lexicon.base + lexicon.slope * F.col("score")))
        return _joined_sums(rows, model, lexicon.table).withColumn("score", 1 / (1 + F.exp(-odds)))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    return rows.mapInArrow(lambda x: _scored(x, model, lexicon), f"{kept}score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = character_model(documents)
    lexicon = learn(labelled_documents(documents, read(spark, folder, "labels"), "toxic"), model)
    scored = score(documents.withColumn("held_out", is_held_out()), model, lexicon)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
