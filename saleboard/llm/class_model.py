"""Scoring texts with a class-based bigram model.

Words are grouped into classes by exchange clustering: each word moves to the
class in which the bigrams of classes become most informative. The most frequent
words are clustered first, one by one, until few of them move. Every other word
of the training texts then joins the class that its own neighbours speak for; all
of them move at once, each by the same gain. A text's probability is a chain of
class transitions, each followed by the choice of a word within its class, mixed
with the plain word frequencies so that nothing is impossible.

The table of words with their counts and classes grows with the corpus. Tasks
hold its most frequent part; the rest is joined. Words that training has not seen
take the class of their last two letters.

Tokens are runs of non-blank characters with A-Z lower-cased, and one end token
for each text. A null text is empty: its end token alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.llm.tables import read, stored
from saleboard.llm.words import NOT_SPACE, U64, Words, pieces, split

CLASSES = 64
#: Words that are clustered one by one, and groups of word endings for the rest.
OWN, ENDINGS = 1500, 500
#: Words whose counts and classes every task holds; those of all others are joined.
FREQUENT = 100_000
#: Added to each count, of seen and unseen tokens.
ADDED = 0.1
#: Share of the class model in the mixture with plain frequencies.
SHARE = 0.95
#: Texts are counted in pieces of this size, so that few words repeat between them.
COUNTED_BYTES = 16 << 20
#: Stands for the class of a neighbour that is the same word.
ITSELF = CLASSES


def _endings(words: Words) -> np.ndarray:
    last = words.data[words.end - 1].astype(np.int64) if len(words.end) else np.zeros(0, np.int64)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0).astype(np.int64) if len(words.end) else last
    return ((last | 32) * 31 + (before | 32) * 1009) % ENDINGS


def _find(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands among the sorted known ones, and whether it does."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return place, known[place] == hashes


class Elements(NamedTuple):
    """What is clustered first: endings of words, frequent words, the end."""

    own: np.ndarray  #: sorted hashes

    @property
    def size(self) -> int:
        return len(self.own) + ENDINGS + 1

    def of(self, words: Words) -> np.ndarray:
        place, own = _find(words.hash, self.own)
        return np.where(own, place + ENDINGS, _endings(words))


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(previous, own) value of every token, with the end of each text in its
    place. `first` tells where each text begins in `values`, and their number."""
    own = np.insert(values, first[1:], end)
    return np.concatenate([np.full(1, end, own.dtype), own[:-1]]), own


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, size=COUNTED_BYTES):
        found, n = np.unique(split(batch.column("text"), NOT_SPACE).hash, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def _bigrams(batches: Iterable[pa.RecordBatch], elements: Elements) -> Iterator[pa.RecordBatch]:
    total = np.zeros(elements.size**2, dtype=np.int64)
    for batch in pieces(batches):
        words = split(batch.column("text"), NOT_SPACE)
        before, own = _with_ends(elements.of(words), words.first, elements.size - 1)
        total += np.bincount(before * elements.size + own, minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _more(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    return _xlogx(cells + n) - _xlogx(cells)


def gains(table: np.ndarray, old: np.ndarray, after: np.ndarray, ahead: np.ndarray, itself: np.ndarray) -> np.ndarray:
    """How informative the bigrams of classes become when each word moves to each
    class, up to a constant of the word. The table counts pairs of classes, each
    word in its `old` one; `after` and `ahead` count the word's neighbours by
    class, and `itself` the times it follows itself."""
    classes, every = len(table), np.arange(len(old))
    gain = np.zeros((len(old), classes))
    for one, other, cells in ((after, ahead, table), (ahead, after, table.T)):
        x, at = np.nonzero(one)
        if len(x):
            # Many words have the same number of neighbours in a class. Only cells
            # that count the word itself, those of its old class, are its own matter.
            n, own = one[x, at], old[x]
            kinds, which = np.unique(n * classes + at, return_inverse=True)
            more = _more(cells[:, (kinds % classes).astype(np.int64)].T, kinds[:, None] // classes)[which]
            more[np.arange(len(x)), own] = _more(cells[own, at] - n, n)
            same = np.flatnonzero(at == own)
            rest = cells[:, at[same]].T - other[x[same]]
            rest[np.arange(len(same)), own[same]] -= n[same] + itself[x[same]]
            more[same] = _more(rest, n[same][:, None])
            begin = np.flatnonzero(np.diff(x, prepend=-1))
            gain[x[begin]] += np.add.reduceat(more, begin, axis=0)
        count, size = one.sum(axis=1) + itself, cells.sum(axis=1)
        kinds, which = np.unique(count, return_inverse=True)
        less = _more(size, kinds[:, None])[which]
        less[every, old] = _more(size[old] - count, count)
        gain -= less
    # A class that stands on both sides of the word meets it in one cell.
    x, at = np.nonzero(((after > 0) & (ahead > 0)) | (itself[:, None] > 0))
    a, b, c = after[x, at], ahead[x, at], itself[x]
    middle = table[at, at] - np.where(at == old[x], a + b + c, 0)
    gain[x, at] += _more(middle + a, b + c) - _more(middle, b)
    return gain


def class_table(bigrams: np.ndarray, own: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Pairs of elements, counted by their classes."""
    table = np.zeros((classes, classes))
    np.add.at(table, own, np.stack([np.bincount(own, row, classes) for row in bigrams]))
    return table


def cluster(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """The class of each element, by the exchange algorithm. `bigrams` counts
    pairs (previous, next); the last element, the end, keeps a class of its
    own."""
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=0), kind="stable")
    order = order[order != size - 1]
    own = np.zeros(size, dtype=np.int64)
    own[order] = np.arange(size - 1) % (classes - 1)
    own[-1] = classes - 1
    table = class_table(bigrams, own, classes)
    for _ in range(rounds):
        moved = 0
        for x in order:
            after, ahead = np.bincount(own, bigrams[x], classes), np.bincount(own, bigrams[:, x], classes)
            itself, old = bigrams[x, x], own[x]
            if not after.sum() + ahead.sum():
                continue
            after[old] -= itself
            ahead[old] -= itself
            table[old] -= after
            table[:, old] -= ahead
            table[old, old] -= itself
            # As in `gains`, but one word at a time can be taken out of the table first.
            logs, middle = _xlogx(table), np.diag(table)
            gain = (_xlogx(table + after) - logs).sum(axis=1) + (_xlogx(table + ahead[:, None]) - logs).sum(axis=0)
            gain += _more(middle + after, ahead + itself) - _more(middle, ahead)
            gain -= _more(table.sum(axis=1) + ahead, after.sum() + itself) + _more(table.sum(axis=0) + after, ahead.sum() + itself)
            new = int(np.argmax(gain[:-1]))
            own[x] = new
            table[new] += after
            table[:, new] += ahead
            table[new, new] += itself
            moved += new != old
        if moved <= size // 200:
            break
    return own


def _neighbours(batches: Iterable[pa.RecordBatch], elements: Elements, own: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each word that is not clustered yet stands between two classes.
    `place` is made of its present class, the one before and the one after."""
    base = ITSELF + 1
    for batch in pieces(batches, size=COUNTED_BYTES):
        words = split(batch.column("text"), NOT_SPACE)
        element = elements.of(words)
        rest = np.flatnonzero(element < ENDINGS)
        before, token = _with_ends(own[element], words.first, CLASSES - 1)
        word_before, word = _with_ends(words.hash, words.first, 0)
        at = rest + words.text[rest]  # among the tokens, which count the ends of earlier texts
        leads = np.where(word_before[at] == word[at], ITSELF, before[at])
        follows = np.where(word[at + 1] == word[at], ITSELF, token[at + 1])
        found, which = np.unique(words.hash[rest], return_inverse=True)
        seen, n = np.unique(((which * base + token[at]) * base + leads) * base + follows, return_counts=True)
        which, place = np.divmod(seen, base**3)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)[which]), pa.array(place.astype(np.int32)), pa.array(n)], ["word", "place", "n"])


def _moved(batches: Iterable[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each word's count and its best class."""
    base = ITSELF + 1
    for whole in batches:
        for lo in range(0, whole.num_rows, 2000):
            batch = whole.slice(lo, 2000)
            near, which = pc.list_flatten(batch.column("near")), pc.list_parent_indices(batch.column("near")).to_numpy()
            place, n = near.field("place").to_numpy().astype(np.int64), near.field("n").to_numpy()
            old = np.zeros(batch.num_rows, np.int64)
            old[which] = place // base**2
            ahead, after = (
                np.bincount(which * base + side, n, batch.num_rows * base).reshape(-1, base) for side in (place // base % base, place % base)
            )
            best = np.argmax(gains(table, old, after[:, :ITSELF], ahead[:, :ITSELF], after[:, ITSELF])[:, :-1], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(after.sum(axis=1).astype(np.int64)), pa.array(best.astype(np.int32))], ["word", "n", "class"])


class Vocabulary(NamedTuple):
    words: DataFrame | None  #: (word, n, class) of every training word not clustered first
    tokens: int  #: training tokens
    distinct: int
    ends: int  #: training texts
    endings: np.ndarray  #: class of unseen words by their ending
    size: np.ndarray  #: tokens of each class
    width: np.ndarray  #: distinct words of each class
    frequent: np.ndarray  #: sorted hashes of frequent words
    counts: np.ndarray  #: theirs
    classes: np.ndarray  #: theirs


def learn_words(texts: DataFrame) -> Vocabulary:
    """Count and cluster the words of all `texts`."""
    texts = texts.select("text")
    counts = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    first = counts.orderBy(F.desc("n"), "word").limit(OWN).toArrow().to_pandas()
    hashes = first["word"].to_numpy(np.int64).view(U64)
    order = np.argsort(hashes)
    elements, first_counts = Elements(hashes[order]), first["n"].to_numpy(np.int64)[order]

    pairs = texts.mapInArrow(lambda x: _bigrams(x, elements), "pair long, n long")
    pairs = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    bigrams = np.zeros(elements.size**2)
    bigrams[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    bigrams = bigrams.reshape(elements.size, -1)
    own = cluster(bigrams)
    table = class_table(bigrams, own)

    near = texts.mapInArrow(lambda x: _neighbours(x, elements, own), "word long, place int, n long").repartition("word")
    near = near.groupBy("word", "place").agg(F.sum("n").alias("n"))
    near = near.groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("near"))  # one for each two classes at most
    words = stored(near.mapInArrow(lambda x: _moved(x, table), "word long, n long, class int"), "words")

    by_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()
    ends, first_classes = int(bigrams[:, -1].sum()), own[ENDINGS:-1]
    size, width = np.bincount(first_classes, first_counts, CLASSES), np.bincount(first_classes, minlength=CLASSES).astype(float)
    size[by_class["class"].to_numpy(np.int64)] += by_class["n"]
    width[by_class["class"].to_numpy(np.int64)] += by_class["words"]
    size[-1], width[-1] = ends, ends > 0

    more = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pandas()
    frequent = np.concatenate([elements.own, more["word"].to_numpy(np.int64).view(U64)])
    order = np.argsort(frequent)
    return Vocabulary(
        words,
        int(size.sum()),
        int(width.sum()),
        ends,
        own[:ENDINGS],
        size,
        width,
        frequent[order],
        np.concatenate([first_counts, more["n"].to_numpy(np.int64)])[order],
        np.concatenate([first_classes, more["class"].to_numpy(np.int64)])[order],
    )


def _tagged(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = split(batch.column("text"), NOT_SPACE)
        place, known = _find(words.hash, vocabulary.frequent)
        classes, logs = vocabulary.endings[_endings(words)], np.zeros(len(known))
        classes[known], logs[known] = vocabulary.classes[place[known]], np.log10(vocabulary.counts[place[known]] + ADDED)
        rare = np.flatnonzero(~known)
        first = words.first.astype(np.int32)
        text = pa.BinaryArray.from_buffers(pa.binary(), words.texts, [None, pa.py_buffer(first), pa.py_buffer(classes.astype(np.uint8))])
        at = pa.StructArray.from_arrays([pa.array((rare - words.first[words.text[rare]]).astype(np.int32)), pa.array(words.hash[rare].view(np.int64))], ["at", "word"])
        columns = [
            pa.array(words.counts() + 1),
            pa.array(np.bincount(words.text, known, words.texts).astype(np.int64) + (vocabulary.ends > 0)),
            pa.array(np.bincount(words.text, logs, words.texts) + np.log10(vocabulary.ends + ADDED)),
            text,
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.first).astype(np.int32)), at),
        ]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *columns], [*rest, "n_tokens", "known", "logs", "classes", "rare"])


def tag(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each row n_tokens, n_known, the classes of its words, and `logs`, the
    sum of log10 of their counts. Its columns but `text` are in `row`."""
    rest = [F.col(f"`{c}`") for c in rows.columns if c != "text"] or [F.lit(0).alias("none")]
    rows = rows.select(F.struct(*rest).alias("row"), "text")
    found = T.StructType.fromDDL("n_tokens long, known long, logs double, classes binary, rare array<struct<at int, word long>>")
    light = vocabulary._replace(words=None)
    tagged = rows.mapInArrow(lambda x: _tagged(x, light), T.StructType([rows.schema["row"], *found.fields]))
    tagged = stored(tagged.withColumn("id", F.monotonically_increasing_id()), "tagged")
    late = tagged.select("id", F.inline("rare")).join(vocabulary.words, "word").groupBy("id")
    late = late.agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + ADDED)).alias("late_logs"), F.collect_list(F.struct("at", "class")).alias("late"))
    more = F.coalesce("more", F.lit(0))
    logs = F.col("logs") + F.coalesce("late_logs", F.lit(0.0)) + (F.size("rare") - more) * float(np.log10(ADDED))
    tagged = tagged.join(late, "id", "left")
    return stored(tagged.select("row", "n_tokens", (F.col("known") + more).alias("n_known"), logs.alias("logs"), "classes", "late"), "classes")


def _transitions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(text, pair of classes) of every token."""
    column, late = batch.column("classes"), batch.column("late")
    length = pc.binary_length(column).to_numpy()
    first = np.concatenate([[0], np.cumsum(length)])
    classes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).astype(np.int64)
    found = pc.list_flatten(late)
    classes[first[pc.list_parent_indices(late).to_numpy()] + found.field("at").to_numpy()] = found.field("class").to_numpy()
    before, own = _with_ends(classes, first, CLASSES - 1)
    return np.repeat(np.arange(len(length)), length + 1), before * CLASSES + own


def _transition_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**2, np.int64)
    for batch in pieces(batches, "classes"):
        total += np.bincount(_transitions(batch)[1], minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])


def learn_transitions(tagged: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """log10 of a token's probability by the class before it and its own, less
    that of its count. `tagged` are the training texts."""
    pairs = tagged.select("classes", "late").mapInArrow(_transition_counts, "pair long, n long")
    pairs = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.zeros(CLASSES**2)
    table[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    table = table.reshape(CLASSES, -1)
    size, width = vocabulary.size, vocabulary.width
    overall = (size + 1) / (size + 1).sum()
    transition = (table + overall) / (table.sum(axis=1, keepdims=True) + 1)
    plain = vocabulary.tokens + ADDED * (vocabulary.distinct + 1)
    return np.log10(SHARE * transition / (size + ADDED * (width + 1)) + (1 - SHARE) / plain)


def _context(batches: Iterable[pa.RecordBatch], context: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "classes"):
        text, pair = _transitions(batch)
        rest = [c for c in batch.schema.names if c not in ("classes", "late")]
        sums = np.bincount(text, context.ravel()[pair], batch.num_rows)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(sums)], [*rest, "context"])


def score_tagged(tagged: DataFrame, vocabulary: Vocabulary, context: np.ndarray) -> DataFrame:
    schema = T.StructType([f for f in tagged.schema if f.name not in ("classes", "late")]).add("context", "double")
    plain = float(np.log10(vocabulary.tokens + ADDED * (vocabulary.distinct + 1)))
    found = {"n_tokens": F.col("n_tokens"), "n_known": F.col("n_known"), "base_score": F.col("logs") - F.col("n_tokens") * plain, "score": F.col("logs") + F.col("context")}
    rest = [c for c in tagged.schema["row"].dataType.names if c not in {*found, "none"}]
    scored = tagged.mapInArrow(lambda x: _context(x, context), schema)
    return scored.select(*[F.col("row")[c].alias(c) for c in rest], *[column.alias(name) for name, column in found.items()])


class Model(NamedTuple):
    vocabulary: Vocabulary
    context: np.ndarray


def learn(texts: DataFrame) -> Model:
    """The model of all `texts`."""
    vocabulary = learn_words(texts)
    return Model(vocabulary, learn_transitions(tag(texts.select("text"), vocabulary), vocabulary))


def score(rows: DataFrame, model: Model) -> DataFrame:
    """The rows with, in place of `text`: n_tokens, n_known (seen in training),
    base_score (log10 probability by smoothed frequencies) and score (by the
    class model). Columns that have these names already are replaced."""
    return score_tagged(tag(rows, model.vocabulary), *model)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document. Each tenth one, by the checksum
    of its id, is held out of the model."""
    documents = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    documents = documents.select("doc_id", held_out.alias("held_out"), "text")
    vocabulary = learn_words(documents.where("not held_out"))
    tagged = tag(documents, vocabulary)
    found = score_tagged(tagged, vocabulary, learn_transitions(tagged.where("not row.held_out"), vocabulary))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
