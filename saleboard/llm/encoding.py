"""Token ids of whole texts, encoding each distinct piece of text once.

For vocabularies that split at white space and drop it, a text's ids are the
ids of its pieces between blanks, one after another. A task therefore encodes
each distinct piece once and puts the texts together from them.

Where the vocabulary also lower-cases and splits letters from other characters,
pieces are cut there too: "Word", "word," and "(word)" share the ids of "word".
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from saleboard.llm.words import NOT_SPACE, hashes_of_spans, spans

#: Distinct pieces and their ids that a worker remembers before it starts afresh.
REMEMBERED = 5_000_000
#: Stands between pieces that are encoded in one call, each this many.
MARK, TOGETHER = "\x01", 1000
#: How vocabularies that lower-case and split letters from the rest find words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_byte = np.arange(256)
UPPER = (_byte >= ord("A")) & (_byte <= ord("Z"))
LETTER = UPPER | (_byte >= ord("a")) & (_byte <= ord("z"))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All positions in `a` or `b`, ascending, each once."""
    there = np.zeros(max(a.max(initial=0), b.max(initial=0)) + 1, dtype=bool)
    there[a] = there[b] = True
    return np.flatnonzero(there)


class Encoder:
    """Encodes texts with a vocabulary file of the `tokenizers` library whose
    pre-tokenizer drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark_id,) = self._encode([MARK])[0].tolist()
        #: Bytes that keep a piece whole. An apostrophe may belong to the letters
        #: after it, other characters may combine with the letter before them,
        #: and the vocabulary's added tokens are found before anything is split.
        self.binding = np.ones(256, dtype=bool)
        if self._finds_words():
            self.binding = (_byte >= 128) | (_byte == ord("'"))
            self.binding[[x.content.encode()[0] for x in self.tokenizer.get_added_tokens_decoder().values()]] = True
            #: For words of a-z, which need no normalizing or splitting.
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            suffix, size = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab_size()
            self.closes = np.array([(self.tokenizer.id_to_token(x) or "").endswith(suffix) for x in range(size)])
        self._forget()

    def _finds_words(self) -> bool:
        """Whether the vocabulary lower-cases, finds `WORDS` and marks their ends."""
        from tokenizers import Regex, normalizers, pre_tokenizers

        lower = normalizers.Sequence([normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
        words = pre_tokenizers.Split(Regex(WORDS), "removed", invert=True)
        steps = pre_tokenizers.Sequence([words, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        own = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return [x.__getstate__() for x in own] == [x.__getstate__() for x in (lower, steps)] and bool(self.tokenizer.model.end_of_word_suffix)

    def _forget(self) -> None:
        #: Hashes of the known pieces in ascending order, and each one's place. The
        #: greatest number closes them, so that every search ends at an entry.
        self.known, self.places = np.array([2**64 - 1], np.uint64), np.zeros(1, np.int64)
        self.lengths, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. The library's own results are much larger than
        the ids, so each is dropped before the next text is encoded."""
        return [np.array(self.tokenizer.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.uint32) for x in texts]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each piece, and all ids. A call has a high fixed
        cost, so pieces go in together; those that hold the mark go alone."""
        alone = {k: x for k, x in enumerate(pieces) if MARK in x}
        joined = ["" if k in alone else x for k, x in enumerate(pieces)]
        runs = [f" {MARK} ".join([*joined[k : k + TOGETHER], ""]) for k in range(0, len(joined), TOGETHER)]
        ids = np.concatenate(self._encode(runs))
        marks = np.flatnonzero(ids == self.mark_id)
        lengths = np.diff(marks, prepend=-1) - 1
        ids = np.delete(ids, marks)
        for k, own in zip(reversed(alone), reversed(self._encode(list(alone.values())))):
            ids = np.insert(ids, lengths[:k].sum(), own)
            lengths[k] = len(own)
        return lengths, ids

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word of a-z in `data`, and all ids."""
        sizes = end - start + 1
        after = np.cumsum(sizes)
        joined = np.append(data, np.uint8(0))[np.repeat(start - after + sizes, sizes) + np.arange(after[-1])]
        joined[after - 1] = ord(" ")
        cuts = [0, *after[TOGETHER - 1 : -1 : TOGETHER].tolist(), len(joined)]
        runs = (joined[lo:hi].tobytes().decode() for lo, hi in zip(cuts, cuts[1:]))
        ids = np.concatenate([np.array(self.plain.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.uint32) for x in runs])
        return np.diff(np.flatnonzero(self.closes[ids]), prepend=-1), ids

    def _learn(self, hashes: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Remember new pieces with their ids."""
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.places = np.insert(self.places, at, len(self.lengths) + order)
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The text of each piece, and the piece's place in what is known."""
        if len(self.known) + len(self.ids) > REMEMBERED:
            self._forget()
        data, offsets, start, end = spans(texts, NOT_SPACE)
        if not len(start):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        begins, whole = start, np.logical_or.reduceat(self.binding[data], start)

        def loose(at: np.ndarray) -> np.ndarray:
            """Which of these bytes lie in pieces that may be cut."""
            return ~whole[np.searchsorted(begins, at, "right") - 1]

        if not whole.all():
            letter, inside = LETTER[data], NOT_SPACE[data]
            turns = np.flatnonzero((letter[1:] != letter[:-1]) & inside[1:] & inside[:-1]) + 1
            turns, upper = turns[loose(turns)], np.flatnonzero(UPPER[data])
            start, end, data = merged(start, turns), merged(end, turns), data.copy()
            data[upper[loose(upper)]] += ord("a") - ord("A")
        text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))

        coded = pa.array(hashes_of_spans(data, start, end, fold=False)).dictionary_encode()
        distinct, inverse = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        new = np.flatnonzero(self.known[np.searchsorted(self.known, distinct)] != distinct)
        example = np.empty(len(distinct), np.int64)
        example[inverse] = np.arange(len(inverse))
        lo, hi = start[example[new]], end[example[new]]
        word = LETTER[data[lo]] & loose(lo)
        if word.any():
            self._learn(distinct[new[word]], *self._encode_words(data, lo[word], hi[word]))
        if not word.all():
            others = [data[a:b].tobytes().decode() for a, b in zip(lo[~word].tolist(), hi[~word].tolist())]
            self._learn(distinct[new[~word]], *self._encode_pieces(others))
        return text, self.places[np.searchsorted(self.known, distinct)][inverse]

    def lengths_of(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has; a null has none."""
        text, place = self._pieces(texts)
        return np.bincount(text, self.lengths[place], minlength=len(texts)).astype(np.int64)

    def ids_of(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's closed by `end_id`, and each text's first
        position in them, with their total as the last entry."""
        text, place = self._pieces(texts)
        lengths = self.lengths[place]
        starts = np.cumsum(self.lengths) - self.lengths
        flat = self.ids[np.repeat(starts[place] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(text, lengths, minlength=len(texts)).astype(np.int64) + 1)])
        out = np.full(bounds[-1], end_id, dtype=np.uint32)
        inside = np.ones(len(out), dtype=bool)
        inside[bounds[1:] - 1] = False
        out[inside] = flat
        return out, bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary file and Python worker."""
    return Encoder(path)


def vocabulary_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or else in the one that TOKENIZER_DIR
    names. All machines need the file at this path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
