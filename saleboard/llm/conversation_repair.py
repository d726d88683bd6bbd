"""Repair of conversations whose turns are missing, blank, repeated or cut short.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. A damaged one is repaired by the cheapest edits:

    Keep    0   a turn as it is
    Rerole  3   a turn, which becomes the user's or the assistant's
    Delete  4   the only choice for blank and repeated turns
    Insert  3   an empty turn of the user or the assistant

A kept or re-assigned turn whose text is cut short costs 3 more. Of equally cheap
repairs, the one whose initials (the audit, such as "KKDI") come first is taken.

The costs of what is still to come are found backwards, by Viterbi's method, and
tell the forward trace which edits lead to the cheapest end. A conversation of
any length is worked on in chunks at once: every chunk but the last starts from
a guess of the costs at its end. What was guessed wrong is run again from the
next chunk's costs, but only until old and new costs differ by a constant, since
all earlier choices are then the same. This repeats until no chunk changes. The
chunks' traces, made for every state they can start in, are then joined.

Turns stand in the order of `turn`, nulls first; turns with the same number in
the order of their roles and texts. A null role or text counts as one space, and
rows without conv_id are one conversation. A role is known by its first letter
(s, u, a). Turns are compared by 64-bit hashes of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleboard.llm.tables import small, stored

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
#: White space, and the marks that a finished text ends with.
SPACE, ENDS = " \t\n\x0b\f\r", ".!?"

# States: nothing said yet, or the role that spoke last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of each role that may follow, by the state before.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The state after a turn of whichever of user and assistant may follow.
SPOKEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Turns that one chunk holds, about.
CHUNK = 100_000
KEYS = ["conv_id", "turn", "role", "head", "hash"]


# A turn's kind: "" if it must go, else its role's initial ("?" for any but s, u
# and a) and "~" if its text is cut short. Costs by state are strings of digits,
# less the lowest one: from any state, any other's cheapest end is at most 7 off.


def _with_inserts(costs: list[int]) -> list[int]:
    """The costs when turns may be inserted first; two are always enough."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[SPOKEN[s]]) for s, c in enumerate(costs)]
    return costs


def _digits(costs: list[int]) -> str:
    return "".join(str(c - min(costs)) for c in costs)


END = _digits(_with_inserts([0, 99, 99, 0]))
GUESS = "0000"


def _choices(after: str, kind: str, state: int) -> list[tuple[str, int, int]]:
    """(initial, total cost, next state) of the edits of one turn, by initial."""
    found = [("D", DELETE + int(after[state]), state)]
    if kind:
        late = CUT_SHORT if kind.endswith("~") else 0
        if (to := FOLLOWS[state].get(kind[0])) is not None:
            found.append(("K", KEEP + late + int(after[to]), to))
        to = SPOKEN[state]
        found.append(("R", REROLE + late + int(after[to]), to))
    return found


@lru_cache(maxsize=None)
def _costs(after: str, kind: str) -> tuple[int, ...]:
    return tuple(_with_inserts([min(c for _, c, _ in _choices(after, kind, s)) for s in range(4)]))


@lru_cache(maxsize=None)
def before(after: str, kind: str) -> str:
    """The costs before a turn, given those after it."""
    return _digits(_costs(after, kind))


@lru_cache(maxsize=None)
def edits(after: str, kind: str, state: int) -> tuple[str, int]:
    """The initials of the edits up to and with one turn, and the next state."""
    costs, done = _costs(after, kind), ""
    while True:
        to = SPOKEN[state]
        steps = [*_choices(after, kind, state), ("I", INSERT + costs[to], to)]
        initial, state = min((x, s) for x, c, s in steps if c == costs[state])
        done += initial
        if initial != "I":
            return done, state


def closing(state: int) -> str:
    """The inserts that complete a conversation."""
    done = ""
    while state in (SYSTEM, USER):
        done, state = done + "I", SPOKEN[state]
    return done


def _traced(kinds: Sequence[str], tail: str, state: int) -> tuple[list[str], int]:
    """The edits of each turn of a chunk, and the state after the last."""
    after = [tail]
    for kind in reversed(kinds[1:]):
        after.append(before(after[-1], kind))
    done = []
    for kind, costs in zip(kinds, reversed(after)):
        letters, state = edits(costs, kind, state)
        done.append(letters)
    return done, state


# ------------------------------------------------------------------ the chunks


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """What the search needs to know of each turn, in order: `place` counts on
    within a chunk, and chunks follow each other. No texts are moved."""
    text = F.rtrim("text", F.lit(SPACE))
    facts = turns.select(
        "conv_id",
        "turn",
        "role",
        F.left("text", F.lit(64)).alias("head"),
        F.xxhash64("text").alias("hash"),
        (F.ltrim(text, F.lit(SPACE)) == "").alias("blank"),
        (~F.right(text, F.lit(1)).isin(*ENDS)).alias("short"),
        F.monotonically_increasing_id().alias("row"),  # spreads equal turns
    )
    chunks = turns.count() // CHUNK + 1
    placed = facts.repartitionByRange(chunks, *KEYS, "row").sortWithinPartitions(*KEYS, "row")
    placed = placed.drop("row").withColumn("place", F.monotonically_increasing_id())
    return stored(placed.withColumn("chunk", F.shiftright("place", 33)), "turns")


def _judged(placed: DataFrame) -> DataFrame:
    """The turns with their first fault (blank, duplicate, truncated or null)."""
    same = ["conv_id", "role", "hash"]
    groups = placed.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    test = [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in same]
    again = placed.alias("p").join(groups.alias("g"), test).where("place > first").select("place", F.lit(True).alias("again"))
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("short"), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    kind = F.when(F.coalesce(fault.isin("blank", "duplicate"), F.lit(False)), "").otherwise(
        F.concat(known, F.when(F.col("short"), "~").otherwise(""))
    )
    rows = placed.join(again, "place", "left")
    return stored(rows.select(*KEYS, "place", "chunk", initial.alias("initial"), fault.alias("fault"), kind.alias("kind")), "judged")


def _heads(rows: pd.DataFrame) -> pd.DataFrame:
    """The costs at the start of one conversation's part of a chunk. Where the
    costs at its end were others before, both are followed until they agree:
    the start is then the same as before."""
    one = rows.iloc[0]
    new, old = one["tail"], one["old_tail"]
    for kind in rows.sort_values("place", ascending=False)["kind"]:
        new = before(new, kind)
        if old is not None:
            old = before(old, kind)
            if new == old:
                new = one["head"]
                break
    return pd.DataFrame({"conv_id": [one["conv_id"]], "chunk": [one["chunk"]], "head": [new]}).astype({"conv_id": "Int64"})


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """The state that a part of a conversation ends in, by the state it starts in."""
    one, kinds = rows.iloc[0], rows.sort_values("place")["kind"].tolist()
    ends = [_traced(kinds, one["tail"], s)[1] for s in range(4)]
    return pd.DataFrame({"conv_id": [one["conv_id"]], "chunk": [one["chunk"]], "ends": [ends]}).astype({"conv_id": "Int64"})


def _entries(parts: pd.DataFrame) -> pd.DataFrame:
    """The state that each part of one conversation starts in."""
    parts, state, found = parts.sort_values("chunk"), NOBODY, []
    for ends in parts["ends"]:
        found.append(state)
        state = int(ends[state])
    return parts[["conv_id", "chunk"]].assign(entry=found)


def _same(a: str, b: str):
    return F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id")) & (F.col(f"{a}.chunk") == F.col(f"{b}.chunk"))


def _parts(judged: DataFrame) -> DataFrame:
    """(conv_id, chunk, tail, entry, said) for conversations that cross chunks:
    the costs at the end of each part, its first state, and the role before it.
    A chunk has at most two such parts."""
    spread = judged.groupBy("conv_id").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low < high")
    spread = small(stored(spread.select("conv_id", F.lit(True).alias("spread")), "spread"))
    rows = judged.alias("j").join(spread.alias("s"), F.col("j.conv_id").eqNullSafe(F.col("s.conv_id"))).select("j.*")
    rows = stored(rows.select("conv_id", "chunk", "place", "kind", "initial"), "spread-turns")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    parts = rows.groupBy("conv_id", "chunk").agg(F.max_by("initial", "place").alias("last"))
    parts = parts.select("conv_id", "chunk", F.lead("chunk").over(order).alias("next"), F.lag("last").over(order).alias("said"))
    parts = parts.withColumns({"tail": F.when(F.col("next").isNull(), END).otherwise(GUESS), "old_tail": F.lit(None).cast("string"), "head": F.lit(None).cast("string")})
    parts = stored(parts.withColumn("again", F.lit(True)), "parts")

    while not (again := parts.where("again")).isEmpty():
        run = rows.alias("r").join(small(again).alias("a"), _same("r", "a")).select("r.*", "tail", "old_tail", "head")
        heads = run.groupBy("conv_id", "chunk").applyInPandas(_heads, "conv_id long, chunk long, head string")
        now = parts.alias("p").join(heads.alias("h"), _same("p", "h"), "left").select("p.*", F.coalesce("h.head", "p.head").alias("now"))
        now = stored(now.drop("head", "again").withColumnRenamed("now", "head"), "heads")
        following = now.select("conv_id", F.col("chunk").alias("next_chunk"), F.col("head").alias("next_head")).alias("f")
        met = now.alias("n").join(following, F.col("n.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("next") == F.col("next_chunk")), "left")
        tail = F.coalesce("next_head", "tail")
        parts = met.select("n.conv_id", "chunk", "next", "said", tail.alias("tail"), F.col("tail").alias("old_tail"), "head", (tail != F.col("tail")).alias("again"))
        parts = stored(parts, "parts")

    ends = rows.alias("r").join(small(parts).alias("p"), _same("r", "p")).select("r.*", "tail")
    ends = ends.groupBy("conv_id", "chunk").applyInPandas(_exits, "conv_id long, chunk long, ends array<int>")
    entries = ends.groupBy("conv_id").applyInPandas(_entries, "conv_id long, chunk long, entry int")
    return stored(parts.alias("p").join(entries.alias("e"), _same("p", "e")).select("p.conv_id", "p.chunk", "next", "tail", "entry", "said"), "entries")


def _chunk_edits(rows: pa.Table) -> pa.Table:
    """The edits of every turn of one chunk, and whether its role may follow the
    one before it."""
    rows = rows.sort_by("place")
    letters, legal = [], []
    facts = zip(*(rows.column(c).to_pylist() for c in ("conv_id", "kind", "initial", "tail", "entry", "said", "next")))
    for _, part in groupby(facts, key=lambda x: x[0]):
        _, kinds, initials, (tail, *_), (entry, *_), (said, *_), (following, *_) = zip(*part)
        found, state = _traced(kinds, tail or END, entry or NOBODY)
        if following is None:
            found[-1] += closing(state)
        letters += found
        legal += [a is None or a + b in ("su", "ua", "au") for a, b in zip((said, *initials), initials)]
    rows = rows.select([*KEYS, "place", "initial", "fault"])
    return rows.append_column("edits", pa.array(letters, pa.string())).append_column("legal", pa.array(legal, pa.bool_()))


def turn_edits(turns: DataFrame) -> DataFrame:
    """For every turn the initials of its edits: inserts before it, what becomes
    of it, and after the last turn the closing inserts."""
    judged = _judged(_sorted_turns(turns))
    known = small(_parts(judged)).alias("p")
    rows = judged.alias("j").join(known, _same("j", "p"), "left").select("j.*", "tail", "entry", "said", "next")
    kinds = "conv_id long, turn long, role string, head string, hash long, place long, initial string, fault string, edits string, legal boolean"
    return rows.groupBy("chunk").applyInArrow(_chunk_edits, kinds)


# ------------------------------------------------------------------ the results

REPAIRED = "conv_id long, turn long, edit string, role string, text string, fault string, legal boolean"


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit. The rows come sorted, each text before the edits
    of the turns that have it."""
    text, conversation, state = None, object(), NOBODY
    names = [x.split()[0] for x in REPAIRED.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 4, pa.bool_()]
    for batch in batches:
        rows = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "edits", "initial", "fault", "legal")]
        for conv_id, turn, role, own, letters, initial, fault, legal in zip(*columns):
            if letters is None:
                text = own
                continue
            if conv_id != conversation:
                conversation, state = conv_id, NOBODY
            for x in letters:
                if x == "D":
                    rows.append((conv_id, turn, x, None, None, fault, legal))
                    continue
                state = FOLLOWS[state][initial] if x == "K" else SPOKEN[state]
                if x == "I":
                    rows.append((conv_id, None, x, ROLES[state], "", None, None))
                else:
                    rows.append((conv_id, turn, x, role if x == "K" else ROLES[state], text, fault, legal))
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)


def repaired(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation (conv_id, turn, role, text): `edit` is its
    initial, `role` and `text` are those of the repaired turn and null for a
    deleted one. `fault` is what was wrong with the turn, and `legal` tells
    whether its role could follow the one before it; both are null for inserted
    turns. A conversation's rows stand together and in order."""
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    found = turn_edits(turns)
    texts = turns.withColumns({"head": F.left("text", F.lit(64)), "hash": F.xxhash64("text")})
    both = texts.unionByName(found, allowMissingColumns=True)
    order = [*KEYS, F.col("edits").isNotNull(), "place"]
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repaired, REPAIRED)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
DIGEST = f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
COSTS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}


class _Digest:
    """Takes in one conversation's edits; holds no texts."""

    def __init__(self) -> None:
        self.counts, self.audit, self.hash, self.some = dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), False
        self.low = self.high = None

    def add(self, turn, edit, role, text, fault, legal) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + (CUT_SHORT if fault == "truncated" and edit != "D" else 0)
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += legal is False
        if turn is not None and turn != self.high:  # turns come in order
            self.counts["gaps"] += 0 if self.high is None else turn - self.high - 1
            self.high = turn
        if role is not None:
            self.hash.update(f"{chr(10) if self.some else ''}{role}:{text}".encode())
            self.some = True

    def row(self, conv_id) -> tuple:
        return conv_id, *self.counts.values(), "".join(self.audit), self.hash.hexdigest()


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in DIGEST.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    conversation, digest = None, None

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv_id != conversation:
                if digest is not None:
                    done.append(digest.row(conversation))
                conversation, digest = conv_id, _Digest()
            digest.add(*edit)
        if done:
            yield made(done)
    if digest is not None:
        yield made([digest.row(conversation)])


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its missing turn numbers (`gaps`), its turns
    by their first fault, the neighbours whose roles may not follow each other
    (`illegal`), the cost and the initials of its edits, and the SHA-256 of the
    repaired turns, written as role:text and joined by line breaks.

    A SHA-256 can only be taken in order, so a conversation's edits pass through
    one task, one after another; the search for them does not."""
    return repaired(conversations).mapInArrow(_digests, DIGEST)
