"""Repairs against a search of all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import count

import pytest

from saleboard.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")
SPACE = " \t\n\x0b\f\r"


def in_order(turns):
    return sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2][:64].encode()))


def judged(turns):
    """(turn, role, text, fault) in order."""
    seen, found = set(), []
    for turn, role, text in in_order([(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]):
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((turn, role, text, fault))
    return found


def cheapest(rows):
    """(cost, audit, repaired turns): the first of all sequences of edits by cost
    and then by audit that leaves a sound conversation."""
    number = count()
    waiting = [(0, "", next(number), 0, ())]
    while True:
        cost, audit, _, at, said = heapq.heappop(waiting)
        initials = "".join(r[:1] or "?" for r, _ in said)
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, said
        if not SOUND.fullmatch(initials) and not SOUND.fullmatch(initials + "a") and not SOUND.fullmatch(initials + "ua"):
            continue

        def go(price, letter, to, *turn):
            heapq.heappush(waiting, (cost + price, audit + letter, next(number), to, (*said, *turn)))

        for role in ("user", "assistant"):
            go(3, "I", at, (role, ""))
        if at < len(rows):
            _, role, text, fault = rows[at]
            go(4, "D", at + 1)
            if fault not in ("blank", "duplicate"):
                late = 3 if fault else 0
                go(late, "K", at + 1, (role, text))
                for other in ("user", "assistant"):
                    go(3 + late, "R", at + 1, (other, text))


def report_of(turns):
    rows = judged(turns)
    cost, audit, said = cheapest(rows)
    numbers = [t for t, *_ in rows if t is not None]
    faults = [f for *_, f in rows]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest(),
    )


def conversation(seed, n):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "And so on", "", " \n", "Well.", "One more.", "Two more.", "cut sho"]
    turns = [(draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), draw.choice(texts)) for _ in range(n)]
    return turns


def frame(spark, conversations):
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def reports(df):
    return {r.conv_id: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("chunk", [100_000, 7])
def test_equals_a_search_of_all_edits(spark, monkeypatch, chunk):
    """With small chunks, conversations cross them."""
    monkeypatch.setattr(cr, "CHUNK", chunk)
    some = {k: conversation(k, 1 + k % 7) for k in range(60)}
    some[(1 << 62) + 1], some[None] = conversation(70, 6), conversation(71, 6)
    assert reports(cr.repair_report(frame(spark, some))) == {c: report_of(turns) for c, turns in some.items()}


def test_one_long_conversation_over_many_chunks(spark, monkeypatch):
    """Every chunk starts from a guess; the joined result is that of one pass."""
    draw = random.Random(5)
    turns = [(k, draw.choice(["user", "assistant", "assistant", "system"]), f"Turn {draw.randrange(900)}{draw.choice('.!-')}") for k in range(2000)]
    turns += [(3, "user", "Same.")] * 300
    whole = reports(cr.repair_report(frame(spark, {1: turns, 2: turns[:1]})))
    monkeypatch.setattr(cr, "CHUNK", 60)
    assert reports(cr.repair_report(frame(spark, {1: turns, 2: turns[:1]}))) == whole
    rows = judged(turns)
    assert whole[1][1:4] == tuple([f for *_, f in rows].count(f) for f in ("blank", "duplicate", "truncated"))


def test_a_wrong_guess_reaches_back_through_chunks(spark, monkeypatch):
    """Turns that must all go pass the costs at the end on unchanged, so each
    chunk has to wait for the next one."""
    monkeypatch.setattr(cr, "CHUNK", 2)
    turns = [(0, "user", "Hello.")] + [(k, "user", "") for k in range(1, 9)]
    found = reports(cr.repair_report(frame(spark, {1: turns})))
    assert found == {1: (0, 8, 0, 0, 8, 35, "KDDDDDDDDI", hashlib.sha256(b"user:Hello.\nassistant:").hexdigest())}


def test_repaired_turns_keep_their_texts(spark):
    turns = [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "user", "Still there?"), (4, "assistant", "Yes.")]
    rows = cr.repaired(frame(spark, {7: turns})).collect()
    assert [(r.edit, r.role, r.text) for r in rows] == [
        ("K", "system", "Be brief."), ("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Still there?"), ("K", "assistant", "Yes."),
    ]
    assert cr.repair_report(frame(spark, {1: []})).isEmpty()


def test_columns_of_other_names_do_not_matter(spark):
    some = frame(spark, {1: conversation(3, 5)})
    wider = some.selectExpr("*", "'x' AS place", "'y' AS hash", "'z' AS head", "1 AS chunk", "'e' AS edits")
    assert reports(cr.repair_report(wider)) == reports(cr.repair_report(some))
