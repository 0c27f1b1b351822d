"""Repairs of made-up conversations against a search of all edits."""

import hashlib
import heapq
import random
import re

from orderlake.llm import dialogue_repair
from orderlake.llm.dialogue_repair import Sweep, kind

WHITE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Least ``(cost, audit)`` over all edits of ``(role, text, fault)`` turns, and
    the repaired turns, by a search that knows nothing of cost vectors."""
    todo, done = [(0, "", 0, "", ())], set()
    while todo:
        cost, audit, at, roles, out = heapq.heappop(todo)
        state = (at, "" if not roles else "s" if roles == "s" else roles[-1])
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        if state in done:
            continue
        done.add(state)
        fits = lambda r: re.fullmatch("s?(ua)*u?", roles + r)
        steps = [("I", 3, at, r, ({"u": "user", "a": "assistant"}[r], "")) for r in "ua"]
        if at < len(turns):
            role, text, fault = turns[at]
            more = 3 if fault == "truncated" else 0
            steps.append(("D", 4, at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                if role[:1] in ("s", "u", "a"):
                    steps.append(("K", more, at + 1, role[:1], (role, text)))
                steps += [("R", 3 + more, at + 1, r[0], (r, text)) for r in ("user", "assistant")]
        for edit, price, then, r, left in steps:
            if fits(r):
                heapq.heappush(todo, (cost + price, audit + edit, then, roles + r, out + ((left,) if left else ())))


def by_hand(rows):
    """``rows`` of (turn, role, text), in order."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        bare = text.strip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        faults[fault] += 1
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, out = cheapest(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def invented(rng, length):
    """A made-up conversation with faults of all kinds."""
    rows, turn = [], 0
    for i in range(length):
        turn += rng.choice([1, 1, 1, 2])
        role = rng.choices(["user" if i % 2 == 0 else "assistant", "user", "assistant", "system", "tool", None, ""], [20, 2, 2, 1, 1, 1, 1])[0]
        text = rng.choices([f"Text {rng.randrange(10**9)}.", f"cut {rng.randrange(10**9)}", "", " \t", "Yes!", None], [20, 4, 1, 1, 3, 1])[0]
        rows.append((turn, role, text))
    return rows


def test_summaries_equal_a_search_of_all_edits(spark, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "CHUNK_BITS", 3)  # so that most conversations have several chunks
    rng = random.Random(3)
    talks = {i: invented(rng, rng.choice([1, 2, 3, 5, 8, 13, 60])) for i in range(150)}
    talks[200] = [(t, "user" if t % 2 else "assistant", f"{t}.") for t in range(300)]
    talks[201] = [(None, "user", "Only one without a number.")]
    talks[None] = invented(rng, 10)
    rows = [(i, *r, "own") for i, own in talks.items() for r in own]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tail string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in dialogue_repair.summaries(table).collect()}
    assert got == {i: by_hand(own) for i, own in talks.items()}

    left = sorted(dialogue_repair.repair(table.filter("conv_id = 7")).collect(), key=lambda r: r.position)
    text = "\n".join(f"{r.role}:{r.text}" for r in left)
    assert hashlib.sha256(text.encode()).hexdigest() == by_hand(talks[7])[-1]


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 5, "user", "Hello.")] * 3 + [(1, 6, "assistant", "Hi.")]
    columns = "conv_id int, turn int, role string, text string"
    (got,) = dialogue_repair.summaries(spark.createDataFrame(rows, columns)).collect()
    assert (got.gaps, got.duplicate, got.illegal, got.cost, got.audit) == (0, 2, 2, 8, "KDDK")
    for f in (dialogue_repair.summaries, dialogue_repair.repair):
        assert f(spark.createDataFrame([], columns)).collect() == []


def test_sweeps_that_meet_keep_their_head():
    sweep, rng = Sweep(), random.Random(8)
    assert len(sweep.before) < 100
    for _ in range(300):
        turns = "".join(kind(rng.randrange(4), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(30)))
        old, new = (rng.randrange(len(sweep.before)) for _ in range(2))
        assert sweep.head(turns, new, (old, sweep.head(turns, old))) == sweep.head(turns, new)
