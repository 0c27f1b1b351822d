"""Line and exact deduplication against plain Python versions."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from orderlake.llm import exact_dedup, line_dedup
from orderlake.llm.perfect_hash import PerfectHash
from tests.llm.corpus import ODD_TEXTS, docs, prose

import numpy as np


def lines_by_hand(rows, min_docs=3, min_chars=20):
    def key(line):
        k = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in k) if len(k) >= min_chars else None

    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")} - {None}:
            holders[k].append(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_repeated_lines(spark):
    rng = random.Random(1)
    shared = [prose(rng, 6).replace("\n", " ") + " shared passage" for _ in range(20)]
    texts = ODD_TEXTS + ["A" * 20 + "\n short \n" + "a" * 20]
    for _ in range(300):
        own = prose(rng, 30).split("\n") + [f" {rng.choice((x, x.upper()))}\t" for x in rng.sample(shared, rng.randrange(4))]
        texts.append("\n".join(rng.sample(own, len(own))))
    got = line_dedup.drop_repeated_lines(docs(spark, texts)).collect()
    want = lines_by_hand(list(enumerate(texts)))
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in got} == want
    assert len(got) == len(texts) and sum(r.n_dropped for r in got) > 100
    assert {r.doc_id: r.key for r in got} == {i: f"k{i}" for i in range(len(texts))}


def test_lines_of_odd_tables(spark):
    line = "a line of more than twenty characters"
    assert line_dedup.drop_repeated_lines(docs(spark, [])).collect() == []
    rows = line_dedup.drop_repeated_lines(docs(spark, [line] * 4, ids=[None, 7, 7, 3])).collect()
    assert sorted((r.doc_id or -1, r.n_dropped) for r in rows) == [(-1, 1), (3, 1), (7, 0), (7, 0)]


def test_perfect_hash_gives_each_digest_its_own_place():
    rng = np.random.default_rng(3)
    high, low = rng.integers(0, 2**63, (2, 50_000)).astype(np.uint64)
    high[:100] = 5  # digests may agree in one half
    places = PerfectHash.load(*PerfectHash.build(high, low).dump())
    assert sorted(places.index(high, low)) == list(range(50_000))
    assert len(PerfectHash.load(*PerfectHash.build(high[:0], low[:0]).dump()).index(high, low)) == 50_000


def copies_by_hand(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_exact_copies(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(rng.choice(["one", "One", "one ", prose(rng, 5)]) for _ in range(200))]
    table, want = docs(spark, texts), copies_by_hand(texts)
    got = exact_dedup.exact_copies(table).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(texts)
    assert {r.doc_id: r.digest for r in got} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    # A digest of few values makes different texts collide.
    weak = exact_dedup.exact_copies(table, lambda text: F.pmod(F.length(text), F.lit(7))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in weak} == want and len(weak) == len(texts)


def test_copies_of_odd_tables(spark):
    assert exact_dedup.exact_copies(docs(spark, [])).collect() == []
    got = exact_dedup.exact_copies(docs(spark, ["a", "a", "a", None, ""], ids=[None, 4, 4, None, None])).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in got) == [
        (-1, -1, 2, True), (-1, -1, 2, True), (-1, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]


def test_columns_of_any_name_stay(spark):
    names = ["my col", "a-b", "a.b", "a`b", "holder"]
    rows = [(i, "a line of more than twenty characters", *range(5)) for i in range(3)]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    done = line_dedup.drop_repeated_lines(table)
    assert done.columns == [*table.columns, "n_lines", "n_dropped"]
    assert sorted(tuple(r) for r in done.collect()) == [(i, "" if i < 2 else rows[2][1], *range(5), 1, int(i < 2)) for i in range(3)]
