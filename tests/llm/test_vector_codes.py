"""Vector codes against a search of all entries in plain whole numbers."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from orderlake.llm import vector_codes
from orderlake.llm.vector_codes import EntryTree


def by_hand(rows):
    """``rows`` of (vec_id, embedding, label) as the report gives them."""
    kept = [(i, v, lab) for i, v, lab in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    if not kept:
        return {}
    size = max(-(-max(len(v) for _, v, _ in kept) // 8), 1)
    whole = lambda v: [math.floor(4096 * x) for x in v] + [0] * (8 * size - len(v))
    vecs = [(i, whole(v), lab) for i, v, lab in kept]
    cut = lambda v, p: v[p * size : (p + 1) * size]
    first = [whole(v) for _, v, _ in sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:16]]
    books = [[cut(v, p) for v in first] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(6):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for _, v, _ in vecs:
                own[pick(cut(v, p), book)].append(cut(v, p))
            books[p] = [[sum(x) // len(own[e]) for x in zip(*own[e])] if e in own else old for e, old in enumerate(book)]
    out, labels = [], defaultdict(int)
    for i, v, lab in vecs:
        code = [pick(cut(v, p), books[p]) for p in range(8)]
        error = sum(far(cut(v, p), books[p][e]) for p, e in enumerate(code))
        labels[lab] += error
        out.append((i, bytes(code).hex(), error, lab))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    top = lambda x: min(x, 2**63 - 1)
    return sorted(((i, c, top(e), top(labels[lab]), digest) for i, c, e, lab in out), key=str)


def got(spark, rows, folder):
    table = spark.createDataFrame([(i, v, lab, "own") for i, v, lab in rows], "vec_id bigint, embedding array<double>, label int, code string")
    table.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return sorted((tuple(r) for r in vector_codes.report(spark, folder).collect()), key=str)


def test_report_equals_a_plain_search(spark, scratch):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(30)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 30]], rng.choice([None, 1, 2])) for i in range(400)]
    rows += [(1000 + i, [round(x) / 2 for x in rows[i % 3][1]], 1) for i in range(50)]  # copies and ties
    rows += [(3, None, 1), (4, [1.0, None], 1), (5, [float("nan")] * 24, 1), (-7, [float("inf")] * 24, 2), (None, [0.5] * 24, 7), (6, [0.25], None), (8, [], 2), (0, [0.1] * 24, 1)]
    assert got(spark, rows, scratch) == by_hand(rows)


def test_numbers_beyond_64_bits_stay_exact(spark, scratch):
    rng = random.Random(6)
    rows = [(i, [rng.choice([1e30, -1e30, 3.5, 1e10]) * rng.random() for _ in range(8)], 1) for i in range(60)]
    assert got(spark, rows, scratch) == by_hand(rows)


def test_few_and_no_vectors(spark, scratch):
    rows = [(1, [0.5, -0.5, 0.1], 4), (2, [0.25, 1.0, 0.3], 4)]
    assert got(spark, rows, f"{scratch}/two") == by_hand(rows)
    assert got(spark, [(1, None, 1)], f"{scratch}/none") == []
    assert got(spark, [], f"{scratch}/empty") == []


def test_tree_leaves_out_subtrees_and_finds_the_nearest():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4000, 4000, (64, 6))
    entries[20] = entries[50]
    parts = np.concatenate([rng.integers(-4000, 4000, (500, 6)), entries])
    all_pairs = ((parts[:, None] - entries) ** 2).sum(axis=2)
    index, best = EntryTree(entries).nearest(parts)
    assert index.tolist() == all_pairs.argmin(axis=1).tolist() and best.tolist() == all_pairs.min(axis=1).tolist()
