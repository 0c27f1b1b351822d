"""Exact search against all inner products."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import nearest

KIND = "vec_id bigint, embedding array<float>, block string"


def by_hand(rows, k):
    whole = {i: [int(np.floor(float(np.float32(x)) * 64)) for x in v] for i, v in rows}
    out = []
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, k=20):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], KIND)
    return sorted(tuple(r) for r in nearest.top_products(table, F.col("vec_id") % 20 == 0, k).collect())


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 300)
    monkeypatch.setattr(nearest, "BLOCK", 16)
    monkeypatch.setattr(nearest, "LEAF", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + 0.2 * rng.normal(size=12)).tolist()) for i in range(1000)]
    rows += [(i, rows[0][1]) for i in range(1000, 1060)]  # ties
    rows += [(i, [1e6 * x for x in rows[i - 1060][1]]) for i in range(1060, 1065)]
    assert search(spark, rows) == by_hand(rows, 20)


def test_odd_vectors(spark):
    odd = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0]), (6, []), (20, [0.0, -1.0])]
    assert search(spark, odd) == [(0, 1, 5, 4096), (0, 2, 6, 0), (0, 3, 20, -8192), (20, 1, 5, 0), (20, 2, 6, 0), (20, 3, 0, -8192)]
    assert search(spark, []) == [] and search(spark, [(1, [1.0])]) == [] and search(spark, [(0, [1.0])]) == []


def test_large_components_are_exact():
    group = nearest._Queries(2)
    big = 2.0**31 + 1
    group.head(pa.table({"vec_id": [0], "vector": [[big, 1.0]]}))
    group.rows(pa.table({"ids": [[1, 2, 3]], "vectors": [[[big, 0.0], [big, 1.0], [2.0**40, 0.0]]]}))
    out = group.end().to_pylist()
    assert [(r["vec_id"], r["score"]) for r in out] == [(3, 2**63 - 1), (2, (2**31 + 1) ** 2 + 1)]
