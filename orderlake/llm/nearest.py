"""Exact search for the vectors with the largest inner products.

Vectors are dealt to shards, and each shard is a ball tree: a node knows the
centre and radius of its vectors, which bounds the inner product with a query.
A block of queries passes tree after tree in one task. It visits the child of
larger bound first, and leaves out queries whose bound is below the score of
their k-th best so far, which all nodes and shards share.

Each block meets each shard, as an exact search needs; a task holds one block
and one shard. Components are scaled to integers, so that scores are exact.

Defined results for odd input: vectors that are null or hold null or non-finite
components take no part. Missing components of a shorter vector count as 0.
Rows with the query's own id are never its results. Scores beyond 64 bits are
cut to the largest or smallest number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.grouped import Group, stream_groups
from orderlake.llm.tables import read, store

SHARD = 1 << 14  # vectors in a ball tree
BLOCK = 1 << 9  # queries that pass the trees together
LEAF = 256
EXACT = 2.0**53  # doubles hold integers up to here


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length, filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


class BallTree:
    """Nodes in order of creation: rows ``start`` to ``end``, centre, radius and
    the number of the first child, or 0 for a leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes = np.arange(len(ids)), []
        todo = [(0, len(ids))]
        children = 1
        for start, end in todo:  # grows while it runs
            own = vectors[order[start:end]]
            centre = own.mean(axis=0)
            radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
            child = 0
            if end - start > LEAF and radius > 0:
                middle = (end - start) // 2
                widest = int(np.argmax(own.var(axis=0)))
                order[start:end] = order[start:end][np.argpartition(own[:, widest], middle)]
                todo += [(start, start + middle), (start + middle, end)]
                child, children = children, children + 2
            self.nodes.append((start, end, centre, radius, child))
        self.ids, self.vectors = ids[order], vectors[order]


class _Queries(Group):
    """The best rows so far of a block of queries."""

    def __init__(self, k: int):
        self.k, self.heads, self.vectors = k, [], None

    def head(self, rows):
        self.heads.append(rows)

    def _start(self):
        rows = pa.concat_tables(self.heads)
        self.heads, self.ids, self.vectors = [], rows["vec_id"].to_numpy(), _matrix(rows["vector"])
        self.least = np.full(len(self.ids), -np.inf)
        self.best = (np.zeros(0, np.int64),) * 3  # query, score, vec_id

    def rows(self, rows):
        """Each row is a shard."""
        if self.heads:
            self._start()
        for i in range(len(rows) if self.vectors is not None else 0):
            ids, vectors = np.array(rows["ids"][i].values), _matrix(pa.chunked_array([rows["vectors"][i].values]))
            self.vectors, vectors = _same_width(self.vectors, vectors)
            self.norms = np.sqrt((self.vectors**2).sum(axis=1))
            self._visit(tree := BallTree(ids, vectors), 0, np.arange(len(self.ids)), self._bound(tree.nodes[0]))

    def _bound(self, node) -> np.ndarray:
        bound = self.vectors @ node[2] + self.norms * node[3]
        return bound + 1e-9 * (1 + np.abs(bound) + self.norms * np.sqrt((node[2] ** 2).sum()))  # rounding

    def _visit(self, tree: BallTree, at: int, active: np.ndarray, bound: np.ndarray) -> None:
        active = active[bound[active] >= self.least[active]]
        if not len(active):
            return
        start, end, _, _, child = tree.nodes[at]
        if not child:
            return self._score(active, tree.ids[start:end], tree.vectors[start:end])
        first, second = ((c, self._bound(tree.nodes[c])) for c in (child, child + 1))
        if first[1][active].sum() < second[1][active].sum():
            first, second = second, first
        self._visit(tree, first[0], active, first[1])
        self._visit(tree, second[0], active, second[1])

    def _score(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        own = self.vectors[active]
        if len(own) and np.abs(own).max(initial=0) * np.abs(vectors).max(initial=0) * own.shape[1] < EXACT:
            scores = own @ vectors.T
        else:  # too large for exact doubles
            whole = np.vectorize(int, otypes=[object])
            scores = np.clip(whole(own) @ whole(vectors).T, 1 - 2**63, 2**63 - 1).astype(np.int64)
        good = (scores >= self.least[active][:, None]) & (ids != self.ids[active][:, None])
        q, c = np.nonzero(good)
        found = (active[q], scores[q, c].astype(np.int64), ids[c])
        query, score, vec = (np.concatenate(x) for x in zip(self.best, found))
        order = np.lexsort((vec, -score, query))
        query, score, vec = query[order], score[order], vec[order]
        first = np.searchsorted(query, np.arange(len(self.ids)))
        rank = np.arange(len(query)) - first[query]
        keep = rank < self.k
        last = rank == self.k - 1
        self.least[query[last]] = np.nextafter(score[last].astype(float), -np.inf)  # never rounded up
        self.best = query[keep], score[keep], vec[keep]

    def end(self):
        if self.vectors is None:
            return None
        query, score, vec = self.best
        rank = np.arange(len(query)) - np.searchsorted(query, np.arange(len(self.ids)))[query] + 1
        return pa.table({"query_id": self.ids[query], "rank": pa.array(rank, pa.int32()), "vec_id": vec, "score": score})


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors(vec_id,
    embedding)`` where ``is_query`` holds, the ``k`` other rows of largest
    inner product, ties to the smaller id."""
    whole = F.transform("embedding", lambda x: F.rint(F.floor(x.cast("double") * scale).cast("double")))
    fine = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = store(vectors.filter(fine).select(F.col("vec_id").cast("bigint"), whole.alias("vector"), is_query.alias("is_query")), "vectors")
    queries = rows.filter("is_query")
    shards, blocks = rows.count() // SHARD + 1, queries.count() // BLOCK + 1
    pick = lambda n, name: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).alias(name)
    trees = rows.groupBy(pick(shards, "shard")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors"))
    return stream_groups(queries.select(pick(blocks, "block"), "vec_id", "vector"), trees, "block", lambda: _Queries(k),
                         "query_id bigint, rank int, vec_id bigint, score bigint")


def report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every row whose id is divisible by 20."""
    return top_products(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
