"""Compress vectors to short codes: one codebook for each part of a vector.

Components become whole numbers, and a vector is cut into equal consecutive
parts. Each part position has a codebook of a few entries. A round assigns every
part to its nearest entry and moves the entry to the mean of its parts, rounded
down. A code names the nearest entry of each part.

The entries of a codebook lie in a geometric near-neighbour access tree. Split
points store how near and how far the members of each subtree are from them, so
a part's distances to the split points rule out whole subtrees. A subtree goes
only if all of it is strictly farther than the best entry so far, with room for
rounding; distances themselves are compared as whole numbers, ties to the lower
index. A round reads the vectors once and sums them up within each task, and
only the codebooks' sums reach the driver.

Defined results for odd input: vectors that are null, or hold null or non-finite
components, are left out. Shorter vectors count as filled up with zeros to the
longest one's length, made a multiple of the number of parts. Entries start from
the smallest ids; among repeated ids the smaller vector comes first, and null ids
come last. With fewer vectors than entries, codebooks are smaller. Sums of errors
beyond 64 bits are cut to the largest number. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read, store

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
FANOUT = 4  # split points of a tree node
DIGIT = 32  # bits of a sum's digits, which Spark adds up without overflow
LARGEST = 2**63 - 1


def _squares(parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
    gap = parts - entry
    return (gap * gap).sum(axis=1)


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


@dataclass
class Node:
    splits: list[int]
    near: np.ndarray  # least distance of split point i from subtree j
    far: np.ndarray  # largest
    children: list[Node | None]


class EntryTree:
    """Nearest of ``entries``, a matrix of whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.top = self._node(np.arange(len(entries)))

    def _node(self, own: np.ndarray) -> Node | None:
        if not len(own):
            return None
        away = [_root(_squares(self.entries[own], self.entries[own[0]]))]
        splits = [0]
        while len(splits) < min(FANOUT, len(own)):  # each split point lies far from the others
            gap = np.minimum.reduce(away)
            gap[splits] = -1
            splits.append(int(np.argmax(gap)))
            away.append(_root(_squares(self.entries[own], self.entries[own[splits[-1]]])))
        away = np.array(away)
        home = np.argmin(away, axis=0)
        home[splits] = np.arange(len(splits))
        near = np.array([[row[home == j].min() for j in range(len(splits))] for row in away])
        far = np.array([[row[home == j].max() for j in range(len(splits))] for row in away])
        rest = np.ones(len(own), bool)
        rest[splits] = False
        return Node([int(own[s]) for s in splits], near, far, [self._node(own[rest & (home == j)]) for j in range(len(splits))])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each part, and the squared distance."""
        self.index, self.best = np.zeros(len(parts), np.int64), _squares(parts, self.entries[0])
        self._visit(self.top, parts, np.arange(len(parts)))
        return self.index, self.best

    def _visit(self, node: Node, parts: np.ndarray, rows: np.ndarray) -> None:
        bound = np.zeros((len(node.splits), len(rows)))  # no member of subtree j is nearer than this
        for i, entry in enumerate(node.splits):
            open_ = np.flatnonzero(self._within(bound[i], rows))
            at = rows[open_]
            found = _squares(parts[at], self.entries[entry])
            better = (found < self.best[at]) | ((found == self.best[at]) & (entry < self.index[at]))
            self.best[at[better]], self.index[at[better]] = found[better], entry
            away = _root(found)
            for j in range(len(node.splits)):
                low = np.maximum(away - node.far[i, j], node.near[i, j] - away)
                low -= 1e-12 * (away + node.far[i, j])  # rounding
                bound[j, open_] = np.maximum(bound[j, open_], low)
        for j, child in enumerate(node.children):
            if child and len(left := rows[self._within(bound[j], rows)]):
                self._visit(child, parts, left)

    def _within(self, bound: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return bound <= _root(self.best[rows]) * (1 + 1e-12)


def whole_parts(vectors: pa.Array, width: int, parts: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``vectors`` are kept, and their components as whole numbers, by
    vector, part and place. Numbers whose squares pass 64 bits stay exact."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    bad = np.append(0, np.cumsum(~np.isfinite(flat)))[np.append(0, np.cumsum(sizes))]
    kept = (np.diff(bad) == 0) & vectors.is_valid().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    out = out[kept]
    exact = 4 * np.abs(out).max(initial=1) ** 2 * width < LARGEST
    out = out.astype(np.int64) if exact else np.vectorize(int, otypes=[object])(out)
    return kept, out.reshape(len(out), parts, width // parts)


def _digits(value: int) -> list[int]:
    """``value`` as a sum of digits times powers of two to the ``DIGIT``."""
    out = []
    while value not in (0, -1):
        out.append(value & ((1 << DIGIT) - 1))
        value >>= DIGIT
    return [*out, value]


def _sums(vectors: DataFrame, books: list[np.ndarray], width: int, scale: int) -> dict[tuple[int, int, int], int]:
    """Sums of the parts assigned to each entry, by ``(part, entry, place)``; at
    the place after the last stands their count."""

    def run(batches):
        trees, total = [EntryTree(b) for b in books], {}
        for batch in batches:
            _, vecs = whole_parts(batch.column(0), width, len(books), scale)
            for p, tree in enumerate(trees):
                parts = vecs[:, p]
                index, _ = tree.nearest(parts)
                for e in np.unique(index):
                    own = parts[index == e]
                    for place, value in enumerate([*own.sum(axis=0), len(own)]):
                        total[p, int(e), place] = total.get((p, int(e), place), 0) + int(value)
        rows = [(*key, i, d) for key, value in total.items() for i, d in enumerate(_digits(value))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["part", "entry", "place", "digit", "value"])

    found = vectors.select("embedding").mapInArrow(run, "part bigint, entry bigint, place bigint, digit bigint, value bigint")
    sums: dict[tuple[int, int, int], int] = {}
    for r in found.groupBy("part", "entry", "place", "digit").agg(F.sum("value").alias("value")).collect():
        key = r.part, r.entry, r.place
        sums[key] = sums.get(key, 0) + (r.value << DIGIT * r.digit)
    return sums


def _book(rows: list[list[int]]) -> np.ndarray:
    most = max((abs(x) for row in rows for x in row), default=0)
    return np.array(rows, np.int64 if 4 * most * most * len(rows[0]) < LARGEST else object)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> list[np.ndarray]:
    """A codebook for each part position of ``vectors(vec_id, embedding)``; none
    for a table without usable vectors."""
    fine = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) == float("inf")))
    rows = vectors.filter(F.col("embedding").isNotNull() & fine)
    first = rows.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return []
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    width = max(-(-longest // parts), 1) * parts
    _, vecs = whole_parts(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width, parts, scale)
    books = [_book(vecs[:, p].tolist()) for p in range(parts)]
    for _ in range(rounds):
        sums = _sums(vectors, books, width, scale)
        size = width // parts
        books = [_book([[sums[p, e, i] // sums[p, e, size] for i in range(size)] if (p, e, 0) in sums else list(map(int, old))
                        for e, old in enumerate(book)]) for p, book in enumerate(books)]
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, code, error)``: two hex digits for each part, and the sum
    of squared distances to the entries they name."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    width = sum(b.shape[1] for b in books)

    def run(batches):
        trees = [EntryTree(b) for b in books]
        for batch in batches:
            kept, vecs = whole_parts(batch.column(2), width, len(books), scale) if books else (np.zeros(len(batch), bool), None)
            found = [tree.nearest(vecs[:, p]) for p, tree in enumerate(trees)]
            codes = np.array([index for index, _ in found], np.uint8).T.tobytes().hex()
            error = [min(int(e), LARGEST) for e in sum(best.astype(object) for _, best in found)] if books else []
            n = 2 * len(books)
            keep = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(keep), batch.column(1).filter(keep), pa.array([codes[i * n : i * n + n] for i in range(len(error))], pa.string()), pa.array(error, pa.int64())],
                names=["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")


def books_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def report(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and
    a digest of the codebooks."""
    vectors = read(spark, root, "embeddings")
    books = learn(vectors)
    codes = store(encode(vectors, books), "vector_codes")
    # Written, so that a label of very many vectors can be split in the join.
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST)).cast("bigint")
    totals = store(codes.groupBy(F.col("label").alias("of")).agg(total.alias("label_error")), "label_errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
