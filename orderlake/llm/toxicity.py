"""Score how toxic texts are, also where insults are written in disguise.

Disguised words, such as ``1d10t``, ``i d i o t`` or ``idiooot``, are seen as
plain text that went through a noisy channel. Each sign opens the letters that
it may stand for, each gap may be none, and a repeated letter may be one or two.
The Viterbi path through these choices that letter statistics of the whole
corpus find likeliest is the restored text. A logistic model scores texts by the
restored words and word beginnings that labelled toxic texts have more often.

Letter statistics count every text. The model is fitted on a bounded sample:
about ``SAMPLE`` labelled texts, drawn by a hash of ``doc_id``, and the
``FEATURES`` words and beginnings that tell most. Scoring reads whole texts of
all documents and nothing else.

Defined results for odd input: null and empty texts get the score of a text
without known words. Without labels every score is 0. Repeated rows are scored
each by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.chunks import chunks
from orderlake.llm.tables import read, store

SAMPLE = 20_000
FEATURES = 400
#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"}
GAP = " ._*-"
_SIGN, _CHAR = r"[@$!|+*]", r"(?:[^\W_]|[@$!|+])"
#: Single characters with gaps between them, or a word that may hold signs.
PIECE = re.compile(rf"(?<![^\W_]){_CHAR}(?:[{GAP}]{{1,3}}{_CHAR}){{2,}}(?![^\W_])|[@$]?[^\W_]+(?:{_SIGN}+[^\W_]+)*")
_TWICE = re.compile(r"(.)\1")
KINDS = 32  # of characters: gap, a to z, and five groups of other letters
KEPT = 1 << 24  # characters of restored pieces kept from text to text


_PLAIN = np.array([0 if not chr(i).isalpha() else i - 96 if 97 <= i < 123 else 27 + i % 5 for i in range(0x250)])


def _kinds(chars: np.ndarray) -> np.ndarray:
    """Kind of each code point of lower-case text."""
    return np.where(chars < len(_PLAIN), _PLAIN[np.minimum(chars, len(_PLAIN) - 1)], 27 + chars % 5)


class Letters:
    """How likely each kind of character follows three others, from counts of
    runs of four."""

    def __init__(self, counts: np.ndarray):
        chance = np.full(KINDS, 1 / KINDS)
        for order in range(1, 5):  # each order leans on the one before where it has seen little
            seen = counts.reshape(-1, *[KINDS] * order).sum(axis=0)
            chance = (seen + 4 * chance) / (seen.sum(axis=-1, keepdims=True) + 4)
        self.cost = -np.log(chance).astype(np.float32).ravel()

    def restore(self, piece: str) -> str:
        """The likeliest plain text behind ``piece``, in lower case."""
        if piece.isalpha() and not _TWICE.search(piece):
            return piece
        spaced = any(c in GAP for c in piece[1:2])
        cost = memoryview(self.cost)
        paths = {0: (0.0, None)}  # last three kinds: cost, and the text so far as a chain
        at = 0
        while at < len(piece):
            char, end = piece[at], at + 1
            while end < len(piece) and piece[end] == char:
                end += 1
            if spaced and char in GAP:
                choices = [("", 0.0), (" ", 3.0)]
            elif char.isalpha():
                choices = [(char, 0.0), (2 * char, 0.0)] if end > at + 1 else [(char, 0.0)]
            else:
                choices = [(c, 1.0) for c in SIGNS.get(char, "")] or [(" ", 0.0)]
            new: dict[int, tuple] = {}
            for text, extra in choices:
                kinds = [0 if c == " " else ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 5 for c in text]
                for state, (so_far, chain) in paths.items():
                    so_far += extra
                    for k in kinds:
                        run = state * KINDS + k
                        so_far += cost[run]
                        state = run % KINDS**3
                    if state not in new or so_far < new[state][0]:
                        new[state] = so_far, (text, chain) if text else chain
            paths, at = new, end
        chain = min((c + cost[s * KINDS], n, out) for n, (s, (c, out)) in enumerate(paths.items()))[2]
        out = []
        while chain:
            text, chain = chain
            out.append(text)
        return "".join(reversed(out))


def learn_letters(docs: DataFrame) -> Letters:
    """Letter statistics of all texts of ``docs``."""

    def run(batches):
        counts = np.zeros(KINDS**4, np.int64)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                text = " ".join(pc.utf8_lower(part.drop_null()).to_pylist())
                kinds = _kinds(np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"))
                kinds = kinds[(kinds > 0) | (np.diff(kinds, prepend=1) != 0)]  # one gap for many
                if len(kinds) > 3:
                    counts += np.bincount(((kinds[:-3] * KINDS + kinds[1:-2]) * KINDS + kinds[2:-1]) * KINDS + kinds[3:], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["run", "n"])

    counts = np.zeros(KINDS**4)
    rows = docs.select("text").mapInArrow(run, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    found = rows.toArrow()  # at most as many as there are runs of four kinds
    counts[found["run"].to_numpy()] = found["n"].to_numpy()
    return Letters(counts)


def _features(restored: str) -> list[str]:
    """Words as ``=word``, and their first four and five letters."""
    out = []
    for word in restored.split():
        out.append("=" + word)
        if len(word) > 3:
            out.append(word[:4])
            if len(word) > 4:
                out.append(word[:5])
    return out


class Reader:
    """Counts of features in texts. ``place`` numbers the features to count; by
    default all are counted by name."""

    def __init__(self, letters: Letters, place: dict[str, int] | None = None):
        self.letters, self.place = letters, place
        self.known: dict[str, tuple] = {}
        self.size = 0

    def _look_up(self, piece: str) -> tuple:
        found = _features(self.letters.restore(piece))
        if self.place is not None:
            found = [self.place[f] for f in found if f in self.place]
        if self.size > KEPT:
            self.known, self.size = {}, 0
        self.known[piece] = found = tuple(found)
        self.size += len(piece) + 64
        return found

    def count(self, text: str | None) -> dict:
        out: dict = {}
        for piece, n in Counter(PIECE.findall((text or "").lower())).items():
            found = self.known.get(piece)
            for f in self._look_up(piece) if found is None else found:
                out[f] = out.get(f, 0) + n
        return out


@dataclass
class Model:
    letters: Letters
    place: dict[str, int]
    weights: np.ndarray  # the last one holds for all texts


def _telling(toxic: np.ndarray, clean: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """Likelihood ratio of features being as frequent in both kinds of texts;
    0 for those no more frequent in toxic ones."""
    n, share = toxic + clean, texts[0] / max(sum(texts), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda seen, due: np.where(seen > 0, seen * np.log(seen / due), 0)
        return np.where(toxic > n * share, part(toxic, n * share) + part(clean, n * (1 - share)), 0)


def fit(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, by Newton's method."""
    x = np.column_stack([counts, np.ones(len(counts))])
    keep = np.append(np.ones(counts.shape[1]), 0.01)
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep), x.T @ (toxic - p) - keep * w)
    return w


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> Model:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``; rows
    without a label only add to the letter statistics."""
    letters = learn_letters(docs)
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    share = sample / max(known.count(), 1)
    drawn = known.filter(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53)) < share)
    texts = store(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled_texts")

    def names(batches):
        reader, seen = Reader(letters), {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update(reader.count(text).keys())
        for toxic, counts in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([toxic] * len(counts), pa.bool_()), pa.array([*counts.values()], pa.int64())], names=["feature", "toxic", "n"])

    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    both = tuple(sizes.get(k, 0) for k in (True, False))
    n = lambda kind: F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0))
    # Only features that are more frequent in toxic texts, and in three at least, reach the driver.
    found = texts.mapInArrow(names, "feature string, toxic boolean, n bigint").groupBy("feature").agg(n(True).alias("toxic"), n(False).alias("clean")).filter(
        (F.col("toxic") >= 3) & (F.col("toxic") * both[1] > 2 * F.col("clean") * both[0])).toArrow()
    tells = _telling(found["toxic"].to_numpy().astype(float), found["clean"].to_numpy().astype(float), both)
    best = sorted(zip(-tells, found["feature"].to_pylist()))[:features]
    place = {f: i for i, (tell, f) in enumerate(best) if tell < -5}

    def rows(batches):
        reader = Reader(letters, place)
        for batch in batches:
            counts = [reader.count(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([[*c] for c in counts], pa.list_(pa.int32())), pa.array([[*c.values()] for c in counts], pa.list_(pa.int32()))],
                                             names=["toxic", "features", "counts"])

    sampled = texts.mapInArrow(rows, "toxic boolean, features array<int>, counts array<int>").toArrow()
    x = np.zeros((len(sampled), len(place)))
    for i, (own, n) in enumerate(zip(sampled["features"].to_pylist(), sampled["counts"].to_pylist())):
        x[i, own] = np.log1p(n)
    weights = fit(x, sampled["toxic"].to_numpy().astype(float)) if len(x) else np.array([-np.inf])
    return Model(letters, place, weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: from 0 to 1, higher for texts that are likelier toxic."""

    def run(batches):
        reader = Reader(model.letters, model.place)
        for batch in batches:
            total = np.full(len(batch), model.weights[-1])
            for i, text in enumerate(batch.column(1)):
                if counts := reader.count(text.as_py()):
                    total[i] += model.weights[[*counts]] @ np.log1p([*counts.values()])
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-total))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def restore(docs: DataFrame, letters: Letters) -> DataFrame:
    """``(doc_id, text)`` in lower case, with disguised words in plain letters."""

    def run(batches):
        for batch in batches:
            texts = [None if t is None else PIECE.sub(lambda m: letters.restore(m.group()), t.lower()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def report(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = learn(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
