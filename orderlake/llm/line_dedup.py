"""Drop lines that many documents repeat, such as menus and notices.

A line's key is the line without white space at its ends and with A-Z in lower
case. A key of at least ``min_chars`` characters found in at least ``min_docs``
documents loses all its lines, except in the largest ``doc_id`` that has it.

Distinct keys are held as 128-bit digests in shards. Each shard has a minimal
perfect hash that gives a digest its place in a compact array of fingerprints
and one of counts. Blocks of documents ask the shards about their digests, each
digest once a block, so a line that a third of all documents share costs a
shard one row a block. Texts move once, to meet their block's repeated digests.

Defined results for odd input: null and empty texts are one empty line, and a
text that loses no line is returned as it was. Each row counts as a document,
also one that repeats another; if the largest ``doc_id`` comes more than once,
each of its rows keeps the line. A null ``doc_id`` is smaller than any other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.grouped import Group, stream_groups
from orderlake.llm.perfect_hash import PerfectHash
from orderlake.llm.tables import columns, read, store

WHITE = " \t\n\v\f\r"
NO_ID = -(2**63)
SHARD_KEYS = 1 << 18  # distinct digests a shard holds
BLOCK_LINES = 1 << 12  # lines whose documents form a block


def _digest(line: str, min_chars: int) -> bytes | None:
    """Digest of the line's key, or None for a short one."""
    key = line.strip(WHITE)
    if len(key) < min_chars:
        return None
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest()  # bytes.lower() changes A-Z only


def _digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, high, low)``: each document's distinct digests."""

    def run(batches):
        for batch in batches:
            ids, out = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {_digest(line, min_chars) for line in (text or "").split("\n")} - {None}
                out += found
                ids += [doc_id] * len(found)
            both = np.frombuffer(b"".join(out), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1])], names=["doc_id", "high", "low"])

    own = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(own, "text").mapInArrow(run, "doc_id bigint, high bigint, low bigint")


def _index_shard(min_docs: int):
    """Builds a shard's arrays from its distinct digests."""

    def build(rows: pa.Table) -> pa.Table:
        high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        counts, keep = rows["n"].to_numpy(), rows["keep"].to_numpy()
        places = PerfectHash.build(high, low)
        at = places.index(high, low)
        prints, many = np.empty(len(at), np.uint32), np.empty(len(at), np.uint8)
        prints[at], many[at] = low.astype(np.uint32), np.minimum(counts, 255)
        again = np.flatnonzero(counts >= min_docs)
        again = again[np.argsort(at[again])]
        bits, sizes = places.dump()
        cells = [bits, sizes, prints.tobytes(), many.tobytes(), at[again].tobytes(), keep[again].tobytes()]
        return pa.table({"shard": rows["shard"][:1], **{c: pa.array([x], pa.binary()) for c, x in zip(CELLS, cells)}})

    return build


CELLS = ("bits", "sizes", "prints", "many", "again", "keep")


class _Shard(Group):
    """Answers which digests are repeated lines, and which document keeps each."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs

    def head(self, rows):
        bits, sizes, prints, many, again, keep = (rows[c][0].as_py() for c in CELLS)
        self.places = PerfectHash.load(bits, sizes)
        self.prints, self.many = np.frombuffer(prints, np.uint32), np.frombuffer(many, np.uint8)
        self.again, self.keep = np.frombuffer(again, np.int64), np.frombuffer(keep, np.int64)

    def rows(self, rows):
        high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        at = self.places.index(high, low)
        hit = (at >= 0) & (self.prints[at] == low.astype(np.uint32)) & (self.many[at] >= min(self.min_docs, 255))
        hit[hit] = np.isin(at[hit], self.again)
        found = rows.filter(pa.array(hit))
        return found.append_column("keep", pa.array(self.keep[np.searchsorted(self.again, at[hit])]))


class _Block(Group):
    """Removes repeated lines from the documents of a block."""

    def __init__(self, min_chars: int):
        self.min_chars, self.keep = min_chars, {}

    def head(self, rows):
        flat = np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).tobytes()
        self.keep.update(zip((flat[i : i + 16] for i in range(0, len(flat), 16)), rows["keep"].to_pylist()))

    def rows(self, rows):
        texts, counts, dropped = [], [], []
        for own, text in zip(rows["own"].to_pylist(), rows["text"].to_pylist()):
            lines = (text or "").split("\n")
            kept = [x for x in lines if self.keep.get(_digest(x, self.min_chars), own) == own]
            texts.append("\n".join(kept) if len(kept) < len(lines) else text)
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        return pa.table({"other": rows["other"], "text": pa.array(texts, pa.string()),
                         "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` (before)
    and ``n_dropped``, which replace columns of these names."""
    lines = store(_digests(docs, min_chars), "line_digests")
    blocks = lines.count() // BLOCK_LINES + 1
    keys = store(lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keep")), "line_keys")
    shards = keys.count() // SHARD_KEYS + 1
    shard = F.pmod(F.col("high"), F.lit(shards)).alias("shard")
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")

    index = keys.select(shard, "*").groupBy("shard").applyInArrow(
        _index_shard(min_docs), "shard bigint, " + ", ".join(f"{c} binary" for c in CELLS))
    asked = lines.select(block, "high", "low").distinct().select(shard, "*")
    answers = stream_groups(index, asked, "shard", lambda: _Shard(min_docs), "block bigint, high bigint, low bigint, keep bigint")

    own = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    other = F.struct(*columns([c for c in docs.columns if c != "text"])).alias("other")
    texts = docs.select(own, other, "text").select(block, F.col("doc_id").alias("own"), "other", "text")
    kind = T.StructType([texts.schema["other"], T.StructField("text", T.StringType()),
                         T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    done = stream_groups(answers, texts, "block", lambda: _Block(min_chars), kind)
    made = ("n_lines", "n_dropped")
    return done.select(*[F.col("text") if c == "text" else F.col("other")[c].alias(c) for c in docs.columns if c not in made], *made)


def report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    kept = drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
