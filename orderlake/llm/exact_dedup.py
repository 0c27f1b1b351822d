"""Find documents with equal texts; the one with the largest ``doc_id`` stays.

Copies are combined in three steps: within each task, then within salted digest
groups, then across salts. So a text that a third of all rows share reaches its
last group as one row for each salt. Every step groups by the text itself
beside its digest, and thus compares whole texts. Documents then look up their
digest's group in a join of thin rows.

Defined results for odd input: a null text counts as empty, and all empty texts
are copies of each other. If rows repeat the largest ``doc_id``, each of them is
kept. A null ``doc_id`` is only kept where no copy has an id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read, store

SALTS = 16


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` for each document."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    salted = rows.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    found = store(groups.select("digest", "keep_id", "group_size"), "exact_copies")

    out = ("doc_id", "digest", "keep_id", "group_size")
    shared = found.groupBy("digest").count().filter("count > 1").select("digest")
    if shared.isEmpty():
        matched = rows.select("doc_id", "digest").join(found, "digest").select(*out)
    else:  # different texts share a digest: their documents are matched by text
        alike = rows.join(shared, "digest", "left_semi")
        by_text = alike.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        matched = rows.select("doc_id", "digest").join(found.join(shared, "digest", "left_anti"), "digest").select(*out).unionByName(
            alike.join(by_text, ["digest", "text"]).select(*out))
    return matched.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts, and whether it stays."""
    return exact_copies(read(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
