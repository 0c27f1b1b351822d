"""Clean a document corpus and pack it for training.

Each stage takes the session, the documents kept so far and the folder of the
corpus tables. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import language, line_dedup, near_dedup, packing
from orderlake.llm.tables import columns, read, store

#: Least share of a text's n-grams that its predicted language must have.
LEAST_KNOWN = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts without letters, and texts in none of the corpus's languages.

    The share found in a text of n letters is off by up to about ``1 / sqrt(n)``,
    which counts in the text's favour; so the shortest texts always stay. Null and
    empty texts have no letters and go."""
    hidden = {c: f"own {c}" for c in ("lang_pred", "score", "known") if c in docs.columns}
    guessed = language.predict(docs.withColumnsRenamed(hidden), language.learn(docs))
    share = F.col("known") + 1 / F.sqrt(F.length("text"))
    fine = (F.col("lang_pred") != language.UNKNOWN) & (share >= LEAST_KNOWN)
    own = columns([hidden.get(c, c) for c in docs.columns])
    return guessed.filter(fine).select(*[x.alias(c) for x, c in zip(own, docs.columns)])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that many documents repeat; ``n_chars`` follows the text."""
    left = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*columns(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of each group of nearly equal
    texts. Rows are told apart by their places in the stored table, so repeated
    or null ids do no harm; null ids count as the largest."""
    rows = docs.withColumn("row in table", F.monotonically_increasing_id())
    groups = near_dedup.near_groups(rows.select(F.col("row in table").alias("doc_id"), "text"))
    members = groups.filter("group_size > 1").select(F.col("doc_id").alias("row in table"), "group_id").join(
        rows.select("row in table", F.struct(F.col("doc_id").isNull(), "doc_id", "row in table").alias("place")), "row in table")
    first = members.groupBy("group_id").agg(F.min("place").alias("first"))
    copies = members.join(first, "group_id").filter("place <> first").select("row in table")
    return rows.join(copies, "row in table", "left_anti").select(*columns(docs.columns))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows, one row for each piece of a document."""
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
