"""Shared parameters and inputs of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.normalize import documents
from orderlake.sources.tables import REQUIRED, lit_ts, materialize, read_stored, read_table, store_tables
from orderlake.session import configure, run_dir

# Fixed clock and reference date, so every run of a query gives the same rows.
NOW = "2027-02-01T00:00:00Z"
AS_OF = "2026-07-01"


def now_col():
    return lit_ts(NOW)


def inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [(read_stored if n in REQUIRED else read_table)(spark, root, n) for n in names]


def stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    configure(spark)
    return store_tables(spark, root)


def parsed_documents(spark: SparkSession, root: str, reuse: bool = False) -> DataFrame:
    """Every payload parsed once per capture_id. With ``reuse`` (the caller
    reads the documents in several branches, as the load does) they are
    written to the shared folder and read back, so the parse and its Python
    check run once rather than once per branch."""
    (payloads,) = inputs(spark, root, "payloads")
    docs = documents(payloads)
    return materialize(spark, docs, run_dir(spark, "parsed_documents")) if reuse else docs


def busiest_tenant(orders: DataFrame) -> str | None:
    """The tenant holding the most stored orders (smallest id on ties): the
    default viewer of the per-seller queries. One scalar reaches the driver."""
    row = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id").count()
        .orderBy(F.col("count").desc(), F.col("user_id"))
        .select("user_id").first()
    )
    return row[0] if row else None
