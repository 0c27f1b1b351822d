"""Read inputs with fixed schemas; write table snapshots and side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema."""
    configure(spark)
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the schema of input table ``name``."""
    return spark.createDataFrame([], schemas.INPUTS[name])


#: Columns that tenant rules and item units need. A fixed schema would read a
#: missing one as NULL.
REQUIRED = {"store_customers": ("user_id", "platform"), "store_orders": ("user_id", "platform"), "store_order_items": ("unit",)}


def as_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with the columns its files have."""
    return configure(spark).read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table; one that lacks a required column is refused."""
    if missing := set(REQUIRED[name]) - set(as_stored(spark, root, name).columns):
        raise ValueError(f"{name} lacks the column {', '.join(sorted(missing))}")
    return read_table(spark, root, name)


def store_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three stored tables under their short names."""
    return {n: read_stored(spark, root, f"store_{n}") for n in ("customers", "orders", "order_items")}


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a complete table snapshot to a new folder (never the one being read)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def once_per_capture(df: DataFrame) -> DataFrame:
    """Keep one row per ``capture_id``; repeated deliveries are identical copies."""
    return df.dropDuplicates(["capture_id"])


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage.

    Used where a frame feeds several outputs, so the work is done once and a
    lost executor re-reads files instead of recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lit_ts(value: str):
    """A UTC timestamp literal such as ``2027-02-01T00:00:00Z``."""
    return F.to_timestamp(F.lit(value.replace("Z", "+00:00")))

