"""Read corpus tables and keep intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import configure, run_dir
from orderlake.sources.tables import materialize


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet`` with the columns it has."""
    return configure(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def columns(names: list[str]) -> list[Column]:
    """Columns by their whole names, which may hold dots, blanks and backticks."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back, so several
    readers share the work and a lost executor re-reads files."""
    spark = df.sparkSession
    return materialize(spark, df, f"{run_dir(spark, job)}/rows")
