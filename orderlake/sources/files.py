"""Scans of raw files: captured pages saved as HTML files, and order API
bodies saved as JSON files (one document per file, or JSON lines).

Each file becomes rows in the fixed schema of ``captures`` or ``payloads``,
so every downstream operator works on them unchanged. Spark's file scans skip
zero-length files, so an empty file is treated as no capture at all. A capture id is a
64-bit hash of the file path (and, for JSON lines, of the line), so a re-read
gives the same ids and a file delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.session import configure

_STEM = r"([^/]+?)(\.[^./]*)?$"


def _text(spark: SparkSession, path: str, whole: bool) -> DataFrame:
    """``value, _file, _mtime`` per file (``whole``, read as UTF-8 bytes so no
    line handling applies) or per line."""
    configure(spark)
    if whole:
        return spark.read.format("binaryFile").load(path).select(
            F.decode("content", "UTF-8").alias("value"), F.col("path").alias("_file"),
            F.col("modificationTime").alias("_mtime"))
    return (spark.read.format("text").load(path)
            .select("value", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_modification_time").alias("_mtime")))


def read_capture_files(spark: SparkSession, path: str, platform: str | None = None, user_id: str | None = None,
                       job_id: str | None = None) -> DataFrame:
    """HTML files as captures: the page is the whole file, its URL the file
    path, and its capture time the file's modification time."""
    df = _text(spark, path, whole=True)
    out = df.select(
        F.xxhash64("_file").alias("capture_id"),
        F.lit(None).cast("string").alias("target_url"),
        F.col("_file").alias("url"),
        F.col("value").alias("html"),
        F.lit(platform).cast("string").alias("platform"),
        F.lit(user_id).cast("string").alias("user_id"),
        F.lit(job_id).cast("string").alias("job_id"),
        F.col("_mtime").alias("captured_at"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CAPTURES.fields])


def read_payload_files(spark: SparkSession, path: str, platform: str | None = None, user_id: str | None = None,
                       job_id: str | None = None, lines: bool = False) -> DataFrame:
    """JSON bodies as payloads. The order key is the file name without its
    extension; with ``lines`` each non-blank line is one body."""
    df = _text(spark, path, whole=not lines)
    if lines:
        df = df.filter(F.trim("value") != "")
        cid = F.xxhash64("_file", "value")
    else:
        cid = F.xxhash64("_file")
    out = df.select(
        cid.alias("capture_id"),
        F.regexp_extract("_file", _STEM, 1).alias("order_key"),
        F.col("value").alias("payload"),
        F.lit(platform).cast("string").alias("platform"),
        F.lit(user_id).cast("string").alias("user_id"),
        F.lit(job_id).cast("string").alias("job_id"),
        F.col("_mtime").alias("captured_at"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYLOADS.fields])
