"""Session settings the jobs rely on, and the shared folder for job output."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every job needs for repeatable results: UTC wall clock for weekday
# and date rules, and JSON objects with a repeated key parsed last-wins, as the
# usual JSON libraries do.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def _ship_by_value() -> None:
    """Pickle this package's Python functions by value, so Python workers run
    them without the package being installed on the executors."""
    package = sys.modules[__name__.split(".")[0]]
    if not cloudpickle.cloudpickle._is_registered_pickle_by_value(package):
        cloudpickle.register_pickle_by_value(package)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library depends on."""
    _ship_by_value()
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "orderlake", partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: AQE on, UI off, UTC."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a local master with no checkpoint folder set, a fresh temporary folder
    is created and registered; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="orderlake-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    root = shared_dir(spark)
    path = f"{root}/orderlake/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
