"""Named queries over order API bodies: parsing, normalisation, constraints,
the load into the stored tables and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import jsonval as J
from orderlake.operators import constraints, load, merge, normalize, reports, tenancy
from orderlake.plans.common import inputs, now_col, parsed_documents, stored
from orderlake.plans.jobs import save_documents
from orderlake.session import run_dir
from orderlake.sources.tables import materialize, once_per_capture


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows once per capture_id, flagged when the body is not exactly
    one JSON value or is a falsy value (no payload downstream)."""
    (p,) = inputs(spark, root, "payloads")
    parses = J.parse(F.col("payload")).isNotNull()
    return once_per_capture(p).withColumn("parses", parses).withColumn("falsy", F.col("parses") & J.is_falsy(F.col("payload")))


def parse_orders(spark: SparkSession, root: str) -> DataFrame:
    return normalize.parse_orders(parsed_documents(spark, root))


def normalize_customers(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_customers(parsed_documents(spark, root))


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_orders(parsed_documents(spark, root))


def normalize_items(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_items(parsed_documents(spark, root))


def enforce_customer_constraints(spark: SparkSession, root: str) -> DataFrame:
    return constraints.enforce_customer_constraints(normalize_customers(spark, root))


def enforce_order_constraints(spark: SparkSession, root: str) -> DataFrame:
    return constraints.enforce_order_constraints(normalize_orders(spark, root))


def enforce_item_constraints(spark: SparkSession, root: str) -> DataFrame:
    return constraints.enforce_item_constraints(normalize_items(spark, root))


def authorize_changes(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    changes = normalize_orders(spark, root).select("capture_id", "id", "user_id")
    return tenancy.authorize_changes(changes, t["orders"])


def _load(spark: SparkSession, root: str) -> load.LoadResult:
    return load.load_orders(parsed_documents(spark, root, reuse=True), stored(spark, root), now_col())


def load_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of each document; writes the rejects and the three new tables
    under ``out``, by default a new run folder."""
    docs = parsed_documents(spark, root, reuse=True)
    return save_documents(spark, docs, stored(spark, root), out or run_dir(spark, "load_orders"))[1]


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, _load(spark, root).customers, f"{run_dir(spark, 'upsert_customers')}/customers")


def upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, _load(spark, root).orders, f"{run_dir(spark, 'upsert_orders')}/orders")


def upsert_order_items(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, _load(spark, root).order_items, f"{run_dir(spark, 'upsert_order_items')}/order_items")


def authorize_item_changes(spark: SparkSession, root: str) -> DataFrame:
    t, docs = stored(spark, root), parsed_documents(spark, root, reuse=True)
    items = normalize.normalize_items(docs).select("capture_id", "id", "order_id")
    return tenancy.authorize_item_changes(items.join(docs.select("capture_id", "user_id"), "capture_id"), t["orders"], t["order_items"])


def stamp_audit(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    r = load.load_orders(parsed_documents(spark, root, reuse=True), t, now_col())
    return merge.stamp_audit(t["customers"], r.customers, r.customer_writes.select("id"), now_col())


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return load.ingest_report(_load(spark, root).outcomes)


def parse_error_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.parse_error_report(parsed_documents(spark, root))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    docs = parsed_documents(spark, root)
    orders = docs.filter(F.col("order").isNotNull()).select(
        "capture_id", "captured_at", F.col("order.id").alias("id"), F.col("order.status").alias("status"))
    return reports.order_status_history(orders)


def stale_item_rows(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return reports.stale_item_rows(parsed_documents(spark, root), t["order_items"])


def cross_tenant_customer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    docs = parsed_documents(spark, root, reuse=True)
    rows = docs.filter(F.col("customer").isNotNull()).select(
        "capture_id", "captured_at", F.col("customer.id").alias("id"), "user_id")
    return reports.cross_tenant_customer_conflicts(rows, t["customers"])
