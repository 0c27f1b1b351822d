"""Audits and reports over documents, pages and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.merge import write_order


def parse_error_report(docs: DataFrame) -> DataFrame:
    """Per platform as stored: documents that are not JSON, falsy, fail the
    parser, or lack an order id or an order date."""
    not_json = ~F.col("parses")
    falsy = F.col("parses") & F.col("falsy")
    failed = ~not_json & ~falsy & F.col("failed")
    no_id = ~F.col("failed") & F.col("order").isNull()
    no_date = F.col("order").isNotNull() & F.col("order.order_date").isNull()
    n = lambda c: F.count(F.when(c, 1)).cast("bigint")
    return docs.groupBy("platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        n(not_json).alias("not_json"), n(falsy).alias("falsy"), n(failed).alias("parse_failed"),
        n(no_id).alias("no_order_id"), n(no_date).alias("no_order_date"),
    )


def order_status_history(orders: DataFrame) -> DataFrame:
    """Per order id, the documents whose status differs from the previous
    document's, the first one included, numbered from 1.

    ``orders`` are normalised orders with ``captured_at``. The window is per
    order id; one order has a handful of captures.
    """
    w = Window.partitionBy("id").orderBy("captured_at", "capture_id")
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    changes = orders.filter(F.col("id").isNotNull()).select(
        "id", "status", "captured_at", "capture_id",
        (first | ~prev.eqNullSafe(F.col("status"))).alias("_emit"))
    w2 = Window.partitionBy("id").orderBy("captured_at", "capture_id")
    return changes.filter("_emit").select(
        F.col("id").alias("order_id"), F.row_number().over(w2).cast("int").alias("seq"),
        "status", F.col("captured_at").alias("seen_at"), "capture_id")


def stale_item_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Stored items beyond the item count of their order's latest document."""
    latest = docs.filter(F.col("order").isNotNull()).groupBy(F.col("order.id").alias("_oid")).agg(
        F.max_by(F.size(F.coalesce(F.col("items"), F.array())), write_order()).alias("latest_item_count"))
    pos = F.substring_index(F.col("id"), "-", -1).try_cast("int")
    j = items.select("id", "order_id", pos.alias("position")).join(
        latest, F.col("order_id") == F.col("_oid"), "inner")
    return j.filter(F.col("position") > F.col("latest_item_count")).select(
        "id", "order_id", "position", F.col("latest_item_count").cast("int"))


def cross_tenant_customer_conflicts(customer_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Customer ids written or stored under two or more tenants, with the
    owner and the number of writes by anyone else (NULL writers included)."""
    writes = customer_rows.select("id", "user_id", write_order().alias("_seq"))
    tenants = writes.select("id", "user_id").unionByName(stored.select("id", "user_id")).filter(
        F.col("user_id").isNotNull()).groupBy("id").agg(F.countDistinct("user_id").alias("writers"))
    stored_owner = stored.filter(F.col("user_id").isNotNull()).groupBy(F.col("id").alias("_sid")).agg(
        F.min("user_id").alias("_stored_owner"))
    first_writer = writes.filter(F.col("user_id").isNotNull()).groupBy(F.col("id").alias("_fid")).agg(
        F.min_by("user_id", "_seq").alias("_first"))
    listed = tenants.filter(F.col("writers") >= 2)
    o = listed.join(stored_owner, listed["id"] == stored_owner["_sid"], "left").join(
        first_writer, listed["id"] == first_writer["_fid"], "left").select(
        "id", "writers", F.coalesce("_stored_owner", "_first").alias("owner"))
    foreign = writes.join(o.select(F.col("id").alias("_id"), "owner"), F.col("id") == F.col("_id"), "inner").groupBy(
        "_id").agg(F.count(F.when(~F.col("user_id").eqNullSafe(F.col("owner")), 1)).alias("foreign_writes"))
    r = o.join(foreign, o["id"] == foreign["_id"], "left")
    return r.select(
        F.col("id").alias("customer_id"), F.col("writers").cast("bigint"), "owner",
        F.coalesce(F.col("foreign_writes"), F.lit(0)).cast("bigint").alias("foreign_writes"))
