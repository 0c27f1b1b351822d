"""The four dashboard views over the stored tables.

Group keys are ``user_id, platform``; a NULL tenant forms its own group.
Tables are used as stored, so repeated keys multiply joined rows exactly as a
SQL view over the same tables would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM = T.DecimalType(20, 2)
GROUP = ["user_id", "platform"]
# Japanese weekday names, Sunday first, as the dashboard shows them.
DAY_NAMES = ["日", "月", "火", "水", "木", "金", "土"]


def _items_per_order(items: DataFrame) -> DataFrame:
    """Pre-aggregate items by order: one row per order id, so the join with
    orders never fans out and the item side shrinks before the shuffle."""
    return items.groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_n_items"),
        F.sum("quantity").alias("_qty"),
    )


def order_summary(orders: DataFrame, items: DataFrame, dedupe_sales: bool = False) -> DataFrame:
    """Sales summary per tenant and platform.

    As the dashboard view computes it, orders are left-joined to items, so an
    order's total is summed once per item line (an itemless order counts
    once). ``dedupe_sales=True`` sums each stored order row once instead.
    ``total_quantity_kg`` adds quantities whatever their unit.
    """
    agg = _items_per_order(items)
    j = orders.join(agg, orders["id"] == agg["_oid"], "left")
    lines = F.greatest(F.coalesce(F.col("_n_items"), F.lit(0)), F.lit(1)).cast(T.DecimalType(18, 0))
    sales = F.col("total_amount") if dedupe_sales else F.col("total_amount") * lines
    # A left join keeps every order row once, so sums per order row equal sums
    # over the joined rows; the item side was folded by order id beforehand.
    out = j.groupBy(*GROUP).agg(
        F.countDistinct("id").alias("total_orders"),
        F.sum(sales).alias("_sales"),
        F.sum(F.coalesce(F.col("_qty"), F.lit(0))).alias("_qty_sum"),
    )
    customers = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy(*GROUP)
        .agg(F.countDistinct("customer_id").alias("total_customers"))
        .withColumnRenamed("user_id", "_u")
        .withColumnRenamed("platform", "_p")
    )
    out = out.join(
        customers,
        out["user_id"].eqNullSafe(customers["_u"]) & out["platform"].eqNullSafe(customers["_p"]),
        "left",
    )
    return out.select(
        "user_id",
        "platform",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_sales"), F.lit(0)).cast(SUM).alias("total_sales"),
        F.coalesce(F.col("_qty_sum"), F.lit(0)).cast(SUM).alias("total_quantity_kg"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
    )


def week_start(as_of: str | dt.date) -> dt.datetime:
    """Midnight UTC seven days before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    start = as_of - dt.timedelta(days=7)
    return dt.datetime(start.year, start.month, start.day)


def weekly_order_trend(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Orders since midnight seven days before ``as_of``, counted by weekday.

    There is no upper bound, so the weekday of ``as_of`` merges two dates.
    ``day_of_week`` is 0 for Sunday. Weekdays without orders are absent.
    """
    since = F.to_timestamp(F.lit(week_start(as_of).strftime("%Y-%m-%d %H:%M:%S")))
    dow = (F.dayofweek("order_date") - 1).cast("int")
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return (
        orders.filter(F.col("order_date") >= since)
        .groupBy("user_id", "platform", dow.alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(
            "user_id", "platform", "day_of_week",
            F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
            F.col("order_count").cast("bigint"),
        )
        .orderBy("day_of_week")
    )


def product_order_ratio(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per tenant, platform and product name: distinct orders containing it,
    quantity, amount and its share of the group's orders.

    The share's denominator counts every distinct order id of the same
    ``user_id`` and ``platform`` (itemless orders included) and is matched
    with plain equality, so the share is NULL for the NULL tenant.
    """
    o = orders.select(F.col("id").alias("_id"), "user_id", "platform")
    j = o.join(items, o["_id"] == items["order_id"], "inner")
    per_product = j.groupBy("user_id", "platform", "product_name").agg(
        F.countDistinct("_id").alias("order_count"),
        F.sum("quantity").alias("_qty"),
        F.sum("subtotal").alias("_amt"),
    )
    denom = orders.groupBy(F.col("user_id").alias("_u"), F.col("platform").alias("_p")).agg(
        F.countDistinct("id").alias("_group_orders"))
    r = per_product.join(
        denom, (per_product["user_id"] == denom["_u"]) & (per_product["platform"] == denom["_p"]), "left")
    pct = F.round(
        F.col("order_count").cast(T.DecimalType(20, 0)) * F.lit(100)
        / F.col("_group_orders").cast(T.DecimalType(20, 0)), 2)
    return r.select(
        "user_id", "platform", "product_name",
        F.col("order_count").cast("bigint"),
        F.col("_qty").cast(SUM).alias("total_quantity"),
        F.col("_amt").cast(SUM).alias("total_amount"),
        pct.cast(T.DecimalType(5, 2)).alias("percentage"),
    )


def order_list_view(orders: DataFrame, customers: DataFrame, items: DataFrame, sort: bool = True) -> DataFrame:
    """One row per order and matching customer and item (one row for an
    itemless order), newest first, then by order id."""
    c = customers.select(F.col("id").alias("_cid"), F.col("name").alias("customer_name"))
    i = items.select(F.col("order_id").alias("_oid"), "product_name", "quantity", "unit")
    j = (
        orders.join(c, orders["customer_id"] == c["_cid"], "left")
        .join(i, orders["id"] == i["_oid"], "left")
        .select(
            F.col("id").alias("order_id"), "order_number", "order_date", "platform",
            "customer_name", "product_name", "quantity", "unit", "total_amount", "status", "user_id",
        )
    )
    return j.orderBy(F.col("order_date").desc(), F.col("order_id").asc()) if sort else j
