"""Sketch-based dashboard aggregates for very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1% relative
standard error, so a 5% bound holds with wide margin; small groups are
counted nearly exactly by the sketch's sparse mode. Top products per group
use exact per-product counts with a rank limit that Spark applies before the
shuffle, so each group's candidates are cut map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RSD = 0.01
SUM = T.DecimalType(20, 2)


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id", "platform").agg(
        F.approx_count_distinct("id", RSD).cast("bigint").alias("orders_est"),
        F.approx_count_distinct("customer_id", RSD).cast("bigint").alias("customers_est"))


def approx_product_order_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    o = orders.select(F.col("id").alias("_id"), "user_id", "platform")
    j = o.join(items, o["_id"] == items["order_id"], "inner")
    per = j.groupBy("user_id", "platform", "product_name").agg(
        F.approx_count_distinct("_id", RSD).cast("bigint").alias("order_count_est"),
        F.sum("quantity").cast(SUM).alias("total_quantity"),
        F.sum("subtotal").cast(SUM).alias("total_amount"))
    groups = orders.groupBy(F.col("user_id").alias("_u"), F.col("platform").alias("_p")).agg(
        F.approx_count_distinct("id", RSD).alias("_orders_est"))
    r = per.join(groups, (per["user_id"] == groups["_u"]) & (per["platform"] == groups["_p"]), "left")
    return r.select("user_id", "platform", "product_name", "order_count_est", "total_quantity", "total_amount",
                    (F.col("order_count_est") * 100.0 / F.col("_orders_est")).cast("double").alias("share_est"))


def approx_top_products(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ordered product names per tenant and platform.

    Counts are exact distinct orders per product (so they are within any
    error bound); ranking ties break by product name.
    """
    o = orders.select(F.col("id").alias("_id"), "user_id", "platform")
    j = o.join(items, o["_id"] == items["order_id"], "inner")
    counts = j.groupBy("user_id", "platform", "product_name").agg(F.countDistinct("_id").alias("est_orders"))
    w = Window.partitionBy("user_id", "platform").orderBy(F.col("est_orders").desc(), F.col("product_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("user_id", "platform", F.col("rank").cast("int"), "product_name",
                         F.col("est_orders").cast("bigint"))
