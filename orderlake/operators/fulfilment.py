"""What sellers still have to ship, and who their buyers are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.identity import customer_identity_links

#: Unpaid, handled, processed, cancelled: nothing to ship.
NOT_TO_SHIP = ("入金待ち", "対応済", "処理済", "キャンセル")


def packing_list(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Quantity per seller, product and unit in orders still to ship. An order
    counts once for a seller, however often it is stored, and not at all when
    any of its rows is closed."""
    to_ship = orders.groupBy(F.col("id").alias("order_id"), "user_id").agg(
        F.max(F.coalesce(F.col("status").isin(*NOT_TO_SHIP), F.lit(False))).alias("closed")).filter("not closed")
    return items.join(to_ship, "order_id").groupBy("user_id", "product_name", "unit").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("quantity").cast("decimal(20,2)").alias("quantity"))


def buyer_overview(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per seller and real buyer, whose customer records share an email
    or phone across shops. Orders without a stored customer are left out."""
    buyers = customer_identity_links(customers).select("customer_id", F.col("component_id").alias("buyer_id"))
    return orders.join(buyers, "customer_id").groupBy("user_id", "buyer_id").agg(
        F.countDistinct("id").alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("sales"),
        F.countDistinct("platform").alias("platforms"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
