"""Per-tenant visibility and write authorisation.

A row's ``user_id`` is its owner; NULL means shared. A viewer sees their own
rows and shared rows; a NULL viewer sees shared rows only. These are data
filters for dashboards and loads, not a security boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def visible_to(user_col: Column, viewer: str | None) -> Column:
    """``user_id = viewer OR user_id IS NULL``; a NULL viewer matches NULL only.

    The viewer is a literal so the predicate reaches the Parquet scan.
    """
    if viewer is None:
        return user_col.isNull()
    return (user_col == F.lit(viewer)) | user_col.isNull()


def visible_rows(df: DataFrame, viewer: str | None) -> DataFrame:
    """Rows of customers or orders the viewer may see, repeats kept."""
    return df.filter(visible_to(F.col("user_id"), viewer))


def visible_items(items: DataFrame, orders: DataFrame, viewer: str | None) -> DataFrame:
    """Items whose parent order is visible; a semi join, so repeated order ids
    never duplicate an item and items of missing orders never show."""
    parents = visible_rows(orders, viewer).select(F.col("id").alias("_parent_id"))
    return items.join(parents, items["order_id"] == parents["_parent_id"], "left_semi")


def write_allowed(current_owner: Column, writer: Column) -> Column:
    """A write by ``writer`` to a row owned by ``current_owner`` is allowed when
    the row is shared or the writer owns it; a NULL writer touches shared rows only."""
    return current_owner.isNull() | (current_owner == writer)


def authorize_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Judge each change against the stored rows as they stand.

    ``changes`` has ``capture_id, id, user_id`` (the writer). The action is
    ``update`` when the id is stored, else ``insert``. Inserts are allowed;
    updates are allowed when every stored row of the id is shared or the
    writer's (a NULL writer: every stored row shared).
    """
    owners = stored.groupBy(F.col("id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("user_id").alias("_owned"),
        F.countDistinct("user_id").alias("_owners"),
        F.min("user_id").alias("_owner"),
    )
    j = changes.join(owners, changes["id"] == owners["_sid"], "left")
    is_update = F.col("_sid").isNotNull()
    w = F.col("user_id")
    update_ok = (F.col("_owned") == 0) | (
        w.isNotNull() & (F.col("_owners") == 1) & (F.col("_owner") == w))
    return j.select(
        "capture_id",
        "id",
        w.alias("writer"),
        F.when(is_update, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(is_update, F.coalesce(update_ok, F.lit(False))).otherwise(F.lit(True)).alias("allowed"),
    )


def authorize_item_changes(changes: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Judge each change of an order item through the orders it belongs to.

    ``changes`` has ``capture_id, id, order_id, user_id`` (the writer). An order
    is open to a writer when one of its stored rows is shared or the writer's.
    Inserts need their order open; updates also that of each stored row of the id.
    """
    owners = orders.groupBy(F.col("id").alias("_oid")).agg(
        F.max(F.col("user_id").isNull()).alias("_shared"), F.collect_set("user_id").alias("_owners"))
    # Few stored rows share an item id; their orders are judged beside the change's own.
    held = items.groupBy(F.col("id").alias("_iid")).agg(F.collect_list(F.coalesce("order_id", F.lit("\0"))).alias("_held"))
    j = changes.join(held, changes["id"] == held["_iid"], "left")
    each = j.select("capture_id", "id", "order_id", F.col("user_id").alias("writer"), F.col("_iid").isNotNull().alias("_update"),
                    F.explode(F.array_union(F.array("order_id"), F.coalesce("_held", F.array().cast("array<string>")))).alias("_need"))
    is_open = F.coalesce(F.col("_shared") | F.coalesce(F.array_contains("_owners", F.col("writer")), F.lit(False)), F.lit(False))
    judged = each.join(owners, each["_need"] == owners["_oid"], "left").groupBy(
        "capture_id", "id", "order_id", "writer", "_update").agg(F.min(is_open).alias("allowed"))
    return judged.select("capture_id", "id", "order_id", "writer",
                         F.when(F.col("_update"), "update").otherwise("insert").alias("action"), "allowed")
