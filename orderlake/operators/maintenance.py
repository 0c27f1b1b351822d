"""Key audits and deletions with tenant checks on the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas


def check_keys(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Duplicate primary keys, orders whose non-NULL customer is missing, and
    items whose order is missing, as distinct ``(table_name, id, problem)``."""
    def dups(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("id").count().filter(F.col("count") > 1).select(
            F.lit(name).alias("table_name"), "id", F.lit("duplicate_key").alias("problem"))

    cust_ids = customers.select(F.col("id").alias("_cid"))
    missing_cust = orders.filter(F.col("customer_id").isNotNull()).join(
        cust_ids, F.col("customer_id") == F.col("_cid"), "left_anti").select(
        F.lit("orders").alias("table_name"), "id", F.lit("missing_customer").alias("problem"))
    order_ids = orders.select(F.col("id").alias("_oid"))
    missing_order = items.join(order_ids, F.col("order_id") == F.col("_oid"), "left_anti").select(
        F.lit("order_items").alias("table_name"), "id", F.lit("missing_order").alias("problem"))
    return (dups(customers, "customers").unionByName(dups(orders, "orders"))
            .unionByName(dups(items, "order_items")).unionByName(missing_cust)
            .unionByName(missing_order).distinct())


def table_drift(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows that differ between two versions of keyed tables.

    ``tables`` maps a name to its old and new rows. An id is 'added', 'lost' or
    'changed'; a column has changed when no old row of the id holds the new
    value. NULL equals NULL, and audit times are not compared. Rows are told
    apart by a digest first, so only ids that differ bring their values along.
    """
    parts = []
    for name, (old, new) in tables.items():
        columns = [c for c in new.columns if c not in ("id", "created_at", "updated_at")]
        digest = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256).alias("digest")
        thin = lambda df, side: df.select("id", digest, F.lit(side).alias("side"))
        differ = thin(old, 0).unionByName(thin(new, 1)).groupBy("id", "digest").agg(
            F.min("side").alias("first"), F.max("side").alias("last")).filter("first = last").select("id").distinct()
        both = old.select("id", *columns, F.lit(0).alias("side")).unionByName(new.select("id", *columns, F.lit(1).alias("side"))).join(differ, "id", "left_semi")
        # Values stand in arrays of one, so that NULL counts as a value.
        values = lambda c, side: F.collect_set(F.when(F.col("side") == side, F.array(F.col(c)))).alias(f"{c}_{side}")
        found = both.groupBy("id").agg(F.min("side").alias("first"), F.max("side").alias("last"), *[values(c, side) for c in columns for side in (0, 1)])
        changed = F.array_compact(F.array(*[F.when(F.size(F.array_except(f"{c}_1", f"{c}_0")) > 0, F.lit(c)) for c in columns]))
        state = F.when(F.col("first") == 1, "added").when(F.col("last") == 0, "lost").when(F.size("changed") > 0, "changed")
        parts.append(found.withColumn("changed", changed).select(
            F.lit(name).alias("table_name"), "id", state.alias("state"), F.when(state == "changed", F.col("changed")).alias("changed_columns")).filter("state IS NOT NULL"))
    return reduce(DataFrame.unionByName, parts)


def requests_for(requests: DataFrame, table: str) -> DataFrame:
    """Requests naming ``table`` (compared without regard to case)."""
    return requests.filter(F.lower(F.col("target_table")) == table)


def _deletable(stored: DataFrame, reqs: DataFrame) -> Column:
    return (stored["id"] == reqs["target_id"]) & (stored["user_id"].isNull() | (stored["user_id"] == reqs["viewer"]))


def delete_customers(requests: DataFrame, customers: DataFrame, orders: DataFrame, now: Column):
    """Delete the requested customer rows the requester may delete and unlink
    their orders. Returns ``(customers, orders, unlinked)``; ``unlinked`` has
    one row per order row that lost its link."""
    reqs = requests_for(requests, "customers").select("target_id", "viewer")
    deleted_ids = customers.join(reqs, _deletable(customers, reqs), "left_semi").select(
        F.col("id").alias("_did")).distinct()
    kept = customers.join(reqs, _deletable(customers, reqs), "left_anti")
    return (kept,) + unlink_orders(orders, deleted_ids, now)


def unlink_orders(orders: DataFrame, deleted_ids: DataFrame, now: Column):
    """NULL the customer link of orders naming a deleted customer id."""
    j = orders.join(deleted_ids, orders["customer_id"] == deleted_ids["_did"], "left")
    hit = F.col("_did").isNotNull()
    new_orders = j.select(*[
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "customer_id"
        else F.when(hit, now).otherwise(F.col(c)).alias(c) if c == "updated_at"
        else F.col(c) for c in schemas.ORDER_COLUMNS])
    unlinked = j.filter(hit).select("id", F.col("customer_id").alias("deleted_customer_id"), now.alias("updated_at"))
    return new_orders, unlinked


def delete_orders(requests: DataFrame, orders: DataFrame, items: DataFrame):
    """Delete the requested order rows the requester may delete, and every
    item of an order id none of whose rows remains. Returns
    ``(orders, order_items, removed_items)``."""
    reqs = requests_for(requests, "orders").select("target_id", "viewer")
    deleted_ids = orders.join(reqs, _deletable(orders, reqs), "left_semi").select(F.col("id").alias("_did")).distinct()
    kept = orders.join(reqs, _deletable(orders, reqs), "left_anti")
    return (kept,) + drop_items(items, deleted_ids, kept)


def drop_items(items: DataFrame, deleted_ids: DataFrame, kept_orders: DataFrame):
    gone = deleted_ids.join(kept_orders.select(F.col("id").alias("_kid")), F.col("_did") == F.col("_kid"), "left_anti")
    removed = items.join(gone, items["order_id"] == gone["_did"], "left_semi")
    kept = items.join(gone, items["order_id"] == gone["_did"], "left_anti")
    return kept, removed.select("id", "order_id")


def apply_delete_requests(requests: DataFrame, customers: DataFrame, orders: DataFrame,
                          items: DataFrame, now: Column):
    """Apply deletion requests in (requested_at, request_id) order.

    A request deletes the stored rows of its target that are shared or owned
    by its viewer and still present. Stored rows are folded into classes of
    (table, id, user_id), and each class is deleted by the first request
    allowed to delete it, so the sequence needs no loop. Returns
    ``(outcomes, customers, orders, order_items)``.
    """
    req = requests.select(
        "request_id", "target_table", "target_id", "viewer",
        F.lower("target_table").alias("_table"),
        F.struct("requested_at", "request_id").alias("_seq"))
    # Classes are formed only for stored rows some request names, so a few
    # requests never aggregate whole tables.
    targets = requests.select(F.lower("target_table").alias("_tt"), F.col("target_id").alias("_t"))

    def named(df: DataFrame, table: str) -> DataFrame:
        t = targets.filter(F.col("_tt") == table).select("_t").distinct()
        return df.join(t, df["id"] == t["_t"], "left_semi").groupBy("id", "user_id").count().withColumn(
            "_table", F.lit(table))

    classes = named(customers, "customers").unionByName(named(orders, "orders"))
    r = req.select(*[F.col(c).alias(f"r{c}") for c in ("request_id", "target_id", "viewer", "_table", "_seq")])
    on_target = (F.col("_table") == F.col("r_table")) & (F.col("id") == F.col("rtarget_id"))
    allowed = F.col("user_id").isNull() | (F.col("user_id") == F.col("rviewer"))
    deleter = classes.join(r, on_target & allowed, "inner").groupBy("_table", "id", "user_id").agg(
        F.min_by("rrequest_id", "r_seq").alias("_by"), F.min("r_seq").alias("_by_seq"))
    fate = classes.alias("c").join(
        deleter.alias("d"),
        (F.col("c._table") == F.col("d._table")) & (F.col("c.id") == F.col("d.id"))
        & F.col("c.user_id").eqNullSafe(F.col("d.user_id")), "left").select(
        F.col("c._table").alias("_ctable"), F.col("c.id").alias("_cid"), F.col("c.user_id").alias("_cuser"),
        F.col("c.count").alias("_n"), "_by", "_by_seq")
    per_req = req.join(fate, (fate["_ctable"] == req["_table"]) & (fate["_cid"] == req["target_id"]), "left")
    present = F.col("_cid").isNotNull() & (F.col("_by_seq").isNull() | (F.col("_by_seq") >= F.col("_seq")))
    agg = per_req.groupBy("request_id", "target_table", "target_id").agg(
        F.sum(F.when(F.col("_by") == F.col("request_id"), F.col("_n")).otherwise(0)).alias("rows_deleted"),
        F.count(F.when(present, 1)).alias("_present"))
    outcome = (F.when(F.col("rows_deleted") > 0, F.lit("deleted"))
               .when(F.col("_present") > 0, F.lit("denied")).otherwise(F.lit("not_found")))
    outcomes = agg.select("request_id", "target_table", "target_id", outcome.alias("outcome"),
                          F.coalesce(F.col("rows_deleted"), F.lit(0)).cast("bigint").alias("rows_deleted"))

    gone = fate.filter(F.col("_by").isNotNull())

    def remaining(df: DataFrame, table: str) -> DataFrame:
        g = gone.filter(F.col("_ctable") == table)
        return df.join(g, (df["id"] == g["_cid"]) & df["user_id"].eqNullSafe(g["_cuser"]), "left_anti")

    new_customers = remaining(customers, "customers")
    deleted_cust_ids = gone.filter(F.col("_ctable") == "customers").select(F.col("_cid").alias("_did")).distinct()
    kept_orders = remaining(orders, "orders")
    new_orders, _ = unlink_orders(kept_orders, deleted_cust_ids, now)
    deleted_order_ids = gone.filter(F.col("_ctable") == "orders").select(F.col("_cid").alias("_did")).distinct()
    new_items, _ = drop_items(items, deleted_order_ids, kept_orders)
    return outcomes, new_customers, new_orders, new_items


def check_table_columns(tables: dict[str, tuple[DataFrame, list[str], tuple[str, ...]]]) -> DataFrame:
    """One row per expected column: whether the stored data has it, whether it may
    be NULL, and how many rows are. ``tables`` maps a name to the data as
    stored, the expected columns and those that are never NULL."""
    parts = []
    for name, (df, columns, filled) in tables.items():
        found = [c for c in columns if c in df.columns]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in found] or [F.count(F.lit(1))])
        parts.append(counts.select(F.explode(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(c in found).alias("present"),
            F.lit(c not in filled).alias("nullable"), (F.col(c) if c in found else F.lit(None)).cast("bigint").alias("null_rows"))
            for c in columns])).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def repair_stored_tables(customers: DataFrame, orders: DataFrame, items: DataFrame, now: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Drop items without an order, unlink missing customers and keep the latest
    row per id. Returns the log of repairs and the repaired tables."""
    known = orders.select(F.col("id").alias("order_id")).distinct()
    orphans = items.join(known, "order_id", "left_anti")
    present = customers.select(F.col("id").alias("_cid")).distinct()
    linked = orders.join(present, orders["customer_id"] == present["_cid"], "left").withColumn(
        "_lost", F.col("customer_id").isNotNull() & F.col("_cid").isNull())

    def log(rows: DataFrame, table: str, repair: str, count: Column = F.count(F.lit(1))) -> DataFrame:
        return rows.groupBy("id").agg(count.alias("rows")).filter("rows > 0").select(
            F.lit(table).alias("table_name"), "id", F.lit(repair).alias("repair"), "rows")

    repaired = {
        "customers": customers.withColumn("_at", F.col("updated_at")),
        "orders": linked.select(*[c for c in orders.columns if c not in ("customer_id", "updated_at")],
                                F.when(~F.col("_lost"), F.col("customer_id")).alias("customer_id"),
                                F.when(F.col("_lost"), now).otherwise(F.col("updated_at")).alias("updated_at"), F.col("updated_at").alias("_at")),
        "order_items": items.join(known, "order_id", "left_semi").withColumn("_at", F.col("updated_at")),
    }
    logs = [log(orphans, "order_items", "orphan_removed"), log(linked.filter("_lost"), "orders", "customer_unlinked")]
    out = {}
    for (name, df), before in zip(repaired.items(), (customers, orders, items)):
        logs.append(log(df, name, "duplicate_removed", F.count(F.lit(1)) - 1))
        row = F.struct(*before.columns)
        out[name] = df.groupBy("id").agg(F.max_by(row, F.struct("_at", F.xxhash64(*before.columns))).alias("r")).select("r.*")
    return reduce(DataFrame.unionByName, logs), out
