"""Whole jobs: ingest detail pages and API bodies, ingest list pages, rebuild
from raw, apply deletions, archive evidence and publish dashboard tables.

Every job writes its outputs as new snapshots under a fresh run folder in the
shared folder named by ``spark.checkpoint.dir`` (never over its inputs), and
cuts lineage by writing intermediate results that feed several outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import listing, load, maintenance, merge, pages, views
from orderlake.operators.normalize import documents
from orderlake.plans.common import AS_OF, inputs, now_col, stored
from orderlake.sources.buckets import BucketTable, buckets_for
from orderlake.sources.tables import empty_table, materialize, once_per_capture, table_path, write_snapshot
from orderlake.session import run_dir

DOC_COLUMNS = ["capture_id", "order_key", "payload", "platform", "user_id", "job_id", "captured_at"]


def detail_documents(captures: DataFrame, payloads: DataFrame, resolved: DataFrame) -> DataFrame:
    """The payload chosen for each capture, plus every payload whose
    capture_id has no capture row (bodies fetched on their own)."""
    chosen = resolved.filter(F.col("payload").isNotNull()).select(
        "capture_id", F.lit(None).cast("string").alias("order_key"), "payload", "platform", "user_id",
        "job_id", "captured_at")
    ids = captures.select(F.col("capture_id").alias("_cid"))
    orphans = payloads.join(ids, payloads["capture_id"] == ids["_cid"], "left_anti").select(*DOC_COLUMNS)
    return chosen.unionByName(orphans)


def archive(spark: SparkSession, captures: DataFrame, resolved: DataFrame, out: str) -> DataFrame:
    """Write chosen payloads as JSON by platform and the HTML of pages that
    gave none; return ``capture_id, platform, archived``."""
    resolved.filter(F.col("payload").isNotNull()).select(
        "capture_id", "platform", "user_id", "job_id", "captured_at", "source", "payload").write.mode(
        "errorifexists").partitionBy("platform").json(f"{out}/archive/payloads")
    bare = resolved.filter(F.col("payload").isNull()).select(F.col("capture_id").alias("_cid"))
    once_per_capture(captures.join(bare, captures["capture_id"] == bare["_cid"], "left_semi")).write.mode(
        "errorifexists").parquet(f"{out}/archive/html")
    return resolved.select(
        "capture_id", "platform",
        F.when(F.col("payload").isNotNull(), F.lit("payload")).otherwise(F.lit("html")).alias("archived"))


TABLE_SCHEMAS = {"customers": schemas.CUSTOMERS, "orders": schemas.ORDERS, "order_items": schemas.ORDER_ITEMS}
#: An order's items share a bucket.
TABLE_KEYS = {"customers": "id", "orders": "id", "order_items": "order_id"}
Tables = dict[str, DataFrame | BucketTable]


def open_tables(spark: SparkSession, folder: str) -> dict[str, BucketTable]:
    """The stored tables that an earlier run wrote under ``folder``; given to the
    next run, they are changed in place, bucket by bucket."""
    return {n: BucketTable(spark, f"{folder}/{n}", schema, TABLE_KEYS[n]) for n, schema in TABLE_SCHEMAS.items()}


def keyed(tables: Tables) -> Tables:
    """Stored tables with each id once: repeated ids fold to their most
    recently updated row before loading, so the written tables are keyed and
    a re-run on them with the same input changes only ``updated_at``."""
    return {n: t if isinstance(t, BucketTable) else merge.one_row_per_id(t) for n, t in tables.items()}


def save_writes(name: str, table: DataFrame | BucketTable, writes: DataFrame, out: str, only_new: tuple[str, ...] = ()) -> BucketTable:
    """Fold allowed ``writes`` into a stored table. A table in buckets rewrites
    those that the writes touch; a plain snapshot becomes a new table in buckets
    under ``out``."""
    if isinstance(table, BucketTable):
        merge.upsert(table, writes, now_col(), only_new)
        return table
    schema = TABLE_SCHEMAS[name]
    rows = merge.merge_rows(table, writes, schema.names, now_col(), only_new)
    return BucketTable(table.sparkSession, f"{out}/{name}", schema, TABLE_KEYS[name]).create(rows, buckets_for(table.count()))


def save_documents(spark: SparkSession, docs: DataFrame, tables: Tables, out: str) -> tuple[dict[str, BucketTable], DataFrame]:
    """Load parsed documents into the stored tables. Decisions, rejects and the
    report are written under ``out``; returns the tables and each document's outcome."""
    decided = materialize(spark, load.decide(docs, tables["customers"], tables["orders"]), f"{out}/decided")
    writes = {"customers": load.customer_writes(decided), "orders": load.order_writes(decided),
              "order_items": merge.stored_item_values(load.item_writes(decided))}
    saved = {n: save_writes(n, tables[n], w, out) for n, w in writes.items()}
    outcomes = load.outcomes(decided)
    write_snapshot(load.rejects(decided), f"{out}/rejects")
    write_snapshot(load.ingest_report(outcomes), f"{out}/report")
    return saved, outcomes


def run_detail_ingest(spark: SparkSession, captures: DataFrame, payloads: DataFrame, tables: Tables, out: str) -> dict[str, BucketTable]:
    """Resolve, archive, parse, load and report; every output is written under
    ``out``, except that stored tables in buckets are changed where they are."""
    resolved = materialize(spark, pages.resolve_payloads(captures, payloads), f"{out}/resolved")
    archive(spark, captures, resolved, out)
    docs = materialize(spark, documents(detail_documents(captures, payloads, resolved)), f"{out}/documents")
    return save_documents(spark, docs, keyed(tables), out)[0]


def ingest_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Detail pages and API bodies merged into the stored tables; returns the
    new orders table."""
    c, p = inputs(spark, root, "captures", "payloads")
    out = run_dir(spark, "ingest_order_details")
    return run_detail_ingest(spark, c, p, stored(spark, root), out)["orders"].read()


def rebuilt_tables(spark: SparkSession, root: str) -> dict[str, BucketTable]:
    """All three tables from every capture and body, as if loaded one by one into
    empty tables."""
    c, p = inputs(spark, root, "captures", "payloads")
    empty = {n: empty_table(spark, f"store_{n}") for n in TABLE_SCHEMAS}
    return run_detail_ingest(spark, c, p, empty, run_dir(spark, "rebuild_tables_from_raw"))


def rebuild_tables_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """The order items of the rebuilt tables."""
    return rebuilt_tables(spark, root)["order_items"].read()


def rebuild_drift(spark: SparkSession, root: str) -> DataFrame:
    """What the rebuilt tables would add to the stored ones, lose or change."""
    old = stored(spark, root)
    return maintenance.table_drift({n: (old[n], t.read()) for n, t in rebuilt_tables(spark, root).items()})


def plan_detail_runs(spark: SparkSession, root: str) -> DataFrame:
    """Orders that list pages link to and whose documents were never collected."""
    c, p = inputs(spark, root, "captures", "payloads")
    docs = documents(detail_documents(c, p, pages.resolve_payloads(c, p)))
    return pages.plan_detail_runs(c, docs.filter(F.col("order").isNotNull()).select("user_id", F.col("order.id").alias("order_key")))


def archive_captures(spark: SparkSession, root: str) -> DataFrame:
    c, p = inputs(spark, root, "captures", "payloads")
    out = run_dir(spark, "archive_captures")
    resolved = materialize(spark, pages.resolve_payloads(c, p), f"{out}/resolved")
    archived = archive(spark, c, resolved, out)
    return archived


# ---------------------------------------------------------------------------
# List pages
# ---------------------------------------------------------------------------

def list_batch(spark: SparkSession, captures: DataFrame, profiles: DataFrame, max_orders: int = 10) -> DataFrame:
    """Rows of list pages not redirected to a login page, in landing form
    (plus ``capture_id`` and ``row_pos``)."""
    flags = pages.url_flags(F.col("url"))
    list_pages = captures.filter(flags["is_order_list"] & ~flags["is_login"])
    rows = pages.extract_order_rows(list_pages, pages.profile_table(profiles), max_orders=max_orders)
    return listing.landed_rows(rows, list_pages)


def append_list_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land list rows extracted from captured list pages; returns the landing
    table after the append. Only the new rows are written."""
    c, prof = inputs(spark, root, "captures", "list_profiles")
    landed = listing.append_list_orders(list_batch(spark, c, prof), [table_path(root, "list_rows")], f"{run_dir(spark, 'append_list_orders')}/landed")
    return listing.read_landing(spark, landed)


#: What list pages don't show: an order stored before keeps its own.
NOT_ON_LISTS = ("order_date", "status", "payment_method", "shipping_fee", "tax")


def merge_list_rows(spark: SparkSession, batch: DataFrame, tables: Tables, out: str) -> dict[str, BucketTable]:
    """Conform extracted list rows and fold them into stored customers and
    orders; rows without a readable total are set aside."""
    tables = keyed(tables)
    conformed = listing.conform_list_orders(batch, keep_rejects=True).withColumn("_seq", merge.write_order(F.col("row_pos")))
    conformed.filter(F.col("reason").isNotNull()).select(
        "capture_id", F.lit("orders").alias("table_name"), "id", "reason", F.col("_total_text").alias("total")
    ).write.mode("errorifexists").parquet(f"{out}/rejects")
    good = conformed.filter(F.col("reason").isNull())
    good = merge.authorize_sequence(good, merge.owners(good, tables["customers"], "customer_id"), "customer_id").withColumnRenamed("allowed", "_saved")
    good = merge.authorize_sequence(good, merge.owners(good, tables["orders"]))
    good = materialize(spark, good, f"{out}/decided")
    none = F.lit(None).cast("string")
    customers = good.filter("_saved").select(
        F.col("customer_id").alias("id"), F.col("customer_name").alias("name"),
        *[none.alias(x) for x in ("email", "phone", "postal_code", "address")], "platform", "user_id", "_seq")
    zero = F.lit(0).cast(schemas.MONEY)
    orders = good.filter("allowed").select(
        "id", "order_number", "platform", F.when(F.col("_saved"), F.col("customer_id")).alias("customer_id"), "order_date",
        F.coalesce(F.col("status"), F.lit("未処理")).alias("status"), "total_amount", none.alias("payment_method"),
        zero.alias("shipping_fee"), zero.alias("tax"), "user_id", "job_id", "_seq")
    return {"customers": save_writes("customers", tables["customers"], customers, out),
            "orders": save_writes("orders", tables["orders"], orders, out, NOT_ON_LISTS)}


def ingest_order_lists(spark: SparkSession, root: str) -> DataFrame:
    """List pages to landed rows, conformed and merged into stored orders and
    customers; returns the rows landed by this run."""
    c, prof = inputs(spark, root, "captures", "list_profiles")
    out, t = run_dir(spark, "ingest_order_lists"), stored(spark, root)
    batch = materialize(spark, list_batch(spark, c, prof), f"{out}/batch")
    listing.append_list_orders(batch, [table_path(root, "list_rows")], f"{out}/landed")
    merge_list_rows(spark, batch, {n: t[n] for n in ("customers", "orders")}, out)
    return batch.select(*schemas.LIST_ROW_COLUMNS)


# ---------------------------------------------------------------------------
# Deletions and dashboard tables
# ---------------------------------------------------------------------------

def apply_delete_requests(spark: SparkSession, root: str) -> DataFrame:
    (reqs,) = inputs(spark, root, "delete_requests")
    t = stored(spark, root)
    out = run_dir(spark, "apply_delete_requests")
    outcomes, cust, orders, items = maintenance.apply_delete_requests(
        reqs, t["customers"], t["orders"], t["order_items"], now_col())
    for name, df in (("customers", cust), ("orders", orders), ("order_items", items)):
        write_snapshot(df, f"{out}/{name}")
    return materialize(spark, outcomes, f"{out}/outcomes")


def delete_customers(spark: SparkSession, root: str) -> DataFrame:
    (reqs,) = inputs(spark, root, "delete_requests")
    t = stored(spark, root)
    out = run_dir(spark, "delete_customers")
    cust, orders, unlinked = maintenance.delete_customers(reqs, t["customers"], t["orders"], now_col())
    write_snapshot(cust, f"{out}/customers")
    write_snapshot(orders, f"{out}/orders")
    return unlinked


def delete_orders(spark: SparkSession, root: str) -> DataFrame:
    (reqs,) = inputs(spark, root, "delete_requests")
    t = stored(spark, root)
    out = run_dir(spark, "delete_orders")
    orders, items, removed = maintenance.delete_orders(reqs, t["orders"], t["order_items"])
    write_snapshot(orders, f"{out}/orders")
    write_snapshot(items, f"{out}/order_items")
    return removed


def publish_dashboard_views(spark: SparkSession, root: str) -> DataFrame:
    """Write the four dashboard views, partitioned by platform, for the
    dashboard to read; returns one row per view with its path and row count."""
    t = stored(spark, root)
    out = run_dir(spark, "publish_dashboard_views")
    built = {
        "order_summary": views.order_summary(t["orders"], t["order_items"]),
        "weekly_order_trend": views.weekly_order_trend(t["orders"], AS_OF),
        "product_order_ratio": views.product_order_ratio(t["orders"], t["order_items"]),
        "order_list_view": views.order_list_view(t["orders"], t["customers"], t["order_items"]),
    }
    parts = []
    for name, df in built.items():
        path = f"{out}/{name}"
        df.write.mode("errorifexists").partitionBy("platform").parquet(path)
        parts.append(spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("view"), F.lit(path).alias("path"), F.col("count").alias("rows")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
