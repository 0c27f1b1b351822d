"""Named queries over the stored tables: dashboard views, visibility, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators import fulfilment, maintenance, tenancy, views
from orderlake.plans.common import AS_OF, busiest_tenant, now_col, stored
from orderlake.session import run_dir
from orderlake.sources.tables import as_stored, materialize, write_snapshot

#: Viewer of the per-seller queries unless one is given; None sees shared rows only.
BUSIEST = "busiest seller"


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return views.order_summary(t["orders"], t["order_items"])


def order_summary_deduped(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return views.order_summary(t["orders"], t["order_items"], dedupe_sales=True)


def weekly_order_trend(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return views.weekly_order_trend(t["orders"], AS_OF)


def product_order_ratio(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return views.product_order_ratio(t["orders"], t["order_items"])


def order_list_view(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return views.order_list_view(t["orders"], t["customers"], t["order_items"])


def visible_orders(spark: SparkSession, root: str, viewer: str | None = BUSIEST) -> DataFrame:
    t = stored(spark, root)
    viewer = busiest_tenant(t["orders"]) if viewer is BUSIEST else viewer
    return tenancy.visible_rows(t["orders"], viewer)


def visible_customers(spark: SparkSession, root: str, viewer: str | None = BUSIEST) -> DataFrame:
    t = stored(spark, root)
    viewer = busiest_tenant(t["orders"]) if viewer is BUSIEST else viewer
    return tenancy.visible_rows(t["customers"], viewer)


def visible_items(spark: SparkSession, root: str, viewer: str | None = BUSIEST) -> DataFrame:
    t = stored(spark, root)
    viewer = busiest_tenant(t["orders"]) if viewer is BUSIEST else viewer
    return tenancy.visible_items(t["order_items"], t["orders"], viewer)


def tenant_order_summary(spark: SparkSession, root: str, viewer: str | None = BUSIEST) -> DataFrame:
    t = stored(spark, root)
    viewer = busiest_tenant(t["orders"]) if viewer is BUSIEST else viewer
    o = tenancy.visible_rows(t["orders"], viewer)
    return views.order_summary(o, tenancy.visible_items(t["order_items"], t["orders"], viewer))


def tenant_weekly_trend(spark: SparkSession, root: str, viewer: str | None = BUSIEST) -> DataFrame:
    t = stored(spark, root)
    viewer = busiest_tenant(t["orders"]) if viewer is BUSIEST else viewer
    return views.weekly_order_trend(tenancy.visible_rows(t["orders"], viewer), AS_OF)


def tenant_product_order_ratio(spark: SparkSession, root: str, viewer: str | None = BUSIEST) -> DataFrame:
    t = stored(spark, root)
    viewer = busiest_tenant(t["orders"]) if viewer is BUSIEST else viewer
    o = tenancy.visible_rows(t["orders"], viewer)
    return views.product_order_ratio(o, tenancy.visible_items(t["order_items"], t["orders"], viewer))


def tenant_order_list(spark: SparkSession, root: str, viewer: str | None = BUSIEST) -> DataFrame:
    t = stored(spark, root)
    viewer = busiest_tenant(t["orders"]) if viewer is BUSIEST else viewer
    return views.order_list_view(
        tenancy.visible_rows(t["orders"], viewer),
        tenancy.visible_rows(t["customers"], viewer),
        tenancy.visible_items(t["order_items"], t["orders"], viewer),
    )


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.operators.maintenance import check_keys as audit
    t = stored(spark, root)
    return audit(t["customers"], t["orders"], t["order_items"])


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.operators import approx
    return approx.approx_distinct_customers(stored(spark, root)["orders"])


def approx_product_order_counts(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.operators import approx
    t = stored(spark, root)
    return approx.approx_product_order_counts(t["orders"], t["order_items"])


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.operators import approx
    t = stored(spark, root)
    return approx.approx_top_products(t["orders"], t["order_items"], k=10)


def customer_identity_links(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.operators.identity import customer_identity_links as links
    return links(stored(spark, root)["customers"])


def weekly_order_forecast(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.operators.forecast import weekly_order_forecast as forecast
    return forecast(stored(spark, root)["orders"], AS_OF)


def packing_list(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return fulfilment.packing_list(t["orders"], t["order_items"])


def buyer_overview(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return fulfilment.buyer_overview(t["orders"], t["customers"])


def check_table_columns(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.check_table_columns({
        "customers": (as_stored(spark, root, "store_customers"), schemas.CUSTOMER_COLUMNS, ("id", "name")),
        "orders": (as_stored(spark, root, "store_orders"), schemas.ORDER_COLUMNS, ("id", "platform", "order_date", "total_amount")),
        "order_items": (as_stored(spark, root, "store_order_items"), schemas.ITEM_COLUMNS,
                        ("id", "order_id", "product_name", "quantity", "price", "subtotal")),
    })


def repair_stored_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The log of repairs; writes the repaired tables under ``out``, by default a
    new run folder."""
    t, out = stored(spark, root), out or run_dir(spark, "repair_stored_tables")
    log, tables = maintenance.repair_stored_tables(t["customers"], t["orders"], t["order_items"], now_col())
    for name, df in tables.items():
        write_snapshot(df, f"{out}/store_{name}.parquet")
    return materialize(spark, log, f"{out}/log")
