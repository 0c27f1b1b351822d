"""Repairs, column checks, item policies, list-row repeats, buyers, forecast
and odd page JSON, on small made-up inputs and stored tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from orderlake.operators import forecast, listing, tenancy
from orderlake.plans import document_queries, jobs, store_queries
from orderlake.sources.tables import read_table, store_tables


def test_repairs_leave_nothing_to_repair(spark, data_root, scratch):
    root = f"{data_root}/odd"
    assert store_queries.repair_stored_tables(spark, root, f"{scratch}/one").count() > 0
    found = store_queries.check_keys(spark, f"{scratch}/one")
    assert found.count() == 0 or all(not v for r in found.collect() for v in r if isinstance(v, int))
    assert store_queries.repair_stored_tables(spark, f"{scratch}/one", f"{scratch}/two").count() == 0


def test_columns_are_checked(spark, data_root, scratch):
    for name in ("store_customers", "store_orders", "store_order_items"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (df.drop("platform") if name == "store_orders" else df).write.parquet(f"{scratch}/{name}.parquet")
    rows = {(r.table_name, r.column_name): r for r in store_queries.check_table_columns(spark, scratch).collect()}
    assert len(rows) == 35 and [k for k, r in rows.items() if not r.present] == [("orders", "platform")]
    assert rows["orders", "platform"].null_rows is None and rows["customers", "name"].null_rows == 0
    with pytest.raises(ValueError, match="store_orders lacks the column platform"):
        store_queries.order_summary(spark, scratch)


def test_item_changes_follow_their_orders(spark):
    orders = spark.createDataFrame([("o1", "a"), ("o2", None), ("o3", "b"), ("o3", "a")], "id string, user_id string")
    items = spark.createDataFrame([("o1-1", "o1"), ("x-1", "o1"), ("x-1", "o3"), ("y-1", None)], "id string, order_id string")
    changes = [(1, "o1-1", "o1", "a"), (2, "o1-1", "o1", "b"), (3, "o2-1", "o2", None), (4, "o1-2", "o1", None), (5, "x-1", "o2", "a"),
               (6, "x-1", "o2", "b"), (7, "n-1", "none", "a"), (8, "y-1", "o1", "a"), (9, "n-2", None, "a")]
    got = tenancy.authorize_item_changes(
        spark.createDataFrame(changes, "capture_id bigint, id string, order_id string, user_id string"), orders, items).collect()
    assert {r.capture_id: (r.action, r.allowed) for r in got} == {
        1: ("update", True), 2: ("update", False), 3: ("insert", True), 4: ("insert", False), 5: ("update", True),
        6: ("update", False), 7: ("insert", False), 8: ("update", False), 9: ("insert", False)}


def test_repeated_list_rows(spark):
    rows = [("u", "base", "1", "¥3,300"), ("u", "base", "1", "3,300円"), ("u", "base", "1", "3301"), ("u", "base", "2", "取得不可"),
            ("u", "base", "2", "取得不可"), ("u", "base", "2", ""), (None, "base", "1", "5")]
    df = spark.createDataFrame(rows, "user_id string, platform string, order_id string, total string")
    assert {tuple(r) for r in listing.list_rows_dedup_report(df).collect()} == {("u", "base", 6, 2, 2), (None, "base", 1, 0, 0)}
    twice = {tuple(r) for r in listing.list_rows_dedup_report(df.unionByName(df)).collect()}
    assert twice == {("u", "base", 12, 8, 2), (None, "base", 2, 1, 1)}


def test_buyers_hold_all_sales_of_known_customers(spark, data_root):
    t = {n: read_table(spark, f"{data_root}/odd", f"store_{n}") for n in ("orders", "customers")}
    known = t["orders"].join(t["customers"].select(F.col("id").alias("customer_id")).distinct(), "customer_id")
    sales = store_queries.buyer_overview(spark, f"{data_root}/odd").agg(F.sum("sales")).first()[0]
    assert sales == known.agg(F.sum("total_amount")).first()[0]


def test_steady_sellers_are_forecast_as_they_sell(spark):
    end = dt.datetime(2026, 7, 1)
    rows = [(who, "base", end - dt.timedelta(days=d, hours=-3)) for who, weeks in (("new", 3), ("old", 30)) for d in range(1, 7 * weeks + 1) for _ in range(5)]
    got = forecast.weekly_order_forecast(spark.createDataFrame(rows, "user_id string, platform string, order_date timestamp"), "2026-07-01").collect()
    assert len(got) == 14 and {r.forecast_orders for r in got} == {5.0}
    assert {(r.user_id, r.weeks_of_history) for r in got} == {("new", 3), ("old", 30)}
    assert {r.day_of_week: r.day_name for r in got}[3] == forecast.DAY_NAMES[3]


def test_null_viewer_sees_shared_rows_only(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = store_queries.visible_orders(spark, root, viewer=None).collect()
    shared = read_table(spark, root, "store_orders").filter("user_id IS NULL").count()
    assert len(rows) == shared > 0 and {r.user_id for r in rows} == {None}


def test_load_writes_its_tables(spark, data_root, scratch):
    document_queries.load_orders(spark, f"{data_root}/sf0.001", f"{scratch}/load")
    written = jobs.open_tables(spark, f"{scratch}/load")
    for name, stored in store_tables(spark, f"{data_root}/sf0.001").items():
        table = written[name].read()
        assert table.schema == jobs.TABLE_SCHEMAS[name] and table.count() >= stored.select("id").distinct().count()
    assert spark.read.parquet(f"{scratch}/load/rejects").columns == ["capture_id", "table_name", "id", "reason"]
