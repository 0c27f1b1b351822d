"""Whole jobs: keyed snapshots, idempotent re-runs, and written outputs."""

import datetime as dt
import os
from decimal import Decimal

from orderlake import schemas
from orderlake.plans import jobs
from orderlake.sources.tables import read_table, store_tables
from tests.compare import normalize
from tests.helpers import T0


def test_detail_ingest_is_idempotent_on_its_own_output(spark, data_root, scratch):
    root = f"{data_root}/odd"
    caps, pays = read_table(spark, root, "captures"), read_table(spark, root, "payloads")
    first = jobs.run_detail_ingest(spark, caps, pays, store_tables(spark, root), f"{scratch}/one")
    first = {n: t.read() for n, t in first.items()}
    for name, df in first.items():
        assert df.select("id").distinct().count() == df.count(), name
    again = jobs.run_detail_ingest(
        spark, caps, pays, first, f"{scratch}/two")
    for name, schema in (("customers", schemas.CUSTOMERS), ("orders", schemas.ORDERS), ("order_items", schemas.ORDER_ITEMS)):
        cols = [f.name for f in schema.fields if f.name != "updated_at"]
        assert normalize(again[name].read().select(*cols).collect()) == normalize(first[name].select(*cols).collect()), name
    for part in ("rejects", "report", "archive/payloads", "archive/html", "resolved", "decided"):
        assert os.path.isdir(f"{scratch}/one/{part}"), part


def folders(table):
    return table._live(None)[1]


def test_list_rows_leave_stored_orders_their_details(spark, scratch):
    """A made-up stored order is seen on a list page again, next to a new one."""
    was, now = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([("A1", "A1", "base", "c9", was, "対応済", Decimal(900), "PayPal", Decimal(300), Decimal(20), "u1", "j0", now, now)], schemas.ORDERS)
    customers = spark.createDataFrame([], schemas.CUSTOMERS)
    row = lambda at, key, name, total: ("u1", "base", key, name, total, "j1", None, None, T0 + dt.timedelta(days=at), 7 + at, 1)
    batch = spark.createDataFrame([row(0, "A1", "山田", "¥1,000"), row(0, "N1", "取得不可", "500円"), row(1, "N1", "山田", "600円"), row(1, "N2", "", "?")],
                                  "user_id string, platform string, order_id string, customer_name string, total string, job_id string, order_date string, "
                                  "status string, captured_at timestamp, capture_id long, row_pos int")
    saved = jobs.merge_list_rows(spark, batch, {"customers": customers, "orders": stored}, scratch)
    got = {r.id: r for r in saved["orders"].read().collect()}
    (buyer,) = saved["customers"].read().collect()
    old, new = got.pop("A1"), got.pop("N1")
    assert not got and buyer.name == "山田"
    assert (old.order_date, old.status, old.payment_method, old.shipping_fee, old.tax) == (was, "対応済", "PayPal", 300, 20)
    assert (old.total_amount, old.job_id, old.customer_id) == (1000, "j1", buyer.id)
    assert (new.order_date, new.status, new.payment_method, new.shipping_fee, new.tax, new.total_amount) == (T0, "未処理", None, 0, 0, 600)
    assert [r.id for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["N2"]


def test_landing_leaves_old_files_alone(spark, data_root, scratch):
    from orderlake.operators import listing

    root = f"{data_root}/odd"
    old = read_table(spark, root, "list_rows")
    landing = [f"{root}/list_rows.parquet"]
    assert listing.append_list_orders(old.limit(0), landing, f"{scratch}/none") == landing
    batch = old.limit(7)
    landed = listing.append_list_orders(batch, landing, f"{scratch}/new")
    assert landed == [*landing, f"{scratch}/new"] and spark.read.parquet(landed[-1]).count() == 7
    assert normalize(listing.read_landing(spark, landed).collect()) == normalize(old.unionByName(batch).collect())


def test_drift_between_rebuilt_and_stored_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    rebuilt = {n: t.read() for n, t in jobs.rebuilt_tables(spark, root).items()}
    stored = store_tables(spark, root)
    drift = lambda old: jobs.maintenance.table_drift({n: (old[n], rebuilt[n]) for n in rebuilt})
    assert drift(rebuilt).isEmpty()
    want = set()
    for name, new in rebuilt.items():
        columns = [c for c in new.columns if c not in ("id", "created_at", "updated_at")]
        olds = {}
        for r in stored[name].collect():
            olds.setdefault(r.id, []).append(r)
        fresh = {r.id: r for r in new.collect()}
        want |= {(name, i, "lost", None) for i in olds.keys() - fresh.keys()} | {(name, i, "added", None) for i in fresh.keys() - olds.keys()}
        for i in fresh.keys() & olds.keys():
            if changed := tuple(c for c in columns if all(o[c] != fresh[i][c] for o in olds[i])):
                want.add((name, i, "changed", changed))
    got = [(r.table_name, r.id, r.state, r.changed_columns and tuple(r.changed_columns)) for r in drift(stored).collect()]
    assert len(got) == len(set(got)) and set(got) == want and {s for _, _, s, _ in want} == {"added", "lost", "changed"}
