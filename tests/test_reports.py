"""Reports and per-document rules against brute-force versions over the
collected rows of the real tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from orderlake.operators import normalize as N
from orderlake.operators import pages, reports, tenancy
from orderlake.plans import document_queries as D
from orderlake.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def url_key_text(url):
    """The order key of one URL: letters and digits after the first /orders/order/."""
    import re
    m = re.search(r"(?i)/orders/order/([A-Za-z0-9]*)", url)
    return (m.group(1) or None) if m else None


def docs_rows(spark, root):
    return [r.asDict(recursive=True) for r in N.documents(read_table(spark, root, "payloads")).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_history_and_stale_items(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs = docs_rows(spark, root)
    by_order = defaultdict(list)
    for d in docs:
        if d["order"]:
            by_order[d["order"]["id"]].append(d)
    want, latest = set(), {}
    for oid, ds in by_order.items():
        ds.sort(key=lambda d: (d["captured_at"], d["capture_id"]))
        prev, seq = object(), 0
        for d in ds:
            if d["order"]["status"] != prev:
                seq += 1
                want.add((oid, seq, d["order"]["status"], d["captured_at"], d["capture_id"]))
            prev = d["order"]["status"]
        latest[oid] = len(ds[-1]["items"] or [])
    got = {tuple(r) for r in D.order_status_history(spark, root).collect()}
    assert got == want
    stale = Counter()
    for r in read_table(spark, root, "store_order_items").collect():
        tail = r.id.rsplit("-", 1)[-1]
        if r.order_id in latest and tail.isdigit() and int(tail) > latest[r.order_id]:
            stale[(r.id, r.order_id, int(tail), latest[r.order_id])] += 1
    assert Counter(tuple(r) for r in D.stale_item_rows(spark, root).collect()) == stale


@pytest.mark.parametrize("folder", FOLDERS)
def test_cross_tenant_conflicts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    writes = [d for d in docs_rows(spark, root) if d["customer"]]
    stored = read_table(spark, root, "store_customers").collect()
    tenants, stored_owner = defaultdict(set), defaultdict(set)
    for d in writes:
        if d["user_id"] is not None:
            tenants[d["customer"]["id"]].add(d["user_id"])
    for r in stored:
        if r.user_id is not None:
            tenants[r.id].add(r.user_id)
            stored_owner[r.id].add(r.user_id)
    want = {}
    for cid, ts in tenants.items():
        if len(ts) < 2:
            continue
        ws = sorted((d for d in writes if d["customer"]["id"] == cid), key=lambda d: (d["captured_at"], d["capture_id"]))
        owner = min(stored_owner[cid]) if stored_owner[cid] else next(d["user_id"] for d in ws if d["user_id"] is not None)
        want[cid] = (cid, len(ts), owner, sum(1 for d in ws if d["user_id"] != owner))
    got = {r.customer_id: tuple(r) for r in D.cross_tenant_customer_conflicts(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_authorize_changes_and_parse_errors(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs = docs_rows(spark, root)
    owners = defaultdict(list)
    for r in read_table(spark, root, "store_orders").collect():
        owners[r.id].append(r.user_id)
    want = set()
    for d in docs:
        if not d["order"]:
            continue
        oid, w = d["order"]["id"], d["user_id"]
        rows = owners.get(oid)
        if rows is None:
            want.add((d["capture_id"], oid, w, "insert", True))
        else:
            ok = all(u is None or (w is not None and u == w) for u in rows)
            want.add((d["capture_id"], oid, w, "update", ok))
    assert {tuple(r) for r in D.authorize_changes(spark, root).collect()} == want

    report = defaultdict(lambda: [0] * 6)
    for d in docs:
        c = report[d["platform"]]
        c[0] += 1
        c[1] += not d["parses"]
        c[2] += d["parses"] and d["falsy"]
        c[3] += d["parses"] and not d["falsy"] and d["failed"]
        c[4] += (not d["failed"]) and d["order"] is None
        c[5] += d["order"] is not None and d["order"]["order_date"] is None
    got = {r.platform: list(r)[1:] for r in D.parse_error_report(spark, root).collect()}
    assert got == {k: v for k, v in report.items()}
