"""Identity components, delete requests and approximate counts against
brute-force versions on the real tables."""

from collections import defaultdict

import pytest

from orderlake.operators import approx, identity, maintenance, views
from orderlake.sources.tables import lit_ts, read_table, store_tables


def brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in rows:
        parent.setdefault(r.id, r.id)
        if r.email and r.email.strip():
            by_key["e:" + r.email.strip().lower()].append(r.id)
        digits = "".join(ch for ch in (r.phone or "") if ch in "0123456789")
        if len(digits) >= 6:
            by_key["p:" + digits].append(r.id)
    for ids in by_key.values():
        for x in ids[1:]:
            union(ids[0], x)
    comp = {x: find(x) for x in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {x: (c, size[c]) for x, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_components(spark, data_root, folder):
    cust = read_table(spark, f"{data_root}/{folder}", "store_customers")
    got = {r.customer_id: (r.component_id, r.size) for r in identity.customer_identity_links(cust).collect()}
    assert got == brute_components(cust.collect())


def brute_deletes(reqs, stored):
    """Apply requests one by one; stored: table -> list of (id, user_id)."""
    rows = {t: list(v) for t, v in stored.items()}
    out = {}
    for r in sorted(reqs, key=lambda r: (r.requested_at, r.request_id)):
        t = r.target_table.lower()
        present = [x for x in rows.get(t, []) if x[0] == r.target_id]
        ok = [x for x in present if x[1] is None or x[1] == r.viewer]
        if ok:
            for x in ok:
                rows[t].remove(x)
            out[r.request_id] = ("deleted", len(ok))
        else:
            out[r.request_id] = ("denied" if present else "not_found", 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delete_requests(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    t = store_tables(spark, root)
    reqs = read_table(spark, root, "delete_requests")
    outcomes, cust, orders, items = maintenance.apply_delete_requests(
        reqs, t["customers"], t["orders"], t["order_items"], lit_ts("2027-02-01T00:00:00Z"))
    stored = {"customers": [(r.id, r.user_id) for r in t["customers"].collect()],
              "orders": [(r.id, r.user_id) for r in t["orders"].collect()]}
    want = brute_deletes(reqs.collect(), stored)
    got = {r.request_id: (r.outcome, r.rows_deleted) for r in outcomes.collect()}
    assert got == want
    assert cust.count() + sum(n for o, n in got.values() if o == "deleted" and True) >= t["customers"].count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, data_root, folder):
    t = store_tables(spark, f"{data_root}/{folder}")
    exact = {(r.user_id, r.platform): r for r in views.order_summary(t["orders"], t["order_items"]).collect()}
    for r in approx.approx_distinct_customers(t["orders"]).collect():
        e = exact[(r.user_id, r.platform)]
        for est, true in ((r.orders_est, e.total_orders), (r.customers_est, e.total_customers)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)
    ratio = {(r.user_id, r.platform, r.product_name): r for r in views.product_order_ratio(t["orders"], t["order_items"]).collect()}
    top = approx.approx_top_products(t["orders"], t["order_items"], k=10).collect()
    for r in top:
        assert r.est_orders == ratio[(r.user_id, r.platform, r.product_name)].order_count


def test_long_chains_join_one_component(spark):
    # Made-up customers linked in a chain of 40 through alternating shared
    # emails and phones; the smallest id labels them all.
    import datetime as dt

    from orderlake import schemas
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(40):
        email = f"m{i // 2}@example.com" if i % 2 == 0 else f"m{(i - 1) // 2}@example.com"
        phone = f"000-1111-{(i + 1) // 2:04d}"
        rows.append((f"c{i:03d}", "n", email, phone, None, None, "base", None, t, t))
    rows.append(("z-alone", "n", "", "12", None, None, "base", None, t, t))
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    got = {r.customer_id: (r.component_id, r.size) for r in identity.customer_identity_links(df).collect()}
    assert got == brute_components(df.collect())
    assert got["c039"] == ("c000", 40) and got["z-alone"] == ("z-alone", 1)
