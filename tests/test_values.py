"""Whole results of queries against the same steps in plain Python."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from orderlake.plans import document_queries as D
from orderlake.plans import jobs
from orderlake.plans import page_queries as P
from orderlake.plans import store_queries as Q
from orderlake.sources.tables import read_table
from tests.compare import normalize


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/odd"


def reject_constant(name):
    raise ValueError(name)


def test_read_payloads_flags_bodies(spark, root):
    def flags(text):
        try:
            value = json.loads(text, parse_constant=reject_constant)
            return True, not value
        except (TypeError, ValueError):
            return False, False

    want = {r.capture_id: (r, *flags(r.payload)) for r in read_table(spark, root, "payloads").collect()}
    got = D.read_payloads(spark, root).collect()
    assert len(got) == len(want) and {r.parses for r in got} == {True, False}
    for r in got:
        row, parses, falsy = want[r.capture_id]
        assert tuple(r) == (*row, parses, falsy), r


def test_constraints(spark, root):
    cents = lambda x: x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    big = lambda x: x is not None and abs(cents(x)) >= 10**8

    def first(*checks):
        return next((name for bad, name in checks if bad), None)

    customers = {(r.capture_id, r.id): first((r.id is None, "null:id"), (r.name is None, "null:name")) for r in D.normalize_customers(spark, root).collect()}
    assert {(r.capture_id, r.id): r.reason for r in D.enforce_customer_constraints(spark, root).collect()} == customers

    orders = {(r.capture_id, r.id): first(
        (r.platform is None, "null:platform"), (r.order_date is None, "null:order_date"), (big(r.total_amount), "overflow:total_amount"),
        (big(r.shipping_fee), "overflow:shipping_fee"), (big(r.tax), "overflow:tax")) for r in D.normalize_orders(spark, root).collect()}
    assert {(r.capture_id, r.id): r.reason for r in D.enforce_order_constraints(spark, root).collect()} == orders and set(orders.values()) > {None}

    items = {(r.capture_id, r.id): first((r.product_name is None, "null:product_name"), *[(big(r[c]), f"overflow:{c}") for c in ("quantity", "price", "subtotal")])
             for r in D.normalize_items(spark, root).collect()}
    spoilt = {c for (c, _), reason in items.items() if reason}
    got = {(r.capture_id, r.id): (r.accepted, r.reason, r.doc_rejected) for r in D.enforce_item_constraints(spark, root).collect()}
    assert got == {k: (reason is None, reason, k[0] in spoilt) for k, reason in items.items()}


def test_archived_and_unresolved_pages(spark, root):
    resolved = {r.capture_id: r for r in P.resolve_payloads(spark, root).collect()}
    got = {r.capture_id: (r.platform, r.archived) for r in jobs.archive_captures(spark, root).collect()}
    assert got == {i: (r.platform, "payload" if r.payload is not None else "html") for i, r in resolved.items()}

    want = Counter()
    for r in {r.capture_id: r for r in read_table(spark, root, "captures").collect()}.values():
        low = r.url.lower()
        if resolved[r.capture_id].source is None and not ("/orders/" in r.url and "/order/" not in r.url):
            reason = "login" if "login" in low else "two_factor" if "two_factor" in low else "no_html" if not (r.html or "").strip() else "no_payload"
            want[r.platform, reason] += 1
    assert {(r.platform, r.reason): r.pages for r in P.unresolved_captures(spark, root).collect()} == want


def test_landing_table_after_an_append(spark, root):
    pages = {r.capture_id: r for r in read_table(spark, root, "captures").collect()}
    rows = [r for r in P.extract_order_rows(spark, root).collect() if "login" not in pages[r.capture_id].url.lower()]
    new = [(pages[r.capture_id].user_id, r.platform, r.order_id, r.customer, r.total, pages[r.capture_id].job_id, None, None, pages[r.capture_id].captured_at) for r in rows]
    assert new and normalize(jobs.append_list_orders(spark, root).collect()) == normalize([*read_table(spark, root, "list_rows").collect(), *new])


def test_published_views_can_be_read(spark, root):
    built = {"order_summary": Q.order_summary, "weekly_order_trend": Q.weekly_order_trend, "product_order_ratio": Q.product_order_ratio, "order_list_view": Q.order_list_view}
    published = {r.view: r for r in jobs.publish_dashboard_views(spark, root).collect()}
    assert published.keys() == built.keys()
    for name, query in built.items():
        want = query(spark, root)
        got = spark.read.parquet(published[name].path).select(*want.columns)
        assert normalize(got.collect()) == normalize(want.collect()) and published[name].rows == want.count()
