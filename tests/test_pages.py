"""Page extraction on small made-up pages, with hand-derived expectations."""

import datetime as dt
import json

from orderlake import schemas
from orderlake.operators import pages

PROFILES = {
    "base": {"rows": [(".order-list-row", None), (".order-row", None)],
             "order_id": [(".order-id", None), ("td:first-child", None)],
             "customer": [(".order-customer", None), ("td:nth-child(2)", None)],
             "total": [(".order-total", None), ("td:last-child", None)]},
    "shopify": {"rows": [(".order-row", None), ("tr[data-order-id]", None)],
                "order_id": [("[data-order-id]", "data-order-id"), (".order-id", "data-order-id")],
                "customer": [(".customer-name", None)], "total": [(".order-total", None)]},
}


def _rows(spark, html, platform="base", url="https://shop.example/orders/", at=100):
    cap = spark.createDataFrame(
        [(1, url, url, html, platform, "u1", "j1", dt.datetime.fromtimestamp(at, dt.timezone.utc).replace(tzinfo=None))],
        schemas.CAPTURES)
    return sorted(pages.extract_order_rows(cap, PROFILES, max_orders=10).collect(), key=lambda r: r.row_pos)


def test_unclosed_cells_and_first_ten_rows(spark):
    html = "<table>" + '<tr class="order-row"><td>7<td>Ito<td>¥900' * 12 + "</table>"
    rows = _rows(spark, html)
    assert len(rows) == 10
    assert {(r.order_id, r.customer, r.total) for r in rows} == {("7", "Ito", "¥900")}


def test_invented_id_and_unavailable_fields(spark):
    # The row's own attribute is never read: lookups search descendants.
    html = '<table><tr data-order-id="7"><td>x</td></tr></table>'
    (r,) = _rows(spark, html, platform="shopify", at=100)
    assert (r.order_id, r.customer, r.total) == ("SHOPIFY-1-100", "取得不可", "取得不可")


def test_attribute_id_and_empty_matches(spark):
    html = ('<div class="order-row"><span data-order-id="A9"></span>'
            '<span class="customer-name">  </span><b class="order-total">&yen;1,000</b></div>')
    (r,) = _rows(spark, html, platform="shopify")
    assert (r.order_id, r.customer, r.total) == ("A9", "", "¥1,000")


def test_url_keys_and_links(spark):
    rows = [(1, "https://a/orders/order/Ab12?x", "https://a/login", None, "base", None, None, dt.datetime(2024, 1, 1)),
            (2, None, "https://a/ORDERS/ORDER/zz9", None, "base", None, None, dt.datetime(2024, 1, 1)),
            (3, "https://a/orders/order/", "https://a/orders/order/-x", None, "base", None, None, dt.datetime(2024, 1, 1)),
            (4, "https://a/orders/", "https://a/orders/",
             '<a href="/x">n</a><a href="/orders/order/K1?a=1&amp;b=2">1</a><a href="/orders/order/K2">2</a>',
             "base", None, None, dt.datetime(2024, 1, 1))]
    cap = spark.createDataFrame(rows, schemas.CAPTURES)
    keys = {r.capture_id: r.order_key for r in pages.order_keys_from_urls(cap).collect()}
    assert keys == {1: "Ab12", 2: "zz9", 3: None, 4: None}
    links = pages.order_links(cap, first_only=False).collect()
    assert [(r.link_pos, r.href, r.order_key) for r in links] == [
        (1, "/orders/order/K1?a=1&b=2", "K1"), (2, "/orders/order/K2", "K2")]
    flags = {r.capture_id: r for r in pages.classify_pages(cap).collect()}
    assert flags[1].is_login and flags[4].is_order_list and not flags[2].is_order_list
