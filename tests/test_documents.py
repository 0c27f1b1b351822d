"""Parsing and normalising order documents, with hand-derived expectations."""

import copy
import datetime as dt
from decimal import Decimal

from orderlake.operators import normalize as N
from tests.helpers import FULL, payloads_df


def docs_of(spark, docs, **kw):
    return N.documents(payloads_df(spark, docs, **kw))


def test_full_document(spark):
    d = docs_of(spark, [FULL])
    (c,) = N.normalize_customers(d).collect()
    assert (c.id, c.name, c.email, c.phone, c.postal_code, c.address) == (
        "77", "山田 花", "hana@example.com", "000-0000", "100-0001", "東京都 1-1")
    (o,) = N.normalize_orders(d).collect()
    assert (o.id, o.order_number, o.status, o.payment_method) == ("A1B2", "A1B2", "対応済", "コンビニ決済")
    assert o.order_date == dt.datetime(2024, 3, 3, 0, 30)
    assert (o.total_amount, o.shipping_fee, o.tax) == (Decimal("3300"), Decimal("500"), Decimal("200"))
    items = sorted(N.normalize_items(d).collect(), key=lambda r: r.position)
    a, b = items
    assert (a.id, a.product_id, a.product_name, a.quantity, a.unit, a.price, a.subtotal, a.sku) == (
        "A1B2-1", "5", "トマト", Decimal("2.5"), "kg", Decimal("800"), Decimal("2000"), "")
    assert (b.id, b.product_id, b.product_name, b.quantity, b.unit, b.price, b.subtotal, b.sku) == (
        "A1B2-2", "9", "商品名不明", Decimal("1"), "個", Decimal("600"), Decimal("600"), "490")


def test_string_zero_quantity_is_truthy(spark):
    doc = {"id": "X", "order_date": "2024-01-01", "items": [{"amount": "0", "price": 100}]}
    (i,) = N.normalize_items(docs_of(spark, [doc])).collect()
    assert i.quantity == 0 and i.subtotal == 0


def test_bad_values_fail_the_whole_document(spark):
    null_buyer = copy.deepcopy(FULL)
    null_buyer["order_header"]["buyer"] = None
    comma = copy.deepcopy(FULL)
    comma["order_header"]["price_info"]["total"] = "1,200"
    bad_item = copy.deepcopy(FULL)
    bad_item["order_header"]["orders"][1] = 5
    d = docs_of(spark, [null_buyer, comma, bad_item])
    p = {r.capture_id: r for r in N.parse_orders(d).collect()}
    assert all(r.failed and r.error for r in p.values())
    assert N.normalize_customers(d).count() == 0
    assert N.normalize_orders(d).count() == 0
    assert N.normalize_items(d).count() == 0


def test_customer_and_items_outside_the_header_are_ignored(spark):
    # Only what stands in the header counts; this body is made up.
    header = {"id": 4711, "time_info": {"ordered": "2025-11-30"}, "price_info": {"total": "87.5"}}
    d = docs_of(spark, [{"order_header": header, "buyer": {"id": "outside"}, "orders": [{"name": "outside"}], "tax_amount": 9}])
    assert N.normalize_customers(d).isEmpty() and N.normalize_items(d).isEmpty()
    (o,) = N.normalize_orders(d).collect()
    assert (o.id, o.total_amount, o.tax, o.shipping_fee) == ("4711", Decimal("87.5"), 0, 0)
    assert (o.status, o.payment_method) == ("未処理", "")


def test_customer_key_falls_back_to_email(spark):
    with_email = {"id": "A", "buyer": {"email": "e@example.com", "last_name": "L", "first_name": None}}
    nothing = {"id": "B", "buyer": {"last_name": "L"}}
    rows = {r.capture_id: r for r in N.normalize_customers(docs_of(spark, [with_email, nothing])).collect()}
    assert list(rows) == [1]
    assert rows[1].id == "e@example.com" and rows[1].name == "L"


def test_empty_orders_array_wins_over_items(spark):
    doc = {"id": "A", "orders": [], "items": [{"name": "x"}]}
    assert N.normalize_items(docs_of(spark, [doc])).count() == 0


def test_unknown_status_and_json_null_payment(spark):
    doc = {"id": "A", "payment": None, "orders": [{"status": "shipping"}]}
    (o,) = N.normalize_orders(docs_of(spark, [doc])).collect()
    assert o.status == "shipping" and o.payment_method is None


def test_dates(spark):
    forms = ["2024-01-02T03:04:05Z", "2024/01/02 03:04", "2024-01-02", "1704164645", "", "2024-13-01"]
    docs = [{"id": f"D{i}", "order_date": f} for i, f in enumerate(forms)]
    got = {r.id: r.order_date for r in N.normalize_orders(docs_of(spark, docs)).collect()}
    assert got["D0"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got["D1"] == dt.datetime(2024, 1, 2, 3, 4)
    assert got["D2"] == dt.datetime(2024, 1, 2)
    assert got["D3"] is None and got["D4"] is None and got["D5"] is None


def test_strictness_and_falsy_bodies(spark):
    bodies = ['{"a":1} junk', "", "null", "{}", "[]", "<html>502</html>", '{"id": "A"}', '{"a": NaN}']
    d = {r.capture_id: r for r in docs_of(spark, bodies).collect()}
    assert [d[i].parses for i in range(1, 9)] == [False, False, True, True, True, False, True, False]
    assert [d[i].falsy for i in range(1, 9)] == [False, False, True, True, True, False, False, False]
