"""Builders of small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt
import json

from orderlake import schemas
from orderlake.operators.normalize import documents
from orderlake.session import run_dir
from orderlake.sources.tables import materialize

T0 = dt.datetime(2024, 3, 10, 0, 0, 0)


def payload_rows(docs, platform="base", user_id="u1", start_id=1, job_id="job-1"):
    """Payload rows from JSON-able documents (or raw strings), one capture each."""
    rows = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d, ensure_ascii=False)
        uid = user_id[i] if isinstance(user_id, list) else user_id
        rows.append((start_id + i, f"K{start_id + i}", text, platform, uid, job_id, T0 + dt.timedelta(minutes=i)))
    return rows


def payloads_df(spark, docs, **kw):
    return spark.createDataFrame(payload_rows(docs, **kw), schemas.PAYLOADS)


def empty(spark, name):
    return spark.createDataFrame([], schemas.INPUTS[name])


def empty_tables(spark):
    return {"customers": empty(spark, "store_customers"), "orders": empty(spark, "store_orders"),
            "order_items": empty(spark, "store_order_items")}


# A full order document (made up for the tests): CRM customer with buyer
# details, two lines of which the second has a zero amount.
FULL = {"status": 200, "order_header": {
    "unique_key": "A1B2", "payment": "cvs",
    "time_info": {"ordered": "2024-03-03T09:30:00+09:00"},
    "price_info": {"total": 3300, "shipping_fee": 500, "tax": 0}, "tax_amount": 200,
    "crm_customer": {"customer_id": 77, "name": "山田 花"},
    "buyer": {"mail_address": "hana@example.com", "tel": "000-0000",
              "address": {"zip_code": "100-0001", "prefecture": "東京都", "address_1": "", "address_2": "1-1"}},
    "orders": [
        {"item_id": 5, "name": "トマト", "amount": 2.5, "unit": "kg", "price": 800, "status": "dispatched"},
        {"id": "9", "amount": 0, "unit_price": "600", "barcode": "490", "status": "cancelled"}]}}


def parsed(payloads):
    """Parsed documents, written once as the jobs do."""
    spark = payloads.sparkSession
    return materialize(spark, documents(payloads), f"{run_dir(spark, 'parsed')}/rows")
