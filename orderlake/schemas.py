"""Fixed schemas of the raw inputs and the stored tables.

Inputs are always read with these schemas, never inferred, so a malformed
file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

S, L, TS, B, I = T.StringType(), T.LongType(), T.TimestampType(), T.BooleanType(), T.IntegerType()
MONEY = T.DecimalType(10, 2)
WIDE = T.DecimalType(24, 6)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAPTURES = _schema(
    ("capture_id", L), ("target_url", S), ("url", S), ("html", S),
    ("platform", S), ("user_id", S), ("job_id", S), ("captured_at", TS))

PAYLOADS = _schema(
    ("capture_id", L), ("order_key", S), ("payload", S),
    ("platform", S), ("user_id", S), ("job_id", S), ("captured_at", TS))

LIST_ROWS = _schema(
    ("user_id", S), ("platform", S), ("order_id", S), ("customer_name", S), ("total", S),
    ("job_id", S), ("order_date", S), ("status", S), ("captured_at", TS))

CUSTOMERS = _schema(
    ("id", S), ("name", S), ("email", S), ("phone", S), ("postal_code", S), ("address", S),
    ("platform", S), ("user_id", S), ("created_at", TS), ("updated_at", TS))

ORDERS = _schema(
    ("id", S), ("order_number", S), ("platform", S), ("customer_id", S), ("order_date", TS),
    ("status", S), ("total_amount", MONEY), ("payment_method", S), ("shipping_fee", MONEY),
    ("tax", MONEY), ("user_id", S), ("job_id", S), ("created_at", TS), ("updated_at", TS))

ORDER_ITEMS = _schema(
    ("id", S), ("order_id", S), ("product_id", S), ("product_name", S), ("quantity", MONEY),
    ("unit", S), ("price", MONEY), ("subtotal", MONEY), ("sku", S),
    ("created_at", TS), ("updated_at", TS))

DELETE_REQUESTS = _schema(
    ("request_id", L), ("target_table", S), ("target_id", S), ("viewer", S), ("requested_at", TS))

RUN_REQUESTS = _schema(
    ("job_id", S), ("route", S), ("platform", S), ("user_id", S), ("target_url", S),
    ("requested_at", TS))

LIST_PROFILES = _schema(
    ("platform", S), ("field", S), ("priority", I), ("selector", S), ("id_attribute", S))

REJECTS = _schema(("capture_id", L), ("table_name", S), ("id", S), ("reason", S))

# Table name in the input folder -> schema.
INPUTS = {
    "captures": CAPTURES,
    "payloads": PAYLOADS,
    "list_rows": LIST_ROWS,
    "store_customers": CUSTOMERS,
    "store_orders": ORDERS,
    "store_order_items": ORDER_ITEMS,
    "delete_requests": DELETE_REQUESTS,
    "run_requests": RUN_REQUESTS,
    "list_profiles": LIST_PROFILES,
}

CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
ORDER_COLUMNS = [f.name for f in ORDERS.fields]
ITEM_COLUMNS = [f.name for f in ORDER_ITEMS.fields]
LIST_ROW_COLUMNS = [f.name for f in LIST_ROWS.fields]
