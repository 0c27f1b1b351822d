"""Order documents to customer, order and item rows.

Each payload is parsed once into a Variant and every field is read by its
fallback chain in JVM expressions. A document whose values break the rules
(an object expected but something else found, an amount string that is not a
number) is marked failed and yields nothing; it never fails the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import jsonval as J
from orderlake.functions.text import WHITE_ENDS, parse_timestamp
from orderlake.sources.tables import once_per_capture

DECIMAL = "DECIMAL(24, 6)"
LARGEST = 10**18 - 1  # whole number that DECIMAL holds
UNKNOWN_PRODUCT = "商品名不明"
DEFAULT_UNIT = "個"
UNPROCESSED = "未処理"

# Order status codes (first line of the order) and their dashboard labels.
STATUS_LABELS = {
    "unpaid": "入金待ち",
    "pending": "未対応",
    "dealing": "対応中",
    "dispatched": "対応済",
    "cancelled": "キャンセル",
}
# Payment codes and their labels.
PAYMENT_LABELS = {
    "base_bt": "BASE銀行振込",
    "creditcard": "クレジットカード",
    "cvs": "コンビニ決済",
    "bnpl": "BNPL",
    "carrier": "キャリア決済",
    "paypal": "PayPal",
    "amazon_pay": "AmazonPay",
}

TAGS = ["capture_id", "platform", "user_id", "job_id", "captured_at"]


# A string amount must read as a plain decimal number (optionally signed, with
# an exponent, surrounded by white space); "1,200" does not.
_NUMBER_TEXT = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Texts that a falsy value has; a string may have them too, and is truthy then.
_DOUBTFUL = r"^(false|\[\]|\{\}|-?0*(\.0*)?([eE][-+]?[0-9]+)?)$"

# Objects in the header, and where its values stand.
_OBJECTS = {"c": "crm_customer", "b": "buyer", "addr": "buyer.address", "ti": "time_info", "pi": "price_info"}
_VALUES = {
    "c_customer_id": "crm_customer.customer_id", "c_id": "crm_customer.id", "c_name": "crm_customer.name",
    "c_mail_address": "crm_customer.mail_address", "c_email": "crm_customer.email", "c_tel": "crm_customer.tel", "c_phone": "crm_customer.phone",
    "b_id": "buyer.id", "b_buyer_id": "buyer.buyer_id", "b_last_name": "buyer.last_name", "b_first_name": "buyer.first_name",
    "b_mail_address": "buyer.mail_address", "b_email": "buyer.email", "b_tel": "buyer.tel", "b_phone": "buyer.phone",
    "a_zip_code": "buyer.address.zip_code", "a_postal_code": "buyer.address.postal_code", "a_prefecture": "buyer.address.prefecture",
    "a_address_1": "buyer.address.address_1", "a_address_2": "buyer.address.address_2",
    "ti_ordered": "time_info.ordered", "pi_total": "price_info.total", "pi_shipping_fee": "price_info.shipping_fee", "pi_tax": "price_info.tax",
    "h_unique_key": "unique_key", "h_order_id": "order_id", "h_id": "id", "h_order_date": "order_date", "h_payment": "payment",
    "h_total_amount": "total_amount", "h_shipping_fee": "shipping_fee", "h_tax_amount": "tax_amount", "st": "orders[0].status",
}
_ITEM_KEYS = ["amount", "quantity", "price", "unit_price", "subtotal", "price_total", "item_id", "id", "name",
              "unit", "variation_id", "item_identifier", "barcode"]


class _Values:
    """SQL of fallback chains over values read as text. ``text`` gives a value's
    text by name, and ``json`` its JSON text, which is only looked at in doubt."""

    def __init__(self, text, json):
        self.read, self.json = text, json

    def truthy(self, n: str) -> str:
        s = self.read(n)
        return f"({s} IS NOT NULL AND (NOT {s} RLIKE {J.quoted(_DOUBTFUL)} OR ({s} <> '' AND startswith({self.json(n)}, '\"'))))"

    def text(self, names, default: str | None = None) -> str:
        """The text of the first truthy value among ``names``."""
        some = [f"CASE WHEN {self.truthy(n)} THEN {self.read(n)} END" for n in names]
        return f"coalesce({', '.join(some + ([] if default is None else [J.quoted(default)]))})"

    def amount(self, names) -> str:
        """``value`` and ``bad`` of the first truthy value read as an exact decimal. A
        number too large for the type is the largest one, which no table takes."""
        yes = lambda n: f"{self.read(n)} = 'true' AND {self.json(n)} = 'true'"
        first = ", ".join(f"CASE WHEN {self.truthy(n)} THEN named_struct('s', {self.read(n)}, 'yes', {yes(n)}) END" for n in names)
        bare = f"regexp_replace(l.s, {J.quoted(WHITE_ENDS)}, '')"
        numeric = f"{bare} RLIKE {J.quoted(_NUMBER_TEXT)}"
        most = f"CAST(if(startswith({bare}, '-'), -{LARGEST}, {LARGEST}) AS {DECIMAL})"
        value = f"CASE WHEN l.yes THEN 1 WHEN {numeric} THEN coalesce(try_cast({bare} AS {DECIMAL}), {most}) END"
        # Read inside a function of one element, so that the plan holds the chain once.
        return (f"transform(array(coalesce({first})), l -> named_struct('value', CAST({value} AS {DECIMAL}), "
                f"'bad', l.s IS NOT NULL AND NOT l.yes AND NOT {numeric}))[0]")


def _item_texts(x: str) -> str:
    texts = ", ".join(f"{J.get(x, k, 'string')} AS `{k}`" for k in _ITEM_KEYS)
    return f"struct({x} AS all, {J.is_object(x)} AS obj, {texts})"


def _item(e: str, from_orders: str) -> str:
    """SQL of an item from its texts; amounts are read first, as others need them."""
    L = _Values(lambda k: f"{e}.`{k}`", lambda k: f"to_json({J.get(e + '.all', k)})")
    codes = ["variation_id", "item_identifier"]
    read = (f"struct({L.amount(['amount', 'quantity'])} AS q, {L.amount(['price', 'unit_price'])} AS p, {L.amount(['subtotal', 'price_total'])} AS s, "
            f"{L.text(['item_id', 'id'], '')} AS product_id, {L.text(['name'], UNKNOWN_PRODUCT)} AS product_name, {L.text(['unit'], DEFAULT_UNIT)} AS unit, "
            f"if({from_orders}, {L.text([*codes, 'barcode'], '')}, {L.text(codes, '')}) AS sku, {e}.obj AS obj)")
    number = lambda value, default: f"CAST(coalesce({value}, {default}) AS {DECIMAL})"
    qty, price = number("i.q.value", "1"), number("i.p.value", "0")
    product = f"coalesce(try_cast(try_multiply({price}, {qty}) AS {DECIMAL}), {LARGEST})"
    return (f"transform(array({read}), i -> struct(i.product_id AS product_id, i.product_name AS product_name, {qty} AS quantity, i.unit AS unit, {price} AS price, "
            f"{number('i.s.value', product)} AS subtotal, i.sku AS sku, NOT i.obj OR coalesce(i.q.bad, false) OR coalesce(i.p.bad, false) OR coalesce(i.s.bad, false) AS bad))[0]")


def documents(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse each payload and build its customer, order and items.

    Returns the payload tags plus ``parses`` and ``falsy`` (strict JSON and
    falsy body), ``wrapped``, ``failed``, ``error``, and ``customer``,
    ``order`` (structs, NULL when the document gives none) and ``items``
    (array of structs). Each payload is parsed once, and each value read once
    by its path as text. The payload is dropped before the per-capture
    de-duplication, so only the thin parsed columns are shuffled.
    """
    tags = [*TAGS, "order_key"]
    df = payloads.select(*tags, J.parse(F.col("payload")).alias("_root"), J.is_falsy(F.col("payload")).alias("_falsy"))
    header = J.get("_root", "order_header")
    df = df.selectExpr(
        *tags, "_root IS NOT NULL AS parses", f"{header} IS NOT NULL AS wrapped", "_root IS NOT NULL AND _falsy AS falsy",
        f"{J.is_object('_root')} AS _root_obj", f"coalesce({header}, _root) AS _h")
    df = df.selectExpr(
        *tags, "parses", "wrapped", "falsy", "_root_obj", "_h", f"{J.is_object('_h')} AS _h_obj",
        *[f"{J.get('_h', path)} IS NOT NULL AS {n}" for n, path in _OBJECTS.items()],
        *[f"{J.is_object('_h', path)} AS {n}__obj" for n, path in _OBJECTS.items()],
        *[f"{J.get('_h', path, 'string')} AS {n}__s" for n, path in _VALUES.items()],
        f"{J.get('_h', 'orders', 'array<variant>')} AS _orders", f"{J.get('_h', 'items', 'array<variant>')} AS _items")
    df = df.selectExpr("*", f"transform(coalesce(_orders, _items), x -> {_item_texts('x')}) AS _texts")
    L = _Values(lambda n: f"{n}__s", lambda n: f"to_json({J.get('_h', _VALUES[n])})")

    # --- customer -------------------------------------------------------
    place = (f"{L.text(['a_zip_code', 'a_postal_code'], '')} AS postal_code, concat_ws(' ', "
             + ", ".join(f"CASE WHEN {L.truthy(n)} THEN {L.read(n)} END" for n in ("a_prefecture", "a_address_1", "a_address_2")) + ") AS address")
    crm = (f"struct({L.text(['c_customer_id', 'c_id'], '')} AS id, {L.text(['c_name'], '')} AS name, "
           f"{L.text(['c_mail_address', 'c_email', 'b_mail_address'], '')} AS email, {L.text(['c_tel', 'c_phone', 'b_tel'], '')} AS phone, {place})")
    name = f"regexp_replace(concat(coalesce({L.read('b_last_name')}, ''), ' ', coalesce({L.read('b_first_name')}, '')), {J.quoted(WHITE_ENDS)}, '')"
    buyer = (f"struct({L.text(['b_id', 'b_buyer_id'], '')} AS id, {name} AS name, "
             f"{L.text(['b_mail_address', 'b_email'], '')} AS email, {L.text(['b_tel', 'b_phone'], '')} AS phone, {place})")

    # --- order ------------------------------------------------------------
    status = f"CASE WHEN size(_orders) > 0 AND {L.truthy('st')} THEN {J.translate(L.read('st'), STATUS_LABELS)} ELSE {J.quoted(UNPROCESSED)} END"
    # Absent is empty text, and JSON null is NULL.
    payment = f"CASE WHEN {L.read('h_payment')} IS NOT NULL THEN {J.translate(L.read('h_payment'), PAYMENT_LABELS)} WHEN {J.get('_h', 'payment')} IS NULL THEN '' END"
    wrong = lambda n: f"{n} AND NOT {n}__obj"
    df = df.selectExpr(
        *tags, "parses", "wrapped", "falsy", "_root_obj", "_h_obj",
        f"CASE WHEN c THEN {crm} WHEN b THEN {buyer} END AS customer",
        f"{L.text(['h_unique_key', 'h_order_id', 'h_id'])} AS _id", f"{L.text(['ti_ordered', 'h_order_date'])} AS _date",
        f"{status} AS _status", f"{payment} AS _payment",
        f"{L.amount(['pi_total', 'h_total_amount'])} AS _total", f"{L.amount(['pi_shipping_fee', 'h_shipping_fee'])} AS _fee",
        f"{L.amount(['pi_tax', 'h_tax_amount'])} AS _tax",
        f"transform(_texts, e -> {_item('e', '_orders IS NOT NULL')}) AS items",
        f"{wrong('c')} AS _c_bad", f"{wrong('b')} AS _b_bad", f"b AND {wrong('addr')} AS _addr_bad", f"{wrong('ti')} AS _ti_bad", f"{wrong('pi')} AS _pi_bad")
    checks = {
        "NOT parses": "payload is not JSON", "NOT _root_obj": "document is not an object", "NOT _h_obj": "order_header is not an object",
        "_c_bad": "crm_customer is not an object", "_b_bad": "buyer is not an object", "_addr_bad": "buyer.address is not an object",
        "_ti_bad": "time_info is not an object", "_pi_bad": "price_info is not an object",
        "_total.bad": "total is not a number", "_fee.bad": "shipping_fee is not a number", "_tax.bad": "tax is not a number",
        "exists(items, i -> i.bad)": "an item is not an object or has a bad amount"}
    error = " ".join(f"WHEN {check} THEN '{text}'" for check, text in checks.items())
    df = df.withColumns({"error": F.expr(f"CASE {error} END"), "_date": parse_timestamp(F.col("_date"))})
    amounts = ", ".join(f"coalesce(_{n}.value, CAST(0 AS {DECIMAL})) AS {to}" for n, to in (("total", "total_amount"), ("fee", "shipping_fee"), ("tax", "tax")))
    order = f"struct(_id AS id, _id AS order_number, _date AS order_date, _status AS status, _payment AS payment_method, {amounts})"
    key = "if(customer.id <> '', customer.id, customer.email)"
    fields = ", ".join(f"customer.{c} AS {c}" for c in ("name", "email", "phone", "postal_code", "address"))
    out = df.selectExpr(
        *tags, "parses", "falsy", "wrapped", "error IS NOT NULL AS failed", "error",
        f"CASE WHEN error IS NULL AND {key} <> '' THEN struct({key} AS id, {fields}) END AS customer",
        f"CASE WHEN error IS NULL AND _id <> '' THEN {order} END AS order", "CASE WHEN error IS NULL THEN items END AS items")
    return once_per_capture(out) if dedupe else out


def parse_orders(docs: DataFrame) -> DataFrame:
    """Envelope and failure flags per document."""
    return docs.select("capture_id", "wrapped", "failed", "error")


def normalize_customers(docs: DataFrame) -> DataFrame:
    """One customer per document that names one, keyed by id else email."""
    return docs.filter(F.col("customer").isNotNull()).select(
        "capture_id", "customer.id", "customer.name", "customer.email", "customer.phone",
        "customer.postal_code", "customer.address", "platform", "user_id")


def normalize_orders(docs: DataFrame) -> DataFrame:
    """One order per document with an order id."""
    return docs.filter(F.col("order").isNotNull()).select(
        "capture_id", "order.id", "order.order_number", "order.order_date", "order.status",
        "order.payment_method", "order.total_amount", "order.shipping_fee", "order.tax",
        "platform", "user_id", "job_id")


def normalize_items(docs: DataFrame) -> DataFrame:
    """One row per element of the item array of each document with an order."""
    d = docs.filter(F.col("order").isNotNull()).select(
        "capture_id", F.col("order.id").alias("order_id"),
        F.posexplode(F.coalesce(F.col("items"), F.array())).alias("_pos", "_it"))
    position = (F.col("_pos") + 1).cast("int")
    return d.select(
        "capture_id",
        F.concat(F.col("order_id"), F.lit("-"), position.cast("string")).alias("id"),
        "order_id",
        position.alias("position"),
        "_it.product_id", "_it.product_name", "_it.quantity", "_it.unit", "_it.price",
        "_it.subtotal", "_it.sku",
    )
