"""Order-list rows: landing, conforming to the orders schema, reconciling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions.text import display_amount, strip_spaces
from orderlake.sources.tables import write_snapshot

UNAVAILABLE = "取得不可"  # what a list page shows when a value is missing
_LIST_DATE = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def landed_rows(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Extracted list rows tagged with their capture, in landing-table form.

    ``rows`` come from ``extract_order_rows``; ``pages`` give each capture's
    ``user_id, job_id, captured_at``. List pages carry no date or status.
    """
    meta = pages.select("capture_id", "user_id", "job_id", "captured_at").dropDuplicates(["capture_id"])
    j = rows.join(meta, "capture_id")
    return j.select(
        "user_id", "platform", "order_id", F.col("customer").alias("customer_name"), "total", "job_id",
        F.lit(None).cast("string").alias("order_date"), F.lit(None).cast("string").alias("status"),
        "captured_at", "capture_id", "row_pos")


def append_list_orders(batch: DataFrame, landing: list[str], folder: str) -> list[str]:
    """Append ``batch`` to the landing table, without key or de-duplication.

    The table is a list of folders, ``landing``. The batch becomes a new one,
    ``folder``, and existing files stay as they are. Returns the table's folders;
    an empty batch writes nothing."""
    out = batch.select(*schemas.LIST_ROW_COLUMNS)
    if out.isEmpty():
        return landing
    write_snapshot(out, folder)
    return [*landing, folder]


def read_landing(spark: SparkSession, landing: list[str]) -> DataFrame:
    """Every landed row, repeats included."""
    return spark.read.schema(schemas.LIST_ROWS).parquet(*landing)


def conform_list_orders(rows: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """Landed rows in the stored orders' shape.

    ``total`` text loses currency marks, full-width digits fold to ASCII, and
    the rest must be a number fitting DECIMAL(10,2); otherwise the row is
    rejected (``reason`` = 'bad total' when ``keep_rejects``). ``order_date``
    is the row's date when it has a plain date form, else ``captured_at``.
    The customer id is a SHA-256 of tenant, platform and trimmed name; an
    empty or unavailable name gives none.
    """
    name = strip_spaces(F.col("customer_name"))
    date_text = F.col("order_date")
    order_date = F.coalesce(
        F.when(date_text.rlike(_LIST_DATE), F.translate(date_text, "/", "-").try_cast(T.TimestampType())),
        F.col("captured_at"))
    cust = F.when(
        ~name.isin("", UNAVAILABLE) & name.isNotNull(),
        F.sha2(F.concat_ws("|", F.coalesce(F.col("user_id"), F.lit("")), F.col("platform"), name), 256))
    total = display_amount(F.col("total"))
    extra = [c for c in ("capture_id", "row_pos") if c in rows.columns]
    out = rows.select(
        F.col("order_id").alias("id"), F.col("order_id").alias("order_number"), "platform", "user_id",
        "job_id", cust.alias("customer_id"), name.alias("customer_name"), order_date.alias("order_date"),
        "status", total.alias("total_amount"), "captured_at", *extra,
        F.when(total.isNull(), F.lit("bad total")).alias("reason"), F.col("total").alias("_total_text"))
    return out if keep_rejects else out.filter(F.col("reason").isNull())


CONFORMED = ["id", "order_number", "platform", "user_id", "job_id", "customer_id", "customer_name",
             "order_date", "status", "total_amount"]


def list_detail_reconciliation(conformed: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest list view of each order id against the stored orders:
    'missing', 'match' (some stored row has the same total) or
    'total_mismatch'."""
    # Latest capture wins, then the larger total; remaining ties (rows of
    # different sellers captured at the same instant) go to the larger
    # seller id, then platform, so the choice is repeatable.
    latest = conformed.groupBy(F.col("id").alias("order_id")).agg(
        F.max_by(F.struct("platform", "user_id", "total_amount"),
                 F.struct("captured_at", "total_amount", F.coalesce("user_id", F.lit("")), "platform")).alias("l"))
    stored = orders.select(F.col("id").alias("_sid"), F.col("total_amount").alias("_st"))
    j = latest.join(stored, latest["order_id"] == stored["_sid"], "left")
    g = j.groupBy("order_id", "l").agg(
        F.count("_sid").alias("_n"),
        F.max("_st").alias("stored_total"),
        F.max((F.col("_st") == F.col("l.total_amount")).cast("int")).alias("_match"),
    )
    state = F.when(F.col("_n") == 0, F.lit("missing")).when(F.col("_match") == 1, F.lit("match")).otherwise(
        F.lit("total_mismatch"))
    return g.select("order_id", F.col("l.platform").alias("platform"), F.col("l.user_id").alias("user_id"),
                    F.col("l.total_amount").alias("list_total"), "stored_total", state.alias("state"))


def list_rows_dedup_report(rows: DataFrame) -> DataFrame:
    """Per seller and platform: landed rows, those that repeat an order id and
    total landed before, and how many orders have such repeats. Totals are
    compared as amounts, or as text where they are none."""
    amount = display_amount(F.col("total"))
    total = F.when(amount.isNotNull(), F.struct(F.lit(True).alias("read"), amount.cast("string").alias("v"))).otherwise(
        F.struct(F.lit(False).alias("read"), F.col("total").alias("v")))
    group = ["user_id", "platform"]
    pairs = rows.groupBy(*group, "order_id", total.alias("total")).agg(F.count(F.lit(1)).alias("n"))
    orders = pairs.groupBy(*group, "order_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("again"))
    return orders.groupBy(*group).agg(
        F.sum("n").alias("landed_rows"), F.sum("again").alias("repeated_rows"), F.count_if(F.col("again") > 0).alias("repeated_orders"))
