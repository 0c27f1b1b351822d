"""Learn list-page selector profiles from pages whose orders are known.

A list page lists stored orders; where an element's text (or attribute)
equals a stored order id, the selectors matching that element are evidence
for the ``order_id`` field, and the selectors of its nearest repeated
ancestor are evidence for ``rows``. Within such a row, an element whose
amount text equals the order's stored total is evidence for ``total``, and
the remaining non-numeric text with the most distinct values for ``customer``. Evidence is
gathered by one HTML pass and joined with the stored orders in Spark;
selectors are ranked per platform and field by how many rows support them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import batches as B
from orderlake.functions import html as H
from orderlake.functions.text import display_amount
from orderlake.operators.pages import url_flags
from orderlake.session import run_dir
from orderlake.sources.tables import materialize

EVIDENCE = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("selectors", T.ArrayType(T.StringType())),
    T.StructField("ancestors", T.ArrayType(T.StructType([
        T.StructField("idx", T.IntegerType()), T.StructField("selectors", T.ArrayType(T.StringType()))]))),
])


def _evidence_pass(batches):
    import pyarrow as pa

    schema = pa.schema([
        pa.field("capture_id", pa.int64()), pa.field("platform", pa.string()), pa.field("idx", pa.int32()),
        pa.field("text", pa.string()), pa.field("attribute", pa.string()),
        pa.field("selectors", pa.list_(pa.string())),
        pa.field("ancestors", pa.list_(pa.struct([pa.field("idx", pa.int32()),
                                                   pa.field("selectors", pa.list_(pa.string()))]))),
    ])

    def evidence():
        for cid, plat, html in B.rows(batches, "capture_id", "platform", "html"):
            if not html:
                continue
            for idx, text, attr, sel, anc in H.element_evidence(H.read_page(html, build_tree=True).root):
                size = len(text) + sum(map(len, sel)) + sum(len(s) for _, names in anc for s in names)
                yield size, (cid, plat, idx, text, attr, sel, [{"idx": i, "selectors": s} for i, s in anc])

    yield from B.record_batches(evidence(), schema)


def page_evidence(captures: DataFrame) -> DataFrame:
    flags = url_flags(F.col("url"))
    pages = captures.filter(flags["is_order_list"] & ~flags["is_login"] & F.col("html").isNotNull())
    thin = pages.select("capture_id", "platform", "html")
    return thin.mapInArrow(_evidence_pass, EVIDENCE).dropDuplicates(["capture_id", "idx", "attribute", "text"])


def _rank(support: DataFrame, field: str) -> DataFrame:
    """Selectors per platform, best supported first. Position-only selectors (``:nth-child``
    and the like) misread rows with a missing cell, so they are kept only
    when no class or attribute selector has any support."""
    positional = F.col("selector").contains(":")
    has_named = F.max((~positional).cast("int")).over(Window.partitionBy("platform"))
    support = support.withColumn("_named", has_named).filter(~positional | (F.col("_named") == 0))
    w = Window.partitionBy("platform").orderBy(F.col("support").desc(), F.col("selector"))
    return support.withColumn("priority", F.row_number().over(w)).select(
        "platform", F.lit(field).alias("field"), F.col("priority").cast("int"), "selector",
        F.col("id_attribute"), F.col("support").cast("bigint"))


def learn_list_profiles(captures: DataFrame, orders: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Learned profile rows (``platform, field, priority, selector,
    id_attribute, support, learned``); fields without evidence keep their
    placeholder rows with ``learned`` false."""
    spark = captures.sparkSession
    ev = materialize(spark, page_evidence(captures), f"{run_dir(spark, 'page_evidence')}/rows")
    known = orders.select(F.col("id").alias("_oid"), F.col("total_amount").alias("_total")).dropDuplicates(["_oid"])
    hits = ev.join(known, ev["text"] == known["_oid"], "inner")

    # rows: the nearest ancestor level whose selectors recur over hits of a page
    anc = hits.select("platform", "capture_id", "idx", "_oid", "_total", "selectors", "attribute",
                      F.posexplode("ancestors").alias("level", "a"))
    row_support = anc.select("platform", "capture_id", "a.idx", F.explode("a.selectors").alias("selector")) \
        .groupBy("platform", "selector").agg(F.countDistinct("capture_id", "idx").alias("support")) \
        .withColumn("id_attribute", F.lit(None).cast("string"))
    row_rows = _rank(row_support, "rows")
    best_row = row_rows.filter(F.col("priority") == 1).select(F.col("platform").alias("_p"), F.col("selector").alias("_rs"))

    # order_id: selectors of an element inside a row that carries the id (as
    # text, or in an attribute); field lookups search inside the row only
    inside = anc.join(best_row, (anc["platform"] == best_row["_p"]) & F.array_contains("a.selectors", F.col("_rs"))) \
        .filter(~F.array_contains("selectors", F.col("_rs"))) \
        .select("platform", "capture_id", "idx", "attribute", "selectors").dropDuplicates(["capture_id", "idx", "attribute"])
    id_support = inside.select("platform", "capture_id", "idx", "attribute", F.explode("selectors").alias("selector")) \
        .groupBy("platform", "selector", F.col("attribute").alias("id_attribute")) \
        .agg(F.countDistinct("capture_id", "idx").alias("support"))
    id_rows = _rank(id_support, "order_id")

    # total and customer: other elements under the same row ancestor
    rows_of_hits = anc.join(best_row, (anc["platform"] == best_row["_p"]) & F.array_contains("a.selectors", F.col("_rs"))) \
        .select("capture_id", F.col("a.idx").alias("row_idx"), "_oid", "_total").dropDuplicates(["capture_id", "row_idx"])
    members = ev.filter(F.col("attribute").isNull()).select(
        "capture_id", "platform", "idx", "text", "selectors", F.explode("ancestors").alias("a"))
    inrow = members.join(rows_of_hits, (members["capture_id"] == rows_of_hits["capture_id"])
                         & (F.col("a.idx") == F.col("row_idx"))).drop(rows_of_hits["capture_id"])
    amount = display_amount(F.col("text"))
    total_support = inrow.filter(amount == F.col("_total")).select(
        "platform", "capture_id", "idx", F.explode("selectors").alias("selector")) \
        .groupBy("platform", "selector").agg(F.countDistinct("capture_id", "idx").alias("support")) \
        .withColumn("id_attribute", F.lit(None).cast("string"))
    # A name varies from row to row; a fixed label ("details") does not, so
    # customer evidence counts distinct texts.
    cust_support = inrow.filter(amount.isNull() & (F.col("text") != F.col("_oid"))).select(
        "platform", "text", F.explode("selectors").alias("selector")) \
        .groupBy("platform", "selector").agg(F.countDistinct("text").alias("support")) \
        .withColumn("id_attribute", F.lit(None).cast("string"))
    learned = id_rows.unionByName(row_rows).unionByName(_rank(total_support, "total")).unionByName(
        _rank(cust_support, "customer")).withColumn("learned", F.lit(True))

    have = learned.select(F.col("platform").alias("_lp"), F.col("field").alias("_lf")).distinct()
    kept = placeholders.join(have, (placeholders["platform"] == have["_lp"]) & (placeholders["field"] == have["_lf"]),
                             "left_anti").select(
        "platform", "field", "priority", "selector", "id_attribute",
        F.lit(None).cast("bigint").alias("support"), F.lit(False).alias("learned"))
    return learned.unionByName(kept)
