"""Named queries over captured pages and landed list rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import listing, pages
from orderlake.plans.common import inputs
from orderlake.session import run_dir
from orderlake.sources.tables import once_per_capture, write_snapshot

_NON_BLANK = r"(?U)\S"


def has_html(html_col) -> F.Column:
    return F.coalesce(html_col.rlike(_NON_BLANK), F.lit(False))


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures once per capture_id, unchanged, with ``has_html``."""
    (c,) = inputs(spark, root, "captures")
    return once_per_capture(c).withColumn("has_html", has_html(F.col("html")))


def classify_pages(spark: SparkSession, root: str) -> DataFrame:
    (c,) = inputs(spark, root, "captures")
    return pages.classify_pages(c)


def order_keys_from_urls(spark: SparkSession, root: str) -> DataFrame:
    (c,) = inputs(spark, root, "captures")
    return pages.order_keys_from_urls(c)


def order_links(spark: SparkSession, root: str) -> DataFrame:
    (c,) = inputs(spark, root, "captures")
    return pages.order_links(c, first_only=True)


def extract_embedded_json(spark: SparkSession, root: str) -> DataFrame:
    (c,) = inputs(spark, root, "captures")
    return pages.extract_embedded_json(c)


def extract_base_json(spark: SparkSession, root: str) -> DataFrame:
    (c,) = inputs(spark, root, "captures")
    return pages.extract_base_json(c)


def resolve_payloads(spark: SparkSession, root: str) -> DataFrame:
    c, p = inputs(spark, root, "captures", "payloads")
    return pages.resolve_payloads(c, p)


def extract_order_rows(spark: SparkSession, root: str) -> DataFrame:
    c, prof = inputs(spark, root, "captures", "list_profiles")
    return pages.extract_order_rows(c, pages.profile_table(prof), max_orders=10)


def page_flags(captures: DataFrame) -> DataFrame:
    """Thin per-capture flags (no HTML), once per capture_id."""
    flags = pages.url_flags(F.col("url"))
    return once_per_capture(captures.select(
        "capture_id", "platform", "job_id", *[v.alias(k) for k, v in flags.items()],
        (~has_html(F.col("html"))).alias("is_empty")))


def login_redirect_report(spark: SparkSession, root: str) -> DataFrame:
    """Per job: pages captured and how many ended on login or two-factor
    screens, list pages that were not redirected, and empty pages."""
    (c,) = inputs(spark, root, "captures")
    return login_counts(page_flags(c))


def login_counts(flags: DataFrame) -> DataFrame:
    n = lambda cond: F.count(F.when(cond, 1)).cast("bigint")
    return flags.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        n(F.col("is_login")).alias("login_pages"),
        n(F.col("is_two_factor")).alias("two_factor_pages"),
        n(F.col("is_order_list") & ~F.col("is_login")).alias("list_pages"),
        n(F.col("is_empty")).alias("empty_pages"),
    )


def unresolved_captures(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and reason, detail pages that gave no payload."""
    c, p = inputs(spark, root, "captures", "payloads")
    resolved = pages.resolve_payloads(c, p).select("capture_id", "source")
    f = page_flags(c).filter(~F.col("is_order_list")).join(resolved, "capture_id").filter(
        F.col("source").isNull())
    reason = (F.when(F.col("is_login"), F.lit("login")).when(F.col("is_two_factor"), F.lit("two_factor"))
              .when(F.col("is_empty"), F.lit("no_html")).otherwise(F.lit("no_payload")))
    return f.groupBy("platform", reason.alias("reason")).agg(F.count(F.lit(1)).cast("bigint").alias("pages"))


def orders_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Per requested run: pages captured, bodies received and stored orders
    stamped with its job id."""
    runs, c, p, o = inputs(spark, root, "run_requests", "captures", "payloads", "store_orders")

    def per_job(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.filter(F.col("job_id").isNotNull()).groupBy(F.col("job_id").alias(f"_j_{name}")).agg(
            F.countDistinct(key).alias(name))

    out = runs.select("job_id", "route", "user_id")
    for df, key, name in ((c, "capture_id", "captures"), (p, "capture_id", "payloads"), (o, "id", "orders")):
        agg = per_job(df, key, name)
        out = out.join(agg, out["job_id"] == agg[f"_j_{name}"], "left").drop(f"_j_{name}")
    return out.select("job_id", "route", "user_id",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ("captures", "payloads", "orders")])


KNOWN_PLATFORMS = ["base", "shopify", "rakuten", "furusato", "tabechoku"]
DETAIL_ROUTE, LIST_ROUTE, SIMPLE_ROUTE = "/run-generic-rpa", "/run-rpa", "/run-rpa-simple"


def dispatch_run_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate requested runs and resolve their platform and kind."""
    (r,) = inputs(spark, root, "run_requests")
    route = F.col("route")
    kind = F.when(route == DETAIL_ROUTE, F.lit("detail")).when(route.isin(LIST_ROUTE, SIMPLE_ROUTE), F.lit("list"))
    code = (F.when(route == SIMPLE_ROUTE, F.lit("base")).when(route == LIST_ROUTE, F.lower("platform"))
            .when(route == DETAIL_ROUTE, F.col("platform")))
    reason = (
        F.when(route == LIST_ROUTE,
               F.when(~F.coalesce(F.lower("platform").isin(*KNOWN_PLATFORMS), F.lit(False)), F.lit("unsupported platform")))
        .when(route == DETAIL_ROUTE, F.when(F.col("target_url").isNull(), F.lit("missing target_url")))
        .when(route == SIMPLE_ROUTE, F.lit(None))
        .otherwise(F.lit("unsupported route")))
    return r.select("job_id", kind.alias("kind"), code.alias("platform_code"), "user_id", "target_url",
                    reason.isNull().alias("accepted"), reason.cast("string").alias("reason"))


def conform_list_orders(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows in the orders' shape; rejected ones are written to a run folder."""
    (rows,) = inputs(spark, root, "list_rows")
    bad = listing.conform_list_orders(rows, keep_rejects=True).filter(F.col("reason").isNotNull())
    write_snapshot(bad.withColumnRenamed("_total_text", "total"), f"{run_dir(spark, 'conform_list_orders')}/rejects")
    return listing.conform_list_orders(rows).select(*listing.CONFORMED)


def list_rows_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    (rows,) = inputs(spark, root, "list_rows")
    return listing.list_rows_dedup_report(rows)


def list_detail_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    rows, o = inputs(spark, root, "list_rows", "store_orders")
    return listing.list_detail_reconciliation(listing.conform_list_orders(rows), o)


def learn_list_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Selector profiles learned from list pages whose orders are stored."""
    from orderlake.operators.profiles import learn_list_profiles as learn
    c, prof, o = inputs(spark, root, "captures", "list_profiles", "store_orders")
    return learn(c, o, prof)
