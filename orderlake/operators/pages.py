"""Captured pages: URL rules, embedded order JSON, order links, list rows, and
the choice of one payload per page.

URL rules are native expressions. Everything that needs the page's markup is
one Arrow-batched Python pass (``page_pass``) over ``capture_id, platform,
html`` that returns thin columns; repeated deliveries of a capture are
dropped after that pass, so page HTML is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import batches as B
from orderlake.functions import html as H
from orderlake.functions import jsonval as J
from orderlake.functions.urls import absolute
from orderlake.session import run_dir
from orderlake.sources.tables import materialize, once_per_capture

# Default prefix of the order API (a parameter everywhere it is used).
API_PREFIX = "https://admin.base-shop.example/api/orders/"

ROW = T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("total", T.StringType()),
])


# ---------------------------------------------------------------------------
# URL rules
# ---------------------------------------------------------------------------

def url_flags(url: Column) -> dict[str, Column]:
    low = F.lower(url)
    return {
        "is_login": low.contains("login"),
        "is_two_factor": low.contains("two_factor"),
        "is_admin": low.contains("shop_admin") | low.contains("/dashboard"),
        "is_order_list": url.contains("/orders/") & ~url.contains("/order/"),
    }


def classify_pages(captures: DataFrame) -> DataFrame:
    """Flags from the final URL; several may be true at once."""
    c = once_per_capture(captures.select("capture_id", "url"))
    return c.select("capture_id", "url", *[v.alias(k) for k, v in url_flags(F.col("url")).items()])


def url_key(url: Column) -> Column:
    """Letters and digits right after the first ``/orders/order/`` (matched
    without regard to case); NULL when absent or empty."""
    k = F.regexp_extract(url, r"(?i)^.*?/orders/order/([A-Za-z0-9]*)", 1)
    return F.when(url.isNotNull() & (k != ""), k)


def order_keys_from_urls(captures: DataFrame, api_prefix: str = API_PREFIX) -> DataFrame:
    """The order key of the requested URL, else of the final URL, and its API URL."""
    c = once_per_capture(captures.select("capture_id", "target_url", "url"))
    key = F.coalesce(url_key(F.col("target_url")), url_key(F.col("url")))
    return c.select("capture_id", key.alias("order_key"),
                    F.when(key.isNotNull(), F.concat(F.lit(api_prefix), key)).alias("api_url"))


# ---------------------------------------------------------------------------
# The HTML pass
# ---------------------------------------------------------------------------

def profile_table(profiles: DataFrame) -> dict:
    """List-page profiles as plain data for the tasks: platform -> field ->
    [(selector, id_attribute)] by priority. The table has a few rows for each
    platform, whatever the number of pages."""
    out: dict = {}
    for r in profiles.orderBy("platform", "field", "priority", "selector").collect():
        out.setdefault(r.platform, {}).setdefault(r.field, []).append((r.selector, r.id_attribute))
    return out


def _pass_function(generic: bool, base: bool, links: bool, profiles: dict | None, max_orders: int | None,
                   by_platform: bool = False):
    def run(batches):
        import pyarrow as pa

        compiled = None
        if profiles is not None:
            compiled = {
                plat: {f: [(H.compile_selector(s), a) for s, a in sel] for f, sel in fields.items()}
                for plat, fields in profiles.items()
            }
        fields = [pa.field("capture_id", pa.int64())]
        if generic:
            fields += [pa.field("g_strategy", pa.string()), pa.field("g_payload", pa.string())]
        if base:
            fields += [pa.field("b_strategy", pa.string()), pa.field("b_payload", pa.string())]
        if links:
            fields += [pa.field("links", pa.list_(pa.string()))]
        if compiled is not None:
            fields += [pa.field("rows", pa.list_(pa.struct([
                pa.field("row_pos", pa.int32()), pa.field("order_id", pa.string()),
                pa.field("customer", pa.string()), pa.field("total", pa.string())])))]

        def read(html, plat, is_list):
            """A page's values in the order of ``fields``, after its id."""
            prof = compiled.get(plat) if compiled is not None and is_list else None
            page = H.read_page(html, build_tree=prof is not None) if html else None
            is_base = plat == "base"
            if generic:
                want = page is not None and not (by_platform and is_base)
                yield from H.embedded_generic(page.scripts) if want else (None, None)
            if base:
                want = page is not None and (is_base or not by_platform)
                yield from H.embedded_base(page.scripts) if want else (None, None)
            if links:
                yield [h for h in page.hrefs if "/orders/order/" in h] if page and is_list else []
            if compiled is not None:
                found = H.extract_rows(page.root, prof, max_orders) if (page and prof) else []
                yield [{"row_pos": a, "order_id": b, "customer": c, "total": d} for a, b, c, d in found]

        # What a page gives is about as long as the page, at most.
        results = ((len(html or ""), (cid, *read(html, plat, is_list)))
                   for cid, html, plat, is_list in B.rows(batches, "capture_id", "html", "platform", "_list"))
        yield from B.record_batches(results, pa.schema(fields))

    return run


def page_pass(captures: DataFrame, generic: bool = False, base: bool = False, links: bool = False,
              profiles: dict | None = None, max_orders: int | None = None, by_platform: bool = False) -> DataFrame:
    """Run the HTML pass and return one row per capture_id with the asked-for
    outputs. Only ``capture_id, platform, html`` and the list flag reach Python.
    With ``by_platform``, BASE pages get only the BASE cascade and other pages
    only the generic one."""
    fields = [T.StructField("capture_id", T.LongType())]
    if generic:
        fields += [T.StructField("g_strategy", T.StringType()), T.StructField("g_payload", T.StringType())]
    if base:
        fields += [T.StructField("b_strategy", T.StringType()), T.StructField("b_payload", T.StringType())]
    if links:
        fields += [T.StructField("links", T.ArrayType(T.StringType()))]
    if profiles is not None:
        fields += [T.StructField("rows", T.ArrayType(ROW))]
    thin = captures.select(
        "capture_id", "platform", "html",
        F.coalesce(url_flags(F.col("url"))["is_order_list"], F.lit(False)).alias("_list"))
    out = thin.mapInArrow(_pass_function(generic, base, links, profiles, max_orders, by_platform), T.StructType(fields))
    return once_per_capture(out)


def extract_embedded_json(captures: DataFrame) -> DataFrame:
    """The generic five-strategy cascade per page."""
    return page_pass(captures, generic=True).select(
        "capture_id", F.col("g_strategy").alias("strategy"), F.col("g_payload").alias("payload"))


def extract_base_json(captures: DataFrame) -> DataFrame:
    """The BASE cascade per page."""
    return page_pass(captures, base=True).select(
        "capture_id", F.col("b_strategy").alias("strategy"), F.col("b_payload").alias("payload"))


def order_links(captures: DataFrame, first_only: bool = True) -> DataFrame:
    """Links to order pages on order-list pages, numbered in document order."""
    p = page_pass(captures.filter(F.col("html").isNotNull()), links=True)
    x = p.select("capture_id", F.posexplode("links").alias("_pos", "href"))
    x = x.select("capture_id", (F.col("_pos") + 1).cast("int").alias("link_pos"), "href",
                 url_key(F.col("href")).alias("order_key"))
    return x.filter(F.col("link_pos") == 1) if first_only else x


def extract_order_rows(captures: DataFrame, profiles: dict, max_orders: int | None = None) -> DataFrame:
    """Order rows of list pages by each platform's profile, all or the
    first ``max_orders`` per page, missing ids invented as
    ``<PLATFORM>-<row_pos>-<epoch seconds of captured_at>``."""
    pages = captures.filter(url_flags(F.col("url"))["is_order_list"] & F.col("html").isNotNull())
    p = page_pass(pages, profiles=profiles, max_orders=max_orders or None)
    meta = once_per_capture(pages.select("capture_id", "platform", "captured_at"))
    x = p.select("capture_id", F.explode("rows").alias("r")).join(meta, "capture_id")
    invented = F.concat_ws("-", F.upper("platform"), F.col("r.row_pos").cast("string"),
                           F.unix_seconds("captured_at").cast("string"))
    return x.select(
        "capture_id", F.col("r.row_pos").alias("row_pos"), "platform",
        F.coalesce(F.col("r.order_id"), invented).alias("order_id"),
        F.col("r.customer").alias("customer"), F.col("r.total").alias("total"))


# ---------------------------------------------------------------------------
# One payload per page
# ---------------------------------------------------------------------------

def usable_payload(text: Column) -> Column:
    """A body that is one JSON value and not falsy."""
    return J.parse(text).isNotNull() & ~J.is_falsy(text)


def resolve_payloads(captures: DataFrame, payloads: DataFrame) -> DataFrame:
    """Choose one payload per captured page.

    BASE pages (platform exactly ``base``) try the API body for the URL's
    order key, then for the first order link's key, then the BASE embedded
    cascade. The API body for key k is the payload of the same capture with
    order_key k, else the latest (captured_at, capture_id) payload of the same
    tenant with order_key k. Other platforms use the generic cascade. A
    candidate that is absent, not JSON or falsy counts as none.

    Bodies are chosen by their ids, and only the chosen ones are read in full.
    """
    spark = captures.sparkSession
    passed = page_pass(captures.filter(F.col("html").isNotNull()), generic=True, base=True, links=True, by_platform=True)
    text = F.coalesce("b_payload", "g_payload")  # a page gets one of the two cascades
    found = materialize(spark, passed.select("capture_id", url_key(F.get("links", 0)).alias("_k2"), F.when(~J.is_falsy(text), text).alias("payload")),
                        f"{run_dir(spark, 'page_json')}/rows")
    meta = once_per_capture(captures.select("capture_id", "target_url", "url", "platform", "user_id", "job_id", "captured_at"))
    pages = meta.join(found.select("capture_id", "_k2", F.col("payload").isNotNull().alias("_embedded")), "capture_id", "left").select(
        "capture_id", "platform", "user_id", "job_id", "captured_at", "_k2", "_embedded",
        F.coalesce(url_key(F.col("target_url")), url_key(F.col("url"))).alias("_k1"))

    bodies = once_per_capture(payloads.select("capture_id", "order_key", "user_id", "captured_at", usable_payload(F.col("payload")).alias("_ok")))
    same = bodies.select(F.col("capture_id").alias("_scid"), F.col("order_key").alias("_skey"), F.col("_ok").alias("_sok"))
    latest = bodies.groupBy(F.col("user_id").alias("_luid"), F.col("order_key").alias("_lkey")).agg(
        F.max_by(F.struct(F.col("capture_id").alias("id"), "_ok"), F.struct("captured_at", "capture_id")).alias("_l"))

    def api_body(df: DataFrame, key: str, to: str) -> DataFrame:
        """``df`` with the id of the usable body for ``key`` in the column ``to``."""
        df = df.join(same, (F.col("capture_id") == F.col("_scid")) & (F.col(key) == F.col("_skey")), "left")
        df = df.join(latest, F.col("user_id").eqNullSafe(F.col("_luid")) & (F.col(key) == F.col("_lkey")), "left")
        own = F.when(F.col("_sok"), F.col("_scid"))
        return df.withColumn(to, F.when(F.col("_scid").isNotNull(), own).when(F.col("_l._ok"), F.col("_l.id"))).drop(*same.columns, *latest.columns)

    is_base = F.col("platform").eqNullSafe(F.lit("base"))
    base = api_body(api_body(pages.filter(is_base), "_k1", "_by_url"), "_k2", "_by_link")
    chosen = base.unionByName(pages.filter(~is_base), allowMissingColumns=True).select(
        "capture_id", "platform", "user_id", "job_id", "captured_at",
        F.when(F.col("_by_url").isNotNull(), "api_url_key").when(F.col("_by_link").isNotNull(), "api_link_key").when(F.col("_embedded"), "embedded").alias("source"),
        F.coalesce("_by_url", "_by_link").alias("_body"))
    chosen = materialize(spark, chosen, f"{run_dir(spark, 'chosen_payloads')}/rows")
    by_api = chosen.filter(F.col("_body").isNotNull())
    wanted = by_api.select(F.col("_body").alias("_id")).distinct()
    texts = payloads.select(F.col("capture_id").alias("_id"), "payload").join(wanted, "_id", "left_semi").dropDuplicates(["_id"])
    by_api = by_api.join(texts, F.col("_body") == F.col("_id")).drop("_id")
    rest = chosen.filter(F.col("_body").isNull()).join(found.select("capture_id", "payload"), "capture_id", "left")
    return by_api.unionByName(rest).drop("_body")


def plan_detail_runs(captures: DataFrame, collected: DataFrame) -> DataFrame:
    """Orders linked from a seller's list pages that are not in ``collected(user_id,
    order_key)``, with the place where each was seen last."""
    login = F.coalesce(url_flags(F.col("url"))["is_login"], F.lit(False))
    seen = order_links(captures, first_only=False).filter(F.col("order_key").isNotNull())
    meta = once_per_capture(captures.filter(~login).select("capture_id", "user_id", "platform", "url", "captured_at"))
    place = F.struct("platform", absolute(F.col("href"), F.col("url")).alias("target_url"), F.col("captured_at").alias("last_seen"))
    last = seen.join(meta, "capture_id").groupBy("user_id", "order_key").agg(
        F.max_by(place, F.struct("captured_at", "capture_id", "link_pos")).alias("at"))
    have = collected.select(F.col("user_id").alias("_user"), F.col("order_key").alias("_key")).distinct()
    return last.join(have, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("order_key") == F.col("_key")), "left_anti").select("user_id", "order_key", "at.*")
