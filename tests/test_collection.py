"""Links made absolute, and detail runs for orders seen but not collected."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.urls import absolute
from orderlake.operators import pages
from orderlake.plans import jobs
from orderlake.sources.tables import read_table
from tests.helpers import T0, payloads_df


def test_links_lead_where_a_browser_goes(spark):
    bases = ["https://shop.example/a/b/c.html?x=1#top", "http://shop.example", "https://shop.example/orders/"]
    links = ["b.html", "?p=1", "../x", "../../../x/", "//other.example/y", "/orders/order/K1?a=b#c", "./", "..", "#part", "mailto:a@b.example", "HTTP://X.example/Y", "a/./b/../c", "x?u=http://z/../"]
    rows = spark.createDataFrame([(b, x) for b in bases for x in links], "base string, link string")
    for r in rows.withColumn("to", absolute(F.col("link"), F.col("base"))).collect():
        want = urljoin(r.base, r.link)
        assert r.to.lower().rstrip("/") == want.lower().rstrip("/"), (r, want)


def page(i, user, links, url="https://admin.example/shop/orders/", platform="base"):
    """A made-up list page with links to orders."""
    html = "".join(f'<a href="{x}">order</a>' for x in links)
    return (i, url, url, f"<html><body>{html}</body></html>", platform, user, "j", T0.replace(day=10 + i % 10))


def test_orders_seen_but_not_collected(spark):
    captures = spark.createDataFrame([
        page(1, "u1", ["../orders/order/AAA", "/orders/order/BBB"]), page(2, "u1", ["/orders/order/AAA?again=1"], platform="rakuten"),
        page(3, None, ["/orders/order/AAA"]), page(4, "u2", ["/orders/order/CCC"], "https://admin.example/login?next=/orders/")], schemas.CAPTURES)
    have = spark.createDataFrame([("u1", "BBB"), ("u2", "AAA")], "user_id string, order_key string")
    got = {(r.user_id, r.order_key): r for r in pages.plan_detail_runs(captures, have).collect()}
    assert set(got) == {("u1", "AAA"), (None, "AAA")}
    last = got["u1", "AAA"]
    assert (last.platform, last.target_url, last.last_seen.day) == ("rakuten", "https://admin.example/orders/order/AAA?again=1", 12)
    assert pages.plan_detail_runs(captures, have.unionByName(spark.createDataFrame([(None, "AAA")], have.schema))).count() == 1


def test_a_collected_document_ends_its_run(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    runs = jobs.plan_detail_runs(spark, root).collect()
    assert len({(r.user_id, r.order_key) for r in runs}) == len(runs) > 0
    one = next(r for r in runs if r.user_id)
    body = payloads_df(spark, [{"id": one.order_key}], user_id=one.user_id, start_id=10**12)
    read_table(spark, root, "payloads").unionByName(body).write.parquet(f"{scratch}/payloads.parquet")
    read_table(spark, root, "captures").write.parquet(f"{scratch}/captures.parquet")
    left = {(r.user_id, r.order_key) for r in jobs.plan_detail_runs(spark, scratch).collect()}
    assert left == {(r.user_id, r.order_key) for r in runs} - {(one.user_id, one.order_key)}
