"""Physical plans: filters reach the scan, views stay in the JVM, and the
summary needs no row-multiplying Expand for its distinct counts."""
from orderlake.plans import store_queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_viewer_filter_is_pushed_to_the_scan(spark, data_root):
    p = plan(Q.visible_orders(spark, f"{data_root}/sf0.01", viewer="some-seller"))
    assert "PushedFilters: [Or(EqualTo(user_id,some-seller),IsNull(user_id))]" in p


def test_views_run_without_python(spark, data_root):
    root = f"{data_root}/sf0.01"
    for df in (Q.order_summary(spark, root), Q.product_order_ratio(spark, root), Q.order_list_view(spark, root),
               Q.weekly_order_trend(spark, root), Q.check_keys(spark, root)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_summary_scans_only_needed_columns(spark, data_root):
    p = plan(Q.order_summary(spark, f"{data_root}/sf0.01"))
    assert "Expand" not in p
    assert "ReadSchema: struct<order_id:string,quantity:decimal(10,2)>" in p


def test_top_products_limit_runs_before_the_shuffle(spark, data_root):
    p = plan(Q.approx_top_products(spark, f"{data_root}/sf0.01"))
    before = p.split("Exchange hashpartitioning(user_id")[1]
    assert "WindowGroupLimit" in before
