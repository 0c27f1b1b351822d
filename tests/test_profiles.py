"""Profiles learned on one set of list pages read the rows of another set."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import pages
from orderlake.operators.profiles import learn_list_profiles
from orderlake.sources.tables import read_table


def test_learned_profiles_extract_held_out_pages(spark, data_root):
    train, test = f"{data_root}/sf0.1", f"{data_root}/sf0.01"
    learned = learn_list_profiles(read_table(spark, train, "captures"), read_table(spark, train, "store_orders"),
                                  read_table(spark, train, "list_profiles"))
    assert learned.filter("learned").select("platform").distinct().count() == 5
    captures = read_table(spark, test, "captures")
    placeholder = pages.extract_order_rows(captures, pages.profile_table(read_table(spark, test, "list_profiles")))
    got = pages.extract_order_rows(captures, pages.profile_table(learned))
    key = ["capture_id", "row_pos", "order_id", "customer", "total"]
    base = {tuple(r) for r in placeholder.select(*key).collect()}
    mine = {tuple(r) for r in got.select(*key).collect()}
    assert len(base) > 0
    # Held-out agreement with the hand-written profiles on every field.
    assert len(base & mine) >= 0.9 * len(base)
    # Rows whose id the learned profile cannot read (and so invents) are no
    # more than with the hand-written profiles; some list rows carry no id.
    def invented(df):
        return df.filter(F.col("order_id").rlike("^[A-Z]+-[0-9]+-[0-9]+$")).count()

    assert invented(got) <= invented(placeholder)


def test_long_names_and_deep_rows_are_learned(spark):
    """Made-up pages: names of 80 letters, and ids six levels below their row."""
    row = lambda i: (f'<li class="sale">{"<div>" * 5}<b class="key">S{i}</b>{"</div>" * 5}'
                     f'<span class="who">{"山" * 79}{i}</span><i class="sum">¥{i + 1},000</i></li>')
    html = f'<html><body><ul>{"".join(map(row, range(8)))}</ul></body></html>'
    url, at = "https://admin.example/orders/", dt.datetime(2025, 5, 5)
    captures = spark.createDataFrame([(1, url, url, html, "newshop", "u", "j", at)], schemas.CAPTURES)
    orders = spark.createDataFrame([(f"S{i}", Decimal(1000 * (i + 1))) for i in range(8)], "id string, total_amount decimal(10,2)")
    learned = learn_list_profiles(captures, orders, spark.createDataFrame([], schemas.LIST_PROFILES))
    profile = pages.profile_table(learned)
    rows = pages.extract_order_rows(captures, profile).orderBy("row_pos").collect()
    assert [(r.order_id, r.customer, r.total) for r in rows] == [(f"S{i}", "山" * 79 + str(i), f"¥{i + 1},000") for i in range(8)]
