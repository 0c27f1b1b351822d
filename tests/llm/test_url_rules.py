"""URL rules and what redirects and canonical links make of them."""

import random

from orderlake.llm import url_rules
from orderlake.llm.components import components


def judged(spark, rows, **kw):
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(table, **kw).collect()}


def test_rules(spark):
    urls = {
        "https://A.Example.NET/en/1?x=/fr/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://www.example.com/de/#/en/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://x.org/fr/a#b?c": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, "allow"), "http://x.net?a/b://c": ("x.net", "", None, "allow"),
        "ÄA://ÄB.net/": ("Äb.net", "/", "net/", "block"), "x.net/": ("", "", None, "allow"), "": ("", "", None, "allow"),
        "://": ("", "", None, "allow"), "a\nb://c\nd/e\nf": ("c\nd", "/e\nf", None, "allow"), None: ("", "", None, "allow"),
    }
    assert judged(spark, [(i, u, None, "x") for i, u in enumerate(urls)]) == dict(enumerate(urls.values()))
    assert judged(spark, []) == {}


def test_aliases_of_blocked_pages_are_blocked(spark):
    canonical = '<head><LINK href="{}" rel="canonical"></head>'
    rows = [
        (1, "https://bad.net/x", None, None),
        (2, "http://good.com/a", canonical.format("https://bad.net/x#top"), None),
        (3, "http://good.com/b", '<meta http-equiv="Refresh" content="0; url=/a">', None),
        (4, "http://example.net/en/c", canonical.format("//good.com/b"), None),  # a rule allows it
        (5, "http://good.com/d", canonical.format("http://example.net/en/c"), None),
        (6, "http://good.com/e", canonical.format("http://good.com/f"), None),
        (7, "http://good.com/g", "no canonical link, only https://bad.net/x", None),
        (8, "http://good.com/h", None, None),
        (9, "http://good.com/i", canonical.format("http://gone.net/"), None),  # blocked, but no page of the table
    ]
    moved = spark.createDataFrame([("http://good.com/h", "http://good.com/a"), (None, "http://good.com/e")], "url string, target string")
    verdicts = {k: v[3] for k, v in judged(spark, rows, redirects=moved).items()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "block", 9: "block"}


def test_all_links_of_a_page_count_and_relative_ones_are_completed(spark):
    canonical, refresh = '<link rel=canonical href="{}">', '<meta http-equiv=refresh content="0;url={}">'
    bad = canonical.format("http://bad.net/")
    rows = [
        (1, "http://good.com/x/a.html?p=1&q=2", bad, None),
        (2, "http://good.com/x/b.html", canonical.format("a.html?p=1&amp;q=2"), None),
        (3, "http://good.com/x/y/c.html", refresh.format("http://good.com/") + refresh.format("../b.html"), None),
        (4, "http://good.com/x/a.html", canonical.format("?p=1&#38;q&#x3D;2"), None),
        (5, "http://good.com/x/d.html", canonical.format("http://other.com/") + canonical.format("http://good.com/x/b.html"), None),
        (6, "http://good.com/x/e.html", canonical.format("a.html?p=1&amp;amp;q=2"), None),  # another address
    ]
    assert {k: v[3] for k, v in judged(spark, rows).items()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow"}


def test_components_of_stars_chains_and_single_nodes(spark):
    rng = random.Random(2)
    edges = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1000, 1060)] + [(7000, 7000), (None, 3), (5, None)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)]
    label = {x: x for e in edges if None not in e for x in e}
    for _ in label:
        for a, b in edges:
            if a is not None and b is not None:
                label[a] = label[b] = min(label[a], label[b])
    got = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.id: r.label for r in got} == label and len(got) == len(label)
