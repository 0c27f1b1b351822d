"""Allow or block pages by host and path rules, and block their aliases too.

A rule fits its host with all subdomains where the page's path starts with the
rule's path; the longest fitting rule decides. Pages that no rule fits take the
decision of their aliases: pages joined by redirects or canonical links form a
distributed connected component, and a block of any member holds for all that
no rule allows explicitly.

Defined results for odd input: a null URL, or one without ``://``, has an empty
host and path, fits no rule and has no aliases, so it is allowed. Each row gets
a verdict, also one that repeats a page. Pages that link to the same address
outside the table are aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.urls import absolute
from orderlake.llm.components import components
from orderlake.llm.tables import read, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

#: (verdict, host, path)
RULES = ((BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/"))

#: Tags that name a page's other address, and the attribute that holds it.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _same(url: Column) -> Column:
    """An address without scheme and fragment, its host in lower case; null for none."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(_host(url) != "", F.concat(_host(url), F.when(rest == "", "/").otherwise(rest)))


def _unescaped(value: Column) -> Column:
    """An attribute's value with its references to ASCII characters replaced."""

    def plain(part: Column) -> Column:
        hexadecimal = F.conv(F.regexp_extract(part, "(?i)^&#x([0-9a-f]{1,4});$", 1), 16, 10)
        code = F.coalesce(F.nullif(F.regexp_extract(part, r"^&#(\d{1,5});$", 1), F.lit("")), hexadecimal).try_cast("int")
        named = F.when(code.between(1, 127), F.char(code))
        for name, own in (("amp", "&"), ("quot", '"'), ("apos", "'"), ("lt", "<"), ("gt", ">")):
            named = named.when(part == f"&{name};", own)
        return named.otherwise(part)

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit(r"&#?\w+;|[^&]+|&"), F.lit(0)), plain), "")


def links(pages: DataFrame) -> DataFrame:
    """``(a, b)``: addresses of each page and of all that it redirects to or names
    as canonical. Relative targets are completed from the page's own address."""
    found = F.concat(*[F.regexp_extract_all("html", F.lit(tag), F.lit(1)) for tag in (CANONICAL, REFRESH)])
    rows = pages.filter(F.col("html").rlike(r"(?i)canonical|refresh")).select("url", F.explode(found).alias("to"))
    return rows.select(_same(F.col("url")).alias("a"), _same(absolute(_unescaped(F.col("to")), F.col("url"))).alias("b")).filter("a <> b")


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        name, verdict = F.when(fits, own + start).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def judge(pages: DataFrame, redirects: DataFrame | None = None, rules=RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each page of
    ``pages(page_id, url, html)``. ``redirects(url, target)`` adds known redirects."""
    host, path = _host(F.col("url")), _path(F.col("url"))
    rule, verdict = rule_of(host, path, rules)
    judged = store(pages.select("page_id", host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict"),
                                _same(F.col("url")).alias("at")), "judged_pages")
    edges = links(pages)
    if redirects is not None:
        edges = edges.unionByName(redirects.select(_same(F.col("url")).alias("a"), _same(F.col("target")).alias("b")).filter("a <> b"))
    edges = store(edges.distinct(), "page_links")

    groups = components(edges)  # an address without links is its own group
    # Rules hold for addresses outside the table as well.
    far_host, far_path = F.regexp_extract("id", "(?s)^([^/?]*)", 1), F.regexp_extract("id", r"(?s)^[^/?]*([^?]*)", 1)
    far = groups.select(F.col("label").alias("group"), rule_of(far_host, far_path, rules)[1].alias("verdict"))
    blocked = store(far.filter(F.col("verdict") == BLOCK).select("group").distinct(), "blocked_groups")
    bad = groups.join(blocked, groups["label"] == blocked["group"], "left_semi").select(F.col("id").alias("at"), F.lit(BLOCK).alias("alias"))
    return judged.join(bad, "at", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "alias", F.lit(ALLOW)).alias("verdict"))


def report(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on each page."""
    return judge(read(spark, root, "pages"))
