"""Addresses of links as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments followed."""
    parts = F.split(path, "/")
    step = lambda done, x: F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(x == ".", done).otherwise(F.concat(done, F.array(x)))
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.slice(parts, 1, 1), step)  # the first one is empty and stays
    return F.concat(F.array_join(kept, "/"), F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise(""))


def absolute(link: Column, page: Column) -> Column:
    """Where ``link`` leads from the address ``page``: ``b.html``, ``../x``,
    ``?p=1``, ``/x`` and ``//host/x`` are completed, whole addresses stay."""
    link = F.trim(link)
    origin = F.regexp_extract(page, r"^([^:/?#]+://[^/?#]*)", 1)
    path = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"^/(.*/)", 1))
    own, rest = F.regexp_extract(link, r"^([^?#]*)", 1), F.regexp_extract(link, r"^[^?#]*(.*)$", 1)
    whole = F.when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, "^([^:/?#]+:)", 1), link))
            .when(own != "", F.concat(origin, _without_dots(whole), rest))
            .when(link.startswith("?"), F.concat(origin, path, rest))
            .otherwise(F.concat(F.regexp_extract(page, "^([^#]*)", 1), rest)))
