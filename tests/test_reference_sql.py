"""Queries that SQL can state exactly, compared with DuckDB on the same files."""

import pytest

from orderlake.operators.sql import reference_sql
from orderlake.plans import jobs, page_queries, store_queries
from tests.compare import assert_same

QUERIES = {}
for mod in (store_queries, page_queries, jobs):
    for name in dir(mod):
        if name in reference_sql():
            QUERIES[name] = getattr(mod, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same(QUERIES[name](spark, root), root, reference_sql()[name])
