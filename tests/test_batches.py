"""Passes over pages hold little text at a time, however many pages a batch has."""

import json
import tracemalloc

import pyarrow as pa
from orderlake.operators import pages, profiles

PAGES, LENGTH = 300, 100_000


def peak(run, batch) -> tuple[int, int]:
    """Rows a pass gives for one batch, and the bytes of Python objects it held at most."""
    tracemalloc.start()
    try:
        rows = sum(b.num_rows for b in run(iter([batch])))
        return rows, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def page_batch(html: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "capture_id": list(range(PAGES)), "platform": ["shopify"] * PAGES, "html": [html] * PAGES, "_list": [False] * PAGES})


def test_payloads_of_a_large_batch_are_read_page_by_page():
    """Made-up order pages of 100 kB each, 30 MB in one batch."""
    html = f'<script>var orderData = {json.dumps({"id": 1, "note": "x" * LENGTH})};</script>'
    run = pages._pass_function(True, True, True, None, None, by_platform=True)
    rows, held = peak(run, page_batch(html))
    assert rows == PAGES and held < PAGES * LENGTH / 8


def test_evidence_of_a_large_batch_is_read_page_by_page():
    """Made-up list pages with one long text each, 30 MB in one batch."""
    html = f'<html><body><ul><li class="row"><b class="key">S1</b><i class="note">{"x" * LENGTH}</i></li></ul></body></html>'
    rows, held = peak(profiles._evidence_pass, page_batch(html))
    assert rows == 3 * PAGES and held < PAGES * LENGTH / 8
