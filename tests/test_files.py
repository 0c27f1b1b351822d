"""Raw files read into captures and payloads, then through the operators."""

import json
import os

from orderlake.operators import normalize as N
from orderlake.operators import pages
from orderlake.sources.files import read_capture_files, read_payload_files
from tests.helpers import FULL


def test_payload_files_round_trip(spark, scratch):
    os.makedirs(f"{scratch}/bodies")
    with open(f"{scratch}/bodies/A1B2.json", "w", encoding="utf-8") as f:
        json.dump(FULL, f, ensure_ascii=False)
    with open(f"{scratch}/bodies/EMPTY.json", "w", encoding="utf-8") as f:
        f.write("")
    df = read_payload_files(spark, f"{scratch}/bodies", platform="base", user_id="u1", job_id="j1")
    rows = {r.order_key: r for r in df.collect()}
    # Zero-length files are skipped by Spark's file scans: no body, no row.
    assert set(rows) == {"A1B2"} and json.loads(rows["A1B2"].payload) == FULL
    (o,) = N.normalize_orders(N.documents(df)).collect()
    assert (o.id, o.platform, o.user_id, o.job_id) == ("A1B2", "base", "u1", "j1")
    again = read_payload_files(spark, f"{scratch}/bodies", platform="base")
    assert {r.capture_id for r in again.collect()} == {r.capture_id for r in rows.values()}


def test_json_lines_and_html_files(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/batch.jsonl", "w", encoding="utf-8") as f:
        f.write(json.dumps({"id": "X1"}) + "\n\n" + json.dumps({"id": "X2"}) + "\n")
    ids = {r.id for r in N.normalize_orders(N.documents(read_payload_files(spark, f"{scratch}/lines", lines=True))).collect()}
    assert ids == {"X1", "X2"}
    os.makedirs(f"{scratch}/pages")
    with open(f"{scratch}/pages/p1.html", "w", encoding="utf-8") as f:
        f.write('<html><body><script>var orderData = {"unique_key": "Z9"};</script></body></html>')
    caps = read_capture_files(spark, f"{scratch}/pages", platform="shopify")
    (e,) = pages.extract_embedded_json(caps).collect()
    assert e.strategy == "order_data" and json.loads(e.payload) == {"unique_key": "Z9"}
