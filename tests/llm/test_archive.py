"""Archives give back what was written, and a second run the same bytes."""

import gzip
import hashlib
import os
import random

from orderlake.llm import archive
from tests.llm.corpus import ODD_TEXTS

KIND = "page_id bigint, url string, html string, part string"


def test_round_trip(spark, scratch):
    rng = random.Random(3)
    large = ["x" * 1000, "é" * 500, "y" * 999]
    html = ODD_TEXTS + ["a\r\n\r\nWARC/1.1\r\n\r\n", *(rng.choice([*large, f"<p>{rng.random()}</p>" * 200]) for _ in range(300))]
    rows = [(i * 7, None if i % 9 == 0 else f"http://a.example/{i} \r\nb", h, "p") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, KIND).repartition(5)

    def write(name):
        manifest = archive.write_archives(pages, f"{scratch}/{name}", file_bytes=2000, range_bytes=100_000)
        files = sorted(f for f in os.listdir(f"{scratch}/{name}") if f != "manifest")
        assert files == sorted(r.file for r in manifest.collect()) and len(files) > 4
        return manifest, {f: open(f"{scratch}/{name}/{f}", "rb").read() for f in files}

    manifest, first = write("one")
    assert write("two")[1] == first
    assert gzip.decompress(first[min(first)]).startswith(b"WARC/1.1\r\nWARC-Type: ")

    last = {h: max(i for i, _, x, _ in rows if x == h) for _, _, h, _ in rows}
    want = {}
    for i, _, h, _ in rows:
        data = (h or "").encode()
        again = len(data) >= 1000 and last[h] != i
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[h] if again else None, None if again else data)
    got = archive.read_archives(manifest, f"{scratch}/one").collect()
    assert len(got) == len(rows) and {r.page_id: (*r[1:5], r.payload if r.payload is None else bytes(r.payload)) for r in got} == want


def test_odd_tables(spark, scratch):
    none = archive.write_archives(spark.createDataFrame([], KIND), f"{scratch}/none")
    assert archive.read_archives(none, f"{scratch}/none").collect() == []
    rows = [(None, None, "z" * 2000, None), (5, "u", "z" * 2000, None), (5, "u", "z" * 2000, None)]
    odd = archive.write_archives(spark.createDataFrame(rows, KIND), f"{scratch}/odd")
    got = archive.read_archives(odd, f"{scratch}/odd").collect()
    assert sorted((r.page_id or 0, r.record_type) for r in got) == [(0, "response"), (5, "response"), (5, "response")]


def test_different_pages_under_one_id_keep_their_payloads(spark, scratch):
    one, two = "a" * 2000, "b" * 2000
    pages = spark.createDataFrame([(5, "u", one, None), (5, "v", two, None), (7, "w", one, None)], KIND)
    got = archive.read_archives(archive.write_archives(pages, f"{scratch}/same"), f"{scratch}/same").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in got) == [
        (5, "response", 0, two), (5, "revisit", 7, ""), (7, "response", 0, one)]
