"""Put records into shards of near equal size, equal texts together.

Records are ordered by a hash of their text. Splitters are quantiles of a key
sample in which a record's chance grows with its size, so ranges between them
hold near equal bytes. A text that alone fills several quantiles gets a range
of its own. Measured ranges are dealt to shards, largest first; one too large
for a shard is dealt in parts, and only then do equal texts part.

All steps are DataFrame expressions. The driver sees a few numbers for each
range, and the number of ranges is a parameter.

Defined results for odd input: a null text has no bytes and the checksum of
an empty text. Rows that repeat a ``doc_id`` are records of their own. An empty
table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.tables import read, store

SAMPLES = 32  # sampled keys for each range


def _numbers(values) -> Column:
    """A constant array."""
    return F.expr(f"array({', '.join(f'{int(v)}L' for v in values)})")


def splitters(rows: DataFrame, key: str, size: str, ranges: int) -> list[int]:
    """Boundaries that cut ``rows`` into about ``ranges`` ranges of equal size.

    A key that fills more than one quantile is cut off on both sides. The sample
    depends on the rows alone, so a second run gives the same boundaries.
    """
    total = rows.agg(F.sum(size)).first()[0]
    if not total:
        return []
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *rows.columns), 11) / F.lit(float(2**53))
    sample = rows.filter(chance < F.col(size) * F.lit(SAMPLES * ranges / total))
    at = F.expr(f"array({', '.join(str(i / ranges) for i in range(1, ranges))})")
    cuts = sample.agg(F.percentile_approx(key, at, SAMPLES * ranges)).first()[0] or []
    full = {a for a, b in zip(cuts, cuts[1:]) if a == b and a < 2**63 - 1}
    return sorted({*cuts, *(a + 1 for a in full)})


def range_of(key: Column, cuts: list[int]) -> Column:
    """How many of ``cuts`` are at or below ``key``: found among every n-th cut
    first, then among the cuts between two of those."""
    if not cuts:
        return F.lit(0)
    step = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    below = lambda values: F.size(F.filter(values, lambda x: x <= key))
    group = below(_numbers(g[0] for g in groups))
    within = F.expr("array(" + ", ".join(f"array({', '.join(f'{v}L' for v in g)})" for g in groups) + ")")
    return F.when(group == 0, 0).otherwise((group - 1) * step + below(F.element_at(within, F.greatest(group, F.lit(1)))))


def assign_shards(records: DataFrame, shards: int = 16, ranges: int = 1024) -> DataFrame:
    """``records(doc_id, size, text_key, ...)`` with ``shard`` and ``slot``, the
    record's place in the shard, gapless from 0. Read it from a stored table."""
    cuts = splitters(records.select("doc_id", "size", "text_key"), "text_key", "size", ranges)
    ranged = records.withColumn("piece", range_of(F.col("text_key"), cuts))
    sizes = dict(ranged.groupBy("piece").agg(F.sum("size")).collect())
    total = sum(sizes.values())

    # An overfull range is cut into parts by doc_id.
    parts = [max(1, -(-sizes.get(i, 0) * ranges // (2 * total))) if total else 1 for i in range(len(cuts) + 1)]
    first = [sum(parts[:i]) for i in range(len(parts))]
    look = lambda values: F.element_at(_numbers(values), F.col("piece") + 1)
    pieces = ranged.withColumn("piece", (look(first) + F.pmod(F.xxhash64("doc_id"), look(parts))).cast("int"))
    held = {p: (size, n) for p, size, n in pieces.groupBy("piece").agg(F.sum("size"), F.count(F.lit(1))).collect()}

    # A range goes to one shard whole, if it does not fill one by itself.
    units = []
    for i, n in enumerate(parts):
        own = [p for p in range(first[i], first[i] + n) if p in held]
        units += [own] if sizes.get(i, 0) * shards <= total else [[p] for p in own]
    load = [(0, s) for s in range(shards)]
    rows, shard, start = [0] * shards, [0] * sum(parts), [0] * sum(parts)
    for unit in sorted(units, key=lambda u: (-sum(held[p][0] for p in u), u)):
        size, s = heapq.heappop(load)
        for p in unit:
            shard[p], start[p] = s, rows[s]
            rows[s] += held[p][1]
        heapq.heappush(load, (size + sum(held[p][0] for p in unit), s))
    place = F.row_number().over(Window.partitionBy("piece").orderBy("text_key", "doc_id")) - 1
    return pieces.withColumns({"shard": look(shard).cast("int"), "slot": look(start) + place}).drop("piece")


def report(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, dealt by the bytes of its text."""
    text = F.coalesce("text", F.lit(""))
    thin = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"))
    return assign_shards(store(thin, "sharding")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
