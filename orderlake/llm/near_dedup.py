"""Group documents whose texts are nearly equal.

A text is its set of five-word shingles. A shingle weighs its count in the text
times a factor that grows with its rarity in the corpus. Improved consistent
weighted sampling draws from each set; two sets agree in a draw with the chance
of their weighted Jaccard similarity. Sets that agree in all draws of a band are
candidates, and whole texts then decide. Groups are the connected components of
pairs at or above the threshold.

How many documents hold a shingle is counted in a table of fixed size, so that
each task can have it. Shingles share cells there, and what they add on average
is taken off. So at any size frequent shingles get their own weight, and rare
ones one near the largest.

Equal sets are one member of a bucket, and every link between members of a bucket
counts. The texts of a large bucket first pass by a few of them, its pivots, which
ties each family of copies together. Weighted Jaccard distance obeys the triangle
inequality: a text so near to a pivot of its family that no text outside the family
can be similar to it needs no more comparisons. So a large group of copies moves
once for each band. The texts left over are compared with all those outside their family:
they are dealt into parts, and each task compares two of them by matrix products and
returns edges that connect what the links connect, not the pairs. A pair is compared
in the first band it shares, if its total weights do not rule the threshold out.

Defined results for odd input: a text of one to four words is one shingle. Null
texts and texts without words form no groups. Texts are told apart by their sets,
so rows may repeat a ``doc_id`` or have none; each gets its own row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.chunks import chunks
from orderlake.llm.components import components
from orderlake.llm.grouped import Group, stream_groups
from orderlake.llm.tables import read, store

WORDS = 5
THRESHOLD = 0.8
BANDS, DRAWS = 9, 4  # draws in a band
CELLS = 1 << 20  # of the table of document counts
BLOCK = 1 << 14  # cells in a row
RARITY = 0.25  # how much more a shingle of one document weighs than one of all
PART = 512  # texts of a large bucket in a part
PART_SHINGLES = 1 << 18
WIDE = 2048  # columns of a matrix of shingles
PIVOTS = 32  # of a large bucket
LOT = 8  # parts of a large bucket that pass by its pivots in one task

U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


class Shingles:
    """Distinct shingles of some texts: 48-bit ``ids`` in order, how often each
    comes (``counts``), and where each text's end (``ends``)."""

    def __init__(self, texts: pa.Array):
        framed = pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), " ", " ")
        offsets = np.frombuffer(framed.buffers()[1], np.int32)[framed.offset : framed.offset + len(framed) + 1].astype(np.int64)
        data = np.frombuffer(framed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        inside = _WORD[data]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        sizes = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - starts
        words = np.diff(np.searchsorted(starts, offsets - offsets[0]))
        first = np.cumsum(words) - words

        upto = np.cumsum(sizes)
        place = np.arange(upto[-1] if len(upto) else 0) - np.repeat(upto - sizes, sizes)
        powers = np.cumprod(np.full(sizes.max(initial=0), 0x100000001B3, U))
        word = np.add.reduceat(data[inside].astype(U) * powers[place], upto - sizes) if len(sizes) else np.zeros(0, U)
        word = np.append(_mix(word + sizes.astype(U)), np.zeros(WORDS, U))

        n = np.maximum(words - WORDS + 1, np.minimum(words, 1))
        text = np.repeat(np.arange(len(words)), n)
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        last = (first + words)[text]
        shingle = np.zeros(len(at), U)
        for i in range(WORDS):
            shingle = (shingle + np.where(at + i < last, word[at + i], U(0))) * U(0x9E3779B97F4A7C15)
        own = np.sort(text.astype(U) << U(48) | _mix(shingle) >> U(16))
        new = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        self.counts = np.diff(np.append(new, len(own)))
        self.ids = own[new] & U(2**48 - 1)
        self.ends = np.searchsorted(own[new] >> U(48), np.arange(1, len(words) + 1).astype(U))


_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def weights(texts: DataFrame) -> np.ndarray:
    """The weight of a shingle for each cell, from how many texts hold it."""

    def count(batches):
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                cells += np.bincount((Shingles(part).ids % U(CELLS)).astype(np.int64), minlength=CELLS)
        blocks = [(i, own.tobytes()) for i, own in enumerate(cells.reshape(-1, BLOCK)) if own.any()]
        yield _rows(blocks, block=pa.int64(), cells=pa.binary())

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, own in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(own, np.int64)
        yield _rows([(b, c.tobytes()) for b, c in total.items()], block=pa.int64(), cells=pa.binary())

    kind = "block bigint, cells binary"
    held = np.zeros((CELLS // BLOCK, BLOCK))
    for r in texts.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():
        held[r.block] = np.frombuffer(r.cells, np.int64)
    n = max(2, texts.count())
    found = np.clip(held.ravel() - held.mean(), 1, n)
    return (1 + RARITY * np.log(n / found) / np.log(n)).astype(np.float32)


def _rows(rows: list[tuple], **kinds) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _gamma() -> np.ndarray:
    """Values of a Gamma(2, 1) variable at 65,536 even steps of its distribution."""
    chance, x = (np.arange(65536) + 0.5) / 65536, np.linspace(0, 20, 200_001)
    return np.interp(chance, 1 - (1 + x) * np.exp(-x), x)


class Sampler:
    """Draws consistent weighted samples; each draw of a text is a number."""

    def __init__(self, weight: np.ndarray):
        self.weight, gamma = weight, _gamma()
        self.r, self.log_c = gamma.astype(np.float32), np.log(gamma).astype(np.float32)

    def __call__(self, shingles: Shingles) -> np.ndarray:
        """One row of draws for each text that has shingles."""
        ids = shingles.ids
        log_w = np.log(shingles.counts * self.weight[(ids % U(CELLS)).astype(np.int64)]).astype(np.float32)
        sizes = np.diff(shingles.ends, prepend=0)
        starts = (shingles.ends - sizes)[sizes > 0]
        out = np.empty((len(starts), BANDS * DRAWS), U)
        for k in range(BANDS * DRAWS):
            x = (ids + U(k + 1)) * U(0x9E3779B97F4A7C15 + 2 * k)
            x = (x ^ (x >> U(29))) * U(0xD6E8FEB86659FD93)
            x ^= x >> U(32)
            low = x.astype(np.uint32)
            r, log_c = self.r[low & 0xFFFF], self.log_c[low >> 16]
            beta = (x >> U(48)).astype(np.float32) * np.float32(2**-16)
            t = np.floor(log_w / r + beta)
            least = log_c - r * (t - beta) - r
            # The float as a number that sorts alike, above a mark of shingle and step.
            bits = least.view(np.int32)
            rank = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) + 2**31
            mark = (x >> U(16)).astype(np.uint32) + t.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
            out[:, k] = np.minimum.reduceat(rank.astype(U) << U(32) | mark, starts) & U(0xFFFFFFFF) if len(starts) else 0
        return out


def _digests(shingles: Shingles) -> np.ndarray:
    """16 bytes for each text's set; None for texts without words."""
    sizes = np.diff(shingles.ends, prepend=0)
    full, starts = sizes > 0, (shingles.ends - sizes)[sizes > 0]
    one = _mix(shingles.ids * U(31) + shingles.counts.astype(U))
    digest = np.column_stack([np.add.reduceat(x, starts) if len(starts) else x for x in (one, _mix(one + U(1)))]).tobytes()
    sets = np.full(len(sizes), None, object)
    sets[full] = [digest[i : i + 16] for i in range(0, len(digest), 16)]
    return sets


def sketches(docs: DataFrame, weight: np.ndarray) -> DataFrame:
    """``(doc_id, set, size, bands)``: a digest of each text's set, its number of
    shingles and a digest of each band's draws; null for texts without words."""

    def run(batches):
        sampler = Sampler(weight)
        for batch in batches:
            for at, part in chunks(batch.column(1)):
                with np.errstate(over="ignore"):
                    shingles = Shingles(part)
                    sizes = np.diff(shingles.ends, prepend=0)
                    draws = sampler(shingles).reshape(-1, BANDS, DRAWS)
                    bands = reduce(lambda a, i: _mix(a * U(0x9E3779B97F4A7C15) + draws[:, :, i]), range(DRAWS), np.arange(BANDS, dtype=U)[None])
                    sets = _digests(shingles)
                lists = np.full(len(part), None, object)
                for i, own in zip(np.flatnonzero(sizes), bands.view(np.int64).reshape(-1, BANDS)):
                    lists[i] = own
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(sets, pa.binary()), pa.array(sizes, pa.int64()),
                                                  pa.array(lists, pa.list_(pa.int64()))], names=["doc_id", "set", "size", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, set binary, size bigint, bands array<bigint>")


def _with_sets(texts: DataFrame) -> DataFrame:
    """``(set, text)`` of a table of texts."""

    def run(batches):
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                with np.errstate(over="ignore"):
                    sets = _digests(Shingles(part))
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), part], names=["set", "text"])

    return texts.select("text").mapInArrow(run, "set binary, text string")


class _Part:
    """Texts of a bucket. A shingle that comes n times is n features, so that what
    two texts share is the weight of their common features."""

    def __init__(self, rows: pa.Table, weight: np.ndarray):
        self.ids = rows["id"].to_numpy()
        self.bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        features, weights, owners = [], [], []
        for at, part in chunks(rows["text"].combine_chunks()):
            with np.errstate(over="ignore"):
                s = Shingles(part)
                nth = np.arange(s.counts.sum()) - np.repeat(np.cumsum(s.counts) - s.counts, s.counts)
                features.append(np.repeat(s.ids, s.counts) * U(0x9E3779B97F4A7C15) + nth.astype(U))
            weights.append(np.repeat(weight[(s.ids % U(CELLS)).astype(np.int64)], s.counts).astype(float))
            owners.append(np.repeat(np.repeat(np.arange(at, at + len(part)), np.diff(s.ends, prepend=0)), s.counts))
        self.features, self.weights, self.owners = (np.concatenate(x) for x in (features, weights, owners))
        self.total = np.bincount(self.owners, self.weights, len(self.ids))

    def columns(self, common: np.ndarray, texts: np.ndarray):
        """Owner, column and weight of the features in ``common``, by column."""
        at = np.minimum(np.searchsorted(common, self.features), len(common) - 1)
        held = np.flatnonzero((common[at] == self.features) & texts[self.owners])
        held = held[np.argsort(at[held], kind="stable")]
        return self.owners[held], at[held], self.weights[held]


def _shared(a: _Part, b: _Part, pairs: np.ndarray) -> np.ndarray:
    """The weight that texts of ``a`` and ``b`` share, for ``pairs`` at least."""
    out = np.zeros(pairs.shape)
    if a is b:
        features, held = np.unique(a.features, return_counts=True)
        common = features[held > 1]
    else:
        common = np.intersect1d(a.features, b.features)
    if not len(common):
        return out
    sides = a.columns(common, pairs.any(1)), b.columns(common, pairs.any(0))
    for start in range(0, len(common), WIDE):
        x, y = (np.zeros((n, min(WIDE, len(common) - start))) for n in pairs.shape)
        for matrix, (owner, column, weight), weighted in ((x, sides[0], True), (y, sides[1], False)):
            i, j = np.searchsorted(column, [start, start + WIDE])
            matrix[owner[i:j], column[i:j] - start] = weight[i:j] if weighted else 1
        out += x @ y.T
    return out


def _connected(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> pa.Table:
    """Edges ``(a, b)`` that connect what the ``links`` between two lists of ids do."""
    left, right = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    links = links[np.ix_(left, right)]
    label = np.arange(len(right))
    while len(right):
        least = np.where(links, label, len(right)).min(1)
        new = np.where(links, least[:, None], len(right)).min(0)
        if (new == label).all():
            break
        label = new
    ids = b[right]
    others = np.concatenate([ids[least], ids[label]]) if len(right) else ids
    return pa.table({"a": np.concatenate([a[left], ids]), "b": others})


class _Measure(Group):
    """Measures how far texts are from the pivots of their bucket."""

    def __init__(self, weight: np.ndarray, threshold: float):
        self.weight, self.threshold, self.first, self.pivots = weight, threshold, [], None

    def head(self, rows):
        self.first.append(rows)

    def rows(self, rows):
        if self.pivots is None:
            self.pivots = _Part(pa.concat_tables(self.first).sort_by("id"), self.weight)
        out = []
        for at, part in chunks(rows["text"].combine_chunks()):
            for start in range(at, at + len(part), PART):
                own = rows.slice(start, min(PART, at + len(part) - start))
                texts = _Part(own, self.weight)
                both = _shared(texts, self.pivots, np.ones((len(own), len(self.pivots.ids)), bool))
                far = 1 - both / (np.add.outer(texts.total, self.pivots.total) - both)
                edges = _connected(texts.ids, self.pivots.ids, far <= 1 - self.threshold + 1e-9)
                ends = np.arange(len(own) + 1, dtype=np.int32) * far.shape[1]
                measured = own.select(["bucket", "id", "band", "size"]).append_column("far", pa.ListArray.from_arrays(ends, far.ravel()))
                out += [measured, edges]
        return pa.concat_tables(out, promote_options="default").select(MEASURED.names).cast(MEASURED).combine_chunks()


MEASURED = pa.schema([("bucket", pa.int64()), ("id", pa.int64()), ("band", pa.int32()), ("size", pa.int64()),
                      ("far", pa.list_(pa.float64())), ("a", pa.int64()), ("b", pa.int64())])


class _Compare(Group):
    """Compares the texts of two parts of a bucket, or all of one part."""

    def __init__(self, weight: np.ndarray, threshold: float):
        self.weight, self.threshold, self.first, self.part = weight, threshold, [], None

    def head(self, rows):
        self.first.append(rows)

    def _heads(self) -> _Part:
        if self.part is None:
            self.part = _Part(pa.concat_tables(self.first), self.weight)
        return self.part

    def _compare(self, a: _Part, b: _Part) -> pa.Table:
        band = self.first[0]["band"][0].as_py()
        pairs = np.minimum.outer(a.total, b.total) >= self.threshold * np.maximum.outer(a.total, b.total) * (1 - 1e-9)
        if a is b:
            pairs &= a.ids[:, None] < b.ids
        for k in range(band):  # compared there
            pairs &= a.bands[:, k, None] != b.bands[:, k]
        if pairs.any():
            both = _shared(a, b, pairs)
            pairs &= both >= self.threshold * (np.add.outer(a.total, b.total) - both) * (1 - 1e-9)
        return _connected(a.ids, b.ids, pairs)

    def rows(self, rows):
        return self._compare(self._heads(), _Part(rows, self.weight)) if self.first else None

    def end(self):
        return self._compare(self._heads(), self._heads()) if self.first and self.first[0]["alone"][0].as_py() else None


def _leftover(members: DataFrame, texts: DataFrame, weight: np.ndarray, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Compares the ``members(id, size, band, bucket, parts)`` of large buckets with
    pivots. Returns the edges found, and the members ``(id, size, band, bucket,
    label)`` that may have links outside their family, the texts of one ``label``."""
    turn = F.xxhash64("id", F.lit("pivot"))
    pivots = store(members.groupBy("bucket", F.pmod(turn, F.lit(PIVOTS)).alias("turn")).agg(
        F.min(F.struct(turn, "id")).alias("p"), F.any_value("parts").alias("parts")).select("bucket", "p.id", "parts"), "near_pivots")
    lots = F.ceil(F.col("parts") / LOT)
    key = F.xxhash64("bucket", "lot").alias("key")
    heads = pivots.select("bucket", "id", F.explode(F.sequence(F.lit(0).cast("bigint"), lots - 1)).alias("lot")).select(key, "id").join(texts, "id")
    rows = members.withColumn("lot", F.pmod(F.xxhash64("id", F.lit("lot")), lots)).select(key, "bucket", "id", "band", "size").join(texts, "id")
    seen = store(stream_groups(heads, rows, "key", lambda: _Measure(weight, threshold),
                               "bucket bigint, id bigint, band int, size bigint, far array<double>, a bigint, b bigint"), "near_measures")
    edges = store(seen.filter("a is not null").select("a", "b").distinct(), "near_pivot_edges")

    # A pivot's reach: its distance to the nearest text outside its family.
    family = components(edges)
    own = store(seen.filter("id is not null").drop("a", "b").join(family, "id", "left").withColumn("label", F.coalesce("label", "id")), "near_families")
    named = pivots.join(family, "id").groupBy("bucket").agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "label"))), lambda p: p.label).alias("families"))
    at = own.join(store(named, "near_pivot_families"), "bucket")
    reach = at.select("bucket", "label", F.posexplode(F.arrays_zip("far", "families"))).filter("label <> col.families").groupBy("bucket", "pos").agg(
        F.min("col.far").alias("reach")).groupBy("bucket").agg(F.map_from_entries(F.collect_list(F.struct("pos", "reach"))).alias("reach"))
    settled = F.exists(F.transform("far", lambda far, i: (F.get("families", i) == F.col("label")) & (
        far + (1 - threshold) + 1e-6 < F.coalesce(F.try_element_at("reach", i), F.lit(float("inf"))))), lambda x: x)
    left = at.join(store(reach, "near_reach"), "bucket", "left").filter(~settled)
    return edges, store(left.select("id", "size", "band", "bucket", "label"), "near_leftover")


def _parts(n: Column, shingles: Column) -> Column:
    return F.least(n, F.ceil(F.greatest(n / PART, shingles / PART_SHINGLES)))


def _apart(left: DataFrame) -> DataFrame:
    """``(id, band, bucket, own, other)``: each text's part of its bucket, and the
    parts to compare it with. A large family has parts of its own, which never meet."""
    families = store(left.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles")), "near_leftover_families").withColumn(
        "kind", F.when(F.col("n") >= PART / 4, F.col("label")))
    parts = families.groupBy("bucket", "kind").agg(F.sum("n").alias("n"), F.sum("shingles").alias("shingles")).select(
        "bucket", "kind", F.explode(F.sequence(F.lit(0).cast("bigint"), _parts(F.col("n"), F.col("shingles")) - 1)).alias("i"))
    listed = store(parts.groupBy("bucket").agg(F.collect_list(F.struct("kind", F.xxhash64("kind", "i").alias("part"))).alias("parts")), "near_leftover_parts")
    kind = F.col("kind")
    mine = F.filter("parts", lambda p: p.kind.eqNullSafe(kind))
    meets = F.filter("parts", lambda p: p.kind.isNull() | kind.isNull() | (p.kind != kind))
    return left.join(families.select("bucket", "label", "kind"), ["bucket", "label"]).join(listed, "bucket").select(
        "id", "band", "bucket", F.get(mine, F.pmod(F.xxhash64("id", F.lit("part")), F.size(mine)).cast("int")).part.alias("own"),
        F.explode(meets).alias("other")).withColumn("other", F.col("other.part"))


def _links(sets: DataFrame, docs: DataFrame, weight: np.ndarray, threshold: float) -> DataFrame:
    """Edges ``(a, b)`` that connect all ``sets`` which share a band and are similar."""
    bands = store(sets.select("id", "size", F.posexplode("bands").alias("band", "value")).select(
        "id", "size", "band", F.xxhash64("band", "value").alias("bucket")), "near_buckets")
    same = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"same{i}") for i in range(2)]
    # Of buckets with the same texts only the first has pairs that are new.
    buckets = store(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"), F.min("band").alias("band"), *same).filter(
        "n > 1").groupBy("n", "same0", "same1").agg(F.min(F.struct("band", "bucket", "shingles")).alias("b")).select(
        "b.bucket", _parts(F.col("n"), F.col("b.shingles")).alias("parts")), "near_bucket_sizes")
    members = store(bands.join(buckets, "bucket"), "near_bucket_members")

    wanted = sets.join(members.select("id").distinct(), "id", "left_semi").select("id", "set", "doc_id", "bands")
    holders = wanted.select(F.col("doc_id").alias("holder")).distinct().hint("shuffle_hash")
    held = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    texts = store(_with_sets(held).dropDuplicates(["set"]).join(wanted, "set").select("id", "text", "bands"), "near_texts")

    edges, left = _leftover(members.filter("parts > 1"), texts, weight, threshold)
    whole = F.lit(0).cast("bigint")
    dealt = members.filter("parts = 1").select("id", "band", "bucket", whole.alias("own"), whole.alias("other")).unionByName(_apart(left))
    dealt = store(dealt.select("id", "band", "own", "other", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("key")), "near_parts")
    heads = dealt.filter("own <= other").select("key", "id", "band", (F.col("own") == F.col("other")).alias("alone")).join(texts, "id")
    rows = dealt.filter("own > other").select("key", "id").join(texts, "id")
    return edges.unionByName(stream_groups(heads, rows, "key", lambda: _Compare(weight, threshold), "a bigint, b bigint"))


def near_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, group_id, group_size)`` for each document: the smallest ``doc_id``
    of its group, and the number of documents in it."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    weight = weights(docs)
    drawn = store(sketches(docs, weight), "near_sketches")
    sets = store(drawn.filter("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands")).withColumn("id", F.xxhash64("set")), "near_sets")
    groups = components(_links(sets, docs, weight, threshold))
    member = store(sets.select("set", "id").join(groups, "id", "left").select("set", F.coalesce("label", "id").alias("group")), "near_members")
    # Texts without words have no group, and meet no join.
    out = store(drawn.filter("set is not null").select("doc_id", "set").join(member, "set").select("doc_id", "group"), "near_documents")
    sizes = store(out.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")), "near_sizes")
    alone = drawn.filter("set is null").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size"))
    return out.join(sizes, "group").select("doc_id", "group_id", "group_size").unionByName(alone)


def report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of nearly equal texts."""
    return near_groups(read(spark, root, "documents"))
