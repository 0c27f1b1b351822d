"""Predict the language of texts from which languages their n-grams occur in.

The frequent four-byte n-grams of each language fill a Bloom filter. The filters
are bit-sliced: a cell holds one bit for each of eight languages, so combining
an n-gram's three cells gives all languages that contain it. Counting the bits
over a text gives each language's share of its n-grams; the share that chance
would give in a filter so full is taken off, and the largest share decides.

N-grams are learned from a bounded sample of labelled texts: about ``SAMPLE``
for each language, drawn by a hash of ``doc_id``, and the ``GRAMS`` found in
most of them. Prediction reads whole texts of all documents and nothing else.

Defined results for odd input: texts that are null or have no letters are
``und`` with score 0. A text without any known n-gram, or a table without
labels, gives the first language by name, or ``und``, with score 0. Ties go to
the first language by name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.chunks import chunks
from orderlake.llm.tables import read

SAMPLE = 1000
GRAMS = 1500
CELLS = 1 << 18
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of all texts in one array, and where each text's end.

    Texts are in lower case with everything but letters as spaces; n-grams with
    two spaces in a row are left out.
    """
    framed = pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "   ", " ")
    offsets = np.frombuffer(framed.buffers()[1], np.int32)[framed.offset : framed.offset + len(framed) + 1].astype(np.int64)
    letter = np.full(256, 32, np.uint8)
    letter[97:123], letter[128:] = np.arange(97, 123), np.arange(128, 256)
    data = letter[np.frombuffer(framed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24 if len(wide) > 3 else wide[:0]
    space = data == 32
    double = space[:-1] & space[1:]
    keep = ~(double[:-2] | double[1:-1] | double[2:]) if len(wide) > 3 else double[:0]
    kept = np.append(0, np.cumsum(keep))
    return grams[keep], kept[np.minimum(offsets[1:], len(keep))]


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    wide = grams.astype(np.uint64)
    with np.errstate(over="ignore"):
        return [(wide * np.uint64(h) >> np.uint64(40)).astype(np.int64) % CELLS for h in HASHES]


class LanguageFilters:
    """``grams`` holds the n-grams of each language."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.slices = [np.zeros(CELLS, np.uint8) for _ in range(0, len(grams), 8)]
        for i, name in enumerate(self.languages):
            for cells in _cells(grams[name]):
                self.slices[i // 8][cells] |= np.uint8(1 << i % 8)
        full = [np.mean(self.slices[i // 8] >> i % 8 & 1) for i in range(len(grams))]
        self.chance = np.array(full) ** len(HASHES)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of n-grams found, less chance."""
        return np.concatenate([np.zeros((0, len(self.languages))), *(self._shares(part) for _, part in chunks(texts))])

    def _shares(self, texts: pa.Array) -> np.ndarray:
        grams, ends = _ngrams(texts)
        counts, cells = np.diff(ends, prepend=0), _cells(grams)
        out = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            if i % 8 == 0:
                own = self.slices[i // 8]
                found = own[cells[0]] & own[cells[1]] & own[cells[2]]
            hits = np.append(0, np.cumsum(found >> i % 8 & 1, dtype=np.int64))[ends]
            out[:, i] = np.diff(hits, prepend=0) / np.maximum(counts, 1)
        return np.clip((out - self.chance) / (1 - self.chance), 0, 1)


def learn(labelled: DataFrame) -> LanguageFilters:
    """Filters from ``labelled(doc_id, text, lang)``; rows without a label are left out."""
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters({})
    chance = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE / n)]), F.col("lang"))
    drawn = known.filter(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53)) < chance)

    def run(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            grams, ends = _ngrams(batch.column(1))
            sizes = np.diff(ends, prepend=0)
            own = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(32) | grams
            own = np.unique(own)  # once a text
            pair = langs.indices.to_numpy().astype(np.uint64)[(own >> np.uint64(32)).astype(np.int64)] << np.uint64(32) | own & np.uint64(0xFFFFFFFF)
            pair, n = np.unique(pair, return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array((pair >> np.uint64(32)).astype(np.int64))),
                                              pa.array((pair & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    found = drawn.select("lang", "text").mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = found.withColumn("place", place).filter(F.col("place") <= GRAMS).groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    return LanguageFilters({lang: np.zeros(0, np.uint32) for lang in counts} | {r.lang: np.array(r.grams, np.uint32) for r in rows.collect()})


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the language's part of all shares,
    and ``known``, the share of the text's n-grams that the language has."""
    names = pa.array([*filters.languages, UNKNOWN], pa.string())
    kept = docs.drop("lang_pred", "score", "known")
    place = kept.columns.index("text")

    def run(batches):
        for batch in batches:
            shares = filters.shares(batch.column(place))
            shares = np.column_stack([shares, np.zeros(len(shares))])  # for a table without labels
            best = shares.argmax(axis=1)
            top = shares[np.arange(len(best)), best]
            score = top / np.maximum(shares.sum(axis=1), 1e-12)
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(best)), pa.array(score), pa.array(top)],
                                             names=[*batch.schema.names, "lang_pred", "score", "known"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    guessed = kept.mapInArrow(run, f"{kind}, lang_pred string, score double, known double")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    zero = lambda c: F.when(letters, F.col(c)).otherwise(0.0)
    return guessed.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN), "score": zero("score"), "known": zero("known")})


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document."""
    docs = read(spark, root, "documents")
    filters = learn(docs.filter(~held_out(F.col("doc_id"))))
    return predict(docs.select("doc_id", "text"), filters).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
