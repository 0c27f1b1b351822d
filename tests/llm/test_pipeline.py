"""The whole pipeline on a small corpus with planted faults."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm.tables import read


def test_stages_drop_what_they_should(spark, data_root, scratch):
    own = read(spark, f"{data_root}/sf0.001", "documents")
    columns, (first, second) = own.columns, own.orderBy(F.desc(F.length("text"))).take(2)
    words = second.text.split(" ")  # two documents only: lines of three would go before
    words[len(words) // 2] = "another"
    notice = "A notice that stands in many documents"
    planted = [(900_001, first.text), (900_002, " ".join(words)), (900_003, "12345 !!!"), (900_004, None), (900_005, ""),
               (900_006, "Съешь же ещё этих мягких французских булок, да выпей чаю.")]
    rng = random.Random(1)
    lines = [line for (t,) in own.select("text").limit(50).collect() for line in t.split("\n") if len(line) > 60]
    planted += [(900_010 + i, f"{rng.choice(lines)} {rng.choice(lines)}\n{notice}") for i in range(5)]
    more = spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in planted], own.schema)
    own.unionByName(more).write.parquet(f"{scratch}/documents.parquet")

    docs, kept = read(spark, scratch, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch}/{name}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    known, lines, near = kept
    assert not {900_003, 900_004, 900_005, 900_006} & set(known) and {r.doc_id for r in own.collect()} <= set(known)
    assert [i for i in range(5) if notice in lines[900_010 + i]] == [4] and set(lines) == set(known)
    assert {first.doc_id, second.doc_id} <= set(near) and not {900_001, 900_002} & set(near)
    packed = corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()
    assert {r.doc_id for r in packed} == set(near)


def test_repeated_ids_and_clashing_columns(spark, scratch):
    """Made-up rows: one id with two texts, copies without an id, and columns named
    as the stages' own."""
    rng = random.Random(2)
    a, b = (" ".join("".join(rng.choice("aeioklmnrst") for _ in range(6)) for _ in range(80)) for _ in range(2))
    rows = [(1, a, "en", 7), (1, b, "en", 8), (2, b, "en", 9), (None, a, "en", 10), (None, a, "en", 11)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert sorted(r.score for r in left.collect()) == [7, 8]
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert known.columns == docs.columns and sorted(r.score for r in known.collect()) == [7, 8, 9, 10, 11]
