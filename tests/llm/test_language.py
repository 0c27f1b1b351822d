"""Languages on held-out texts and on odd ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import language
from orderlake.llm.tables import read
from tests.llm.corpus import ODD_TEXTS, docs


def test_held_out_accuracy(spark, data_root):
    truth = read(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    rows = language.report(spark, f"{data_root}/sf0.01").join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_tables(spark):
    texts = ["the cat sat on the mat and looked at the dog", "le chat est sur la table avec un chien"] * 3
    table = spark.createDataFrame([(i, t, "fr" if i % 2 else "en") for i, t in enumerate(texts)] + [(9, "x", None), (10, None, "de")],
                                  "doc_id bigint, text string, lang string")
    filters = language.learn(table)
    assert filters.languages == ["en", "fr"]
    got = {r.doc_id: r for r in language.predict(docs(spark, ["THE CAT AND THE DOG", "un chat avec une table", *ODD_TEXTS]), filters).collect()}
    assert len(got) == 2 + len(ODD_TEXTS) and (got[0].lang_pred, got[1].lang_pred) == ("en", "fr") and got[0].key == "k0"
    for i, t in enumerate(ODD_TEXTS, 2):
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in t or "")) and 0 <= got[i].score <= 1
    assert language.predict(docs(spark, []), filters).collect() == []
    blank = language.learn(table.filter("false"))
    assert {r.lang_pred for r in language.predict(docs(spark, ["word", None]), blank).collect()} == {"und"}


def test_filters_find_every_language_of_an_ngram():
    rng = np.random.default_rng(1)
    grams = {f"l{i:02d}": rng.integers(0, 2**32, 2000).astype(np.uint32) for i in range(11)}
    grams["l10"][:500] = grams["l03"][:500]
    filters = language.LanguageFilters(grams)
    for i, name in enumerate(filters.languages):
        cells = language._cells(grams[name])
        own = filters.slices[i // 8]
        assert (own[cells[0]] & own[cells[1]] & own[cells[2]] & (1 << i % 8)).all()
    assert filters.shares(pa.array(["", "abc"])).shape == (2, 11)
