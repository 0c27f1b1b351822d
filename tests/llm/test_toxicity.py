"""Restored spellings, and toxicity scores of texts kept from learning."""

import random
import zlib

import pytest

from orderlake.llm import toxicity
from tests.llm.corpus import ODD_TEXTS, docs

# Made-up insults, and everyday words that share letters with them.
INSULTS = ["blockhead", "nitwit", "dunderpate", "lowlife", "halfwit"]
PLAIN = "the river runs below an old mill where people walk and talk of weather wheat light wood bread hills and winter".split()


def disguise(rng, word):
    """One of the ways in which people write a word so that filters miss it."""
    way = rng.randrange(4)
    if way == 0:
        return "".join({"o": "0", "i": "1", "e": "3", "a": "@", "t": "7"}.get(c, c) for c in word)
    if way == 1:
        return rng.choice(" .-").join(word)
    if way == 2:
        at = rng.randrange(1, len(word))
        return word[:at] + word[at] * 4 + word[at + 1 :]
    return word.upper()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 4 == 0
        words = [rng.choice(PLAIN) for _ in range(rng.randrange(5, 60))]
        if toxic:
            insult = rng.choice(INSULTS)
            words.insert(rng.randrange(len(words)), disguise(rng, insult) if i % 8 == 0 else insult)
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic) if i % 50 else None))
    rows += [(5000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    folder = str(tmp_path_factory.mktemp("toxic"))
    docs(spark, [t for _, t in rows], [i for i, _ in rows]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(rows)


def test_texts_kept_from_learning_are_told_apart(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in toxicity.report(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    held = [r for i, r in got.items() if r.held_out and i < 5000]
    toxic, clean = ([r.predicted for r in held if (r.doc_id % 4 == 0) == kind] for kind in (True, False))
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.02 * len(clean)
    disguised = [r.predicted for r in held if r.doc_id % 8 == 0]
    assert sum(disguised) >= 0.85 * len(disguised)


def test_disguised_words_are_restored(spark, corpus):
    letters = toxicity.learn_letters(spark.read.parquet(f"{corpus[0]}/documents.parquet"))
    rng = random.Random(12)
    wanted = [(disguise(rng, w), w) for w in INSULTS for _ in range(8)]
    found = [toxicity.PIECE.sub(lambda m: letters.restore(m.group()), d.lower()) for d, _ in wanted]
    assert sum(f == w for f, (_, w) in zip(found, wanted)) >= 0.9 * len(wanted)
    texts = {r.doc_id: r.text for r in toxicity.restore(docs(spark, ["An old m1ll", None, "", "x" * 100_000]), letters).collect()}
    assert texts[0] == "an old mill" and texts[1] is None and texts[2] == "" and len(texts[3]) <= 2


def test_tables_without_labels_or_rows(spark):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    some = docs(spark, ["a text", None])
    assert [r.score for r in toxicity.score(some, toxicity.learn(some, none)).collect()] == [0, 0]
    empty = docs(spark, [])
    assert toxicity.score(empty, toxicity.learn(empty, none)).collect() == []
