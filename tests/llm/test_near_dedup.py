"""Near duplicates against weighted similarities of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from orderlake.llm import near_dedup
from tests.llm.corpus import ODD_TEXTS, docs


def made_up(rng, words):
    return [f"{rng.choice('bcdfgklmnprst')}{rng.randrange(4000)}" for _ in range(words)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def corpus(rng):
    texts = []
    for _ in range(40):  # families of a text and its edited copies
        base = made_up(rng, rng.choice([60, 200, 500]))
        texts += [edited(rng, base, rng.randrange(0, 1 + len(base) // 60)) for _ in range(rng.choice([2, 3, 6]))]
    base = made_up(rng, 300)
    texts += [edited(rng, base, 1) for _ in range(120)]  # a bucket too large for all pairs
    passage = made_up(rng, 80)
    texts += [made_up(rng, 150) + passage + made_up(rng, 150) for _ in range(60)]  # alike in a passage only
    texts += [made_up(rng, 100) for _ in range(100)]
    rng.shuffle(texts)
    return [" ".join(t) for t in texts]


def test_groups_are_components_of_similar_texts(spark):
    rng = random.Random(8)
    texts = corpus(rng) + ODD_TEXTS
    table = docs(spark, texts)
    got = {r.doc_id: r for r in near_dedup.near_groups(table).collect()}
    assert len(got) == len(texts)

    weight = near_dedup.weights(table)
    with np.errstate(over="ignore"):
        s = near_dedup.Shingles(pa.array(texts))
    sets = [dict(zip(s.ids[a:b].tolist(), s.counts[a:b] * weight[(s.ids[a:b] % near_dedup.CELLS).astype(int)]))
            for a, b in zip([0, *s.ends], s.ends)]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            both = sum(min(w, b[k]) for k, w in a.items() if k in b)
            if both and both >= 0.8 * (sum(a.values()) + sum(b.values()) - both):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    want = [root(i) for i in range(len(texts))]
    wrong = [i for i in range(len(texts)) if got[i].group_id != want[i]]
    assert len(wrong) <= 0.01 * len(texts), wrong  # sampling may miss a pair near the threshold
    sizes = Counter(r.group_id for r in got.values())
    assert all(r.group_size == sizes[r.group_id] for r in got.values()) and max(sizes.values()) >= 120


def test_all_pairs_of_a_large_bucket_count(spark, monkeypatch):
    rng = random.Random(10)
    passage = made_up(rng, 400)
    texts = []
    for _ in range(30):  # families in one bucket, alike in a passage only
        own = made_up(rng, 250)
        texts += [" ".join(passage + edited(rng, own, 1)) for _ in range(5)]
    hot = made_up(rng, 300)
    texts += [" ".join(edited(rng, hot, 1)) for _ in range(90)]
    monkeypatch.setattr(near_dedup, "PART", 40)
    got = {r.doc_id: r for r in near_dedup.near_groups(docs(spark, texts)).collect()}
    assert [(got[i].group_id, got[i].group_size) for i in range(150)] == [(i - i % 5, 5) for i in range(150)]
    assert [(got[i].group_id, got[i].group_size) for i in range(150, 240)] == [(150, 90)] * 90


def test_shingles_are_those_of_the_words():
    texts = ["One two, three four five SIX", "one two three", "", None, "a b c d e f a b c d e", "  é ü  "]
    with np.errstate(over="ignore"):
        s = near_dedup.Shingles(pa.array(texts))
        alone = near_dedup.Shingles(pa.array(["two three four five six", "one TWO three!"]))
    assert np.diff(s.ends, prepend=0).tolist() == [2, 1, 0, 0, 6, 1]
    assert s.counts.tolist() == [1, 1, 1, *s.counts[3:9].tolist(), 1] and sorted(s.counts[3:9]) == [1] * 5 + [2]
    assert alone.ids[0] in s.ids[:2] and alone.ids[1] == s.ids[2]


def test_draws_agree_as_often_as_sets_are_similar():
    rng = random.Random(9)
    base = made_up(rng, 2000)
    pair = pa.array([" ".join(base), " ".join(edited(rng, base, 40))])
    with np.errstate(over="ignore"):
        s = near_dedup.Shingles(pair)
        draws = np.concatenate([near_dedup.Sampler(np.full(near_dedup.CELLS, w, np.float32))(s) for w in np.linspace(1, 9, 30)], axis=1)
    a, b = (set(s.ids[x:y].tolist()) for x, y in ((0, s.ends[0]), (s.ends[0], s.ends[1])))
    assert abs((draws[0] == draws[1]).mean() - len(a & b) / len(a | b)) < 0.08


def test_odd_tables(spark):
    assert near_dedup.near_groups(docs(spark, [])).collect() == []
    got = near_dedup.near_groups(docs(spark, ["a b c d e f", "A b c d e, f", None, "", "a b c d e f"], ids=[4, 2, 9, None, 4])).collect()
    assert sorted((r.doc_id or -1, r.group_id or -1, r.group_size) for r in got) == [(-1, -1, 1), (2, 2, 3), (4, 2, 3), (4, 2, 3), (9, 9, 1)]


def test_rows_without_or_with_repeated_ids(spark):
    rng = random.Random(11)
    one, two = made_up(rng, 200), made_up(rng, 200)
    texts = [" ".join(t) for t in (one, edited(rng, one, 1), two, edited(rng, two, 1), one)]
    got = near_dedup.near_groups(docs(spark, texts, ids=[1, None, 1, 5, 1])).collect()
    assert sorted((r.doc_id or 0, r.group_id, r.group_size) for r in got) == [(0, 1, 3), (1, 1, 2), (1, 1, 3), (1, 1, 3), (5, 1, 2)]
