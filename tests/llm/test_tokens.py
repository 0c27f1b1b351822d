"""Token ids against the tokenizers library, and packing by its own rules."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from orderlake.llm import byte_bpe, packing
from tests.llm.corpus import ODD_TEXTS, docs, prose


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def odd_strings(rng, n):
    """Made-up strings of characters that tokenizers treat in special ways."""
    letters = [*" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2003\u2028\u200b\u3000", "'s", "'LL", "a", "É", "é", "Σ", "ſ", "ⅷ", "9", "--", "İ", "<|endoftext|>", "🎉", "ñ", "aaa", "word", "  "]
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 40))) for _ in range(n)]


def test_byte_bpe_equals_the_library(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + odd_strings(rng, 800) + [prose(rng, 200) for _ in range(50)]
    theirs, file = library("byte_bpe_50k.json"), byte_bpe.byte_tokenizer()
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs(spark, texts), file), file).collect()}
    for i, t in enumerate(texts):
        want = theirs.encode(t or "", add_special_tokens=False).ids
        assert list(got[i].ids) == want, repr(t)
        assert got[i].text == theirs.decode(want, skip_special_tokens=False)
    assert byte_bpe.encode(docs(spark, []), file).collect() == []


def test_ids_that_are_no_text_decode_like_the_library():
    rng, bpe, theirs = np.random.default_rng(0), byte_bpe.ByteBpe(byte_bpe.byte_tokenizer()), library("byte_bpe_50k.json")
    ids = rng.integers(0, 50257, 3000)
    ends = np.arange(3, 3001, 3)
    assert bpe.decode(ids, ends) == [theirs.decode(list(ids[e - 3 : e]), skip_special_tokens=False) for e in ends]


def test_packing(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + odd_strings(rng, 300) + [prose(rng, rng.choice([5, 100, 900, 4000])) for _ in range(150)]
    rows = packing.pack(docs(spark, texts), packing.word_tokenizer()).collect()
    theirs, pieces, windows = library("word_bpe_49k.json"), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for i, t in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == theirs.encode(t or "", add_special_tokens=False).ids + [1], repr(t)
        assert [r.start for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]] and {r.doc_tokens for r in parts} == {len(ids)}
    for rs in windows.values():
        rs.sort(key=lambda r: r.offset)
        filled = sum(r.length for r in rs)
        assert [r.offset for r in rs] == [0, *np.cumsum([r.length for r in rs])[:-1]]
        assert filled <= 2048 and filled & (filled - 1) == 0  # nothing to pad
    assert packing.pack(docs(spark, []), packing.word_tokenizer()).collect() == []


def test_few_windows_stay_open():
    rng, packer = random.Random(7), packing.Packer()
    lengths = [min(2047, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(20_000)]
    full = [w for i, n in enumerate(lengths) for w in packer.add(i, b"\0" * 4 * n)]
    assert sum(len(x) for x in packer.open) < 0.05 * len(full)
    assert sum(len(p[3]) for w in [*full, *packer.close()] for p in w) == 4 * sum(lengths)
