"""Small made-up corpora, with the odd rows that real ones hold."""

from __future__ import annotations

import random

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("n_lines", T.StringType()),
                     T.StructField("key", T.StringType()), T.StructField("shard", T.StringType())])


def docs(spark, texts, ids=None):
    """Documents with extra columns whose names an operator might use itself."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None if (i or 0) % 3 else "en", "own", f"k{i}", None) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    """Made-up words, a line break now and then."""
    out = []
    for _ in range(words):
        out.append("".join(rng.choice("abcdefghijklmnop") for _ in range(2 + rng.randrange(vocabulary) % 7)))
        out.append("\n" if rng.random() < 0.05 else " ")
    return "".join(out).strip()


ODD_TEXTS = [None, "", " ", "\n", "\n\n", "é" * 20, "x" * 200_000, "a\r\nb\tc", "   ", "日本語のテキスト 🎉 é",
             "<|endoftext|>", "a" * 19, "A" * 20, "a" * 20, "\x00\x1c\x85 \x0b", "'s 'll don't I'VE 12345 !!!"]
