"""Pack tokenised documents into training windows with almost no padding.

A document is its token ids and one closing id. Full windows are cut off its
front. The rest goes whole to the window whose new fill level keeps the sum of
squared window counts over all levels smallest; that keeps levels mixed, so
later pieces find gaps that they fill exactly. Windows still open at the end of
a partition are cut anew into full ones, and the last tokens into windows of
powers of two, which need no padding.

Each partition is packed in one pass without a shuffle, holding only its open
windows. Give it a stored table, whose partitions a retried task reads again in
the same order.

Defined results for odd input: null and empty texts are the closing id alone.
Each row is a document of its own, also one that repeats a ``doc_id``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.byte_bpe import SLICE, SPACE, byte_letters
from orderlake.llm.chunks import chunks
from orderlake.llm.lexicon import Lexicon, Runs, encode_by_words
from orderlake.llm.tables import read

WINDOW = 2048
CLOSING_ID = 1
MARK = "Z"  # stands for the end of a word
SPECIAL = "<|"  # starts every special token

SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class WordIds:
    """Token ids of texts by a BPE tokenizer that works on single lower-case words
    and marks their ends, as little-endian 32-bit numbers.

    As no upper-case letter is left in the words, one can stand for the mark;
    many words then go through one call of a fast encoder whose pattern cuts
    behind the mark. Strings that may hold special tokens go through the
    tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        byte = byte_letters()
        names = [x for c in byte for x in (c, c + end)] + ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        raw = lambda name: bytes(byte[c] for c in name.removesuffix(end)) + MARK.encode() * name.endswith(end)
        ranks: dict[bytes, int] = {}
        for name in names:
            ranks.setdefault(raw(name), len(ranks))
        self.ids, self.ends = np.zeros(len(ranks), np.int32), np.zeros(len(ranks), bool)
        for name in names:
            self.ids[ranks[raw(name)]], self.ends[ranks[raw(name)]] = vocab[name], name.endswith(end)
        self.fast = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.cut = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+").findall

    def _words(self, words: list[str]) -> Runs:
        """Ids of single words in lower case."""
        found = np.array(self.fast.encode_ordinary(MARK.join([*words, ""])), np.int64)
        return self.ids[found], np.flatnonzero(self.ends[found]) + 1

    def encode(self, strings: list[str]) -> Runs:
        """Ids of strings that hold no ASCII white space."""
        # Lower case letter by letter: a sigma has one form, wherever it stands.
        texts = [unicodedata.normalize("NFC", s).replace("Σ", "σ").lower() for s in strings]
        flat, ends = encode_by_words(lambda t: [t] if t.isalpha() else [] if SPECIAL in t else self.cut(t), self._words, texts)
        if special := [i for i, t in enumerate(texts) if SPECIAL in t]:
            runs = np.split(flat, ends[:-1])
            for i in special:
                runs[i] = np.array(self.whole.encode(strings[i], add_special_tokens=False).ids, np.int32)
            flat, ends = np.concatenate(runs), np.cumsum([len(r) for r in runs])
        return flat, ends


class Packer:
    """Windows of one partition. A piece is ``(doc_id, start, doc_tokens, ids)``."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]
        self.counts = np.zeros(window + 1, np.int64)

    def add(self, doc_id, ids: bytes) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that are full now."""
        tokens, full = len(ids) // 4, self.window
        rest = tokens - tokens % full
        for start in range(0, rest, full):
            yield [(doc_id, start, tokens, ids[4 * start : 4 * (start + full)])]
        size = tokens - rest
        if size:
            level = self._level(size)
            window = self.open[level].pop() if level else []
            window.append((doc_id, rest, tokens, ids[4 * rest :]))
            if level:
                self.counts[level] -= 1
            if level + size == full:
                yield window
            else:
                self.open[level + size].append(window)
                self.counts[level + size] += 1

    def _level(self, size: int) -> int:
        """The level to add ``size`` tokens to; 0 opens a window."""
        before = self.counts[: self.window - size + 1]  # level 0 always counts none
        after = self.counts[size:].copy()
        after[-1] = -1  # a full window counts no more
        change = np.where(before > 0, after - before, np.iinfo(np.int64).max)
        change[0] = after[0]
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def close(self) -> Iterator[list[tuple]]:
        """Cut what is open into full windows, then into powers of two."""
        pieces = [p for level in self.open for window in level for p in window]
        left = sum(len(p[3]) // 4 for p in pieces)
        sizes = chain([self.window] * (left // self.window), (1 << b for b in range(self.window.bit_length(), -1, -1) if left % self.window >> b & 1))
        pieces.reverse()
        for size in sizes:
            window = []
            while size:
                doc_id, start, tokens, ids = pieces.pop()
                take = min(size, len(ids) // 4)
                window.append((doc_id, start, tokens, ids[: 4 * take]))
                if 4 * take < len(ids):
                    pieces.append((doc_id, start + take, tokens, ids[4 * take :]))
                size -= take
            yield window


def _table(windows: list[list[tuple]], first: int) -> pa.RecordBatch:
    rows = []
    for n, window in enumerate(windows, first):
        offset = 0
        for doc_id, start, tokens, ids in window:
            rows.append((doc_id, start, len(ids) // 4, tokens, n, offset, ids))
            offset += len(ids) // 4
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in SCHEMA.split(", ")])


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, closing_id: int = CLOSING_ID) -> DataFrame:
    """One row for each piece of a document, with its token ids and its place."""

    def run(batches):
        lexicon, packer = Lexicon(WordIds(tokenizer_json).encode), Packer(window)
        last, done = np.array([closing_id], "<u4").tobytes(), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, part in chunks(batch.column(1).fill_null(""), SLICE):
                texts = lexicon.ids(pc.ascii_split_whitespace(part))
                flat, ends, full = texts.flatten().to_numpy().tobytes(), texts.offsets.to_numpy().tolist(), []
                for doc_id, a, b in zip(batch.column(0).slice(at, len(part)).to_pylist(), ends, ends[1:]):
                    full += packer.add(doc_id, flat[4 * a : 4 * b] + last)
                if full:
                    yield _table(full, done)
                    done += len(full)
        if full := list(packer.close()):
            yield _table(full, done)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def word_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack(read(spark, root, "documents"), word_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
