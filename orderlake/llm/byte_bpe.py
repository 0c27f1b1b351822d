"""Encode texts to byte-level BPE token ids, and decode them.

Texts are cut into words. The symbols of many new words lie in one flat array,
and each round merges every word's lowest-ranked pair at once; ranks come from
a binary search over sorted pair keys. A word is merged once for each task and
then looked up.

Defined results for odd input: a null text is encoded as an empty one, which
has no ids. Bytes that are not UTF-8 after decoding become U+FFFD.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.chunks import chunks
from orderlake.llm.lexicon import Lexicon, Runs, encode_by_words
from orderlake.llm.tables import read

# Unicode white space. The regex module's \s has a few control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
SLICE = 1 << 20  # bytes of text that are worked on at once
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it
    prints, else the next free one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        byte, vocab = byte_letters(), model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.letter = np.zeros(256, np.int64)
        tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            tokens[i] = bytes(byte[c] for c in token)
            if len(token) == 1:
                self.letter[byte[token]] = i
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.sizes = np.array([len(t) for t in tokens])
        self.starts, self.flat = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(tokens), np.uint8)

        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs])[order]
        self.first_ranks, self.first_merged = self._look_up(np.repeat(self.letter, 256), np.tile(self.letter, 256))

        self.cut = regex.compile(WORD).findall
        special = "|".join(map(regex.escape, self.special)) or "(?!)"
        self.stop = regex.compile(f"({special})").split
        space = re.sub(r"\\[ux]([0-9a-f]+)", r"\\x{\1}", SPACE)  # as Arrow writes it
        self.odd = "|".join([f"[{space}] ", f" [{space}]", r"\x{0}", *map(re.escape, self.special)])

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols and what it merges to."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_RANK), self.merged[at]

    def merge(self, words: list[str]) -> Runs:
        """Token ids of single words."""
        words = [w.encode() for w in words]
        flat = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        names, ids, counts = np.flatnonzero(sizes), np.zeros(len(flat), "<u4"), np.zeros(len(words), np.int64)
        starts, sizes = np.cumsum(sizes) - sizes, sizes[names]
        pair = flat.astype(np.int32) << 8
        pair[:-1] |= flat[1:]
        symbols, rank, merged = self.letter[flat], self.first_ranks[pair], self.first_merged[pair]
        rank[np.cumsum(sizes) - 1] = NO_RANK  # no pair reaches into the next word
        while len(names):
            lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            if (ended := lowest == NO_RANK).any():
                gone, n = np.repeat(ended, sizes), sizes[ended]
                ids[np.repeat(starts[names[ended]] - np.cumsum(n) + n, n) + np.arange(n.sum())] = symbols[gone]
                counts[names[ended]] = n
                symbols, rank, merged = symbols[~gone], rank[~gone], merged[~gone]
                names, sizes, lowest = names[~ended], sizes[~ended], lowest[~ended]
                if not len(names):
                    break
            take = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Of pairs that overlap, as in "aaa", every second one is merged.
            spot = np.arange(len(take))
            run = np.maximum.accumulate(np.where(np.diff(take, prepend=-2) > 1, spot, 0))
            take = take[(spot - run) % 2 == 0]
            symbols[take] = merged[take]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            last[take] = last[take + 1]
            stay = np.ones(len(symbols), bool)
            stay[take + 1] = False
            sizes = np.add.reduceat(stay, np.cumsum(sizes) - sizes, dtype=np.int64)
            symbols, rank, merged, last = symbols[stay], rank[stay], merged[stay], last[stay]
            # Only pairs that hold a new symbol have another rank now.
            new = take - np.arange(len(take))
            changed = np.zeros(len(symbols) + 1, bool)
            changed[new] = changed[new - 1] = True
            new = np.flatnonzero(changed[:-1])
            rank[new] = NO_RANK
            new = new[~last[new]]
            rank[new], merged[new] = self._look_up(symbols[new], symbols[new + 1])
        ends = np.cumsum(counts)
        return ids[np.repeat(starts - ends + counts, counts) + np.arange(len(ids) and ends[-1])], ends

    def parts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Texts as lists of strings that are encoded singly, in two groups, each
        with its texts' places.

        Where no white space touches a space, a space always starts a word, and
        texts are cut there. Others are cut into words and special tokens.
        """
        odd = pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)
        yield np.flatnonzero(~odd), pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~odd)), " ", "\0 "), "\0")
        lists = []
        for text in texts.filter(pa.array(odd)).to_pylist():
            cut = [[x] if i % 2 else self.cut(x) for i, x in enumerate(self.stop(text))]
            lists.append([w for words in cut for w in words])
        yield np.flatnonzero(odd), pa.array(lists, pa.list_(pa.string()))

    def encode(self, strings: list[str]) -> Runs:
        """Ids of strings that ``parts`` gave."""
        flat, ends = encode_by_words(lambda s: [] if s in self.special else self.cut(s), self.merge, strings)
        special = [i for i, s in enumerate(strings) if s in self.special]
        sizes = np.diff(ends, prepend=0)
        sizes[special] = 1
        return np.insert(flat, ends[special], [self.special[strings[i]] for i in special]), np.cumsum(sizes)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of the ids up to each of ``ends``."""
        sizes = self.sizes[ids]
        upto = np.append(0, np.cumsum(sizes))
        at = np.repeat(self.starts[ids] - upto[:-1], sizes) + np.arange(upto[-1])
        flat, cuts = self.flat[at].tobytes(), upto[np.append(0, ends)]
        return [flat[a:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])]


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each text."""

    def run(batches):
        bpe = ByteBpe(tokenizer_json)
        lexicon = Lexicon(bpe.encode)
        for batch in batches:
            for at, texts in chunks(batch.column(1).fill_null(""), SLICE):
                for rows, parts in bpe.parts(texts):
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at + rows)), lexicon.ids(parts)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids)`` with ``text``, the text that the ids stand for."""

    def run(batches):
        bpe = ByteBpe(tokenizer_json)
        for batch in batches:
            for at, ids in chunks(batch.column(1), SLICE // 4):
                texts = bpe.decode(ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer's file in ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def report(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, and digests of its ids and decoded text."""
    tokenizer = byte_tokenizer()
    return decode(encode(read(spark, root, "documents"), tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
