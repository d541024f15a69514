"""Encode texts as ids of a byte-pair vocabulary with word ends, and decode ids.

A text is normalised and split into words by the vocabulary's own pattern. The words of a batch
are encoded together, each different word once: their bytes lie in one flat array of symbols, and
in each round every word merges its lowest-ranked pair of neighbours, wherever it stands in the
word. Ranks come from a binary search over the sorted keys of all pairs. A word leaves the array
when no pair of it can be merged.

The vocabulary is a JSON file of the ``tokenizers`` library. The driver reads it, and executors get
its tables with their tasks.

Defined cases: a missing or empty text has no ids; the names of special tokens in a text stand for
these tokens; ids that the vocabulary lacks are left out when decoding. Characters count as letters
or digits by the Unicode version of the installed ``regex`` and ``unicodedata`` modules.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tablescope.llm.common import documents

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words that are encoded together, about; a long text is read in pieces of so many characters.
BATCH_WORDS, PIECE = 200_000, 1 << 19
_UNRANKED = np.iinfo(np.int64).max


def byte_names() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """The tables of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        model, splits = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"] or spec["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError(f"{path} is not a lower-case byte-pair vocabulary with word ends")
        ids = model["vocab"]
        self.word = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.between = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")" if longest_first else "(?!)")
        names = {i: name for name, i in (ids | self.special).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        self.inner = np.array([ids[c] for c in byte_names()])
        self.last = np.array([ids[c + model["end_of_word_suffix"]] for c in byte_names()])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([ids[a] * len(names) + ids[b] for a, b in pairs])
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs])

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, piece by piece; special tokens come with a blank before them."""
        for i, part in enumerate(self.between.split(text)):
            if i % 2:
                yield [" " + part]
                continue
            begin = 0
            while begin < len(part):  # no word or character spans a blank
                end = part.find(" ", begin + PIECE)
                end = len(part) if end < 0 else end
                # letter by letter, sigma has one small form
                yield self.word.findall(unicodedata.normalize("NFC", part[begin:end]).replace("Σ", "σ").lower())
                begin = end

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and how many each has."""
        ends = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: ends[-1]]
        symbols, of = self.inner[data], np.repeat(np.arange(len(words)), np.diff(ends))
        symbols[ends[1:] - 1] = self.last[data[ends[1:] - 1]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] * len(self.names) + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbols), _UNRANKED)
            rank[:-1] = np.where((self.keys[at] == key) & (of[1:] == of[:-1]), self.ranks[at], _UNRANKED)
            first = np.r_[True, of[1:] != of[:-1]]
            begins = np.flatnonzero(first)
            least = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.r_[begins, len(of)]))
            over = least == _UNRANKED
            done.append((of[over], symbols[over]))
            hit = (rank == least) & ~over
            # of pairs that share a symbol, as in "aaa", every other one is merged
            places = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], places, 0))
            hit &= (places - run) % 2 == 0
            symbols[hit] = self.merged[rank[hit]]
            keep = ~over & ~np.r_[False, hit[:-1]]
            symbols, of = symbols[keep], of[keep]
        of, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.empty(0, np.int64),) * 2
        order = np.argsort(of, kind="stable")
        return symbols[order], np.bincount(of, minlength=len(words))

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a list of words, and how many each has."""
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        ids, sizes = self.merge(coded.dictionary)
        begins = np.cumsum(sizes) - sizes
        for i, word in enumerate(coded.dictionary.to_pylist()) if self.special else ():
            if word[0] == " ":
                ids[begins[i]], sizes[i] = self.special[word[1:]], 1
        own = coded.indices.to_numpy()
        n = sizes[own]
        return ids[np.repeat(begins[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], n

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        total, found, words, rows = np.zeros(len(texts) + 1, np.int64), [np.empty(0, np.int32)], [], []

        def flush() -> None:
            ids, n = self._ids(words)
            found.append(ids.astype(np.int32))
            of = np.repeat([r for r, _ in rows], [k for _, k in rows])
            total[1:] += np.bincount(of, n, len(texts)).astype(np.int64)
            words.clear()
            rows.clear()

        for row, text in enumerate(texts):
            for some in self.words(text.as_py() or ""):
                words += some
                rows.append((row, len(some)))
                if len(words) >= BATCH_WORDS:
                    flush()
        if words:
            flush()
        return pa.ListArray.from_arrays(pa.array(np.cumsum(total), pa.int32()), pa.array(np.concatenate(found)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The names of each list's tokens, with blanks between them."""
        flat, sizes = ids.flatten().to_numpy(zero_copy_only=False), ids.value_lengths().fill_null(0).to_numpy()
        known = (flat >= 0) & (flat < len(self.names))
        known[known] = self.names.is_valid().to_numpy(zero_copy_only=False)[flat[known].astype(np.int64)]
        ends = np.r_[0, np.cumsum(known)][np.r_[0, np.cumsum(sizes)]]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.names.take(pa.array(flat[known].astype(np.int64)))), " ")


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text, as an array of integers.

    The column counts as not deterministic, so that Spark works it out once however often a query names it.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts)

    return encode.asNondeterministic()(text)


def decoded_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that an array of ids stands for: lower-case tokens with their word ends."""

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return decode(ids)


def _digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids, as little-endian numbers of 32 bits."""
    flat, ends = ids.flatten().to_numpy().astype("<u4"), np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
    return pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def encoded_documents(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every document of the corpus encoded and decoded again: how many ids, and digests of ids and text.

    ``folder`` holds the vocabulary file; by default the environment variable TOKENIZER_DIR names it.
    """
    vocabulary = Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    coded = documents(spark, base_dir).select("doc_id", token_ids(F.col("text"), vocabulary).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_digest, StringType())("ids").alias("ids_sha256"),
        F.sha2(decoded_text(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
