"""Rearrange documents for training on fill-in-the-middle.

A text is cut at two places between its lines, and its middle is moved to the end, with marks that
say what follows. Where the cuts lie depends on the document's id alone, so reruns agree.

To find a line's place in a text, its lines and characters have to be counted. Texts are cut into
chunks where a rolling hash of the last 16 bytes says so; equal passages thus give equal chunks in
whatever document they stand. Each task remembers the counts of the chunks it has seen, by their
whole content, and counts only new ones. Running sums over the chunks of a text lead to the chunk
that holds a cut, and only that one is searched.

Defined cases: missing and empty texts, and texts that hold a mark themselves, stay ``plain``; a
missing id counts as an empty one; repeated rows are treated alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import documents
from tablescope.llm.tokens import mix, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where so many bits of the hash are zero: after 1,024 bytes on average.
CHUNK_BITS = 10
#: Bytes of chunks whose counts a task remembers; beyond them it starts anew.
REMEMBERED = 1 << 25

_BYTES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_STEP = 0x9E3779B1


def chunk_ends(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where chunks end in the bytes of texts, which begin and end at ``texts``."""
    rolling = _BYTES[data]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + rolling[:-width] * np.uint32(pow(_STEP, width, 1 << 32))
    low = rolling >> np.uint32(32 - CHUNK_BITS) == 0
    ends = np.flatnonzero(low[:-1] & ~low[1:] & ((data[1:] & 0xC0) != 0x80)) + 1  # between characters
    return np.union1d(ends, texts[texts > 0])


class ChunkCounts:
    """How many line ends and characters a chunk has, kept by its content."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int]] = {}
        self.bytes = 0

    def __call__(self, chunk: bytes) -> tuple[int, int]:
        counts = self.known.get(chunk)
        if counts is None:
            counts = chunk.count(b"\n"), len(chunk.decode("utf-8", "replace"))
            self.bytes += len(chunk)
            if self.bytes > REMEMBERED:
                self.known, self.bytes = {}, len(chunk)
            self.known[chunk] = counts
        return counts


def line_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray, count: ChunkCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines of each text, and the characters before its two cuts.

    The cuts come after ``first`` and ``second`` lines, taken modulo the number of possible places.
    """
    lines, cuts = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.int64)
    for row, part in slices(texts):
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        if bounds[0] == bounds[-1]:
            continue
        data = np.frombuffer(part.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        ends = np.r_[0, chunk_ends(data, bounds)]
        whole = data.tobytes()
        counts = np.array([count(whole[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)])
        newlines, letters = np.cumsum(np.r_[[[0, 0]], counts], axis=0).T
        chunk = np.searchsorted(ends, bounds)  # every text begins and ends with a chunk
        for i in np.flatnonzero(np.diff(bounds)):
            lo, hi = chunk[i], chunk[i + 1]
            n = newlines[hi] - newlines[lo] + (data[bounds[i + 1] - 1] != 10)
            lines[row + i] = n
            for k, wish in enumerate((first, second)):
                after = wish[row + i] % (n + 1)
                if after == n:
                    cuts[k, row + i] = letters[hi] - letters[lo]
                elif after:
                    at = np.searchsorted(newlines, newlines[lo] + after) - 1
                    inside = data[ends[at] : ends[at + 1]]
                    end = np.flatnonzero(inside == 10)[newlines[lo] + after - newlines[at] - 1] + 1
                    cuts[k, row + i] = letters[at] - letters[lo] + np.count_nonzero((inside[:end] & 0xC0) != 0x80)
    return lines, cuts.min(0), cuts.max(0)


class Rearranged(NamedTuple):
    """Columns that describe a text and what became of it."""

    #: The number of lines.
    lines: Column
    #: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``.
    form: Column
    #: Characters of the prefix and of the middle; missing for plain texts.
    prefix_chars: Column
    middle_chars: Column
    output: Column


def rearranged(text: Column, doc_id: Column, seed: int = 7, share: int = 100, suffix_first: int = 50) -> Rearranged:
    """Move the middle of a text to its end.

    ``share`` is how many of a hundred texts are rearranged, and ``suffix_first`` how many of those
    begin with their suffix.
    """
    count = ChunkCounts()

    @F.arrow_udf("struct<lines:long,first:long,second:long>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = line_cuts(texts, first.to_numpy(), second.to_numpy(), count)
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["lines", "first", "second"])

    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    places = cut(text, draws[0], draws[1])
    before, until = places["first"].cast("int"), places["second"].cast("int")
    marked = [text.contains(mark) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = (text == "") | marked[0] | marked[1] | marked[2] | (draws[2] % 100 >= share)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), before))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, until + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, before + 1, until - before))
    output = F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return Rearranged(places["lines"], form, F.when(form != "plain", places["first"]), F.when(form != "plain", places["second"] - places["first"]), output)


def restored(output: Column, form: Column) -> Column:
    """The text from which a rearranged one was made; the marks in it are the only ones."""
    between = lambda begin, end: F.substring_index(F.substring_index(output, end, 1), begin, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus rearranged and restored: where it was cut, and digests of both texts."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    made = rearranged(F.col("text"), F.col("doc_id"))
    made = docs.select("doc_id", made.lines.alias("n"), made.form.alias("form"), made.prefix_chars.alias("prefix_chars"), made.middle_chars.alias("middle_chars"), made.output.alias("output"))
    return made.select(
        *(c for c in made.columns if c != "output"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
