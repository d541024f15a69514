"""Vectorised hashing of words over Arrow string batches.

A word's hash is a polynomial over its bytes, so that the hashes of all words of a
batch come from one running sum over its bytes; no Python code runs for each word.
Letters A to Z count as a to z. Words are runs of bytes other than the ASCII blanks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
#: All bytes but ASCII letters and those of other characters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``n``."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 8 * SLICE_BYTES:  # don't keep what a single very long text needed
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into slices of bounded size; yields the first row and the slice."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def span_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``values``, which depends on its values and their order alone."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[begins]) * inverse[begins])


class Words(NamedTuple):
    """All words of a slice of texts."""

    #: One hash a word.
    hashes: np.ndarray
    #: Where each text's words begin in ``hashes``, with their number at the end.
    of_text: np.ndarray
    #: The bytes of the slice, and where each word begins and ends in them.
    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def read_words(texts: pa.Array, between: np.ndarray = _BLANK) -> Words:
    """The words of a slice; ``between`` marks the bytes that separate them."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    none = np.empty(0, np.int64)
    if bounds[-1] == bounds[0]:
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none.astype(np.uint8), none, none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    letter = ~between[data]
    cut = np.zeros(len(data) + 1, bool)  # a word never spans two texts
    cut[bounds] = True
    begins = letter & cut[:-1]
    begins[1:] |= letter[1:] & ~letter[:-1]
    ends = letter & cut[1:]
    ends[:-1] |= letter[:-1] & ~letter[1:]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(_byte_values()[data], begins, ends)
    return Words(hashes, np.searchsorted(begins, bounds), data, begins, ends)


def beginnings(found: Words, n: int) -> np.ndarray:
    """One hash for the first ``n`` bytes of each word."""
    hashes = span_hashes(_byte_values()[found.data], found.begins, np.minimum(found.begins + n, found.ends))
    return mix(hashes + np.uint64(n))


def groups(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted keys begins, with the length at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
