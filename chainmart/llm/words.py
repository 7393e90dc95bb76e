"""Word and shingle hashes of many texts at once.

A word is a longest run of bytes other than space and the control characters
tab to carriage return. All functions work on the UTF-8 bytes of a whole batch
of texts with array operations, so no Python code runs per word. The same word
always gets the same 64-bit hash, on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20
"""Texts are hashed in groups of about this many bytes, which bounds memory."""

ROWS = 2000
"""Rows that a task works on at a time, for the same reason."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches.

    Arrow keeps freed memory for itself; here it is handed back after each batch.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


@dataclass
class Words:
    """The words of texts ``first`` to ``first + len(counts) - 1`` of a batch.

    ``hashes`` has one entry per word, text after text; ``counts`` the words of
    each text; ``starts`` and ``ends`` the byte span of each word in ``data``.
    """

    first: int
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Word index at which each text starts, and the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash the words of a string column, in parts of about ``PART_BYTES``.

    A null text has no words. With ``lower``, A-Z count as a-z.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    valid = np.asarray(texts.is_valid())
    table = _BYTE_LOWER if lower else _BYTE
    first, power, inverse = 0, _powers(_ODD, 1), _powers(_INVERSE, 1)
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_BYTES, "right")) - 1)
        low, part = int(offsets[first]), data[offsets[first] : offsets[last]]
        if len(part) > len(power):
            power, inverse = _powers(_ODD, len(part)), _powers(_INVERSE, len(part))
        inner = ~_SPACE[part]
        begins = inner.copy()
        begins[1:] &= ~inner[:-1]
        cuts = offsets[first:last] - low  # a text starts a word of its own
        cuts = cuts[cuts < len(part)]
        begins[cuts] = inner[cuts]
        stops = inner.copy()
        stops[:-1] &= ~inner[1:]
        before = cuts[cuts > 0] - 1
        stops[before] = inner[before]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * power[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _ODD)
        counts = np.diff(np.searchsorted(starts, offsets[first : last + 1] - low))
        if not valid[first:last].all():
            gone = np.repeat(~valid[first:last], counts)
            starts, ends, hashes = starts[~gone], ends[~gone], hashes[~gone]
            counts = np.where(valid[first:last], counts, 0)
        yield Words(first, counts, hashes, starts, ends, part)
        first = last


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; entry i starts at word i.

    Runs may cross from one text into the next: callers drop those with
    ``inside``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out + hashes[k : k + n]) * _ODD
        out ^= out >> np.uint64(32)
    return mix(out)


def inside(counts: Sequence[int] | np.ndarray, size: int) -> np.ndarray:
    """True for each word at which a run of ``size`` words of one text starts."""
    counts = np.asarray(counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(int(counts.sum()))
    return left >= size
