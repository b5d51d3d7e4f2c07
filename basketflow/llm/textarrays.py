"""Whole batches of text as flat numpy arrays: bytes, words, lines and their hashes.

The jobs of this package read documents as Arrow batches inside Spark tasks.
These helpers cut a batch into chunks of a few megabytes, so that memory does
not follow the batch size, and find words and lines of all its documents at
once. A document is never cut: one longer than a chunk gets a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


@dataclass
class TextChunk:
    """Documents `first` to `first + len(self)` of a batch, each followed by one line break."""

    first: int
    data: np.ndarray  # bytes of all documents
    bounds: np.ndarray  # document i lies in data[bounds[i] : bounds[i + 1] - 1]

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Chunks of about max_bytes; a null text counts as an empty one."""
    texts = pc.cast(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, pa.large_string())
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    totals = np.cumsum(sizes + 1)
    first = 0
    while first < len(texts):
        before = totals[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(totals, before + max_bytes, "right")))
        part = pc.fill_null(texts.slice(first, last - first), "")
        part = pa.concat_arrays([pc.binary_join_element_wise(part, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))])
        offsets = np.frombuffer(part.buffers()[1], np.int64, len(part) + 1 + part.offset)[part.offset :]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        yield TextChunk(first, data, offsets - offsets[0])
        first = last


@cache
def space_table() -> np.ndarray:
    """True for the six bytes that separate words: space and 0x09 to 0x0D."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def word_spans(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each document the number of words before it."""
    space = space_table()[chunk.data]
    inside = np.empty(len(space) + 1, np.int8)
    inside[0] = 0
    inside[1:] = ~space
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    return starts, ends, np.searchsorted(starts, chunk.bounds)


def line_spans(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines (split at line feeds), and for each document the number before it."""
    ends = np.flatnonzero(chunk.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[: len(ends)]
    return starts, ends, np.searchsorted(starts, chunk.bounds)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64((salt * _STEP + 0x632BE59BD9B4E019) % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257))


_powers: dict[int, np.ndarray] = {}


def _power_table(step: int, size: int) -> np.ndarray:
    """step ** i modulo 2 ** 64 for i below size, kept between calls up to the usual chunk size."""
    table = _powers.get(step)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), step, np.uint64)
        table[0] = 1
        with np.errstate(over="ignore"):
            np.multiply.accumulate(table, out=table)
        if size <= 4 * CHUNK_BYTES:
            _powers[step] = table
    return table[:size]


class SpanHasher:
    """64-bit rolling hash of any span of an array of bytes or code points, in constant time each."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        values = _byte_values()[data] if data.dtype == np.uint8 else mix(data)
        self.sums = np.zeros(size, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(values * _power_table(_STEP, size)[:-1], out=self.sums[1:])
        self.back = _power_table(_STEP_INVERSE, size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def owners(before: np.ndarray) -> np.ndarray:
    """The document of each item, from the number of items before each document."""
    return np.repeat(np.arange(len(before) - 1), np.diff(before))


def sums_by_document(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sum of values of each document's items."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[before])


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words, for every start that has so many after it."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = out * np.uint64(_STEP) + words[k : k + n]
    return mix(out, size)


def flat_spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each span, one span after the other."""
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(starts) else np.zeros(0, np.int64)
    return np.arange(len(shift)) + shift


class IntMap:
    """A fixed map from non-negative 64-bit integers to integers, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.bits))
        self.mask, self.keys, self.values = size - 1, np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):  # each free slot takes one of the keys that want it; the others try the next slot
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[left[free]]
            placed = self.keys[slot] == keys[left]
            self.values[slot[placed]] = values[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((keys.astype(np.uint64) * np.uint64(_STEP)) >> self.bits).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], -1)
        left = np.flatnonzero((found != keys) & (found >= 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            found = self.keys[slot]
            hit = found == keys[left]
            out[left[hit]] = self.values[slot[hit]]
            more = ~hit & (found >= 0)
            left, slot = left[more], slot[more]
        return out
