"""Words of a whole Arrow text column as numpy arrays.

Operators that look at every word of a corpus run inside `mapInArrow`. These
helpers lay the UTF-8 bytes of many texts end to end, find the words of all of
them with array operations, and give each word a 64-bit hash, so no Python
object is created per word. Texts are taken in blocks of bounded size; a single
text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000    # arrays of eight bytes for each of these stay in a worker's memory
BLOCK_ROWS = 4096

_BASE = 0x9E3779B97F4A7C13          # odd, and 3 modulo 4, so powers stay invertible
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)

# ASCII white space separates words; every other byte belongs to one.
SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

# Digits, ASCII letters and every byte of a non-ASCII character belong to words.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B),
                    *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < length:
        grown = np.full(max(length, BLOCK_BYTES), base, dtype=np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
    return known[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values = values ^ (values >> np.uint64(29))
    return values * _MIX


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` takes the hash of any span of `data`."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, wherever the span lies."""
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(sums))[starts])


class HashIndex:
    """Finds the position of 64-bit hashes in a list of distinct ones."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(0))
        bits = max(8, int(4 * len(hashes)).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.levels: list[tuple[np.uint64, np.ndarray]] = []
        rest = np.arange(len(hashes))
        while len(rest):   # what shares a slot goes on to the next level
            shift = np.uint64(7 * len(self.levels) % 40)
            level = np.full(1 << bits, -1, dtype=np.int32)
            slots = (hashes[rest] >> shift) & self.mask
            level[slots] = rest
            self.levels.append((shift, level))
            rest = rest[level[slots] != rest]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions, -1 for what the list doesn't hold."""
        found = np.full(len(hashes), -1, dtype=np.int32)
        rows: slice | np.ndarray = slice(None)
        for shift, level in self.levels:
            at = level[(hashes >> shift) & self.mask]
            same = self.hashes[at] == hashes
            found[rows] = np.where(same & (at >= 0), at, -1)
            on = np.flatnonzero((at >= 0) & ~same)   # an empty slot ends the search
            if not len(on):
                break
            rows, hashes = on if isinstance(rows, slice) else rows[on], hashes[on]
        return found


@dataclass
class Words:
    """Words of consecutive texts: where they lie in `data`, and whose they are."""

    data: np.ndarray      # lower-cased UTF-8 bytes of all texts
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # words of text i are first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(running_hash(self.data), self.starts, self.ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    inside = letters[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(_LOWER[data], offsets, starts, ends, np.searchsorted(starts, offsets))


def blocks(batch: pa.RecordBatch, column: str,
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about `block_bytes` each; 1 to BLOCK_ROWS rows."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), at + BLOCK_ROWS, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def word_blocks(batches: Iterator[pa.RecordBatch], column: str, letters: np.ndarray,
                ) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Every block of rows with the words of its texts."""
    for batch in batches:
        for block in blocks(batch, column):
            yield block, find_words(*text_bytes(block.column(column)), letters)
