"""Words and word shingles of whole texts, hashed in bulk inside Spark tasks.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased. Texts are read
straight from Arrow's buffers; NumPy hashes every word of a slice of texts at
once (a polynomial over its bytes modulo 2**64, then mixed), so no Python
object is made per word. Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19

_U = np.uint64
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15 | 5
_BACK = pow(_STEP, -1, 2**64)
_MIX = [_U(x) for x in _rng.integers(2**62, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) * _U(2) + _U(1)]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept and grown as longer slices come."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(size, SLICE_BYTES + (SLICE_BYTES >> 2))
        table = np.full(size, _U(base), np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


@dataclass
class Texts:
    """A slice of texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> slice:
        return slice(self.first_row, self.first_row + len(self))


@dataclass
class Words:
    """Hashes, first and end bytes of all words of a slice; text i has words[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut an Arrow text column into slices of whole texts; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield Texts(row, values[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def hashed_words(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power_table(_STEP, len(data))[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _power_table(_BACK, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words (five at most) in reading order, and where each text's begin.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    n = np.diff(words.bounds)
    count = np.where(n >= size, n - size + 1, n > 0)
    bounds = np.zeros(len(n) + 1, np.int64)
    np.cumsum(count, out=bounds[1:])
    # Position of the first word of every shingle.
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], count)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out += padded[at + k] * _MIX[k]
    for i in np.flatnonzero((n > 0) & (n < size)):
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        out[bounds[i]] = sum((int(h) * int(m) for h, m in zip(own, _MIX)), len(own) * int(_MIX[-1])) % 2**64
    return mixed(out), bounds
