"""Vectorised text helpers: Arrow string columns as byte arrays, words as 64-bit hashes.

Everything here runs inside tasks on one Arrow batch at a time.  A batch is cut
into blocks of a few megabytes (a longer document is a block of its own), so the
working set does not depend on the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
WORD_SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _table(alphabet: np.ndarray) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    return values[alphabet]


_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
CASED = _table(_BYTES)
FOLDED = _table(LOWER)
#: Letters, digits and every byte of a non-ASCII character; all else separates words.
WORD_BYTES = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((LOWER >= 97) & (LOWER <= 122))
    | (_BYTES >= 128)
)
#: All but white space.
TOKEN_BYTES = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


@lru_cache(maxsize=2)
def powers(size: int, inverse: bool = False) -> np.ndarray:
    base = pow(BASE, -1, 1 << 64) if inverse else BASE
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    size = 1 << max(21, int(n).bit_length())
    return powers(size, inverse)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of each block of a batch; a null text is empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def prefix_hash(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Running polynomial hash: the hash of ``data[a:b]`` is ``span_hash(out, a, b)``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers(len(data))[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (prefix[end] - prefix[start]) * _powers(len(prefix), inverse=True)[start]


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each document (and in all)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[full] = inside[full]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z folded), and the number of words before each document (and in all)."""
    start, end, first = word_spans(data, offsets, WORD_BYTES)
    return mix(span_hash(prefix_hash(data, FOLDED), start, end)), first


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + words[i : i + n]
    return mix(out)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def sliding_max(values: np.ndarray, size: int) -> np.ndarray:
    return ~sliding_min(~values, size)
