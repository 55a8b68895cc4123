"""Text columns as flat numpy arrays: bytes, code points, words and rolling hashes.

Batches of documents are worked on as one long array with document offsets,
so that a task runs a few array operations per block of text instead of a
Python loop per character or per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 18  # text worked on at once; a longer document forms a block of its own

_SPACE_BYTES = np.zeros(256, dtype=bool)
_SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_CHAR_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers of this session get texts by size: their lengths differ by orders of magnitude."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


class TextBlock(NamedTuple):
    """Some consecutive documents: UTF-8 bytes, and where each document starts (one more entry for the end)."""

    data: np.ndarray
    starts: np.ndarray


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``limit`` bytes. NULL counts as the empty text."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def code_points(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points, the byte at which each starts (one more entry for the end), and where each document starts."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    return points, at, np.searchsorted(at, block.starts)


def word_bounds(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: start byte, end byte, and the first word of each document (and the end)."""
    inside = ~_SPACE_BYTES[block.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = block.starts[:-1]
    before[edges[edges < len(inside)]] = False  # a document starts anew, whatever stands before it
    starts = np.flatnonzero(inside & ~before)
    after = np.ones(len(inside) + 1, dtype=bool)
    after[: len(inside)] = ~inside
    after[block.starts] = True
    ends = np.flatnonzero(after[1:] & inside) + 1
    return starts, ends, np.searchsorted(starts, block.starts)


_KNOWN_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of a base and of its inverse; one table per base, as long as the longest block needed."""
    if base not in _KNOWN_POWERS or len(_KNOWN_POWERS[base][0]) < size:
        found = []
        for factor in (base, pow(base, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            found.append(np.cumprod(steps))
        _KNOWN_POWERS[base] = tuple(found)
    return _KNOWN_POWERS[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    # Rabin-Karp modulo 2**64: the difference of two prefix sums, moved to a common exponent.
    power, inverse = _powers(base, 1 << max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    return _rolling(_BYTE_VALUES[block.data], starts, ends, _CHAR_BASE)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` consecutive word hashes, across document edges too."""
    first = np.arange(max(len(words) - size + 1, 0))
    return _rolling(words, first, first + size, _WORD_BASE)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds ``values[bounds[i]:bounds[i + 1]]`` in row i."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    raw = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), raw]).cast(pa.binary())


def distinct_slices(data: np.ndarray, cuts: np.ndarray) -> tuple[list[bytes], pa.Array]:
    """The different slices that ``cuts`` (with the end) part the bytes into, and for each slice its place among them."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices


def joined(values: pa.Array, places: pa.Array | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen entries of a large binary column end to end, and where each starts (one more entry for the end)."""
    if not len(places):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = values.take(pa.array(places)).buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(bounds, np.int64, len(places) + 1)


def unpacked(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column made by :func:`packed`, and the bounds of each row. NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return np.frombuffer(data.tobytes(), dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize
