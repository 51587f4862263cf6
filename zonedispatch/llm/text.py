"""Words of whole Arrow batches as numpy arrays.

Texts are handled as one run of UTF-8 bytes per piece of a batch. Words are the maximal runs of
bytes other than space, tab, newline, vertical tab, form feed and carriage return; a word's hash
depends on its bytes alone. Pieces hold whole texts, so memory follows the longest text or
``PIECE_BYTES``, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Callable, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonedispatch.session import new_location

PIECE_BYTES = 1 << 18
PIECE_ROWS = 1 << 15
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts(NamedTuple):
    """Whole texts: text i is ``data[offsets[i]:offsets[i + 1]]``; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte range, and the first word of each text in ``firsts``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    if len(_powers[base]) < n:
        out = np.full(max(n, 2 * PIECE_BYTES), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of whole texts of about ``size`` bytes."""
    texts = batch.column(column).cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        end = min(end, len(texts), start + PIECE_ROWS)
        own = offsets[start : end + 1]
        yield batch.slice(start, end - start), Texts(data[own[0] : own[-1]], own - own[0])
        start = end


def words(texts: Texts) -> Words:
    gap = np.ones(len(texts.data) + 2, bool)
    gap[1:-1] = IS_SPACE[texts.data]
    starts = gap[:-1] & ~gap[1:]
    ends = ~gap[:-1] & gap[1:]
    # A text that begins right after the last word of the text before it cuts that run of bytes.
    cuts = texts.offsets[1:-1]
    cuts = cuts[~gap[cuts] & ~gap[cuts + 1]]
    starts[cuts] = True
    ends[cuts] = True
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, texts.offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n bytes, one for each start."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    count = max(0, len(data) - n + 1)
    return mix((total[n : n + count] - total[:count]) * _power(_INVERSE, count))


def shingle_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of n neighbouring words, one for each start; runs cross from text to text."""
    count = max(0, len(word_hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + word_hashes[k : k + count]
    return mix(out)


def within(words: Words, n: int) -> np.ndarray:
    """Which of the runs of ``shingle_hashes`` lie in one text."""
    count = max(0, len(words.starts) - n + 1)
    inside = np.ones(count, bool)
    for first in range(1, n):
        at = words.firsts[1:-1] - first
        inside[at[(at >= 0) & (at < count)]] = False
    return inside


def map_texts(df: DataFrame, schema: str, fn: Callable[[pa.RecordBatch, Texts], dict]) -> DataFrame:
    """Run ``fn`` on every piece of a table with a ``text`` column; it returns the new columns."""

    def run(batches):
        for batch in batches:
            for piece, texts in pieces(batch):
                yield pa.RecordBatch.from_pydict(fn(piece, texts))

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so that lineage ends there."""
    location = new_location(df.sparkSession, job)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer((offsets * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))],
    ).cast(pa.binary())
