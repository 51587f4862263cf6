"""Bit arrays of a fixed size, filled by Spark and broadcast for vectorised probes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def bit_array(positions: DataFrame, size: int) -> np.ndarray:
    """Set the bits that the table's one column names (from 0 to ``size`` - 1).

    Executors build the array in blocks of 4 KB; the driver receives ``size`` / 8 bytes at most.
    """
    at = F.col(positions.columns[0]) + 1
    blocks = positions.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    )
    out = np.zeros((-(-size // 32768), 4096), np.uint8)
    for block, bits in blocks.toLocalIterator():
        out[block - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def probe(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether each position's bit is set."""
    return (bits[(positions >> np.uint64(3)).astype(np.int64)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1 > 0
