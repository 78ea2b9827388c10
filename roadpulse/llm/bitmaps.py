"""A set of 64-bit keys as a bitmap of fixed size, to drop rows early that a later exact join would drop anyway."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
_BUCKET_BITS = 1 << 15


def key_bitmap(keys: DataFrame, column: str) -> Broadcast:
    """Broadcasts a bitmap of BITS bits (16 MB) that holds every key of the column, and few others."""
    bit = F.pmod(F.col(column), F.lit(BITS)) + 1  # buckets and positions are counted from 1
    buckets = (
        keys.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .where("bucket is not null")
        .collect()
    )
    packed = np.zeros((BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, bits in buckets:
        packed[bucket - 1] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(packed)


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for 64-bit keys that the bitmap surely lacks."""
    bit = keys.view(np.int64) & (BITS - 1)
    byte = bitmap[bit // _BUCKET_BITS, bit % _BUCKET_BITS // 8]
    return (byte >> (bit % 8).astype(np.uint8)) & 1 == 1
