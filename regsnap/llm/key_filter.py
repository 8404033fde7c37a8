"""A set of 64-bit keys in fixed memory that every task can ask.

It never misses a key. The more keys it holds, the more others it takes for its own; callers
use it to leave out work early, and settle what passes exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


class KeyFilter:
    """16 MB, whatever the number of keys."""

    def __init__(self) -> None:
        self.bits = np.zeros(1 << (BITS - 6), np.uint64)

    def add(self, keys: DataFrame) -> KeyFilter:
        """Take in the longs of the single column of `keys`; their bits are put together on the executors."""
        key = F.col(keys.columns[0])
        place = F.explode(F.array(key.bitwiseAND((1 << BITS) - 1), F.shiftrightunsigned(key, 64 - BITS)))
        found = (keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow())
        self.bits[found.column("word").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
        return self

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key (uint64) may have been added."""
        hit = np.ones(len(keys), np.uint64)
        for place in (keys & np.uint64((1 << BITS) - 1), keys >> np.uint64(64 - BITS)):
            hit &= self.bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))
        return hit.astype(bool)
