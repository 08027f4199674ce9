"""A table of a fixed number of bits that tells which 64-bit hashes can't be in a set.

It never denies a hash of the set. The fuller it is, the more others it lets pass, so
it may only save work, not decide. Its size doesn't grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 27  # 16 MB


def bit_table(rows: DataFrame, hashed: Column, bits: int = TABLE_BITS) -> np.ndarray:
    """A table of 2^bits bits with those of all hashes in ``rows`` set."""
    place = F.shiftrightunsigned(hashed, 64 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    filled = rows.groupBy(F.shiftrightunsigned(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(1 << bits - 6, np.uint64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes (unsigned) that are not in the set."""
    place = hashes >> np.uint64(64 - (len(table).bit_length() + 5))
    return table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
