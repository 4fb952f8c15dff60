"""A set of hashes as a bitmap of fixed size that every task can hold.

Each hash sets two bits.  A hash that was put in is always found; one that wasn't is
found by chance, more often the fuller the bitmap is.  Callers use it to leave out most rows before a
shuffle and settle the rest exactly, so results don't depend on how full it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27  # 2**27 bits are 16 MB, whatever the number of hashes
SHIFTS = (0, 27)  # where in a hash the places of its bits are read


def marked(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes are found in the bitmap's words."""
    found = np.ones(len(hashes), bool)
    for shift in SHIFTS:
        slot = (hashes.view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << BITS) - 1)
        found &= (words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return found


def hash_marks(hashes: DataFrame) -> Broadcast:
    """The bitmap of a column of long hashes, sent to all executors."""
    slots = [F.shiftright(hashes.columns[0], shift).bitwiseAND((1 << BITS) - 1) for shift in SHIFTS]
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    found = hashes.select(F.explode(F.array(*slots)).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = found.toArrow()
    words = np.zeros(1 << (BITS - 6), np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(words)


def may_hold(marks: Broadcast, hashes: Column) -> Column:
    """Whether the bitmap has the hash."""

    @F.pandas_udf("boolean")
    def look(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(marked(marks.value, part.to_numpy(np.int64)))

    return look(hashes)
