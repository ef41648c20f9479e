"""A filter of fixed size that tells which keys are certainly not in a table.

It lets tasks drop most rows before a join on whole numbers. It never drops a key of the table,
and what passes by chance is dropped by the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 22


def slot_filter(keys: DataFrame, shifts: tuple[int, ...] = (0,)) -> np.ndarray:
    """A flag for each slot that a key of the only column of ``keys`` falls into.

    At most :data:`SLOTS` numbers come to the driver. With several ``shifts``, a key has a slot
    for each, taken from other bits.
    """
    key = F.col(keys.columns[0])
    slots = keys.select(F.explode(F.array(*(
        F.shiftright(key, bits).bitwiseAND(SLOTS - 1) for bits in shifts))).alias("slot"))
    table = np.zeros(SLOTS, bool)
    table[slots.distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return table


def may_contain(table: np.ndarray, keys: np.ndarray, shifts: tuple[int, ...] = (0,)) -> np.ndarray:
    """Whether each key may be in the table that the filter was made from."""
    found = table[keys >> shifts[0] & (SLOTS - 1)]
    for bits in shifts[1:]:
        found &= table[keys >> bits & (SLOTS - 1)]
    return found
