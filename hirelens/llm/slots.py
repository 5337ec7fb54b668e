"""Find rows whose keys are in a list, without moving all rows: a bitmap of hashed keys.

The bitmap has ``SLOTS`` bits at every number of keys, so it can always be sent to
all tasks. A row whose bit isn't set has none of the keys; only the others need a
join with the list.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def _slot(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def slot_filter(keys: DataFrame) -> Callable[..., Column]:
    """A condition on a key's columns that holds for all rows of ``keys`` and for few other keys.

    Bits are set in words of 64, so at most SLOTS / 64 rows reach Spark's driver.
    """
    slots = keys.select(_slot(*(keys[c] for c in keys.columns)).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))
    words = np.zeros(SLOTS // 64, np.int64)
    for word, bits in slots.groupBy(F.shiftright("slot", 6)).agg(F.bit_or(bit)).collect():
        words[word] = bits
    sent = keys.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def listed(slot: pd.Series) -> pd.Series:
        at = slot.to_numpy(np.int64)
        return pd.Series(sent.value[at >> 6] >> (at & 63) & 1 == 1)

    return lambda *key: listed(_slot(*key))
