"""Fixed-size bitmaps of 64-bit keys that tasks use to skip rows no later join can match.

A bitmap's size is a constant, whatever the number of keys, so it is safe to send to every task.
It never rejects a key that was added; it may let others pass, which the join behind it removes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 23
#: Each key sets two bits, chosen by two ranges of its own bits.
_SHIFTS = (64 - BITS, 64 - 2 * BITS)
#: Size of the bitmaps that Spark's own expressions read, with one bit for each key.
COLUMN_BITS = 24


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Mark the keys of a long column of well-mixed hashes: one megabyte at any input size."""
    slots = F.explode(F.array(*[F.shiftrightunsigned(F.col(column), s).bitwiseAND(F.lit((1 << BITS) - 1)) for s in _SHIFTS]))
    words = (keys.select(slots.alias("slot"))
             .select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, int(slot & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    for row in words.collect():  # bounded by the bitmap's size
        bitmap[row.word] = row.bits
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key, whether it may have been added."""
    held = np.ones(len(keys), bool)
    for shift in _SHIFTS:
        slot = keys >> np.uint64(shift) & np.uint64((1 << BITS) - 1)
        held &= (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held


def may_match(column: str, keys: DataFrame) -> Column:
    """Whether a row's ``column`` may be among ``keys``, stored well-mixed hashes in a column of the same name.

    A condition for ``filter`` before a join, for rows that never leave Spark's own expressions. Two
    megabytes go to every task.
    """
    slot = F.col(column).bitwiseAND(F.lit((1 << COLUMN_BITS) - 1))
    word, bit = F.shiftright(slot, 6).cast("int"), slot.bitwiseAND(F.lit(63)).cast("int")
    every = keys.sparkSession.range(1 << (COLUMN_BITS - 6)).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = (keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits")).unionByName(every)
             .groupBy("word").agg(F.bit_or("bits").alias("bits")))
    bitmap = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bitmap")).scalar()
    return F.call_function("shiftright", F.get(bitmap, word), bit).bitwiseAND(F.lit(1)) == 1
