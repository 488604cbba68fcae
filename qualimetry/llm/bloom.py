"""A blocked Bloom filter as a small table of 64-bit blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table never has more rows than this (16 bytes each), so it can always be broadcast.
MOST_BLOCKS = 1 << 20
#: Bits that each value sets in its block.
BITS = 5


def _bits(value: Column) -> Column:
    one = F.lit(1).cast("long")
    spread = F.xxhash64(F.lit("bits"), value)
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, F.shiftright(spread, 6 * i).bitwiseAND(63).cast("int")))
    return mask


def possible_members(rows: DataFrame, value: str, members: DataFrame, member: str) -> DataFrame:
    """The rows whose ``value`` may be a ``member``; no member is missed, and few others pass.

    With more members than ``MOST_BLOCKS`` more others pass; an exact join is to follow in any case.
    """
    blocks = max(16, min(MOST_BLOCKS, members.count()))
    place = lambda c: F.pmod(F.xxhash64(F.lit("block"), c), F.lit(blocks)).cast("int")
    table = members.groupBy(place(F.col(member)).alias("__block")).agg(F.bit_or(_bits(F.col(member))).alias("__bits"))
    found = rows.join(F.broadcast(table), place(F.col(value)) == F.col("__block"))
    mask = _bits(F.col(value))
    return found.where(F.col("__bits").bitwiseAND(mask) == mask).drop("__block", "__bits")
