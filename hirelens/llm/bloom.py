"""A blocked Bloom filter made and asked with column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries for each 64-bit block of the filter, and the most blocks (8 MB).
FILL, MOST_BLOCKS = 4, 1 << 20


def _block_and_bits(entry: Column, blocks: int) -> tuple[Column, Column]:
    """The entry's block and its four bits there (fewer if some fall together)."""
    h = F.xxhash64(entry)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(4)]
    return F.pmod(F.shiftrightunsigned(h, 24), F.lit(blocks)).cast("int"), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(entries: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that holds for all values in ``column`` and for few others; false for null.

    The number of blocks follows the number of entries up to MOST_BLOCKS, so the
    filter's size is bounded; beyond that only more other values pass. The test
    can't be used inside higher-order functions.
    """
    blocks, wanted = 64, min(entries.count() // FILL, MOST_BLOCKS)
    while blocks < wanted:
        blocks *= 2
    block, bits = _block_and_bits(F.col(column), blocks)
    filled = entries.where(F.col(column).isNotNull()).groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits"))
    whole = entries.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits")).union(filled)
    by_block = whole.groupBy("block").agg(F.bit_or("bits").alias("bits"))
    words = by_block.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda b: b["bits"]).alias("blocks"))

    def may_contain(value: Column) -> Column:
        block, bits = _block_and_bits(value, blocks)
        return value.isNotNull() & (F.get(words.scalar(), block).bitwiseAND(bits) == bits)

    return may_contain
