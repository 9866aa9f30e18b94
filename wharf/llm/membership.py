"""A bit table that tells which rows can have a partner, so that only those are shuffled.

A join that touches few rows would still send every text through the network.  The keys of
the smaller side set bits in a table of bounded size, which every task receives; a row whose
bit is not set has no partner.  Other rows may have one, so the join itself decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table for each member, and at most: 2**28 bits are 32 MB.
BITS_EACH = 16
MOST_BITS = 1 << 28
_SLICE_BITS = 1 << 15  # what Spark's bitmap functions hold in one value


def parted(rows: DataFrame, key: Column, members: DataFrame, member: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that can be among ``members``, and those that cannot.

    Rows with a null key cannot.  The more members there are for a full table, the more
    rows without a partner are in the first part; none with a partner is ever in the second.
    """
    wanted = members.count() * BITS_EACH
    bits = min(MOST_BITS, max(_SLICE_BITS, 1 << wanted.bit_length()))

    def place(value: Column) -> Column:
        return F.when(value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(bits)))

    set_bits = members.select(place(member).alias("p")).where("p IS NOT NULL")
    table = set_bits.groupBy(F.shiftright("p", 15).alias("__slice")).agg(F.bitmap_construct_agg(F.col("p").bitwiseAND(_SLICE_BITS - 1)).alias("__bits"))
    here = place(key)
    placed = rows.withColumn("__place", here).join(F.broadcast(table), F.shiftright("__place", 15) == F.col("__slice"), "left")
    bit = F.col("__place").bitwiseAND(_SLICE_BITS - 1)
    byte = F.conv(F.hex(F.substr("__bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return placed.where(found).select(rows.columns), placed.where(~found).select(rows.columns)
