"""Standard base-32 geohash as a pure column expression.

For ``p`` characters longitude gets ceil(5p/2) bits and latitude floor(5p/2).
Each coordinate is quantised as ``floor((x + 180) / 360 * 2^bits)`` (latitude
with 90 and 180), capped at ``2^bits - 1``; bits interleave starting with
longitude and every 5 bits index the alphabet below.  The expression is plain
arithmetic, so it stays inside whole-stage codegen and needs no library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _quantise(x: Column, offset: float, span: float, bits: int) -> Column:
    cells = float(2**bits)
    q = F.floor((x + F.lit(offset)) / F.lit(span) * F.lit(cells))
    return F.least(q, F.lit(2**bits - 1).cast("bigint"))


def geohash(lat: Column, lng: Column, precision: int) -> Column:
    """Geohash of (lat, lng) with ``precision`` characters; NULL when either is NULL.

    Callers must keep coordinates within [-90, 90] x [-180, 180].
    """
    total = 5 * precision
    lng_bits = (total + 1) // 2
    lat_bits = total // 2
    qlng = _quantise(lng, 180.0, 360.0, lng_bits)
    qlat = _quantise(lat, 90.0, 180.0, lat_bits)

    def bit(n: int) -> Column:
        # Interleaved bit n (0 = most significant): even from longitude, odd from latitude.
        if n % 2 == 0:
            return F.shiftright(qlng, lng_bits - 1 - n // 2).bitwiseAND(F.lit(1))
        return F.shiftright(qlat, lat_bits - 1 - n // 2).bitwiseAND(F.lit(1))

    chars = []
    for k in range(precision):
        value = None
        for j in range(5):
            term = F.shiftleft(bit(5 * k + j), 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (value + F.lit(1)).cast("int"), F.lit(1)))
    return F.when(lat.isNotNull() & lng.isNotNull(), F.concat(*chars))


def cell_numbers(lat: Column, lng: Column, precision: int) -> tuple[Column, Column]:
    """Column and row of the cell in the grid that a geohash of ``precision`` characters stands for."""
    return _quantise(lng, 180.0, 360.0, (5 * precision + 1) // 2), _quantise(lat, 90.0, 180.0, 5 * precision // 2)


def in_coordinate_range(lat: Column, lng: Column) -> Column:
    """Both non-NULL, not NaN and within [-90, 90] x [-180, 180]."""
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & lat.between(-90.0, 90.0)
        & lng.between(-180.0, 180.0)
    )
