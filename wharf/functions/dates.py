"""Rendering of epoch-millisecond times in a named time zone.

The instant is built as a TIMESTAMP_NTZ in UTC and converted with
``convert_timezone``, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "UTC"


# The years 1 to 9999, less a day at each end for the zones.
_FIRST_MS, _LAST_MS = -62_135_510_400_000, 253_402_214_400_000


def local_timestamp(epoch_ms: Column, tz: str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of ``epoch_ms`` in zone ``tz``; NULL outside the years 1 to 9999."""
    known = F.when(epoch_ms.between(_FIRST_MS, _LAST_MS), epoch_ms)
    utc = F.timestamp_add("MILLISECOND", known, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(epoch_ms: Column, tz: str = DEFAULT_TZ) -> Column:
    """``yyyy-MM-dd`` date of ``epoch_ms`` in zone ``tz``."""
    return local_timestamp(epoch_ms, tz).cast("date").cast("string")


def local_hour(epoch_ms: Column, tz: str = DEFAULT_TZ) -> Column:
    """``yyyy-MM-dd HH:00`` hour of ``epoch_ms`` in zone ``tz``."""
    return F.date_format(local_timestamp(epoch_ms, tz), "yyyy-MM-dd HH:00")


def day_difference(later_day: Column, earlier_day: Column) -> Column:
    """Whole days from ``earlier_day`` to ``later_day`` (both ``yyyy-MM-dd`` strings)."""
    return F.datediff(later_day.cast("date"), earlier_day.cast("date"))
