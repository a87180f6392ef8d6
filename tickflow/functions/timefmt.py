"""Epoch-millisecond trade times rendered as wall-clock strings.

The result never depends on the session time zone: the epoch is turned into a
UTC wall-clock value without a zone (``TIMESTAMP_NTZ``), moved into the target
zone with ``convert_timezone`` and cast to text, which gives
``yyyy-MM-dd HH:mm:ss`` for whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last second of years 1 to 9999, as epoch seconds.
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799
# Slack around that range for any zone offset, so the conversion never overflows.
_ZONE_SLACK = 2 * 86400
_EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(ms: Column) -> Column:
    """Epoch milliseconds cut toward zero to whole seconds (-1500 becomes -1).

    Null outside the years that can be rendered, so no later step overflows.
    """
    ms = ms.cast("long")
    lo = (_FIRST_SECOND - _ZONE_SLACK) * 1000
    hi = (_LAST_SECOND + _ZONE_SLACK) * 1000
    # The remainder keeps the sign of the dividend, so this truncates toward
    # zero; the quotient is below 2**53 in this range, so the division is exact.
    return F.when(ms.between(lo, hi), ((ms - ms % 1000) / 1000).cast("long"))


def _utc_wall(ms: Column) -> Column:
    return F.timestamp_add("SECOND", epoch_seconds(ms), F.lit(_EPOCH).cast("timestamp_ntz"))


def wall_clock(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds as a zone-less wall-clock timestamp in zone ``tz``."""
    utc_wall = _utc_wall(ms)
    if tz == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def render_epoch_ms(ms: Column, tz: str = "UTC") -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in zone ``tz``.

    Milliseconds are cut toward zero to whole seconds. Null when ``ms`` is
    null or the wall-clock time in ``tz`` falls outside years 1 to 9999.
    """
    wall = wall_clock(ms, tz)
    return F.when(F.year(wall).between(1, 9999), wall.cast("string"))


def wall_seconds(text: str) -> Column:
    """Seconds from 1970 to the ``yyyy-MM-dd HH:mm:ss`` time in column ``text``; null if it is no such time."""
    wall = F.col(text).try_cast("timestamp_ntz")
    return F.when(wall.cast("string") == F.col(text), F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), wall))
