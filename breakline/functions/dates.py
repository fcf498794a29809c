"""Date and time expressions.

Bar times are wall-clock readings held in ``TIMESTAMP`` columns under a UTC
session, so a calendar day is simply ``to_date`` of the timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's calendar day, as a timestamp."""
    return F.date_trunc("day", ts)


def dd_mm_yyyy(d: Column | str) -> Column:
    """Day/month/year text with zero padding, as shown in reports."""
    return F.date_format(d, "dd/MM/yyyy")


def localize(ts: Column | str, zone: str = "America/Sao_Paulo") -> Column:
    """The instant at which a clock in ``zone`` shows the wall-clock ``ts``.

    The clock reading is not changed; the result is that reading placed in
    the zone and expressed in the (UTC) session.
    """
    return F.to_utc_timestamp(ts, zone)


def day_bounds_epoch(d: Column | str) -> tuple[Column, Column]:
    """Epoch seconds of 00:00:00 and 23:59:59 UTC on calendar day ``d``."""
    start = F.unix_seconds(F.to_timestamp(d))
    return start, start + F.lit(86399)
