"""Warehouse keys derived from timestamps.

Keys are built from the timestamp's own date and clock parts, never through
``date_format``, so a zoneless timestamp is never shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` as an int."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column | str) -> Column:
    """``HHmm`` as an int (00:05 is 5); seconds are dropped."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")


def date_of_key(key: Column | str) -> Column:
    """The date a ``yyyyMMdd`` key stands for."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)
