"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(_MICROS_PER_SECOND)).cast("long")
