"""Column expressions shared by the fleet operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset added away from zero before rounding.  Means of two-decimal readings
# land on exact halves such as 36.115, which binary doubles store a hair below
# the half; the nudge makes them round half away from zero as decimals do.
ROUNDING_NUDGE = 1e-9

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals; NULL stays NULL."""
    x = col_of(c)
    return F.round(x + F.signum(x) * F.lit(ROUNDING_NUDGE), digits) + F.lit(0.0)


def clean(c: str | Column) -> Column:
    """The value with NaN turned into NULL, so aggregates and rules skip it."""
    x = col_of(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def utc_day(c: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact elapsed hours between two timestamps, as a double."""
    diff = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return diff / F.lit(float(MICROS_PER_HOUR))


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant given as text or a datetime.

    Text without an offset is read as UTC; a naive datetime is taken as UTC.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    text = str(value).strip()
    if not re.search(r"(Z|[+-]\d\d:?\d\d)$", text):
        text = text + "+00:00"
    return F.to_timestamp(F.lit(text))


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(dt.date.fromisoformat(str(value)))


_DURATION_UNITS = {
    "microsecond": 1e-6,
    "millisecond": 1e-3,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
}


def duration_seconds(value: str | int | float | dt.timedelta) -> float:
    """Seconds in a duration given as seconds, a timedelta or text like '25 hours'."""
    if isinstance(value, dt.timedelta):
        return value.total_seconds()
    if isinstance(value, (int, float)):
        return float(value)
    m = re.fullmatch(r"\s*([0-9]*\.?[0-9]+)\s*([a-z]+?)s?\s*", str(value).lower())
    if not m or m.group(2) not in _DURATION_UNITS:
        raise ValueError(f"not a duration: {value!r}")
    return float(m.group(1)) * _DURATION_UNITS[m.group(2)]
