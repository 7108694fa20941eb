"""Clipping, log transforms and date parts. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.profiles import DEFAULT_LIMITS, OutlierLimits

_SECONDS_PER_DAY = 86_400


def clip_upper(value: Column, limit: float) -> Column:
    """Cap ``value`` at ``limit``. Unlike ``least``, this does not replace null with the limit."""
    return F.when(value > limit, limit).otherwise(value)


def log_area(area: Column) -> Column:
    """Return ln(1 + area) to compress the long tail of areas, or null for an area of -1 or less."""
    return F.log1p(area)


def tidy_rooms(rooms: Column, limits: OutlierLimits = DEFAULT_LIMITS) -> Column:
    """Cap rare large room counts at ``limits.max_rooms`` and treat zero rooms as one."""
    return F.when(rooms == 0, 1).otherwise(clip_upper(rooms, limits.max_rooms))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the year, month and first day of the month, keyed by column name."""
    return {
        C.YEAR: F.year(date),
        C.MONTH: F.month(date),
        C.PERIOD: F.trunc(date, "month"),
    }


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )
