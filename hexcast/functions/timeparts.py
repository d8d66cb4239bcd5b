"""Clock and calendar columns: start-time parsing, slots, calendar codes.

All instants are UTC.  A slot is a 10-minute mark; it opens the one-hour
window [slot, slot + 1 h) that a forecast covers.  Slots are handled as
integer bucket numbers ``floor(epoch seconds / 600)`` inside the plans, so
shifting a window by hours or weeks is integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 600
SLOT_MICROS = SLOT_SECONDS * 1_000_000
SLOTS_PER_HOUR = 6
SLOTS_PER_DAY = 144
SLOTS_PER_WEEK = 1008
SLOT_ID_FORMAT = "yyyy_MM_dd_HH_mm_ss"

# ISO-8601 date-time: date, 'T' or space, hh:mm:ss, optional fraction,
# optional Z or +hh:mm / -hh:mm offset (none means UTC); white space around it.
ISO_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)\s*$"

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_UNPARSEABLE = "unparseable"


def parse_start(text: Column) -> tuple[Column, Column]:
    """(status, instant) for a start-time text.

    status is 'missing' for null or empty text, 'unparseable' when it is not
    an ISO-8601 date-time naming a real calendar instant, else 'ok'.  The
    offset is applied; fraction digits beyond the microsecond are dropped.
    The session's time zone must be UTC.
    """
    instant = F.regexp_extract(text, ISO_PATTERN, 1).try_cast("timestamp")
    status = (
        F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit(STATUS_MISSING))
        .when(instant.isNotNull(), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_UNPARSEABLE))
    )
    return status, instant


def slot_of(ts: Column) -> Column:
    """The 10-minute mark at or before an instant (14:07 and 14:09:59.9 give 14:00)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / SLOT_MICROS).cast("long") * SLOT_MICROS)


def bucket_of(ts: Column) -> Column:
    """Integer slot number of an instant."""
    return F.floor(F.unix_micros(ts) / SLOT_MICROS).cast("long")


def bucket_start(bucket: Column) -> Column:
    return F.timestamp_seconds(bucket * SLOT_SECONDS)


def slot_id(ts: Column) -> Column:
    """Slot id text yyyy_MM_dd_HH_mm_ss, which sorts in time order."""
    return F.date_format(ts, SLOT_ID_FORMAT)


def weekday(ts_or_date: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(ts_or_date)


def part_of_day(ts: Column) -> Column:
    """Three-hour band of the day, 1 (00:00-02:59) to 8 (21:00-23:59)."""
    return (F.floor(F.hour(ts) / 3) + 1).cast("int")


def season(month: Column) -> Column:
    """1 for December-February, 2 March-May, 3 June-August, 4 otherwise."""
    return (F.floor((month % 12) / 3) + 1).cast("int")


def is_weekend(ts_or_date: Column) -> Column:
    return F.weekday(ts_or_date).isin(5, 6).cast("int")


def is_sunday(ts_or_date: Column) -> Column:
    return (F.weekday(ts_or_date) == 6).cast("int")


def minus_months(ts: Column, months: int) -> Column:
    """Calendar-month shift keeping the time of day, day clamped to month end."""
    return ts - F.make_ym_interval(F.lit(0), F.lit(months))


def month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def round_half_even(x: Column) -> Column:
    """Nearest whole number, halves to the even one; negatives kept."""
    return F.bround(x, 0).cast("long")


def proximity(actual: Column, predicted: Column) -> Column:
    """1 - |a - p| / max(|a|, |p|, 1); not clamped, so it can be negative."""
    a = actual.cast("double")
    p = predicted.cast("double")
    return F.lit(1.0) - F.abs(a - p) / F.greatest(F.abs(a), F.abs(p), F.lit(1.0))


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal for a naive UTC datetime (or a date at midnight),
    independent of the Python process's local zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    micros = (value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
