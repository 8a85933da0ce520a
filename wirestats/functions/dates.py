"""UTC date handling.

Report times are stored as TIMESTAMP_NTZ holding UTC wall-clock time, so
every expression here works without the session time zone: bounds are NTZ
literals, dates come from casting NTZ to DATE, and zoned input is shifted
through epoch microseconds.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_YMD = re.compile(r"^[0-9]{8}$")


def as_date(value) -> dt.date:
    """Accept a ``datetime.date`` or ISO ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    raise TypeError(f"not a date: {value!r}")


def parse_ymd(text: str) -> dt.date:
    """Parse an 8-digit ``YYYYMMDD`` day; anything else raises ValueError."""
    if not isinstance(text, str) or not _YMD.match(text):
        raise ValueError(f"expected an 8-digit YYYYMMDD date, got {text!r}")
    return dt.datetime.strptime(text, "%Y%m%d").date()


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def midnight(day) -> Column:
    """NTZ literal for the UTC midnight that starts ``day``."""
    return F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def date_lit(day) -> Column:
    return F.lit(as_date(day).isoformat()).cast("date")


def in_range(ts: Column, start, end) -> Column:
    """Half-open ``start <= ts < end`` between UTC midnights; NULL fails."""
    return (ts >= midnight(start)) & (ts < midnight(end))


def utc_date(ts: Column) -> Column:
    """Calendar date of an NTZ UTC timestamp."""
    return ts.cast("date")


def parts_date(year: Column, month: Column, day: Column) -> Column:
    """DATE from integer year, month and day columns."""
    return F.make_date(year, month, day)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def zoned_to_ntz(ts: Column) -> Column:
    """Shift a zoned TIMESTAMP to its UTC wall clock as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_millis_to_ntz(ms: Column) -> Column:
    """UTC wall clock of epoch milliseconds as TIMESTAMP_NTZ; NULL outside the years 1 to 9999."""
    held = F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms)
    return F.timestamp_add("MICROSECOND", F.try_multiply(held, F.lit(1000)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_to_ntz(text: Column) -> Column:
    """ISO-8601 text to UTC wall clock; text without an offset is taken as UTC.

    Invalid text gives NULL rather than failing the job.
    """
    has_zone = text.rlike(r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    day_only = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")  # its day would pass for an offset
    as_utc = F.when(day_only, F.concat(text, F.lit("T00:00:00Z"))).when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return zoned_to_ntz(F.try_to_timestamp(as_utc))


def window_index(day: Column, end, length_days: int) -> Column:
    """Index k of the window ``[end-n(k+1), end-nk)`` that holds ``day``."""
    return F.floor((F.datediff(date_lit(end), day) - 1) / F.lit(length_days)).cast("int")


def window_bounds(k: Column, start, end, length_days: int) -> tuple[Column, Column]:
    """Start and end dates of window ``k``, the oldest clipped at ``start``."""
    w_end = F.date_sub(date_lit(end), k * F.lit(length_days))
    w_start = F.greatest(date_lit(start), F.date_sub(w_end, F.lit(length_days)))
    return w_start, w_end


def ntz_to_instant(ts: Column) -> Column:
    """The instant (TIMESTAMP) of an NTZ UTC wall-clock time, for event-time
    operators that need a zoned type; built from its fields read as UTC."""
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                            F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))


def epoch_minutes(ts: Column) -> Column:
    """Minutes of an NTZ time since the start of 1970, with fractions."""
    seconds = F.date_part(F.lit("SECOND"), ts).cast("double")
    return F.datediff(ts, date_lit("1970-01-01")) * 1440 + F.hour(ts) * 60 + F.minute(ts) + seconds / 60
