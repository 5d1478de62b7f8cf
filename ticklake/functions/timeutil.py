"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted wire timestamp: date, 'T', time, 1-6 fraction digits, then Z or
# +HH:MM / -HH:MM; no offset means UTC.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def minute_start(ts: Column) -> Column:
    """Start of the minute that holds the instant."""
    return F.timestamp_micros(micros(ts) - F.pmod(micros(ts), F.lit(MICROS_PER_MINUTE)))


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``.

    Counted from the epoch: a detour through the session zone would be an hour
    off when its clocks change.
    """
    seconds = (micros(ts).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_month(ts: Column) -> Column:
    """``yyyy_MM`` of the instant in UTC: the tick table's partition label."""
    return F.date_format(utc_date(ts), "yyyy_MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    at = micros(ts)
    return F.date_from_unix_date(F.call_function("div", at - F.pmod(at, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)).cast("int"))


def utc_iso(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``: the fraction is left out when zero."""
    wall = utc_wall(ts)
    frac = F.pmod(micros(ts), F.lit(MICROS_PER_SECOND))
    return F.concat(
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )


def parse_iso_instant(s: Column) -> Column:
    """Parse an accepted wire timestamp to an instant; null when not accepted.

    The shape is checked first because Spark's cast also accepts forms such as
    a bare year.  A missing offset is read as UTC.  Dates that do not exist
    (month 13, 30 February, hour 24) fail the cast and give null.
    """
    shaped = s.rlike(ISO_INSTANT_PATTERN)
    # In an accepted text, only an offset has a sign at the sixth place from the end.
    text = F.when(s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-"), s).otherwise(F.concat(s, F.lit("Z")))
    year_ok = F.substring(s, 1, 4) != F.lit("0000")
    return F.when(shaped & year_ok, text.try_cast("timestamp"))


def as_instant(value) -> _dt.datetime:
    """Normalise a parameter (aware/naive datetime, date or ISO text) to an aware UTC datetime.

    Naive values are read as UTC.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def lit_instant(value) -> Column:
    """A timestamp literal for an instant parameter (naive values are UTC)."""
    v = as_instant(value)
    return F.lit(v.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    """UTC start of a ``yyyy_MM`` month and the start of the next one."""
    year, mon = (int(p) for p in month.split("_"))
    start = _dt.datetime(year, mon, 1, tzinfo=_dt.timezone.utc)
    nxt = _dt.datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=_dt.timezone.utc)
    return start, nxt


def month_label(value: _dt.datetime) -> str:
    v = as_instant(value)
    return f"{v.year:04d}_{v.month:02d}"


def months_between_labels(start: _dt.datetime, end: _dt.datetime) -> list[str]:
    """Month labels of every UTC month that the closed range [start, end] touches."""
    s, e = as_instant(start), as_instant(end)
    out = []
    y, m = s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append(f"{y:04d}_{m:02d}")
        y, m = y + (m == 12), m % 12 + 1
    return out
