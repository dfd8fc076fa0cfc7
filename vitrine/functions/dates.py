"""Calendar expressions over ``date`` and ``timestamp_ntz`` columns.

Timestamps in the catalogue are UTC wall-clock values without a zone.  Every
expression here keeps that convention and never depends on the session time
zone.  Anything that would read the clock takes an explicit ``as_of`` value so
results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reporting zone for local wall-clock conversions.
DEFAULT_TZ = "America/Los_Angeles"

# Patterns of the metadata time text: ISO instant with milliseconds and a Z,
# a space-separated UTC time, and a US month/day/year date at midnight.
_ISO_MS_Z = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z$"
_SPACE_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
_US_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def _lit_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


def _lit_ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def _ntz_from_parts(text: Column, pattern: str, order: tuple[int, ...]) -> Column:
    def part(i, kind="int"):
        return F.regexp_extract(text, pattern, i).try_cast(kind)
    y, m, d = (part(i) for i in order[:3])
    if len(order) > 3:
        hh, mi = part(order[3]), part(order[4])
        ss = part(order[5], "decimal(16,6)")
    else:
        hh, mi, ss = F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(y, m, d, hh, mi, ss))


def parse_metadata_ts(c: str | Column) -> Column:
    """Read metadata time text as a UTC ``timestamp_ntz``.

    Accepts ``YYYY-MM-DDTHH:MM:SS.mmmZ``, ``YYYY-MM-DD HH:MM:SS`` and ``MM/DD/YYYY``
    (midnight); anything else, impossible dates included, gives NULL.
    """
    text = F.trim(_c(c))
    return F.coalesce(
        _ntz_from_parts(text, _ISO_MS_Z, (1, 2, 3, 4, 5, 6)),
        _ntz_from_parts(text, _SPACE_TS, (1, 2, 3, 4, 5, 6)),
        _ntz_from_parts(text, _US_DATE, (3, 1, 2)),
    )


# ----------------------------------------------------------------------------- parts and names

def day_of_week_iso(d) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return (F.weekday(_c(d)) + 1).cast("int")


def day_of_week_sunday(d) -> Column:
    """Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(_c(d)).cast("int")


def day_name(d, short: bool = True) -> Column:
    return F.date_format(_c(d), "E" if short else "EEEE")


def month_name(d, short: bool = True) -> Column:
    return F.date_format(_c(d), "MMM" if short else "MMMM")


# ----------------------------------------------------------------------------- weeks

def week_start(d) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(_c(d).cast("date"), F.dayofweek(_c(d)) - 1)


def week_end(d) -> Column:
    return F.date_add(week_start(d), 6)


def week_of_year(d) -> Column:
    """7-day blocks counted from 1 January, whatever its weekday."""
    return (F.floor((F.dayofyear(_c(d)) - 1) / 7) + 1).cast("int")


def iso_week_start(d) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_c(d).cast("date"), "week")


def iso_week_end(d) -> Column:
    return F.date_add(iso_week_start(d), 6)


def iso_week_of_year(d) -> Column:
    return F.weekofyear(_c(d)).cast("int")


# ----------------------------------------------------------------------------- zones and epochs

def convert_timezone(ts, target_tz: str = DEFAULT_TZ, source_tz: str = "UTC") -> Column:
    """Move a wall-clock ``timestamp_ntz`` from ``source_tz`` to ``target_tz`` (DST applied)."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), _c(ts).cast("timestamp_ntz"))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def to_epoch_seconds(ts) -> Column:
    """Seconds since the Unix epoch of a UTC wall-clock timestamp, with microsecond fraction."""
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _c(ts).cast("timestamp_ntz"))
    return micros / F.lit(1_000_000.0)


def from_epoch_seconds(seconds) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of a whole number of epoch seconds."""
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _c(seconds).cast("bigint"), epoch)


_EPOCH_UNITS = {"seconds": ("SECOND", 1), "milliseconds": ("MILLISECOND", 1),
                "microseconds": ("MICROSECOND", 1), "nanoseconds": ("MICROSECOND", 1000)}


def from_unixtimestamp(epochs, format: str = "seconds") -> Column:
    """UTC wall-clock timestamp of epoch counts in seconds, milliseconds, microseconds or
    nanoseconds (nanoseconds are truncated to microseconds)."""
    if format not in _EPOCH_UNITS:
        raise ValueError(f"format must be one of {sorted(_EPOCH_UNITS)}")
    unit, divisor = _EPOCH_UNITS[format]
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    count = F.floor(_c(epochs) / F.lit(divisor)) if divisor > 1 else _c(epochs)
    return F.timestamp_add(unit, count.cast("bigint"), epoch)


# ----------------------------------------------------------------------------- relative periods

def days_between(start, end) -> Column:
    """Day boundaries crossed from ``start`` to ``end`` (difference of dates)."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date")).cast("int")


def months_between_boundaries(start, end) -> Column:
    """Month boundaries crossed: difference of ``year * 12 + month``."""
    s, e = _c(start), _c(end)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")


def round_to_midnight(ts) -> Column:
    """Round a timestamp to the nearest midnight; noon rounds up."""
    shifted = F.timestamp_add("HOUR", F.lit(12), _c(ts).cast("timestamp_ntz"))
    return F.to_date(shifted).cast("timestamp_ntz")


def start_of_week_n_weeks_from(as_of, n: int) -> Column:
    """Monday of the week that is ``n`` weeks from ``as_of`` (negative for the past)."""
    return F.trunc(F.date_add(_lit_date(as_of), 7 * n), "week")


def start_of_month_n_months_from(as_of, n: int) -> Column:
    """First day of the month ``n`` months from ``as_of``."""
    return F.trunc(F.add_months(_lit_date(as_of), n), "month")


def n_days_ago(n: int, date=None, as_of=None) -> Column:
    """``date`` (or ``as_of``) minus ``n`` days."""
    return F.date_sub(_c(date).cast("date") if date is not None else _lit_date(as_of), n)


def n_days_away(n: int, date=None, as_of=None) -> Column:
    """``date`` (or ``as_of``) plus ``n`` days."""
    return F.date_add(_c(date).cast("date") if date is not None else _lit_date(as_of), n)


def yesterday(date=None, as_of=None) -> Column:
    return n_days_ago(1, date, as_of)


def tomorrow(date=None, as_of=None) -> Column:
    return n_days_away(1, date, as_of)


_TRUNC_UNITS = ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR", "MINUTE", "SECOND")


def truncate(ts, unit: str) -> Column:
    """Start of the period holding a wall-clock timestamp or date, as ``timestamp_ntz``.

    Unlike ``date_trunc``, whose result is zoned, this is independent of the session
    time zone.  Weeks start on Monday.
    """
    unit = unit.upper()
    if unit not in _TRUNC_UNITS:
        raise ValueError(f"unsupported unit {unit!r}")
    t = _c(ts).cast("timestamp_ntz")
    if unit in ("YEAR", "QUARTER", "MONTH", "WEEK"):
        return F.trunc(t.cast("date"), unit).cast("timestamp_ntz")
    if unit == "DAY":
        return t.cast("date").cast("timestamp_ntz")
    zero = F.lit(0)
    hour = F.hour(t)
    minute = F.minute(t) if unit in ("MINUTE", "SECOND") else zero
    second = F.floor(F.second(t)) if unit == "SECOND" else zero
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), hour, minute, second)


def truncate_date(d, unit: str) -> Column:
    """Start of the day, week (Monday), month, quarter or year holding a date, as a date."""
    return truncate(d, unit).cast("date")


def periods_since(col, period: str = "day", as_of=None) -> Column:
    """Period boundaries crossed from ``col`` to ``as_of``: the difference of both values
    truncated to the period (weeks start on Monday), counted in that period."""
    unit = period.upper()
    start = truncate(col, unit)
    end = truncate(_lit_ts(as_of), unit)
    if unit == "QUARTER":
        return (F.timestamp_diff("MONTH", start, end) / 3).cast("int")
    return F.timestamp_diff(unit, start, end).cast("int")


def now(tz: str = DEFAULT_TZ, as_of=None) -> Column:
    """Wall-clock time in ``tz`` of the UTC instant ``as_of`` (default: the query's start time)."""
    utc = _lit_ts(as_of) if as_of is not None else F.convert_timezone(
        F.lit("UTC"), F.current_timestamp()).cast("timestamp_ntz")
    return convert_timezone(utc, tz, "UTC")


def today(tz: str = DEFAULT_TZ, as_of=None) -> Column:
    """Date in ``tz`` of the UTC instant ``as_of`` (default: the query's start time)."""
    return now(tz, as_of).cast("date")


def lit_date(value) -> Column:
    return _lit_date(value)


def lit_ts(value) -> Column:
    return _lit_ts(value)
