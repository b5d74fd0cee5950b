"""Time helpers: instants and intervals as microseconds, text parsing, rounding.

All arithmetic on event time is done on integer microseconds since the epoch
(``unix_micros``), so bucket edges are exact and comparisons never depend on
the session zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spreadsheet serial dates count days from this day (serial 25569 is 1970-01-01).
SERIAL_EPOCH_OFFSET_DAYS = 25569

_INTERVAL_RE = re.compile(r"^\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]*)\s*$")
_UNITS = {
    "": MICROS_PER_SECOND, "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND, "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND, "m": MICROS_PER_MINUTE, "min": MICROS_PER_MINUTE, "minute": MICROS_PER_MINUTE,
    "minutes": MICROS_PER_MINUTE, "h": MICROS_PER_HOUR, "hour": MICROS_PER_HOUR, "hours": MICROS_PER_HOUR,
    "d": MICROS_PER_DAY, "day": MICROS_PER_DAY, "days": MICROS_PER_DAY, "w": 7 * MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY, "weeks": 7 * MICROS_PER_DAY, "us": 1, "ms": 1000,
}


def interval_micros(interval) -> int:
    """Turn ``'10m'``, ``'1h'``, ``'1d'``, ``'HH:MM:SS'``, a timedelta or an int into microseconds."""
    if isinstance(interval, bool):
        raise TypeError("interval must not be a boolean")
    if isinstance(interval, int):
        return interval
    if isinstance(interval, dt.timedelta):
        return (interval.days * 86400 + interval.seconds) * MICROS_PER_SECOND + interval.microseconds
    text = str(interval).strip()
    if ":" in text:
        parts = [float(p) for p in text.split(":")]
        while len(parts) < 3:
            parts.insert(0, 0.0)
        h, m, s = parts
        return int(round((h * 3600 + m * 60 + s) * MICROS_PER_SECOND))
    match = _INTERVAL_RE.match(text)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read interval {interval!r}")
    return int(round(float(match.group(1)) * _UNITS[match.group(2).lower()]))


def to_datetime(value) -> dt.datetime:
    """A UTC-aware datetime from a datetime, date, ISO text or epoch microseconds."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    if isinstance(value, int):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=value)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def instant_micros(value) -> int:
    """Epoch microseconds of an instant given in any form ``to_datetime`` accepts."""
    delta = to_datetime(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal (pushes down to Parquet when compared with a column)."""
    return F.lit(to_datetime(value))


def micros(col) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def from_micros(col) -> Column:
    """Timestamp from epoch microseconds."""
    return F.timestamp_micros(F.col(col) if isinstance(col, str) else col)


def floor_div(num: Column, den) -> Column:
    """Floor division of longs that is correct for negative numerators."""
    den_c = den if isinstance(den, Column) else F.lit(int(den))
    return F.floor(num / den_c).cast("long")


def round_to_second(ts) -> Column:
    """Round to the whole second, exact halves to the even second."""
    return F.timestamp_micros(F.bround(micros(ts), -6).cast("long"))


def truncate_to_second(ts) -> Column:
    """Drop sub-second digits (used for checkpoint times)."""
    return F.date_trunc("second", F.col(ts) if isinstance(ts, str) else ts)


def export_cutoff(as_of) -> dt.datetime:
    """The exclusive end of an export run: the start of ``as_of``'s UTC day."""
    moment = to_datetime(as_of)
    return dt.datetime(moment.year, moment.month, moment.day, tzinfo=UTC)


def format_checkpoint_time(ts) -> Column:
    """Checkpoint text form ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd HH:mm:ss")


def format_micro_time(ts) -> Column:
    """Microsecond text form used for raw value exports."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


_ISO_RE = (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
           r"\s*(Z|z|[+-]\d{2}(?::?\d{2})?)?$")
_US_DATE_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_SERIAL_RE = r"^\d+(\.\d*)?$"


def strip_text(text) -> Column:
    """Text with leading and trailing white space removed (``trim`` keeps tabs)."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^\s+|\s+$", "")


def _offset_zone(offset: Column) -> Column:
    """Normalise an ISO offset (``Z``, ``-06``, ``-0600``, ``-06:00``) to a zone id."""
    body = F.regexp_replace(offset, ":", "")
    hhmm = F.when(F.length(body) == 3, F.concat(body, F.lit("00"))).otherwise(body)
    return (F.when(offset.isNull() | (offset == "") | (F.upper(offset) == "Z"), F.lit("UTC"))
            .otherwise(F.concat(F.substring(hhmm, 1, 3), F.lit(":"), F.substring(hhmm, 4, 2))))


def parse_instant_text(text) -> Column:
    """Parse ISO date and time text to a UTC timestamp, or NULL.

    Forms: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM[:SS[.f]]`` and the ``T`` form, with an
    optional ``Z`` or numeric offset (no offset means UTC). Fractions keep six
    digits; further digits are dropped.
    """
    t = strip_text(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _ISO_RE, i)

    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0").cast("int")
    whole = F.coalesce(F.nullif(part(6), F.lit("")), F.lit("0")).cast("int")
    seconds = (whole.cast("decimal(16,6)") + frac.cast("decimal(16,6)") / F.lit(1000000))
    zone = _offset_zone(part(8))
    made = F.call_function(
        "try_make_timestamp",
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        F.coalesce(F.nullif(part(4), F.lit("")), F.lit("0")).cast("int"),
        F.coalesce(F.nullif(part(5), F.lit("")), F.lit("0")).cast("int"),
        seconds.cast("decimal(16,6)"), zone)
    return F.when(t.rlike(_ISO_RE), made)


def parse_us_date(text) -> Column:
    """``M/D/YYYY`` as a UTC date at midnight, or NULL."""
    t = strip_text(text)
    made = F.call_function(
        "try_make_timestamp",
        F.regexp_extract(t, _US_DATE_RE, 3).cast("int"), F.regexp_extract(t, _US_DATE_RE, 1).cast("int"),
        F.regexp_extract(t, _US_DATE_RE, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
        F.lit("UTC"))
    return F.when(t.rlike(_US_DATE_RE), made)


def serial_to_timestamp(text) -> Column:
    """A spreadsheet serial number (days since 1899-12-30) to a timestamp, to the microsecond."""
    t = strip_text(text)
    days = t.try_cast("decimal(30,12)")
    us = F.round((days - F.lit(SERIAL_EPOCH_OFFSET_DAYS)) * F.lit(MICROS_PER_DAY)).cast("long")
    return F.when(t.rlike(_SERIAL_RE), F.timestamp_micros(us))


def to_utc(text) -> Column:
    """Plant start date cell to a UTC timestamp.

    A number is a spreadsheet serial date; ISO text is UTC unless it carries an
    offset; ``M/D/YYYY`` is a UTC date; anything else (``TBD``, blank, NULL) is NULL.
    """
    t = strip_text(text)
    return F.coalesce(serial_to_timestamp(t), parse_instant_text(t), parse_us_date(t))
