"""Time parsing and arithmetic as JVM-side column expressions.

Transaction start times arrive as text. The platform's wall clock as written is
the intended local time, so a zone or offset suffix is ignored rather than
applied. Everything here is a plain Catalyst expression: no Python runs per row
and nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark.functions.columns import as_column

# ISO 8601 date-time: date, 'T' or a space, hh:mm:ss, an optional fraction of up
# to six digits, then an optional 'Z' or +hh:mm / -hh:mm offset. Group 1 is the wall clock.
ISO_DATETIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?\z"
_OFFSET_PARTS = r"([+-])(\d{2}):(\d{2})\z"


def is_iso_datetime(text) -> Column:
    """True where the text is an ISO 8601 date-time (the date may still be impossible)."""
    return as_column(text).rlike(ISO_DATETIME_PATTERN)


def _in_format(text: Column, time_format: str) -> Column:
    """Parse text in a Spark datetime pattern as wall clock.

    Read as UTC and counted from the epoch, so no session time zone or
    daylight-saving gap moves it.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{time_format}X"))
    seconds = F.unix_micros(instant.cast("timestamp_ltz")).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def parse_wallclock(text, time_format: str | None = None) -> Column:
    """Lenient parse to ``timestamp_ntz``, keeping the wall clock as written.

    ``'2024-11-15T23:30:00+03:00'`` gives 2024-11-15 23:30:00. Anything that is
    not ISO 8601 text (blank, words, ``MM/DD/YYYY hh:mm``) or names an impossible
    date gives null; no row fails. With ``time_format``, a Spark datetime pattern,
    text that isn't ISO 8601 may follow that pattern instead.
    """
    c = as_column(text)
    # Text that isn't ISO 8601 has an empty first group, which is no time: one match tells both.
    wall = F.regexp_extract(c, ISO_DATETIME_PATTERN, 1).try_cast("timestamp_ntz")
    return F.when(is_iso_datetime(c), wall).otherwise(_in_format(c, time_format)) if time_format else wall


def parse_instant(text) -> Column:
    """Parse ISO 8601 text to the instant it denotes, as a UTC-based ``timestamp``.

    Text without a zone means UTC; an offset is applied. Malformed text gives
    null, so callers that need a strict parse check for it (see
    :func:`riskspark.operators.ingest.parse_start_instants_strict`).
    """
    c = as_column(text)
    wall = parse_wallclock(c)
    sign = F.regexp_extract(c, _OFFSET_PARTS, 1)
    hours = F.regexp_extract(c, _OFFSET_PARTS, 2)
    minutes = F.regexp_extract(c, _OFFSET_PARTS, 3)
    offset_seconds = F.when(
        sign != "",
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (hours.cast("int") * 3600 + minutes.cast("int") * 60),
    ).otherwise(F.lit(0))
    utc_micros = wallclock_epoch_micros(wall) - offset_seconds.cast("long") * 1_000_000
    return F.timestamp_micros(utc_micros)


def wallclock_epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, with no zone involved."""
    c = as_column(ts)
    seconds = (
        F.unix_date(F.to_date(c)).cast("long") * 86400
        + F.hour(c).cast("long") * 3600
        + F.minute(c).cast("long") * 60
    )
    frac_micros = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return seconds * 1_000_000 + frac_micros


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (both ``timestamp_ntz``), rounded down.

    One hour before ``end`` is 0 and one hour after it is -1. Computed from the
    exact day-time interval, so no calendar or daylight-saving rule applies.
    """
    interval_seconds = (as_column(end) - as_column(start)).cast("interval second")
    return F.floor(interval_seconds.cast("decimal(20,6)") / F.lit(86400)).cast("long")


def wallclock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a string, ``datetime`` or ``date``."""
    return F.lit(str(value)).cast("timestamp_ntz")
