"""Helpers for local log timestamps and their conversion to and from instants.

Local timestamps are ``TIMESTAMP_NTZ``. Spark's casts between local timestamps and instants, and
functions that rely on them such as ``date_trunc``, depend on the session time zone. The conversions
here use microsecond arithmetic instead, so they give the same result in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    replace,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from opslens.functions.text import matches

UTC_OFFSET = timedelta(hours=8)
"""Default offset of local time from UTC. Jobs can override it."""

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ROWTIME_SHIFT = 30 * timedelta(days=146_097)
"""12,000 years. Spark's watermark starts at 1970 and would treat all earlier events as late,
so event times are shifted this far forward for windowing, beyond any valid timestamp."""

_TIME_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
_MIN_SHIFTED_OFFSET = ROWTIME_SHIFT - timedelta(days=3000 * 365)
_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def real_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(matches(text, _TIME_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def to_instant(timestamp: Column, utc_offset: timedelta = UTC_OFFSET) -> Column:
    """Convert a local timestamp to an instant (``TIMESTAMP``)."""
    return timestamp_micros(
        _micros_between(time_literal(_EPOCH + utc_offset), timestamp)
    )


def to_local(instant: Column, utc_offset: timedelta = UTC_OFFSET) -> Column:
    """Convert ``instant`` to a local timestamp."""
    return _plus_micros(time_literal(_EPOCH + utc_offset), unix_micros(instant))


def to_rowtime(instant: Column) -> Column:
    """Shift ``instant`` forward by :data:`ROWTIME_SHIFT`."""
    return timestamp_micros(unix_micros(instant) + ROWTIME_SHIFT // MICROSECOND)


def unshift_rowtime_sql(instant: str) -> str:
    """Build SQL that reverses the rowtime shift, leaving unshifted instants unchanged."""
    shift = ROWTIME_SHIFT // MICROSECOND
    threshold = _MIN_SHIFTED_OFFSET // MICROSECOND
    micros = f"unix_micros({instant})"
    return f"timestamp_micros({micros} - IF({micros} >= {threshold}, {shift}, 0))"


def to_utc(instant: Column) -> Column:
    """Convert ``instant`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return _plus_micros(time_literal(_EPOCH), unix_micros(instant))


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``, aligned to local midnight."""
    micros = _micros_between(time_literal(_EPOCH), timestamp)
    return _plus_micros(timestamp, -pmod(micros, lit(interval // MICROSECOND)))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the whole units from ``start`` to ``end``, rounding toward negative infinity."""
    micros = _micros_between(start, end)
    unit_micros = lit(unit // MICROSECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def format_second(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(timestamp.cast("string"), 1, 19)


def format_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return substring(timestamp.cast("string"), 1, 16)


def format_hour_folder(timestamp: Column) -> Column:
    """Format a timestamp as an hourly output directory name, ``yyyy-MM-dd--HH``."""
    return replace(substring(timestamp.cast("string"), 1, 13), lit(" "), lit("--"))


def duration_text(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def register_sql_functions(
    spark: SparkSession, utc_offset: timedelta = UTC_OFFSET
) -> None:
    """Register the SQL UDFs ``utc2local(instant)`` and ``real_time(text)``. Spark inlines both."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION utc2local(instant TIMESTAMP_LTZ)"
        f" RETURNS TIMESTAMP_NTZ RETURN TIMESTAMP_NTZ '{_EPOCH + utc_offset}'"
        f" + {_ONE_MICROSECOND} * unix_micros({unshift_rowtime_sql('instant')})"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION real_time(text STRING) RETURNS TIMESTAMP_NTZ"
        rf" RETURN IF(text RLIKE r'\A{_TIME_PATTERN}\z', try_cast(text AS TIMESTAMP_NTZ), NULL)"
    )


def _micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr(_ONE_MICROSECOND))


def _plus_micros(timestamp: Column, micros: Column) -> Column:
    return timestamp + expr(_ONE_MICROSECOND) * micros
