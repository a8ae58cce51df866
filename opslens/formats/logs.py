"""Formats and field definitions for the API and application logs.

Only the columns that a job requests are read or computed::

    calls = API_LOG.timed_lines(records, "record_id", wcm=logs.endpoint(), is_fail=logs.is_fail())
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    instr,
    lit,
    substr,
    substring_index,
    when,
)

from opslens.functions.clock import real_time
from opslens.functions.fields import FieldLayout, field, select_fields
from opslens.functions.text import integer, is_blank, plain_decimal

MARKER = "t="
"""Substring present in every log entry. Records on a log topic without it are treated as noise."""

TIMEOUT_MS = 5000
SLOW_MS = 1000


@dataclass(frozen=True)
class LogFormat:
    """Parsing rules for the ``line`` column of a log."""

    name: str
    layout: FieldLayout
    has_prefix: bool = False
    """Whether a logger prefix may precede the fields, which then start at the first marker."""

    def text(self) -> Column:
        """Return the part of the line that contains the fields, or null if there is no marker."""
        line = col("line")
        if self.has_prefix:
            return when(has_marker(), substr(line, instr(line, MARKER)))
        return when(has_marker(), line)

    def all_records(
        self, records: DataFrame, /, *kept: str, **columns: Column
    ) -> DataFrame:
        """Select ``kept`` and derived ``columns`` for all records. Non-log lines have null fields."""
        return select_fields(records, self.text(), self.layout, *kept, **columns)

    def lines(self, records: DataFrame, /, *kept: str, **columns: Column) -> DataFrame:
        """Like :meth:`all_records`, but keep only log entries. Timestamps are not validated."""
        return self.all_records(records.filter(has_marker()), *kept, **columns)

    def timed_lines(
        self, records: DataFrame, /, *kept: str, **columns: Column
    ) -> DataFrame:
        """Like :meth:`lines`, but add ``event_time`` and drop entries without a valid timestamp."""
        parsed_df = self.all_records(records, *kept, event_time=event_time(), **columns)
        return parsed_df.filter(col("event_time").isNotNull())


API_LOG = LogFormat(
    "api_log",
    FieldLayout(
        leading=("t",),
        optional=("f",),
        trailing=(
            "w",
            "c",
            "m",
            "logid",
            "signid",
            "r",
            "s",
            "err_no",
            "msg",
            "hostname",
        ),
    ),
)
"""API calls: ``f`` calls method ``m`` of controller ``c`` in service ``w`` on ``hostname``."""

APP_LOG = LogFormat(
    "app_log",
    FieldLayout(
        leading=("t", "ip", "method", "id", "message", "status", "logId", "r", "s"),
        optional=("algorithms", "err_msg"),
    ),
    has_prefix=True,
)
"""Calls to a data application's ``method``, and reports of slow ``algorithms``."""


def has_marker() -> Column:
    return col("line").contains(MARKER)


def field_or_name(name: str) -> Column:
    """Return an identifier field, defaulting to the field name if it is missing."""
    return field(name, default=name)


def endpoint(separator: str = ",") -> Column:
    """Build a composite key from the service, controller and method."""
    return concat_ws(separator, *(field_or_name(name) for name in ("w", "c", "m")))


def service() -> Column:
    return field_or_name("w")


def host() -> Column:
    return field("hostname", default="")


def event_time() -> Column:
    """Parse ``t`` as the call's local timestamp, returning null if it is invalid."""
    return real_time(field("t"))


def log_day() -> Column:
    """Return ``t`` up to its first space, unvalidated, or null if ``t`` is missing or blank."""
    return when(~is_blank(field("t")), substring_index(field("t"), " ", 1))


def response_ms() -> Column:
    """Return the response time in milliseconds, or 0 if it is missing or non-numeric."""
    return coalesce(plain_decimal(field("r")), lit(0.0))


def is_timeout(response: Column) -> Column:
    return response >= TIMEOUT_MS


def is_fail() -> Column:
    """Flag a call as failed for metrics and alerts if ``s`` is missing or 0."""
    return field("s", default="0") == "0"


def outcome() -> Column:
    """Classify a call for the daily counters, where anything other than ``s=1`` is a failure."""
    return when(field("s") == "1", "success").otherwise("fail")


def latency_bucket() -> Column:
    """Bucket latency for the daily counters. Values that are not 32-bit integers count as 0."""
    latency_ms = coalesce(integer(field("r"), "int", padded=True), lit(0))
    return (
        when((latency_ms >= TIMEOUT_MS) | (latency_ms < 0), "time3")
        .when(latency_ms >= SLOW_MS, "time2")
        .otherwise("time1")
    )


def rejection_reason() -> Column:
    """Return the reason a ``line`` is excluded from event-time windows, or null if it is valid."""
    return (
        when(event_time().isNotNull(), lit(None))
        .when(is_blank(col("line")), "blank")
        .when(~has_marker(), "no_marker")
        .when(is_blank(field("t")), "missing_time")
        .otherwise("bad_time")
    )


def rejected_lines(records: DataFrame, log: LogFormat) -> DataFrame:
    """Return the raw records that lack a valid timestamp, each with a rejection ``reason``."""
    validated_df = log.all_records(
        records, "record_id", "line", reason=rejection_reason()
    )
    return validated_df.filter("reason IS NOT NULL").select(
        lit(log.name).alias("log_name"), "*"
    )


def typed_api_calls(records: DataFrame) -> DataFrame:
    """Parse the API log into typed columns, one row per entry."""
    columns = {
        "event_time": event_time(),
        **{name: field_or_name(name) for name in ("f", "w", "c", "m")},
        **{
            name: field(name, default="")
            for name in ("logid", "err_no", "msg", "hostname")
        },
    }
    return _parse_calls(records, API_LOG, columns)


def typed_app_calls(records: DataFrame) -> DataFrame:
    """Parse each application log entry into a typed row, with its prefix in ``log_prefix``."""
    columns = {
        "log_prefix": substring_index("line", MARKER, 1),
        "event_time": event_time(),
        "method": field_or_name("method"),
        "ip": field("ip", default=""),
        "item_id": field("id", default=""),
        "status": field("status", default=""),
        "log_id": field("logId", default=""),
    }
    return _parse_calls(records, APP_LOG, columns)


def _parse_calls(
    records: DataFrame, log: LogFormat, columns: dict[str, Column]
) -> DataFrame:
    calls_df = log.lines(
        records,
        "record_id",
        "line",
        **columns,
        response_ms=response_ms(),
        is_fail=is_fail(),
    )
    return calls_df.drop("line").withColumn(
        "is_timeout", is_timeout(col("response_ms"))
    )
