"""Streams registered as temporary views so that they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from opslens.functions.clock import (
    UTC_OFFSET,
    register_sql_functions,
    unshift_rowtime_sql,
)
from opslens.operators.windows import with_rowtime
from opslens.sinks.catalog import quote_identifier


@dataclass(frozen=True)
class StreamTable:
    """A stream's SQL view name, columns and allowed lateness.

    The columns must include ``event_time``. The view also exposes ``rowtime``, which carries the
    watermark and is only for windowing: group by ``window(rowtime, ...)``, and convert the bounds
    to local time with ``utc2local(window.start)``. Use ``event_time`` in filters and expressions.
    """

    name: str
    columns: Sequence[str]
    lateness: timedelta
    computed: Mapping[str, str] = field(default_factory=dict)
    """Derived columns, each defined by a SQL expression over the stream."""
    utc_offset: timedelta = UTC_OFFSET

    def register(self, stream: DataFrame) -> None:
        """Register ``stream`` as a temporary view under the configured name."""
        computed_cols = [expr(sql).alias(name) for name, sql in self.computed.items()]
        projected_df = stream.select(*self.columns, *computed_cols)
        with_rowtime(
            projected_df, self.lateness, self.utc_offset
        ).createOrReplaceTempView(self.name)
        register_sql_functions(stream.sparkSession, self.utc_offset)

    def query(self, stream: DataFrame, sql: str) -> DataFrame:
        """Register ``stream``, run ``sql``, and undo the rowtime shift in timestamp columns."""
        self.register(stream)
        result_df = stream.sparkSession.sql(sql)
        timestamp_cols = [
            name for name, dtype in result_df.dtypes if dtype == "timestamp"
        ]
        return result_df.withColumns(
            {
                name: expr(unshift_rowtime_sql(quote_identifier(name)))
                for name in timestamp_cols
            }
        )
