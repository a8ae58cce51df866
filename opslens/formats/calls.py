"""JSON call records derived from the application log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from opslens.formats.logs import APP_LOG
from opslens.functions.fields import field

# Mappings between a call record's JSON keys, its source log fields and its decoded columns.
JSON_KEY_TO_LOG_FIELD = {
    "ts": "t",
    "m": "method",
    "status": "status",
    "logId": "logId",
    "ip": "ip",
}
COLUMN_TO_JSON_KEY = {
    "m": "m",
    "ip": "ip",
    "log_id": "logId",
    "status": "status",
    "ts": "ts",
}


def encode_calls(records: DataFrame) -> DataFrame:
    """Encode each application log entry as a JSON ``body`` of five strings, empty if missing."""
    json_cols = [
        field(name, default="").alias(key)
        for key, name in JSON_KEY_TO_LOG_FIELD.items()
    ]
    calls_df = APP_LOG.lines(
        records, "record_id", "arrived_at", members=struct(*json_cols)
    )
    return calls_df.select("record_id", "arrived_at", to_json("members").alias("body"))
