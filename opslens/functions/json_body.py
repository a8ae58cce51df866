"""Strict parsing of message bodies that should contain a single JSON object."""

from __future__ import annotations

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from opslens.functions.evaluation import compute_once

_STANDARD_JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object() -> Column:
    """Check whether the body is one complete JSON object, for use in :func:`with_json_columns`."""
    return col("_object").isNotNull()


def json_field(name: str) -> Column:
    """Return a JSON field as a string, even for integers, for use in :func:`with_json_columns`."""
    return col("_object").getField(name)


def with_json_columns(
    df: DataFrame, body: Column, members: Sequence[str], /, **columns: Column
) -> DataFrame:
    """Parse ``body`` once and add ``columns``, which can reference :func:`json_field`."""
    # from_json ignores anything after the first value, so wrap the body in an array followed by a
    # random sentinel. The sentinel is the second element only if the body is a single value.
    sentinel = secrets.token_hex(8)
    json_array = concat(lit("["), body, lit(f",{json.dumps({members[0]: sentinel})}]"))
    schema = ArrayType(
        StructType([StructField(name, StringType()) for name in members])
    )
    items_df = df.withColumn(
        "_items", from_json(json_array, schema, _STANDARD_JSON_ONLY)
    )
    is_single_value = get("_items", 1).getField(members[0]) == sentinel
    parsed_df = items_df.withColumn("_object", when(is_single_value, get("_items", 0)))
    return compute_once(parsed_df, **columns).drop("_items", "_object")
