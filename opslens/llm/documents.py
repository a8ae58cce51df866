"""Column expressions for document tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    split,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes.

    On bytes, Python's ``split``, ``strip`` and ``lower`` only recognize ASCII characters.
    """
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words matching :data:`WORD_PATTERN`.

    Splitting on a single literal character avoids the regex engine.
    """
    for char in _NON_SPACE_WHITESPACE:
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def row_struct() -> Column:
    """Pack all input columns into a ``_row`` struct to avoid clashes with temporary columns."""
    return struct("*").alias("_row")


def restore_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack :func:`row_struct` and append ``results``, replacing columns with the same name."""
    columns = {
        name.lower(): col("_row")[name].alias(name) for name in _row_field_names(df)
    }
    columns.update(
        {name.lower(): result.alias(name) for name, result in results.items()}
    )
    return df.select(*columns.values())


def _row_field_names(df: DataFrame) -> list[str]:
    return df.schema["_row"].dataType.names
