"""Field extraction for ``name=value&name=value`` log lines.

A line is split on ``&`` and trailing ``=`` signs are stripped from each token. ``name=value`` sets
a field, and a bare name is used as its own value. Tokens with extra ``=`` signs or no name are
ignored. Duplicate names keep their last value. Whitespace is not trimmed and nothing is decoded.

``str_to_map`` differs on bare names, inner ``=`` signs and duplicates, and is several times slower.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    lit,
    regexp_extract_all,
    substring_index,
    transform,
)

from opslens.functions.evaluation import add_projection_barrier
from opslens.functions.text import last_positions


@dataclass(frozen=True)
class FieldLayout:
    """The fields that a logger writes, in their expected order.

    The order only affects performance. A matching line is parsed by position after a single split;
    any other line is reordered first, which takes about four times as long.
    """

    leading: tuple[str, ...]
    optional: tuple[str, ...] = ()
    """Fields that are typically either all present or all absent."""
    trailing: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in self.names:
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(
                    f"field names are letters, digits and underscores, not {name!r}"
                )

    @property
    def names(self) -> tuple[str, ...]:
        return self.leading + self.optional + self.trailing


def field(name: str, default: str | None = None) -> Column:
    """Return a field's value, for use in expressions passed to :func:`select_fields`."""
    value = col(f"_field_{name}")
    return value if default is None else coalesce(value, lit(default))


def select_fields(
    df: DataFrame, text: Column, layout: FieldLayout, /, *kept: str, **columns: Column
) -> DataFrame:
    """Parse ``text`` and select the ``kept`` columns of ``df`` plus the derived ``columns``.

    Expressions can reference ``kept`` columns and :func:`field`. Unused fields are pruned.
    """
    tokens_df = (
        df.select(*kept, text.alias("_text"))
        .selectExpr("*", "split(_text, '&') AS _pieces")
        .selectExpr(*kept, "_text", f"{_pad_optional_fields_sql(layout)} AS _pieces")
        .selectExpr(
            *kept,
            f"IF({_matches_layout_sql(layout)}, _pieces, {_reorder_fields_sql(layout)}) AS _pieces",
        )
    )
    fields_df = (
        add_projection_barrier(tokens_df)
        .selectExpr(
            *kept, *(_raw_value_sql(*entry) for entry in enumerate(layout.names))
        )
        .selectExpr(*kept, *map(_trim_trailing_equals_sql, layout.names))
        .selectExpr(*kept, *map(_field_value_sql, layout.names))
    )
    return add_projection_barrier(
        fields_df.select(
            *kept, *(column.alias(name) for name, column in columns.items())
        )
    )


def explode_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode each line into one row per field, known or not, adding ``field_name`` and ``field_value``."""
    token_pattern = lit(r"(?:\A|&)([^&=]++(?:=[^&=]++)?+)=*+(?![^&])")
    tokens_df = df.withColumn("_pieces", regexp_extract_all(text, token_pattern))
    names = transform("_pieces", lambda token: substring_index(token, "=", 1))
    deduped_tokens = transform(
        last_positions(names), lambda pos: element_at("_pieces", pos)
    )
    exploded_df = tokens_df.select(*df.columns, explode(deduped_tokens).alias("_piece"))
    return exploded_df.select(
        *df.columns,
        substring_index("_piece", "=", 1).alias("field_name"),
        substring_index("_piece", "=", -1).alias("field_value"),
    )


def _placeholder_sql(prefix: str) -> str:
    """Build a placeholder token for a missing field. The extra ``=`` makes it parse as null."""
    return f"{prefix}=x=x"


def _pad_optional_fields_sql(layout: FieldLayout) -> str:
    """Build SQL that pads ``_pieces`` with placeholders if the optional fields are missing."""
    padded_sql = "_pieces"
    for position, name in enumerate(layout.optional, len(layout.leading) + 1):
        padded_sql = (
            f"array_insert({padded_sql}, {position}, '{_placeholder_sql(name)}')"
        )
    return f"IF(size(_pieces) = {len(layout.leading + layout.trailing)}, {padded_sql}, _pieces)"


def _matches_layout_sql(layout: FieldLayout) -> str:
    """Build SQL that checks whether ``_pieces`` contains exactly the layout's fields, in order."""
    checks = [
        f"startswith(get(_pieces, {i}), '{name}=')"
        for i, name in enumerate(layout.names)
    ]
    return " AND ".join([f"size(_pieces) = {len(layout.names)}", *checks])


def _reorder_fields_sql(layout: FieldLayout) -> str:
    """Build SQL that extracts each field's last valid token from ``_text``, in layout order.

    The regex scans the tokens with one capture group per field; each group retains its last match.
    """
    field_pattern = "|".join(f"({name}(?:=[^&=]++)?+)=*+&" for name in layout.names)
    group_refs = "&".join(f"${index}" for index in range(1, len(layout.names) + 1))
    reordered_sql = rf"regexp_replace(concat(_text, '&'), r'\A(?:{field_pattern}|[^&]*+&)*+', '{group_refs}')"
    placeholder = _placeholder_sql(max(layout.names, key=len))
    return f"split(regexp_replace({reordered_sql}, '(?<![^&])(?![^&])', '{placeholder}'), '&')"


def _raw_value_sql(index: int, name: str) -> str:
    return f"substring(get(_pieces, {index}), {len(name) + 2}) AS _rest_{name}"


def _trim_trailing_equals_sql(name: str) -> str:
    """Build SQL that trims trailing ``=`` only if present, as trimming is slow and rarely needed."""
    raw_col = f"_rest_{name}"
    return f"IF(endswith({raw_col}, '='), trim(TRAILING '=' FROM {raw_col}), {raw_col}) AS {raw_col}"


def _field_value_sql(name: str) -> str:
    return (
        f"CASE WHEN _rest_{name} = '' THEN '{name}'"
        f" WHEN NOT contains(_rest_{name}, '=') THEN _rest_{name} END AS _field_{name}"
    )
