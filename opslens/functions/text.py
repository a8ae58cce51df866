"""String helpers for blank checks, strict number parsing, list splitting and hashing.

Spark's built-in casts are too lenient for log data: they accept ``NaN``, exponents and
padding. The parsers here return null for anything other than the exact documented format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    md5,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

_PADDING = r"[ \t\r\n]*"
_INTEGER = r"[+-]?[0-9]+"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or contains only spaces, tabs, CR and LF."""
    return text.isNull() | matches(text, _PADDING)


def integer(text: Column, data_type: str = "bigint", *, padded: bool = False) -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``; ``padded`` allows outer whitespace."""
    pattern = _PADDING + _INTEGER + _PADDING if padded else _INTEGER
    return when(matches(text, pattern), text.try_cast(data_type))


def plain_decimal(text: Column) -> Column:
    """Parse an integer with an optional fraction as a double, allowing surrounding whitespace."""
    pattern = rf"{_PADDING}{_INTEGER}(?:\.[0-9]+)?{_PADDING}"
    return when(matches(text, pattern), text.try_cast("double"))


def split_items(text: Column, separator: str) -> Column:
    """Split ``text`` into an array, keeping empty items. An empty string yields an empty array."""
    return when(text == "", array().cast("array<string>")).otherwise(
        split(text, separator)
    )


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and each LF with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def md5_upper(text: Column) -> Column:
    """Return the MD5 hash of the UTF-8 bytes as 32 uppercase hex digits."""
    return upper(md5(text))


def md5_number(text: Column) -> Column:
    """Return the MD5 hash of the UTF-8 bytes as lowercase hex without leading zeros."""
    return regexp_replace(md5(text), "^0+(?=.)", "")


def sanitize_name(name: Column) -> Column:
    """Return ``name`` if it is safe for file systems and brokers, or a unique, readable fallback."""
    slug = substring(regexp_replace(name, "[^A-Za-z0-9_]", "_"), 1, 80)
    fallback = concat(lit("x-"), slug, lit("-"), md5(name))
    return when(matches(name, "[A-Za-z0-9][A-Za-z0-9._-]{0,127}"), name).otherwise(
        fallback
    )


def last_positions(names: Column) -> Column:
    """Return the 1-based index of each distinct name's last occurrence, using a single sort."""
    indexed = sort_array(
        transform(names, lambda name, i: struct(name.alias("name"), i + 1))
    )

    def get_last_indices(sorted_entries: Column) -> Column:
        def is_last(entry: Column, i: Column) -> Column:
            return ~entry["name"].eqNullSafe(get(sorted_entries, i + 1)["name"])

        return F.filter(sorted_entries, is_last)["col2"]

    # Pass the sorted array through a lambda so Spark evaluates it once instead of once per name.
    return transform(array(indexed), get_last_indices)[0]
