"""Validation of a DataFrame against its sink's declared schema before writing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Schema = str | StructType


class SinkMismatchError(ValueError):
    """Raised when a DataFrame cannot be written to a sink as declared."""


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def validate_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Return ``df`` if its column names, order and types match ``schema``; otherwise raise."""
    actual = df.schema.simpleString()
    expected = as_struct(schema).simpleString()
    if actual != expected:
        raise SinkMismatchError(
            f"the sink is declared as {expected}, but the result is {actual}"
        )
    return df


@dataclass(frozen=True)
class SinkDeclaration:
    """The declaration of an append-only sink.

    Declarations are often shared with sources, which support time attributes, computed columns
    and renamed fields. A sink writes columns unchanged, so it rejects all three.
    """

    columns: str
    time_attributes: Sequence[str] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    def check(self, df: DataFrame) -> DataFrame:
        """Validate the declaration and the schema of ``df``, then return ``df`` unchanged."""
        unsupported = {
            "time attributes": list(self.time_attributes),
            "computed columns": list(self.computed),
            "renamed fields": [
                name for name, source in self.renamed.items() if name != source
            ],
        }
        for feature, names in unsupported.items():
            if names:
                raise SinkMismatchError(
                    f"a sink cannot have {feature}: {', '.join(names)}"
                )
        return validate_schema(df, self.columns)
