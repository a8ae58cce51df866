"""Parquet, CSV and text file sinks whose output round-trips unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, regexp_extract_all
from pyspark.sql.types import StructType

from opslens.storage import Location, empty_dataframe


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the options used both to write and to read it."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text", {"lineSep": "\n", "maxRecordsPerFile": "250000"})
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    },
)
"""Preserves commas, quotes, line breaks and whitespace. Null strings read back as empty."""


@dataclass(frozen=True)
class FileTable:
    """A table backed by a directory of output files."""

    spark: SparkSession
    path: str
    schema: StructType
    format: FileFormat = PARQUET

    def read(self) -> DataFrame:
        """Read the committed files into a DataFrame."""
        if Location(self.spark, self.path).is_empty():
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.format.name).options(**self.format.options)
        # Read text files whole: Spark's line reader treats a leading U+FEFF as a byte order mark.
        reader = reader.option("wholetext", self.format is TEXT)
        df = (
            reader.schema(self.schema.toNullable())
            .load(self.path)
            .select(*self.schema.names)
        )
        if self.format is TEXT:
            line = self.schema.names[-1]
            return df.withColumn(
                line, explode(regexp_extract_all(line, lit("([^\n]*)\n")))
            )
        return df.fillna("") if self.format is CSV else df


def repartition_for_write(df: DataFrame, *folders: str) -> DataFrame:
    """Rebalance partitions before writing to avoid producing many small files."""
    return df.hint("rebalance", *folders)


def write_files(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    folders: Sequence[str] = (),
) -> FileTable:
    """Write ``df`` to a new directory, partitioned by the ``folders`` columns.

    Fails if the directory already exists; it is never overwritten.
    """
    writer = df.write.format(file_format.name).options(**file_format.options)
    writer.partitionBy(*folders).save(path)
    return FileTable(df.sparkSession, path, df.schema, file_format)


def write_tables(
    df: DataFrame, path: str, target_table: Column, tables: Mapping[str, Sequence[str]]
) -> tuple[FileTable, ...]:
    """Route each row to the partition directory ``table=<target_table>`` in a single pass.

    ``tables`` maps each possible table name to the columns that are read back from it.
    """
    write_files(df.withColumn("table", target_table), path, folders=["table"])
    return tuple(
        FileTable(df.sparkSession, f"{path}/table={name}", df.select(*columns).schema)
        for name, columns in tables.items()
    )
