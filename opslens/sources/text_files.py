"""Read lines from a directory of text files, along with their source file names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.types import StructType

from opslens.sources.topics import UNLIMITED_FILE_AGE, Source


@dataclass(frozen=True)
class TextSource(Source):
    """A directory of text files, read into ``source_file`` and ``line`` columns.

    Files must appear atomically, so write them elsewhere and move them in. A leading byte order
    mark (BOM) indicates the file's encoding and is not included in the first line.
    """

    path: str
    files_per_increment: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return _lines_with_source_file(spark.read.text(self.path), schema)

    def stream(self, spark: SparkSession, schema: str, group: str) -> DataFrame:
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if self.files_per_increment:
            reader = reader.option("maxFilesPerTrigger", self.files_per_increment)
        return _lines_with_source_file(reader.text(self.path), schema)

    @property
    def is_portioned(self) -> bool:
        return bool(self.files_per_increment)


def _lines_with_source_file(text_df: DataFrame, schema: str) -> DataFrame:
    # Spark reports URI-encoded file names, where "+" is a literal plus rather than a space.
    encoded = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    lines = text_df.select(
        url_decode(encoded).alias("source_file"), col("value").alias("line")
    )
    return lines.select(*StructType.fromDDL(schema).names)
