"""Spark sessions with the settings the jobs are tuned for.

The library works in any session: its results depend neither on the session's time zone nor on
ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session. These two settings let them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep window state off-heap and checkpoint only the changelog.
    _STATE_STORE: f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    _STATE_STORE: f"{_STREAMING}.state.HDFSBackedStateStoreProvider",
    # Allow even small files to be split into one task per row group.
    "spark.sql.files.openCostInBytes": "512k",
    # Without its native library, Hadoop spawns at least one process per local file it writes.
    # These three settings skip the checksum files and symlink lookups that would spawn more.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "opslens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster configured by ``spark-submit`` or ``settings``.

    Both take precedence over :data:`DEFAULT_SETTINGS`.
    """
    merged = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle and state store partition per core."""
    parallelism = {"spark.master": f"local[{cores}]", _SHUFFLE_PARTITIONS: str(cores)}
    return build_session(settings={**LOCAL_SETTINGS, **parallelism, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def partitions_fitted_to_cores(spark: SparkSession) -> Iterator[None]:
    """Use one shuffle partition per core for streams started in this block, unless already set.

    Spark cannot adapt the partition count of a stateful stream, and its default of 200 is too high
    for one machine and too low for a large cluster. On a cluster the count never drops below the
    default, as more executors may still register.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    min_partitions = 1 if is_local(spark) else shuffle_partitions(spark)
    spark.conf.set(
        _SHUFFLE_PARTITIONS, max(min_partitions, spark.sparkContext.defaultParallelism)
    )
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS)
