"""Hadoop file system utilities and scratch directories accessible to all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_interim_folders: ContextVar[list[Location]] = ContextVar("interim_folders")


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._path_class(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """List the entries that Spark does not treat as hidden. A missing directory has none."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        return next(self._visible_names(), None) is None

    def size(self) -> tuple[int, int]:
        """Return the count and total bytes of non-hidden files directly in this directory."""
        entries = self._file_system.globStatus(
            self._path_class(self._hadoop_path, "[^_.]*")
        )
        return len(entries), sum(entry.getLen() for entry in entries)

    def create(self) -> Location:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def rename(self, target: Location) -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file, raising an error if it already exists."""
        parent, _, _ = self.path.rpartition("/")
        staging = self._at(f"{parent}/_staging-{uuid.uuid4().hex}")
        with closing(self._file_system.create(staging._hadoop_path, False)) as stream:
            stream.write(text.encode())
        staging.rename(self)

    def _at(self, path: str) -> Location:
        """Return a location for ``path``, reusing this file system handle to avoid a lookup."""
        location = copy(self)
        location.path, location._hadoop_path = path, self._path_class(path)
        return location

    def _visible_names(self) -> Iterator[str]:
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that survives executor loss and is deleted on application exit.

    It is created under the shared directory set by ``spark.checkpoint.dir``. Only local-mode
    sessions may leave that unset, in which case the system temp directory is used.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        _create_temp_dir(Location(spark, shared_dir), label)
        if shared_dir
        else create_local_scratch_dir(spark, label)
    )


def create_local_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory on local disk. Only supported in local mode."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
        )
    return _create_temp_dir(Location(spark, f"file://{tempfile.gettempdir()}"), label)


def _create_temp_dir(parent: Location, label: str) -> str:
    """Create a subdirectory that is deleted on exit. ``parent`` itself is never deleted."""
    temp_dir = (parent / f"opslens-{label}-{uuid.uuid4().hex}").create()
    temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
    _interim_folders.get([]).append(temp_dir)
    return temp_dir.uri()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back to avoid later recomputation."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute``, then delete the scratch directories it created.

    ``compute`` must not expose anything else that reads from those directories.
    """
    temp_dirs: list[Location] = []
    token = _interim_folders.set(temp_dirs)
    try:
        df = compute()
    finally:
        _interim_folders.reset(token)
    result = materialize(df, label)
    for temp_dir in temp_dirs:
        temp_dir._file_system.delete(temp_dir._hadoop_path, True)
        temp_dir._file_system.cancelDeleteOnExit(temp_dir._hadoop_path)
    return result


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. The filter lets Spark infer it is empty without running a job."""
    return spark.createDataFrame([], schema).filter("false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block that reads them more than once."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
