"""Input tables and temporary output locations for the named queries."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from opslens.session import is_local
from opslens.sources import schemas
from opslens.sources.database import Database
from opslens.sources.topics import FolderSource
from opslens.storage import create_local_scratch_dir, create_scratch_dir
from opslens.streaming.job import JobSettings

TABLES = {
    "api_log": schemas.API_RECORDS,
    "app_log": schemas.APP_RECORDS,
    "call_json": schemas.MESSAGES,
    "event_envelopes": schemas.TOPIC_MESSAGES,
    "order_messages": schemas.MESSAGES,
    "user_profiles": schemas.USER_PROFILES,
    "profile_changes": schemas.PROFILE_CHANGES,
    "product_orders": schemas.PRODUCT_ORDERS,
    "score_lines": schemas.FILE_LINES,
    "host_classes": schemas.HOST_RULES,
    "offset_commits": schemas.OFFSET_COMMITS,
}

DATABASE_SETTINGS = "spark.opslens.database"


def topic(data_dir: str, name: str, files_per_batch: int | None = None) -> FolderSource:
    """Return a job source for ``<name>.parquet``, which can be a file or a directory."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return FolderSource(path, files_per_increment=files_per_batch)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return topic(data_dir, name).read(spark, TABLES[name])


def create_output_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "output")


def create_job_settings(
    spark: SparkSession, consumer_group: str = "default"
) -> JobSettings:
    return JobSettings(output=create_output_dir(spark), group=consumer_group)


def generate_unique_name(prefix: str) -> str:
    """Generate a database or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def session_database(spark: SparkSession) -> Database:
    """The database named by ``spark.opslens.database.url``, ``.user`` and ``.password``.

    Without one, a local session gets an embedded Derby database in scratch space. No other process
    can open that, so a cluster has to name its own.
    """
    url, user, password = (
        spark.conf.get(f"{DATABASE_SETTINGS}.{name}", None)
        for name in ("url", "user", "password")
    )
    if url:
        return Database(url, user, password)
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_SETTINGS}.url to a database that all executors reach"
        )
    scratch_uri = urlparse(create_scratch_dir(spark, "database"))
    if scratch_uri.scheme != "file":
        scratch_uri = urlparse(create_local_scratch_dir(spark, "database"))
    # Keep Derby's log out of the working directory.
    error_file = f"{scratch_uri.path}/derby.log"
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", error_file)
    return Database(
        f"jdbc:derby:{scratch_uri.path}/derby;create=true", compares_text=False
    )
