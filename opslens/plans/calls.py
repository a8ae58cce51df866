"""Named queries over the topic of JSON call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslens.jobs import calls, orders, streams
from opslens.plans.data import (
    generate_unique_name,
    create_output_dir,
    create_job_settings,
    topic,
)
from opslens.sinks.topics import TopicFolders
from opslens.sources.topics import FolderSource

CALL_TOPIC = "app_calls"


def app_log_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the application log as JSON and return each payload with its decoded fields."""
    topics = _publish_app_log_topic(spark, data_dir)
    decoded_df = calls.call_stream(FolderSource(topics.folder.path)).decode(
        topics.read()
    )
    payload = col("body").alias("payload")
    return decoded_df.select("record_id", payload, "ts", "m", "status", "log_id", "ip")


def call_json_declared_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the call topic with SQL for its five string columns, event time and processing time."""
    source = topic(data_dir, "call_json")
    return calls.query_calls(
        spark, source, create_job_settings(spark), calls.ALL_CALLS
    ).read()


def json_call_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per method and finalized minute using SQL over the topic's catalog table."""
    source = topic(data_dir, "call_json")
    table_name = f"{generate_unique_name('application')}.calls"
    return calls.query_calls(
        spark, source, create_job_settings(spark), table=table_name
    ).read()


def catalog_stream_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register call and order streams in the catalog and report their hourly event-time progress."""
    database = generate_unique_name("streams")
    output_dir = create_output_dir(spark)
    calls.declare_calls(
        spark, topic(data_dir, "call_json"), f"{database}.calls", output_dir
    )
    orders.declare_orders(
        spark, topic(data_dir, "order_messages"), f"{database}.orders", output_dir
    )
    table_names = [f"{database}.calls", f"{database}.orders"]
    return streams.report_stream_progress(
        spark, table_names, create_job_settings(spark)
    )


def json_chain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the application log to a topic, then count calls per method and finalized minute."""
    source = _publish_app_log_topic(spark, data_dir).source(CALL_TOPIC)
    return calls.query_calls(spark, source, create_job_settings(spark)).read()


def _publish_app_log_topic(spark: SparkSession, data_dir: str) -> TopicFolders:
    settings = create_job_settings(spark)
    topics = TopicFolders(spark, f"{settings.output}/topics")
    calls.publish_app_log_as_json(
        spark, topic(data_dir, "app_log"), settings, topics, CALL_TOPIC
    )
    return topics
