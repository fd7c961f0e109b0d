"""Table schemas and readers. Each table is a Parquet file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

# Schemas for messages published by jobs and consumed from a broker. Timestamps are in UTC.
PUBLISHED_SCHEMA = "topic string, partition_no int, msg_offset bigint, msg_time timestamp_ntz, msg_value binary"
HEADERS_TYPE = "array<struct<key: string, value: binary>>"
MESSAGE_SCHEMA = (
    f"{PUBLISHED_SCHEMA}, msg_key binary, time_type int, headers {HEADERS_TYPE}"
)
CATALOG_SCHEMA = "subject string, version int, schema_id bigint, schema_text string"

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "archived_messages": MESSAGE_SCHEMA,
    "published_messages": PUBLISHED_SCHEMA,
    "schema_versions": CATALOG_SCHEMA,
    "schema_registrations": "subject string, version int, registered_at timestamp_ntz",
    "schema_requests": (
        "request_id bigint, subject string, schema_text string, requested_at timestamp_ntz"
    ),
    "job_configs": (
        "job_id bigint, job_kind string, input_topic string, output_topic string, job_name string"
    ),
    "events": "event_id bigint, props string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_topic(spark: SparkSession, data_dir: str, table: str, topic: str) -> DataFrame:
    """Read a single topic's messages from a message table."""
    messages = read_table(spark, data_dir, table)
    return messages.filter(messages["topic"] == topic)
