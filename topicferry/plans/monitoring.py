"""Plans that profile the input topics and the size of their encoded output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry import defaults
from topicferry.formats import MessageFormat, default_formats
from topicferry.functions.text import decode_utf8
from topicferry.operators import profiling, sizing
from topicferry.paths import create_scratch_dir
from topicferry.plans.common import catalog_table, run_until_caught_up, table_source
from topicferry.sources.tables import read_table
from topicferry.streaming import views


def partition_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and next offset of each partition."""
    return profiling.partition_positions(read_table(spark, data_dir, "topic_messages"))


def input_quality_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic that jobs would reject, repair, escape or strip of metadata."""
    return profiling.profile_input_quality(
        read_table(spark, data_dir, "topic_messages")
    )


def avro_blocking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset that would block a strict Avro publisher, and the backlog, per partition."""
    return profiling.find_blocking_nulls(read_table(spark, data_dir, "topic_messages"))


def late_messages_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event-time lateness per topic to show how many messages a watermark would drop."""
    return profiling.profile_lateness(read_table(spark, data_dir, "topic_messages"))


def encoded_size_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total bytes each of the four jobs would publish per topic."""
    messages = read_table(spark, data_dir, "topic_messages")
    return sizing.compute_size_totals(messages, _load_formats(spark, data_dir))


def encoded_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p95 and p99 encoded message size per topic and job."""
    messages = read_table(spark, data_dir, "topic_messages")
    return sizing.compute_size_percentiles(messages, _load_formats(spark, data_dir))


def oversize_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose encoded size would exceed 1 MiB."""
    messages = read_table(spark, data_dir, "topic_messages")
    return sizing.find_oversize_messages(
        messages, _load_formats(spark, data_dir), defaults.MAX_MESSAGE_BYTES
    )


def latest_value_per_key(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Return the latest decoded value for each topic and key."""
    run_dir = work_dir or create_scratch_dir(spark, "latest")
    run_until_caught_up(
        run_dir,
        views.start_latest_values,
        spark,
        table_source(data_dir),
        f"{run_dir}/table",
    )
    return views.read_latest_values(spark, f"{run_dir}/table").select(
        "topic",
        F.hex("msg_key").alias("key_hex"),
        "msg_time",
        F.expr(decode_utf8("msg_value")).alias("value"),
    )


def relay_volume_by_hour(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Aggregate the prefix relay's message count and input and output bytes by hour."""
    run_dir = work_dir or create_scratch_dir(spark, "volume")
    run_until_caught_up(
        run_dir,
        views.start_hourly_volume,
        spark,
        table_source(data_dir),
        f"{run_dir}/table",
    )
    return views.read_hourly_volume(spark, f"{run_dir}/table")


def _load_formats(spark: SparkSession, data_dir: str) -> list[MessageFormat]:
    return default_formats(catalog_table(data_dir).latest(spark, defaults.SUBJECT))
