"""Materialized views maintained by streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry import defaults
from topicferry.functions.text import byte_length, decode_utf8, prefixed_size
from topicferry.operators.latest import get_latest_per_key
from topicferry.sinks.keyed import KeyedTable
from topicferry.sinks.tables import Batch
from topicferry.sources.tables import PUBLISHED_SCHEMA
from topicferry.sources.topics import TopicSource
from topicferry.streaming.runner import start_subscriber

_METRIC_COLUMNS = ("messages", "input_bytes", "output_bytes")


def start_latest_values(
    spark: SparkSession,
    source: TopicSource,
    table_dir: str,
    *,
    input_topic: str | None = None,
    progress_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Upsert the latest message per topic and key, ordered by time, then partition, then offset.

    Messages without a key are skipped. A null value deletes its key and is retained as a
    tombstone, so a late-arriving older message cannot restore the key.
    """
    table = get_latest_values_table(spark, table_dir)
    return start_subscriber(
        spark,
        source,
        input_topic,
        lambda messages, _: table.upsert(messages),
        prepare=lambda df: df.filter(F.isnotnull("msg_key")).drop(
            "time_type", "headers"
        ),
        name="LatestValuesJob",
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def read_latest_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest message for each key, excluding tombstones."""
    return (
        get_latest_values_table(spark, table_dir)
        .read()
        .filter(F.isnotnull("msg_value"))
    )


def get_latest_values_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table of latest messages, including tombstones."""
    return KeyedTable(
        spark,
        table_dir,
        schema=f"{PUBLISHED_SCHEMA}, msg_key binary",
        key=("topic", "msg_key"),
        order=("msg_time", "partition_no", "msg_offset"),
    )


def start_hourly_volume(
    spark: SparkSession,
    source: TopicSource,
    table_dir: str,
    *,
    input_topic: str = defaults.RELAY_INPUT_TOPIC,
    progress_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Aggregate the prefix relay's message count and input/output bytes by event-time hour.

    Each batch upserts the totals for the affected hours along with its batch number. A replayed
    batch skips hours that already have that number, so updates are idempotent.
    """
    table = get_hourly_volume_table(spark, table_dir)

    def upsert_totals(sizes_df: DataFrame, batch: Batch) -> None:
        incoming_df = sizes_df.withColumns(
            {"run": F.lit(batch.run_id), "is_new": F.lit(True)}
        )
        existing_df = table.read().filter(F.col("run") == batch.run_id)
        needs_update = F.max("is_new") & F.coalesce(
            F.max("batch") < batch.number, F.lit(True)
        )
        totals = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("run", "hour_start")
            .agg(
                *(F.sum(col).alias(col) for col in _METRIC_COLUMNS),
                needs_update.alias("is_due"),
            )
        )
        batch_number = F.lit(batch.number).cast("bigint")
        table.upsert(
            totals.filter("is_due").drop("is_due").withColumn("batch", batch_number)
        )

    return start_subscriber(
        spark,
        source,
        input_topic,
        upsert_totals,
        prepare=_sizes,
        name="HourlyVolumeJob",
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def read_hourly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read each non-empty hour's totals from the run that counted the most messages for it."""
    totals = (
        get_hourly_volume_table(spark, table_dir)
        .read()
        .select("hour_start", *_METRIC_COLUMNS)
    )
    return get_latest_per_key(totals, ["hour_start"], ["messages"])


def get_hourly_volume_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the totals table. A job without a checkpoint counts from zero under a new ``run``."""
    metrics_ddl = ", ".join(f"{col} bigint" for col in _METRIC_COLUMNS)
    schema = f"run string, hour_start timestamp_ntz, {metrics_ddl}, batch bigint"
    return KeyedTable(
        spark, table_dir, schema, key=("run", "hour_start"), order=("batch",)
    )


def _sizes(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.window("msg_time", "1 hour")["start"].alias("hour_start"),
        F.lit(1).alias("messages"),
        F.expr(byte_length("msg_value")).alias("input_bytes"),
        F.expr(prefixed_size(decode_utf8("msg_value"))).alias("output_bytes"),
    )
