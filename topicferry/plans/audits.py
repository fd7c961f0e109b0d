"""Plans that audit a completed relay's delivery guarantees and resend lost messages."""

from pyspark.sql import DataFrame, SparkSession

from topicferry import defaults
from topicferry.batch.repair import resend_missing_messages
from topicferry.operators import delivery
from topicferry.paths import create_scratch_dir
from topicferry.plans.common import read_output_topic, value_hex, value_text
from topicferry.sinks.topics import FolderSink
from topicferry.sources.tables import read_table, read_topic


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost, duplicated and unexpected messages between 'transactions' and 'fraud'."""
    differences = delivery.reconcile(*_read_relay_topics(spark, data_dir))
    return differences.select("msg_time", value_hex(), "sent", "delivered", "status")


def resend_lost_messages(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Resend 'transactions' messages that are missing from 'fraud' and were not already resent."""
    base_dir = work_dir or create_scratch_dir(spark, "resend")
    resent = resend_missing_messages(
        *_read_relay_topics(spark, data_dir), FolderSink(f"{base_dir}/topics")
    )
    return read_output_topic(resent, value_text())


def delivery_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order messages for each pair of 'transactions' and 'fraud' partitions."""
    return delivery.check_order(*_read_relay_topics(spark, data_dir))


def replay_share_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of duplicate messages per output topic and day."""
    return delivery.estimate_duplicate_ratio(
        read_table(spark, data_dir, "published_messages")
    )


def _read_relay_topics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_topic(spark, data_dir, "archived_messages", defaults.RELAY_INPUT_TOPIC),
        read_topic(spark, data_dir, "published_messages", defaults.RELAY_OUTPUT_TOPIC),
    )
