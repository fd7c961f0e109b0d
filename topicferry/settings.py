"""Spark session settings for this library. Set them like any Spark config, e.g. with ``--conf``."""

from pyspark.sql import SparkSession

BROADCAST_LIMIT_KEY = "spark.topicferry.broadcastLimitBytes"
BATCH_INTERVAL_KEY = "spark.topicferry.batchInterval"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a lookup table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(64 * 2**20)))


def get_batch_interval(spark: SparkSession, is_broker_sink: bool) -> str:
    """Return the micro-batch trigger interval. Longer intervals produce fewer, larger files."""
    return spark.conf.get(
        BATCH_INTERVAL_KEY, "1 second" if is_broker_sink else "1 minute"
    )
