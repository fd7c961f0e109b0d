"""Topic sinks. Messages are published in the order they were read, without keys or headers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry import paths
from topicferry.sinks.log import ALL_TOPICS, MessageLog
from topicferry.sinks.tables import Batch
from topicferry.sources.tables import PUBLISHED_SCHEMA


class TopicSink(Protocol):
    """Interface for publishing messages to a topic."""

    location: str

    def send(self, messages: DataFrame, topic: str, batch: Batch) -> None:
        """Publish each row's ``msg_value``. The same batch is retried after a failure."""


@dataclass(frozen=True)
class KafkaSink:
    """Writes to the Kafka cluster at ``location`` with at-least-once delivery.

    Spark's connector cannot set record timestamps, so messages are timestamped when sent.
    """

    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def send(self, messages: DataFrame, topic: str, batch: Batch) -> None:
        options = {
            "kafka.bootstrap.servers": self.location,
            "topic": topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }
        values_df = messages.select(F.col("msg_value").alias("value"))
        values_df.write.format(self.connector).options(**options).mode("append").save()


@dataclass(frozen=True)
class FolderSink:
    """Writes each topic to its own Parquet directory, which a ``FolderSource`` can subscribe to.

    Messages retain their source partition, offset and timestamp. Writes are idempotent, so
    retrying a batch does not create duplicates.
    """

    location: str

    def send(self, messages: DataFrame, topic: str, batch: Batch) -> None:
        output_df = messages.select(
            F.lit(topic).alias("topic"),
            "partition_no",
            "msg_offset",
            "msg_time",
            "msg_value",
        )
        self.log(messages.sparkSession, topic).append(output_df, batch)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages in a topic, with the ``run`` and ``batch`` that wrote each one."""
        return self.log(spark, topic).read(PUBLISHED_SCHEMA)

    def log(self, spark: SparkSession, topic: str) -> MessageLog:
        """Return the ``MessageLog`` for a topic."""
        return MessageLog(spark, paths.topic_dir(self.location, topic))

    def compact(self, spark: SparkSession) -> list[str]:
        """Compact every topic's log and return the superseded paths for cleanup."""
        superseded = []
        for log_name in paths.find(spark, self.location, f"{{topic=*,{ALL_TOPICS}}}"):
            log = MessageLog(spark, f"{self.location}/{log_name}")
            log.compact()
            superseded += log.superseded()
        return superseded
