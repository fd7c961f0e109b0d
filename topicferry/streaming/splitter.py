"""Decode a mixed-format topic into records partitioned by format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry import defaults
from topicferry.operators.decoding import OTHER, read_mixed
from topicferry.sinks.tables import Batch, BatchLog
from topicferry.sources.schemas import CatalogTable
from topicferry.sources.topics import TopicSource
from topicferry.streaming.runner import start_subscriber

_SPLIT_SCHEMA = (
    "partition_no int, msg_offset bigint, msg_time timestamp_ntz, job_kind string, name string, "
    "job string, msg_value binary"
)


def start_format_splitter(
    spark: SparkSession,
    source: TopicSource,
    catalog: CatalogTable,
    output_dir: str,
    *,
    input_topic: str = defaults.PUBLISH_OUTPUT_TOPIC,
    progress_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Decode a topic shared by several publishers and write it partitioned by ``job_kind``.

    Messages that cannot be decoded go to the 'other' partition with their raw bytes. The catalog
    is reloaded for every batch to pick up newly registered schemas.
    """

    def split_batch(messages: DataFrame, batch: Batch) -> None:
        undecoded_value = F.when(F.col("job_kind") == OTHER, F.col("msg_value"))
        records = read_mixed(messages, catalog.versions(spark))
        BatchLog(spark, output_dir).append(
            records.withColumn("msg_value", undecoded_value),
            batch,
            partition_by=["job_kind"],
        )

    return start_subscriber(
        spark,
        source,
        input_topic,
        split_batch,
        prepare=lambda df: df.select(
            "partition_no", "msg_offset", "msg_time", "msg_value"
        ),
        name="FormatSplitterJob",
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def read_split_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records written by the format splitter."""
    return BatchLog(spark, output_dir).read(_SPLIT_SCHEMA)
