"""A durable archive of raw topics for replaying, auditing and repairing jobs.

The archive is append-only and stores one message per position (topic, partition, offset), including
its key and headers. Jobs subscribe to it with ``FolderSource(archive_dir)``. Concurrent writers are
not supported.

Each batch is deduplicated against the archived positions within its topics and offset ranges. This
is independent of the stream's checkpoint, so replaying a topic from the start adds no duplicates.
"""

from dataclasses import replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry.operators.encoding import POSITION_COLUMNS
from topicferry.sinks.log import ALL_TOPICS, MessageLog
from topicferry.sinks.tables import Batch
from topicferry.sources.topics import STREAM_COLUMNS, KafkaSource, TopicSource
from topicferry.streaming.runner import start_subscriber


def start_archiver(
    spark: SparkSession,
    source: TopicSource,
    archive_dir: str,
    *,
    input_topic: str | None = None,
    progress_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Start archiving messages whose position is not yet stored, even if late or out of order."""
    if isinstance(source, KafkaSource):
        source = replace(source, options={"includeHeaders": "true", **source.options})
    return start_subscriber(
        spark,
        source,
        input_topic,
        _ArchiveWriter(spark, archive_dir).add,
        name="ArchiveJob",
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def import_messages(messages: DataFrame, archive_dir: str, import_name: str) -> None:
    """Import a message table, such as an older archive. Each ``import_name`` is imported once."""
    batch = Batch(f"import-{import_name}", 0)
    writer = _ArchiveWriter(messages.sparkSession, archive_dir)
    if batch.run_id not in writer.log.announced():
        writer.add(messages.select(*STREAM_COLUMNS), batch)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived messages as a DataFrame for batch jobs and audits."""
    return get_archive_log(spark, archive_dir).read().select(*STREAM_COLUMNS)


def get_archive_log(spark: SparkSession, archive_dir: str) -> MessageLog:
    """Return the archive's ``MessageLog``, e.g. to ``compact`` it."""
    return MessageLog(spark, f"{archive_dir}/{ALL_TOPICS}")


class _ArchiveWriter:
    """Appends unarchived messages. On startup, commits batches a previous writer left uncommitted."""

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.log = get_archive_log(spark, archive_dir)
        for batch in self.log.unannounced():
            self.log.announce(batch)

    def add(self, messages: DataFrame, batch: Batch) -> None:
        archived_df = self._positions_near(messages).toDF(
            *(f"known_{name}" for name in POSITION_COLUMNS)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in POSITION_COLUMNS
        ]
        new_df = messages.join(archived_df, join_condition, "left_anti").dropDuplicates(
            list(POSITION_COLUMNS)
        )
        self.log.append(new_df.select(*STREAM_COLUMNS), batch)

    def _positions_near(self, messages: DataFrame) -> DataFrame:
        """Return the archived positions within each partition's offset range in ``messages``."""
        topic, partition, offset = map(F.col, POSITION_COLUMNS)
        ranges = messages.groupBy(
            topic.alias("of_topic"), partition.alias("of_partition")
        )
        ranges = ranges.agg(
            F.min(offset).alias("low"), F.max(offset).alias("high")
        ).toArrow()
        min_offset = pc.min(ranges["low"]).as_py()
        max_offset = pc.max(ranges["high"]).as_py()
        # Unlike the join, these filters are pushed down to the Parquet reader to skip row groups.
        archived_df = (
            self.log.read()
            .filter(
                topic.isin(pc.unique(ranges["of_topic"]).drop_null().tolist())
                | topic.isNull()
            )
            .filter(offset.between(min_offset, max_offset) | offset.isNull())
        )
        join_condition = [
            topic.eqNullSafe(F.col("of_topic")),
            partition.eqNullSafe(F.col("of_partition")),
            offset.between(F.col("low"), F.col("high")) | offset.isNull(),
        ]
        ranges_df = F.broadcast(self.log.spark.createDataFrame(ranges))
        return archived_df.select(*POSITION_COLUMNS).join(
            ranges_df, join_condition, "left_semi"
        )
