"""Streaming topic sources. Without a checkpoint, each source starts from its earliest message."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry import paths
from topicferry.sinks.log import ALL_TOPICS, COMMIT_SCHEMA, COMMITS_DIR, MessageLog
from topicferry.sinks.tables import empty_table
from topicferry.sources.tables import HEADERS_TYPE, MESSAGE_SCHEMA

STREAM_COLUMNS = (
    *("topic", "partition_no", "msg_offset", "msg_time", "msg_value"),
    *("msg_key", "time_type", "headers"),
)

_KAFKA_COLUMNS = {
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "value": "msg_value",
    "key": "msg_key",
    "timestampType": "time_type",
}

_BATCH_BYTES_PER_CORE = 256 * 2**20
_MIN_BATCH_BYTES = 16 * 2**30

# By default, Spark ignores files more than a week older than the newest, such as restored files.
_MAX_FILE_AGE = "36500d"


class MessageStream(Protocol):
    """Interface for sources that provide messages as a streaming DataFrame."""

    location: str

    def subscribe(self, spark: SparkSession, topic: str | None) -> DataFrame:
        """Return a stream of ``STREAM_COLUMNS`` for ``topic``, or for all topics if it is None."""


@dataclass(frozen=True)
class KafkaSource:
    """Reads from the Kafka cluster at ``location`` using Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. for authentication. Each partition is read by one
    task, which preserves ordering; ``minPartitions`` trades ordering for parallelism. Headers are
    null unless ``includeHeaders`` is enabled.
    """

    location: str
    max_batch_messages: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def subscribe(self, spark: SparkSession, topic: str | None) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.location,
            **({"subscribePattern": ".*"} if topic is None else {"subscribe": topic}),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            **self.options,
        }
        records = spark.readStream.format(self.connector).options(**options).load()
        return from_kafka_records(records).select(*STREAM_COLUMNS)


@dataclass(frozen=True)
class TableSource:
    """Streams messages from a multi-topic Parquet table, picking up files as they are added."""

    location: str
    max_batch_bytes: int | None = None

    def subscribe(self, spark: SparkSession, topic: str | None) -> DataFrame:
        messages = stream_files(
            spark, self.location, MESSAGE_SCHEMA, self.max_batch_bytes
        )
        return _select_topic_messages(messages, topic)


@dataclass(frozen=True)
class DeliverySource:
    """Streams a Parquet table loaded in deliveries, each holding the next offsets per partition.

    A delivery's files must appear atomically, e.g. through a directory rename, and may contain
    messages in any order. Unlike ``TableSource``, this source never splits a delivery across
    micro-batches, so each partition is consumed in offset order.
    """

    location: str

    def subscribe(self, spark: SparkSession, topic: str | None) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        return _select_topic_messages(
            reader.parquet(_resolve_stream_path(spark, self.location)), topic
        )


@dataclass(frozen=True)
class FolderSource:
    """Reads topics written by a ``FolderSink`` or the archiver. A topic need not exist yet.

    Streams the writers' commit records, up to ``max_batches`` per trigger, and fetches the messages
    for each micro-batch. As a result, partial writes are never read, each message is read exactly
    once even across compactions, and polling does not list data files.
    """

    location: str
    max_batches: int = 32

    def commits(self, spark: SparkSession, topic: str | None) -> DataFrame:
        """Return a stream of commit records for ``topic``, or for all topics if it is None."""
        topic_glob = (
            "topic=*" if topic is None else paths.topic_dir("", topic).lstrip("/")
        )
        pattern = f"{paths.escape_glob(self.location)}/{{{topic_glob},{ALL_TOPICS}}}/{COMMITS_DIR}"
        reader = spark.readStream.schema(COMMIT_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=self.max_batches, maxFileAge=_MAX_FILE_AGE
        )
        return reader.json(pattern, mode="FAILFAST", recursiveFileLookup=True)

    def fetch(
        self, commits: DataFrame, topic: str | None, progress_dir: str, batch_id: int
    ) -> DataFrame:
        """Return the new messages for the reader's micro-batch ``batch_id`` as ``STREAM_COLUMNS``.

        Each micro-batch checkpoints its end position per run and resumes from the previous one's,
        so commit records can safely arrive out of order or be made redundant by compaction.
        """
        spark = commits.sparkSession
        positions_dir = f"{progress_dir}/read-up-to"
        starts = (
            paths.read_json(spark, f"{positions_dir}/{batch_id - 1}.json")
            if batch_id
            else {}
        )
        ends = {log: dict(runs) for log, runs in starts.items()}
        for log, run, batch in commits.collect():
            runs = ends.setdefault(log, {})
            runs[run] = max(runs.get(run, 0), batch + 1)
        paths.create_json(spark, f"{positions_dir}/{batch_id}.json", ends)

        dfs = []
        for log, runs in paths.read_json(
            spark, f"{positions_dir}/{batch_id}.json"
        ).items():
            ranges = {
                run: range(starts.get(log, {}).get(run, 0), end)
                for run, end in runs.items()
            }
            if new_ranges := {
                run: batch_ids for run, batch_ids in ranges.items() if batch_ids
            }:
                dfs.append(
                    MessageLog(spark, f"{self.location}/{log}").read(batches=new_ranges)
                )
        if not dfs:
            return empty_table(spark, MESSAGE_SCHEMA)
        return _select_topic_messages(reduce(DataFrame.unionByName, dfs), topic)


TopicSource = MessageStream | FolderSource


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message table schema, with timestamps in UTC.

    Use with ``spark.read.format("kafka")`` to run batch jobs and reports against a broker.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), epoch)
    if "headers" not in records.columns:
        records = records.withColumn("headers", F.lit(None).cast(HEADERS_TYPE))
    return records.withColumn("timestamp", utc_timestamp).withColumnsRenamed(
        _KAFKA_COLUMNS
    )


def stream_files(
    spark: SparkSession, location: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, picking up files as they are added."""
    location = _resolve_stream_path(spark, location)
    return _build_file_reader(spark, schema, max_batch_bytes).parquet(location)


def stream_file_uris(
    spark: SparkSession, uris: Sequence[str], topic: str | None
) -> DataFrame:
    """Stream messages from the parent directories of URIs returned by ``DataFrame.inputFiles``."""
    parent_dirs = sorted({unquote(uri).rpartition("/")[0] for uri in uris})
    root = os.path.commonprefix(parent_dirs).rpartition("/")[0]
    alternatives = ",".join(path.removeprefix(f"{root}/") for path in parent_dirs)
    pattern = f"{paths.escape_glob(root)}/{{{alternatives}}}"
    reader = _build_file_reader(spark, MESSAGE_SCHEMA, None)
    return _select_topic_messages(
        reader.parquet(pattern, recursiveFileLookup=True), topic
    )


def _select_topic_messages(messages: DataFrame, topic: str | None) -> DataFrame:
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    return messages.select(*STREAM_COLUMNS)


def _resolve_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    if not paths.is_file(spark, location):
        return location
    parent_dir, separator, filename = paths.escape_glob(location).rpartition("/")
    return f"{parent_dir}{separator}{{{filename}}}"


def _build_file_reader(spark: SparkSession, schema: str, max_batch_bytes: int | None):
    """Build a reader that splits a backlog into micro-batches that use all cores and fit in cache."""
    if max_batch_bytes is None:
        num_cores = spark.sparkContext.defaultParallelism
        max_batch_bytes = max(_MIN_BATCH_BYTES, num_cores * _BATCH_BYTES_PER_CORE)
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE)
