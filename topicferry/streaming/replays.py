"""Deduplicate messages replayed into output topics by at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry.functions.text import fingerprint
from topicferry.sinks.tables import Batch, BatchLog
from topicferry.sources.topics import FolderSource, TopicSource, stream_file_uris
from topicferry.streaming.runner import (
    await_all,
    create_isolated_session,
    start_stream,
    start_subscriber,
)

_OUTPUT_SCHEMA = "topic string, msg_time timestamp_ntz, msg_value binary"
_MESSAGE_COLUMNS = ("topic", "msg_time", "msg_value")
_DEDUP_KEY = ["topic", "msg_time", "digest"]
_NUM_SALT_BUCKETS = 4096

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_replay_filter(
    spark: SparkSession,
    source: TopicSource,
    output_dir: str,
    *,
    input_topic: str | None = None,
    progress_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Deduplicate messages by topic, time and value, and append them to a ``BatchLog``.

    There is no watermark, so duplicates are dropped however late they arrive. Spark's on-disk state
    store tracks the topic, time and a digest of the full value, so a batch's cost scales with its
    own size and the output is never read. To limit skew, a salted deduplication runs first, so at
    most 4,096 duplicates of a message reach the same task in the final pass.
    """
    session = create_isolated_session(spark, _ROCKSDB_STATE_CONF)
    if not isinstance(source, FolderSource):
        messages = source.subscribe(session, input_topic)
        return _start_dedup_stream(messages, output_dir, progress_dir, until_caught_up)

    # Stateful deduplication needs a streaming DataFrame, so each batch's files feed a second query.
    # A compacted file may include other batches, which is safe: already seen messages are dropped.
    def deduplicate_files(batch_df: DataFrame, _: Batch) -> None:
        if files := batch_df.inputFiles():
            messages = stream_file_uris(session, files, input_topic)
            await_all(
                _start_dedup_stream(
                    messages, output_dir, f"{progress_dir}/filter", True
                )
            )

    return start_subscriber(
        spark,
        source,
        input_topic,
        deduplicate_files,
        name="ReplayFilterJob",
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def read_unique_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the replay filter's output, deduplicating across runs if a checkpoint was lost."""
    log = BatchLog(spark, output_dir)
    messages = log.read(_OUTPUT_SCHEMA).select(*_MESSAGE_COLUMNS)
    return (
        messages.distinct()
        if len({batch.run_id for batch in log.begun()}) > 1
        else messages
    )


def _start_dedup_stream(
    messages: DataFrame, output_dir: str, progress_dir: str, until_caught_up: bool
) -> StreamingQuery:
    log = BatchLog(messages.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not log.append(batch_df, batch):
            # The batch was already written, but Spark only commits its state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    digest = F.expr(fingerprint("msg_value")).alias("digest")
    salt = F.pmod(F.hash("partition_no", "msg_offset"), F.lit(_NUM_SALT_BUCKETS)).alias(
        "salt"
    )
    deduplicated_df = (
        messages.select(*_MESSAGE_COLUMNS, digest, salt)
        .dropDuplicates([*_DEDUP_KEY, "salt"])
        .dropDuplicates(_DEDUP_KEY)
        .select(*_MESSAGE_COLUMNS)
    )
    return start_stream(
        deduplicated_df,
        write_batch,
        name="ReplayFilterJob",
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )
