"""Prefix relay that writes one ordered, gapless log per source partition."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry import defaults, paths
from topicferry.formats import PrefixFormat
from topicferry.operators.encoding import encode
from topicferry.operators.lookup import lookup_join
from topicferry.operators.numbering import (
    offset_chunk,
    row_index_in_chunk,
    rows_before_chunk,
)
from topicferry.sinks.tables import WRITE_OPTIONS, Batch, BatchLog, folder_number
from topicferry.sources.topics import DeliverySource, KafkaSource
from topicferry.streaming.runner import start_stream

_MESSAGE_COLUMNS = ("partition_no", "msg_offset", "msg_time", "msg_value")
_LOG_SCHEMA = (
    "partition_no int, out_position bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "msg_value binary"
)
_INDEX_SCHEMA = (
    "partition_no int, chunk bigint, start bigint, size bigint, last_offset bigint, "
    "batch_limit bigint"
)

# Log batch numbers encode delivery and sub-batch: 2,000,000,003 is sub-batch 3 of delivery 2.
_MAX_SUB_BATCHES_PER_DELIVERY = 10**9

# Sentinel chunk ID for all rows appended by earlier batches; sorts before every other chunk.
_PRIOR_BATCHES_CHUNK_ID = -(2**63)


def start_ordered_relay(
    spark: SparkSession,
    source: KafkaSource | DeliverySource,
    log_dir: str,
    *,
    input_topic: str = defaults.RELAY_INPUT_TOPIC,
    max_batch_messages: int = 200_000_000,
    progress_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Append prefixed messages to per-partition logs with a zero-based ``out_position``.

    Sources that do not deliver batches in offset order are rejected. Messages within a delivery
    (one micro-batch) may be unordered. An offset at or below the last one processed for its
    partition fails the job before any of that delivery is written.

    A small index stores the start position of each offset chunk and the end of each log for the
    next delivery. This lets multiple tasks number one partition in parallel, and lets a delivery
    of any size be appended in ascending offset ranges of about ``max_batch_messages``. Each range
    is committed separately, so the logs are always gapless.
    """
    if not isinstance(source, (KafkaSource, DeliverySource)):
        raise ValueError(
            f"A {type(source).__name__} does not deliver partitions in offset order. "
            "Use a KafkaSource or a DeliverySource."
        )
    messages_log = _get_messages_log(spark, log_dir)
    index_log = BatchLog(spark, f"{log_dir}/index")

    def append_batch(messages: DataFrame, batch: Batch) -> None:
        chunked_df = messages.withColumn("chunk", offset_chunk(F.col("msg_offset")))
        chunk_stats = _summarize_chunks(chunked_df)
        if batch.number > 0:
            previous_index = index_log.table_of(Batch(batch.run_id, batch.number - 1))
            prior_stats = _collapse_index(previous_index.read(_INDEX_SCHEMA))
            chunk_stats = chunk_stats.unionByName(prior_stats, allowMissingColumns=True)
        limit = F.lit(max_batch_messages).cast("bigint")
        index_log.append(
            _with_start_positions(chunk_stats).withColumn("batch_limit", limit), batch
        )

        index_df = index_log.table_of(batch).read(_INDEX_SCHEMA)
        for number, df in _split_into_sub_batches(chunked_df, index_df):
            sub_batch = Batch(
                batch.run_id, batch.number * _MAX_SUB_BATCHES_PER_DELIVERY + number
            )
            messages_log.append(
                _build_log_entries(df, index_df),
                sub_batch,
                partition_by=["partition_no"],
            )

    return start_stream(
        source.subscribe(spark, input_topic).select(*_MESSAGE_COLUMNS),
        append_batch,
        name="OrderedRelayJob",
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def read_ordered_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all partition logs. A job without a checkpoint starts new logs under a new ``run``."""
    return _get_messages_log(spark, log_dir).read(_LOG_SCHEMA)


def _get_messages_log(spark: SparkSession, log_dir: str) -> BatchLog:
    return BatchLog(spark, f"{log_dir}/messages")


def _build_log_entries(chunked_df: DataFrame, index_df: DataFrame) -> DataFrame:
    position = F.col("start") + row_index_in_chunk(["partition_no"], "msg_offset")
    return (
        encode(chunked_df, PrefixFormat())
        .join(index_df, ["partition_no", "chunk"])
        .withColumn("out_position", position)
        .sortWithinPartitions("partition_no", "chunk", "msg_offset")
        .select("partition_no", "out_position", "msg_offset", "msg_time", "msg_value")
    )


def _split_into_sub_batches(
    df: DataFrame, index_df: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Split a delivery at chunk boundaries so that all partitions advance proportionally.

    The boundaries depend only on the stored index, so they are deterministic across restarts. A
    large delivery is staged in one directory per sub-batch, in a single pass without a shuffle.
    """
    chunks = index_df.filter(F.col("chunk") != _PRIOR_BATCHES_CHUNK_ID)
    num_sub_batches = (
        chunks.agg(F.ceil(F.sum("size") / F.max("batch_limit"))).first()[0] or 1
    )
    if num_sub_batches == 1:
        yield 0, df
        return

    window = Window.partitionBy("partition_no")
    fraction = (F.col("start") - F.min("start").over(window)) / F.sum("size").over(
        window
    )
    bounds = (
        chunks.withColumn("portion", F.floor(fraction * num_sub_batches))
        .groupBy("partition_no", "portion")
        .agg(F.min("chunk").alias("chunk"))
        .groupBy("partition_no")
        .agg(F.collect_list(F.struct("portion", "chunk")).alias("cuts"))
    )
    sub_batch_id = F.array_max(
        F.filter("cuts", lambda x: x.chunk <= F.col("chunk"))["portion"]
    )
    assigned_df = (
        lookup_join(df, bounds, ["partition_no"])
        .withColumn("portion", sub_batch_id)
        .drop("cuts")
    )
    spark = df.sparkSession
    with paths.passing_dir(spark, "portions") as tmp_dir:
        assigned_df.write.options(**WRITE_OPTIONS).parquet(
            f"{tmp_dir}/rows", partitionBy="portion"
        )
        for name in sorted(
            paths.find(spark, f"{tmp_dir}/rows", "portion=*"), key=folder_number
        ):
            sub_batch_df = spark.read.schema(df.schema).parquet(
                f"{tmp_dir}/rows/{name}"
            )
            yield folder_number(name), sub_batch_df


def _summarize_chunks(chunked_df: DataFrame) -> DataFrame:
    return chunked_df.groupBy("partition_no", "chunk").agg(
        F.count("*").alias("size"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def _collapse_index(index_df: DataFrame) -> DataFrame:
    """Aggregate a batch's index into a single sentinel chunk per partition."""
    return index_df.groupBy("partition_no").agg(
        F.lit(_PRIOR_BATCHES_CHUNK_ID).alias("chunk"),
        F.sum("size").alias("size"),
        F.max("last_offset").alias("last_offset"),
    )


def _with_start_positions(chunk_stats: DataFrame) -> DataFrame:
    previous_offset = F.lag("last_offset").over(
        Window.partitionBy("partition_no").orderBy("chunk")
    )
    error_msg = F.format_string(
        "Partition %d delivered offset %d out of order.", "partition_no", "first_offset"
    )
    start = F.when(
        F.col("first_offset") <= previous_offset, F.raise_error(error_msg)
    ).otherwise(rows_before_chunk(F.col("size"), ["partition_no"]))
    return chunk_stats.select(
        "partition_no", "chunk", start.alias("start"), "size", "last_offset"
    )
