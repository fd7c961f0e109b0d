"""Produce messages to an input topic from stored text."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicferry import defaults
from topicferry.operators.numbering import with_row_index
from topicferry.sinks.topics import FolderSink
from topicferry.sources.tables import HEADERS_TYPE, MESSAGE_SCHEMA

_LINES_RUN_ID = "lines"
_CHUNKS_PER_TASK = 4
_PRODUCER_TIMESTAMP = 0


def produce_lines(
    docs_df: DataFrame,
    sink: FolderSink,
    *,
    topic: str = defaults.RELAY_INPUT_TOPIC,
    partitions: int = 8,
    headers: Sequence[tuple[str, bytes | None]] = (),
) -> DataFrame:
    """Append one message per non-empty line of each ``text`` and return the appended rows.

    Lines are split on line feeds only and are not trimmed. Messages have a null key, the given
    headers and the write timestamp. Lines are partitioned by ``doc_id`` and keep document order.
    Offsets are assigned in parallel and are contiguous, continuing after each partition's highest
    offset or starting at 0. The result also includes ``doc_id`` and a 1-based ``line_no``.

    Each load is atomic. Concurrent loads to the same topic are not supported.
    """
    if partitions < 1:
        raise ValueError("A topic has at least one partition.")
    spark = docs_df.sparkSession
    log = sink.log(spark, topic)
    batch = log.next_batch(_LINES_RUN_ID)
    end_offsets_df = (
        log.read()
        .filter(F.col("partition_no").between(0, partitions - 1))
        .groupBy("partition_no")
        .agg((F.max("msg_offset") + 1).alias("end"))
    )

    num_chunks = _CHUNKS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines_df = (
        docs_df.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("index", "line")
        )
        .filter(F.col("line") != "")
        .select(
            F.pmod(F.hash("doc_id"), F.lit(partitions)).alias("partition_no"),
            F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks)).alias("chunk"),
            F.struct("doc_id", "index").alias("origin"),
            "line",
        )
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    indexed_df = with_row_index(lines_df, ["partition_no"], "origin")
    messages_df = indexed_df.join(
        F.broadcast(end_offsets_df), "partition_no", "left"
    ).select(
        F.lit(topic).alias("topic"),
        "partition_no",
        (F.coalesce("end", F.lit(0)) + F.col("place")).alias("msg_offset"),
        F.lit(now).cast("timestamp_ntz").alias("msg_time"),
        F.col("line").cast("binary").alias("msg_value"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.lit(_PRODUCER_TIMESTAMP).alias("time_type"),
        _build_headers_column(headers).alias("headers"),
        F.col("origin.doc_id").cast("bigint").alias("doc_id"),
        (F.col("origin.index") + 1).alias("line_no"),
    )
    log.append(messages_df, batch)
    return log.read_batch(batch, f"{MESSAGE_SCHEMA}, doc_id bigint, line_no int")


def _build_headers_column(headers: Sequence[tuple[str, bytes | None]]) -> Column:
    entries = (
        F.struct(F.lit(key), F.lit(value).cast("binary")) for key, value in headers
    )
    return F.array(*entries).cast(HEADERS_TYPE)
