"""Profile input topics without shuffling a whole topic or partition to a single task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicferry.functions.json_text import needs_escape
from topicferry.functions.text import is_malformed_utf8
from topicferry.operators.lookup import lookup_join
from topicferry.operators.numbering import offset_chunk
from topicferry.paths import checkpointed

PARTITION_KEY = ("topic", "partition_no")

_LATENESS_THRESHOLDS = {
    "late": timedelta(0),
    "over_a_minute": timedelta(minutes=1),
    "over_an_hour": timedelta(hours=1),
    "over_a_day": timedelta(days=1),
}


def partition_positions(messages: DataFrame) -> DataFrame:
    """Return each partition's earliest and next offsets, message count and missing offset count."""
    offset_span = F.col("next_offset") - F.col("earliest_offset")
    return (
        messages.groupBy(*PARTITION_KEY)
        .agg(
            F.min("msg_offset").alias("earliest_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.count("*").alias("messages"),
        )
        .withColumn("missing_offsets", offset_span - F.col("messages"))
    )


def profile_input_quality(messages: DataFrame) -> DataFrame:
    """Return data quality counts per topic.

    Counts values that are null, empty, malformed or need escaping, and messages whose keys or
    headers the jobs would drop.
    """
    value = F.col("msg_value")
    return messages.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(F.octet_length(value) == 0).alias("empty_values"),
        F.count_if(F.expr(is_malformed_utf8("msg_value"))).alias("repaired_values"),
        # UTF-8 repair never adds or removes characters that need escaping, so skip it here.
        F.count_if(F.expr(needs_escape("string(msg_value)"))).alias("escaped_values"),
        F.count("msg_key").alias("dropped_keys"),
        F.count_if(F.size("headers.key") > 0).alias("dropped_headers"),
    )


def find_blocking_nulls(messages: DataFrame) -> DataFrame:
    """Find each partition's first null, which blocks a strict Avro publisher, and its backlog.

    The first pass finds the blocking offset. The second reads only positions and counts the
    messages on either side of it, which avoids sorting the partition.
    """
    first_nulls = (
        messages.filter(F.isnull("msg_value"))
        .groupBy(*PARTITION_KEY)
        .agg(F.min("msg_offset").alias("blocking_offset"))
    )
    positions = messages.select(*PARTITION_KEY, "msg_offset")
    blocked_count = F.count_if(F.col("msg_offset") >= F.col("blocking_offset"))
    return (
        lookup_join(positions, checkpointed(first_nulls), PARTITION_KEY, "left")
        .groupBy(*PARTITION_KEY, "blocking_offset")
        .agg(
            (F.count("*") - blocked_count).alias("passed"),
            blocked_count.alias("blocked"),
        )
    )


def profile_lateness(messages: DataFrame) -> DataFrame:
    """Return late message counts and the maximum delay per topic.

    A message is late if its timestamp is older than that of a preceding message in its partition.
    The jobs preserve timestamps, so a consumer with a watermark could drop these messages. The
    running maximum timestamp is computed within offset chunks and across the chunk maxima.
    """
    chunk_key = (*PARTITION_KEY, "chunk")
    timestamps = messages.select(
        *PARTITION_KEY,
        "msg_offset",
        "msg_time",
        offset_chunk(F.col("msg_offset")).alias("chunk"),
    )
    partition_window = Window.partitionBy(*PARTITION_KEY).orderBy("chunk")
    preceding_chunks = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_max_times = (
        timestamps.groupBy(*chunk_key)
        .agg(F.max("msg_time").alias("newest"))
        .select(
            *chunk_key, F.max("newest").over(preceding_chunks).alias("newest_before")
        )
    )
    chunk_window = Window.partitionBy(*chunk_key).orderBy("msg_offset")
    running_max = F.max("msg_time").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    delay = F.col("delay")
    return (
        timestamps.join(preceding_max_times, list(chunk_key))
        .withColumn(
            "delay", F.greatest("newest_before", running_max) - F.col("msg_time")
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(delay > limit).alias(name)
                for name, limit in _LATENESS_THRESHOLDS.items()
            ),
            F.max(delay).cast("bigint").alias("max_delay_seconds"),
        )
    )
