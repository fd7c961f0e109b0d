"""Row numbering for groups that are too large for one task.

A window over a whole group runs in a single task, so these helpers split each group into ordered
chunks. Chunks are processed independently, and only one summary row per chunk is combined across
the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicferry.paths import checkpointed

_OFFSET_CHUNK_BITS = 15


def offset_chunk(offset: Column) -> Column:
    """Return the chunk ID of an offset within its partition.

    Offsets are unique, so a chunk holds at most 32,768 messages.
    """
    return F.shiftright(offset, _OFFSET_CHUNK_BITS)


def with_range_chunks(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``chunk`` by range partitioning, to balance chunks when the distribution is unknown.

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed.
    """
    return checkpointed(
        df.repartitionByRange(order_by).withColumn("chunk", F.spark_partition_id())
    )


def rows_before_chunk(chunk_size: Column, keys: Sequence[str]) -> Column:
    """Sum the sizes of a group's preceding chunks. Expects one row per group and ``chunk``."""
    return (
        F.sum(chunk_size).over(Window.partitionBy(*keys).orderBy("chunk")) - chunk_size
    )


def row_index_in_chunk(keys: Sequence[str], order_by: str) -> Column:
    """Return a row's zero-based index within its group and ``chunk``."""
    return F.row_number().over(Window.partitionBy(*keys, "chunk").orderBy(order_by)) - 1


def with_row_index(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add ``place``, a contiguous zero-based row index per group. Requires a ``chunk`` column."""
    sizes = df.groupBy(*keys, "chunk").count()
    starts = sizes.select(
        *keys, "chunk", rows_before_chunk(F.col("count"), keys).alias("start")
    )
    return (
        df.join(starts, [*keys, "chunk"])
        .withColumn("place", F.col("start") + row_index_in_chunk(keys, order_by))
        .drop("start")
    )
