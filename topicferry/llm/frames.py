"""DataFrame helpers shared by the operators, using only built-in Spark functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPEAT_CHUNK_SIZE = 4096


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(docs: DataFrame, id_col: str, *content_cols: str) -> Column:
    """Build a non-null join key that sorts by ``id`` and disambiguates shared ids by content."""
    # Match the nullable fields of a persisted key, so joins need no cast and can reuse partitioning.
    key_schema = (
        StructType()
        .add("id", docs.select(id_col).schema[0].dataType)
        .add("content", "long")
    )
    return F.struct(id_col, F.xxhash64(*content_cols)).cast(key_schema).alias("key")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Pass it explicitly before a step that multiplies rows, so Spark does not coalesce small inputs.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Counts must be positive. Large counts are chunked to avoid oversized arrays and task skew.
    """
    start_col = unique_column_name(df, "first")
    starts_expr = (
        f"explode(sequence(0, {count_col} - 1, {_REPEAT_CHUNK_SIZE})) as {start_col}"
    )
    end_expr = f"least({start_col} + {_REPEAT_CHUNK_SIZE}, {count_col}) - 1"
    chunks = df.selectExpr("*", starts_expr).repartition(
        get_shuffle_partitions(df), *df.columns, start_col
    )
    return chunks.selectExpr(
        "*", f"explode(sequence({start_col}, {end_expr})) as {index_col}"
    ).drop(start_col)


def with_running_total(
    df: DataFrame, group_col: str, key_cols: Sequence[str], amount: Column, seed: int
) -> DataFrame:
    """Order each group pseudorandomly and add ``before``, the exclusive running sum of ``amount``.

    The order depends on the unique key ``key_cols`` and the row count, not on the partitioning.
    With n rows, each group is split into about sqrt(n) chunks, so no window partition holds much
    more than sqrt(n) rows, even if all rows are in one group. ``df`` is evaluated three times and
    should be checkpointed; ``group_col`` must not contain nulls.
    """
    num_chunks = math.isqrt(df.count()) + 1
    sort_hash = F.xxhash64(F.lit(seed), *key_cols)
    chunked = df.withColumns(
        {
            "lot": sort_hash,
            "chunk": F.pmod(sort_hash, F.lit(num_chunks)),
            "amount": amount,
        }
    )

    def sum_preceding(window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("amount").over(frame) - F.col("amount")

    chunk_start = sum_preceding(Window.partitionBy(group_col).orderBy("chunk")).alias(
        "chunk_start"
    )
    totals = chunked.groupBy(group_col, "chunk").agg(F.sum("amount").alias("amount"))
    offset_in_chunk = sum_preceding(
        Window.partitionBy(group_col, "chunk").orderBy("lot", *key_cols)
    )
    joined = chunked.join(
        totals.select(group_col, "chunk", chunk_start), [group_col, "chunk"]
    )
    return joined.select(
        *df.columns, (F.col("chunk_start") + offset_in_chunk).alias("before")
    )
