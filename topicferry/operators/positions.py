"""Distinguish duplicate reads from duplicate deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_from_folder(df: DataFrame) -> Column:
    """Flag rows read from a folder topic, which records the ``run`` that wrote each row.

    In a broker topic dump, rows with the same position are the same message. In a folder topic,
    every row is a separate message: it keeps its source partition and offset, which repeat on
    replay.
    """
    return F.isnotnull("run") if "run" in df.columns else F.lit(False)


def count_messages(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``messages`` grouped by ``columns``. Duplicates count once unless ``from_folder``."""
    message_count = (
        F.when(F.col("from_folder"), F.count("*")).otherwise(1).alias("messages")
    )
    return df.groupBy(*columns, "from_folder").agg(message_count).drop("from_folder")


def deduplicate_messages(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and drop duplicates, keeping every row where ``from_folder`` is true."""
    counts = count_messages(df, columns)
    return counts.selectExpr(*columns, "explode(sequence(1, messages)) AS copy").drop(
        "copy"
    )
