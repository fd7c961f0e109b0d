"""Shared helpers for the built-in plans."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry.sources.schemas import CatalogTable
from topicferry.sources.tables import table_path
from topicferry.sources.topics import TableSource
from topicferry.streaming.runner import await_all


def table_source(data_dir: str, table_name: str = "topic_messages") -> TableSource:
    """Return a source backed by a message table in ``data_dir`` instead of a broker."""
    return TableSource(table_path(data_dir, table_name))


def catalog_table(data_dir: str) -> CatalogTable:
    """Return a catalog backed by the ``schema_versions`` table instead of a schema registry."""
    return CatalogTable(table_path(data_dir, "schema_versions"))


def run_until_caught_up(
    run_dir: str, start_query: Callable[..., StreamingQuery], *args, **kwargs
) -> None:
    """Run a streaming query over all available input, checkpointing under ``run_dir``."""
    await_all(
        start_query(
            *args, **kwargs, progress_dir=f"{run_dir}/progress", until_caught_up=True
        )
    )


def value_text() -> Column:
    """Return ``msg_value`` as a string column named ``value``."""
    return F.col("msg_value").cast("string").alias("value")


def value_hex(*statuses: str) -> Column:
    """Hex-encode ``msg_value`` as ``value_hex``; if ``statuses`` are given, other rows get null."""
    hex_col = F.hex("msg_value")
    if statuses:
        hex_col = F.when(F.col("status").isin(*statuses), hex_col)
    return hex_col.alias("value_hex")


def read_output_topic(published_df: DataFrame, value_col: Column) -> DataFrame:
    """Select each message's source partition, offset and timestamp, output topic and value."""
    out_topic = F.col("topic").alias("out_topic")
    return published_df.select(
        "partition_no", "msg_offset", "msg_time", out_topic, value_col
    )


def union_labelled(dfs_by_label: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames by column name, storing each one's label in ``label_col``."""
    labelled_dfs = (
        df.withColumn(label_col, F.lit(label)) for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
