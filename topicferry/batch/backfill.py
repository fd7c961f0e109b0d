"""Backfill jobs that publish stored messages and text in a single batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry import defaults, formats
from topicferry.operators import encoding
from topicferry.operators.encoding import POSITION_COLUMNS, PUBLISHED
from topicferry.sinks.tables import VersionedTable, replace_table

_MESSAGE_COLUMNS = (*POSITION_COLUMNS, "msg_time", "msg_value")


def backfill_prefixed(messages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write prefixed messages, partitioned by ``topic`` and ``msg_day``.

    Late-arriving messages spread each input file across many output partitions. Rebalancing avoids
    small files while letting Spark split large partitions across multiple tasks.
    """
    partition_columns = ("topic", "msg_day")
    dated_df = messages_df.select(
        *_MESSAGE_COLUMNS, F.to_date("msg_time").alias("msg_day")
    )
    prefixed_df = encoding.encode(
        dated_df.hint("rebalance", *partition_columns), formats.PrefixFormat()
    )
    return replace_table(prefixed_df, output_dir, partition_columns)


def backfill_json(
    messages_df: DataFrame, output_dir: str, job_name: str = defaults.JSON_JOB_NAME
) -> DataFrame:
    """Write JSON Lines files, partitioned by ``topic``.

    The files do not store message positions, so the returned rows are derived from the input.
    """
    encoded_df = encoding.encode(messages_df, formats.JsonFormat(job_name)).select(
        *_MESSAGE_COLUMNS
    )
    lines_df = encoded_df.select("topic", F.col("msg_value").cast("string"))
    VersionedTable(messages_df.sparkSession, output_dir).replace(
        lines_df, ["topic"], "text"
    )
    return encoded_df


def backfill_avro(messages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write unframed Avro and positions of null values, partitioned by ``status`` and ``topic``."""
    encoded_df = encoding.encode(
        messages_df.select(*_MESSAGE_COLUMNS), formats.AvroFormat()
    )
    return replace_table(
        encoding.with_status(encoded_df), output_dir, ["status", "topic"]
    )


def backfill_framed(
    messages_df: DataFrame, catalog_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write framed Avro using each topic's schema, partitioned by ``status`` and ``topic``."""
    encoded_df = encoding.encode_framed_by_topic(
        messages_df.select(*_MESSAGE_COLUMNS), catalog_df
    )
    return replace_table(encoded_df, output_dir, ["status", "topic"])


def backfill_framed_as_of(
    messages_df: DataFrame,
    catalog_df: DataFrame,
    registrations_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Like ``backfill_framed``, but use the latest schema as of each message's timestamp."""
    encoded_df = encoding.encode_framed_as_of(
        messages_df.select(*_MESSAGE_COLUMNS), catalog_df, registrations_df
    )
    return replace_table(encoded_df, output_dir, ["status", "topic"])


def retry_framed(
    previous_df: DataFrame, catalog_df: DataFrame, output_dir: str
) -> DataFrame:
    """Retry messages quarantined by a previous framed backfill, using the latest schemas.

    The partition of published messages is not read, so none is published twice. Messages rejected
    again are quarantined again and can be passed to a later retry.
    """
    return backfill_framed(
        previous_df.filter(F.col("status") != PUBLISHED), catalog_df, output_dir
    )


def land_records(
    messages_df: DataFrame, output_dir: str, job_name: str = defaults.JSON_JOB_NAME
) -> DataFrame:
    """Write the messages as a table with position, Name, Job and ``valid`` columns."""
    return replace_table(encoding.build_records(messages_df, job_name), output_dir)


def publish_column(
    df: DataFrame,
    text_column: str,
    message_format: formats.MessageFormat,
    output_dir: str,
) -> DataFrame:
    """Write a text column as ``msg_value``, partitioned by ``status``, preserving other columns."""
    encoded_df = encoding.encode_column(df, text_column, message_format)
    return replace_table(encoding.with_status(encoded_df), output_dir, ["status"])
