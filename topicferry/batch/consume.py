"""Batch jobs that decode published messages.

Topic dumps are deduplicated by position. Every row of a folder topic is a distinct message.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry import defaults
from topicferry.operators import decoding
from topicferry.operators.catalog import get_latest_writer_schema
from topicferry.operators.positions import deduplicate_messages, is_from_folder
from topicferry.sinks.tables import replace_table


def consume_json(dump_df: DataFrame, output_dir: str) -> DataFrame:
    """Decode JSON and write valid and quarantined records, partitioned by ``status``."""
    return _write_by_status(
        decoding.read_json(_deduplicate_messages(dump_df)), output_dir
    )


def consume_avro(dump_df: DataFrame, output_dir: str) -> DataFrame:
    """Decode unframed Avro and write valid and quarantined records, partitioned by ``status``."""
    return _write_by_status(
        decoding.read_avro(_deduplicate_messages(dump_df)), output_dir
    )


def consume_framed(
    dump_df: DataFrame, catalog_df: DataFrame, output_dir: str
) -> DataFrame:
    """Decode framed Avro and write valid and quarantined records, partitioned by ``status``."""
    return _write_by_status(
        decoding.read_framed(_deduplicate_messages(dump_df), catalog_df), output_dir
    )


def migrate_frames(
    dump_df: DataFrame,
    catalog_df: DataFrame,
    output_dir: str,
    subject: str = defaults.SUBJECT,
) -> DataFrame:
    """Rewrite a framed topic with the subject's latest schema, partitioned by ``status``."""
    target_schema = get_latest_writer_schema(catalog_df, subject)
    migrated_df = decoding.reframe(
        _deduplicate_messages(dump_df), catalog_df, target_schema
    )
    return replace_table(migrated_df, output_dir, ["status"])


def _deduplicate_messages(dump_df: DataFrame) -> DataFrame:
    """Deduplicate by position. Duplicates are identical, so hash aggregation avoids a sort."""
    columns = ["topic", "partition_no", "msg_offset", "msg_time", "msg_value"]
    if "run" not in dump_df.columns:
        return dump_df.select(columns).distinct()
    return deduplicate_messages(
        dump_df.withColumn("from_folder", is_from_folder(dump_df)), columns
    )


def _write_by_status(decoded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows partitioned by ``status``, keeping raw bytes only for quarantined messages."""
    quarantined_value = F.when(F.col("status") != decoding.OK, F.col("msg_value"))
    return replace_table(
        decoded_df.withColumn("msg_value", quarantined_value), output_dir, ["status"]
    )
