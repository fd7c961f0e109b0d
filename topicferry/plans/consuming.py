"""Plans that consume published messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry.batch import consume
from topicferry.operators.decoding import OK, REWRITTEN, UNCHANGED
from topicferry.paths import create_scratch_dir
from topicferry.plans.common import (
    catalog_table,
    run_until_caught_up,
    table_source,
    value_hex,
)
from topicferry.sources.tables import read_table, read_topic
from topicferry.streaming import replays, splitter


def read_json_records(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Parse Name and Job from 'export-json'; only the publisher's exact JSON format is valid."""
    run_dir = work_dir or create_scratch_dir(spark, "json-records")
    messages = read_topic(spark, data_dir, "published_messages", "export-json")
    return _with_validity(consume.consume_json(messages, run_dir))


def read_avro_records(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Decode Name and Job from 'export-avro'; a valid message is exactly one unframed record."""
    run_dir = work_dir or create_scratch_dir(spark, "avro-records")
    messages = read_topic(spark, data_dir, "published_messages", "export-avro")
    return _with_validity(consume.consume_avro(messages, run_dir))


def read_framed_records(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Decode Name and Job from 'export-framed' using the schema ID in each message."""
    run_dir = work_dir or create_scratch_dir(spark, "framed-records")
    records = consume.consume_framed(
        read_topic(spark, data_dir, "published_messages", "export-framed"),
        read_table(spark, data_dir, "schema_versions"),
        run_dir,
    )
    return records.select(
        "partition_no", "msg_offset", "schema_id", "status", "name", "job"
    )


def reframe_to_latest_schema(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """The messages of 'export-framed', migrated to the latest schema of 'stream-out-value'."""
    run_dir = work_dir or create_scratch_dir(spark, "reframed")
    output_df = consume.migrate_frames(
        read_topic(spark, data_dir, "published_messages", "export-framed"),
        read_table(spark, data_dir, "schema_versions"),
        run_dir,
    )
    return output_df.select(
        "partition_no", "msg_offset", "status", value_hex(UNCHANGED, REWRITTEN)
    )


def split_mixed_topic(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Split the shared 'stream-out' topic by message format and decode Name and Job."""
    run_dir = work_dir or create_scratch_dir(spark, "split")
    source = table_source(data_dir, "published_messages")
    catalog = catalog_table(data_dir)
    run_until_caught_up(
        run_dir,
        splitter.start_format_splitter,
        spark,
        source,
        catalog,
        f"{run_dir}/records",
    )
    records = splitter.read_split_records(spark, f"{run_dir}/records")
    return records.select("partition_no", "msg_offset", "job_kind", "name", "job")


def drop_replayed_outputs(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Deduplicate published messages to remove replays caused by at-least-once delivery."""
    run_dir = work_dir or create_scratch_dir(spark, "unique")
    source = table_source(data_dir, "published_messages")
    run_until_caught_up(
        run_dir, replays.start_replay_filter, spark, source, f"{run_dir}/messages"
    )
    deduplicated_df = replays.read_unique_messages(spark, f"{run_dir}/messages")
    return deduplicated_df.select("topic", "msg_time", value_hex())


def _with_validity(records: DataFrame) -> DataFrame:
    is_valid = (F.col("status") == OK).alias("valid")
    return records.select("partition_no", "msg_offset", is_valid, "name", "job")
