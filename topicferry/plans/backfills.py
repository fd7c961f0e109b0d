"""Batch jobs that publish stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry import defaults
from topicferry.batch import backfill, deployment
from topicferry.formats import AvroFormat
from topicferry.operators import encoding
from topicferry.operators.encoding import POSITION_COLUMNS, PUBLISHED
from topicferry.paths import create_scratch_dir
from topicferry.plans.common import value_hex, value_text
from topicferry.sources.tables import read_table, read_topic


def decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value as UTF-8 and flag values that needed repair."""
    return encoding.decode_values(read_table(spark, data_dir, "topic_messages"))


def build_records(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Load 'stream-in' into a table of Name and Job, flagging records with a null Name."""
    run_dir = work_dir or create_scratch_dir(spark, "records")
    messages = read_topic(
        spark, data_dir, "topic_messages", defaults.PUBLISH_INPUT_TOPIC
    )
    records = backfill.land_records(messages, run_dir)
    return records.drop("topic").withColumnsRenamed({"Name": "name", "Job": "job"})


def backfill_prefixed(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Prefix messages from all topics and write them partitioned by topic and day."""
    run_dir = work_dir or create_scratch_dir(spark, "prefixed")
    messages = read_table(spark, data_dir, "topic_messages")
    output_df = backfill.backfill_prefixed(messages, run_dir)
    return output_df.select(*POSITION_COLUMNS, "msg_day", value_text())


def backfill_json(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Export messages from all topics as JSON Lines files."""
    run_dir = work_dir or create_scratch_dir(spark, "json-lines")
    messages = read_table(spark, data_dir, "topic_messages")
    output_df = backfill.backfill_json(messages, run_dir)
    return output_df.select(*POSITION_COLUMNS, value_text())


def backfill_avro(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Encode messages from all topics as unframed Avro, marking null values as rejected."""
    run_dir = work_dir or create_scratch_dir(spark, "avro")
    messages = read_table(spark, data_dir, "topic_messages")
    output_df = backfill.backfill_avro(messages, run_dir)
    return output_df.select(*POSITION_COLUMNS, "status", value_hex())


def backfill_framed_by_topic(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Encode each topic as framed Avro with its subject's schema, reporting rejection reasons."""
    run_dir = work_dir or create_scratch_dir(spark, "framed")
    output_df = backfill.backfill_framed(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "schema_versions"),
        run_dir,
    )
    return output_df.select(
        *POSITION_COLUMNS, "schema_id", "status", value_hex(PUBLISHED)
    )


def backfill_framed_as_of(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Encode each message as framed Avro with its subject's schema as of the message timestamp."""
    run_dir = work_dir or create_scratch_dir(spark, "framed-as-of")
    output_df = backfill.backfill_framed_as_of(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "schema_versions"),
        read_table(spark, data_dir, "schema_registrations"),
        run_dir,
    )
    return output_df.select(
        *POSITION_COLUMNS, "schema_id", "status", value_hex(PUBLISHED)
    )


def publish_documents_avro(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Publish the full text of each document as an unframed Avro record."""
    run_dir = work_dir or create_scratch_dir(spark, "documents")
    documents = read_table(spark, data_dir, "documents")
    output_df = backfill.publish_column(documents, "text", AvroFormat(), run_dir)
    return output_df.filter(F.col("status") == PUBLISHED).select("doc_id", value_hex())


def run_configured_jobs(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Run each job in job_configs on its input topic and return the published messages."""
    run_dir = work_dir or create_scratch_dir(spark, "jobs")
    output_df = deployment.run_jobs(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "job_configs"),
        read_table(spark, data_dir, "schema_versions"),
        run_dir,
    )
    return output_df.filter(F.col("status") == PUBLISHED).select(
        "job_id", "partition_no", "msg_offset", "out_topic", value_hex()
    )


def relay_cascade(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Run each chain of text jobs in job_configs and return the messages output at every hop."""
    run_dir = work_dir or create_scratch_dir(spark, "cascade")
    output_df = deployment.run_cascade(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "job_configs"),
        run_dir,
    )
    return output_df.select(
        *POSITION_COLUMNS, "route", "hops", "out_topic", value_text()
    )
