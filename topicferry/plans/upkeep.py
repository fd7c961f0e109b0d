"""Plans that populate and archive topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry.batch.produce import produce_lines
from topicferry.paths import create_scratch_dir
from topicferry.plans.common import (
    run_until_caught_up,
    table_source,
    value_hex,
    value_text,
)
from topicferry.sinks.topics import FolderSink
from topicferry.sources.tables import read_table
from topicferry.streaming import archive

# Covers a regular value, a null value, an empty value and a duplicate key.
_SAMPLE_HEADERS = (
    ("header1", b"header value"),
    ("nullheader", None),
    ("emptyheader", b""),
    ("header1", b"duplicateIsOk"),
)


def archive_input_topics(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Extend the existing archive with all input topics, including keys and headers."""
    run_dir = work_dir or create_scratch_dir(spark, "archive")
    archive_dir = f"{run_dir}/archive"
    archived_df = read_table(spark, data_dir, "archived_messages")
    archive.import_messages(archived_df, archive_dir, "earlier")
    run_until_caught_up(
        run_dir, archive.start_archiver, spark, table_source(data_dir), archive_dir
    )
    return archive.read_archive(spark, archive_dir).select(
        *("topic", "partition_no", "msg_offset", "msg_time", "time_type"),
        F.hex("msg_key").alias("key_hex"),
        value_hex(),
        F.array_join(F.transform("headers", _format_header), ";").alias("headers_text"),
    )


def produce_text_lines(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Produce document lines as messages across the eight partitions of 'transactions'."""
    sink = FolderSink(f"{work_dir or create_scratch_dir(spark, 'lines')}/topics")
    documents = read_table(spark, data_dir, "documents")
    output_df = produce_lines(documents, sink, partitions=8, headers=_SAMPLE_HEADERS)
    return output_df.select(
        "doc_id", "line_no", "partition_no", "msg_offset", value_text()
    )


def _format_header(header: Column) -> Column:
    return F.concat_ws(
        "=", F.coalesce(header["key"], F.lit("")), F.hex(header["value"])
    )
