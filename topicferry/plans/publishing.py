"""Plans that run the streaming relay and publishers on stored topics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry import cli, defaults, formats
from topicferry.paths import create_scratch_dir
from topicferry.plans.common import (
    catalog_table,
    run_until_caught_up,
    table_source,
    read_output_topic,
    union_labelled,
    value_hex,
    value_text,
)
from topicferry.sinks.tables import BatchLog
from topicferry.sinks.topics import FolderSink
from topicferry.sources.tables import TABLE_SCHEMAS, table_path
from topicferry.sources.topics import FolderSource, TopicSource, stream_files
from topicferry.streaming import publishers
from topicferry.streaming.columns import start_column_publisher
from topicferry.streaming.runner import await_all


def modify_and_relay(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Relay 'transactions' to 'fraud', prefixing each value and logging the original."""
    run_dir = work_dir or create_scratch_dir(spark, "relay")
    sink = _run_publisher(
        spark,
        run_dir,
        publishers.start_prefix_relay,
        table_source(data_dir),
        print_dir=f"{run_dir}/printed",
    )
    return read_output_topic(
        sink.read(spark, defaults.RELAY_OUTPUT_TOPIC), value_text()
    )


def publish_json(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Publish 'stream-in' to 'stream-out' as JSON records."""
    run_dir = work_dir or create_scratch_dir(spark, "json")
    sink = _run_publisher(
        spark, run_dir, publishers.start_json_publisher, table_source(data_dir)
    )
    return read_output_topic(
        sink.read(spark, defaults.PUBLISH_OUTPUT_TOPIC), value_text()
    )


def publish_avro(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Publish 'stream-in' to 'stream-out' as unframed Avro records, quarantining null values."""
    run_dir = work_dir or create_scratch_dir(spark, "avro")
    sink = _run_publisher(
        spark,
        run_dir,
        publishers.start_avro_publisher,
        table_source(data_dir),
        set_aside_dir=f"{run_dir}/set-aside",
    )
    return read_output_topic(
        sink.read(spark, defaults.PUBLISH_OUTPUT_TOPIC), value_hex()
    )


def publish_framed_avro(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Publish 'stream-in' to 'stream-out' in the latest schema of 'stream-out-value'."""
    run_dir = work_dir or create_scratch_dir(spark, "framed")
    sink = _run_publisher(
        spark,
        run_dir,
        publishers.start_framed_publisher,
        table_source(data_dir),
        catalog=catalog_table(data_dir),
        set_aside_dir=f"{run_dir}/set-aside",
    )
    return read_output_topic(
        sink.read(spark, defaults.PUBLISH_OUTPUT_TOPIC), value_hex()
    )


def publish_all_formats(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Publish 'stream-in' as JSON, unframed Avro and framed Avro from a single read."""
    run_dir = work_dir or create_scratch_dir(spark, "all-formats")
    sink = _run_publisher(
        spark,
        run_dir,
        publishers.start_all_formats_publisher,
        table_source(data_dir),
        catalog=catalog_table(data_dir),
        set_aside_dir=f"{run_dir}/set-aside",
    )
    outputs = {
        kind: sink.read(spark, f"{defaults.PUBLISH_OUTPUT_TOPIC}-{kind}")
        for kind in (formats.JSON, formats.AVRO, formats.FRAMED)
    }
    published_df = union_labelled(outputs, "job_kind")
    return published_df.select("job_kind", "partition_no", "msg_offset", value_hex())


def launch_with_arguments(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Run all four jobs concurrently via the CLI, publishing 'staff-updates' to 'staff-out'.

    The job name only affects the JSON records, and the default schema subject is still used.
    """
    run_dir = work_dir or create_scratch_dir(spark, "launch")
    output_topic = "staff-out"
    argv = [
        *formats.JOB_KINDS,
        "--input-topic=staff-updates",
        f"--output-topic={output_topic}",
        '--job-name=night "run"',
        f"--input-table={table_path(data_dir, 'topic_messages')}",
        f"--catalog={table_path(data_dir, 'schema_versions')}",
        f"--output-dir={run_dir}/topics",
        f"--print-dir={run_dir}/printed",
        f"--set-aside-dir={run_dir}/set-aside",
        f"--progress-dir={run_dir}/progress",
        "--until-caught-up",
    ]
    jobs = cli.launch(spark, argv)
    await_all(*jobs.values())
    job_kind_col = F.coalesce(
        *(F.when(F.col("run") == job.id, kind) for kind, job in jobs.items())
    )
    published_df = FolderSink(f"{run_dir}/topics").read(spark, output_topic)
    return published_df.select(
        job_kind_col.alias("job_kind"),
        "partition_no",
        "msg_offset",
        F.col("topic").alias("out_topic"),
        value_hex(),
    )


def relay_then_publish_avro(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Relay 'transactions' to 'fraud', then run the Avro publisher on the relay's output."""
    run_dir = work_dir or create_scratch_dir(spark, "chain")
    relay_sink = _run_publisher(
        spark,
        f"{run_dir}/relay",
        publishers.start_prefix_relay,
        table_source(data_dir),
        print_dir=f"{run_dir}/printed",
    )
    avro_sink = _run_publisher(
        spark,
        f"{run_dir}/avro",
        publishers.start_avro_publisher,
        FolderSource(relay_sink.location),
        input_topic=defaults.RELAY_OUTPUT_TOPIC,
    )
    return avro_sink.read(spark, defaults.PUBLISH_OUTPUT_TOPIC).select(
        "msg_time", value_hex()
    )


def publish_events_json(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Publish the ``props`` column of the events table as JSON records."""
    run_dir = work_dir or create_scratch_dir(spark, "events")
    events = stream_files(
        spark, table_path(data_dir, "events"), TABLE_SCHEMAS["events"]
    )
    run_until_caught_up(
        run_dir, start_column_publisher, events, "props", f"{run_dir}/messages"
    )
    published_df = BatchLog(spark, f"{run_dir}/messages").read(
        "event_id bigint, msg_value binary"
    )
    return published_df.select("event_id", value_text())


def _run_publisher(
    spark: SparkSession,
    work: str,
    start: Callable[..., StreamingQuery],
    source: TopicSource,
    **arguments,
) -> FolderSink:
    """Run a publisher over all available input and return its sink, located under ``work``."""
    sink = FolderSink(f"{work}/topics")
    run_until_caught_up(work, start, spark, source=source, sink=sink, **arguments)
    return sink
