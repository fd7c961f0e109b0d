"""Start the relay and the publishers from the command line."""

import argparse
import inspect
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicferry import formats
from topicferry.sinks.topics import FolderSink, KafkaSink
from topicferry.sources.schemas import CatalogTable, RegistryService
from topicferry.sources.topics import (
    FolderSource,
    KafkaSource,
    TableSource,
    TopicSource,
)
from topicferry.streaming import publishers
from topicferry.streaming.runner import await_all

_JOBS = {
    formats.MODIFY: publishers.start_prefix_relay,
    formats.JSON: publishers.start_json_publisher,
    formats.AVRO: publishers.start_avro_publisher,
    formats.FRAMED: publishers.start_framed_publisher,
    "all-formats": publishers.start_all_formats_publisher,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested jobs until they finish, one fails, or the program is interrupted."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(
        " ".join(["topicferry", *args.kinds])
    ).getOrCreate()
    await_all(*_start_jobs(spark, args).values())


def launch(spark: SparkSession, argv: Sequence[str]) -> dict[str, StreamingQuery]:
    """Start the jobs in ``argv`` in an existing session and return their queries by job kind."""
    return _start_jobs(spark, _build_parser().parse_args(argv))


def _start_jobs(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, StreamingQuery]:
    """Start each requested job. If one fails to start, stop those already running."""
    queries = {}
    with ExitStack() as cleanup_stack:
        for kind in dict.fromkeys(args.kinds):
            queries[kind] = _start(spark, kind, args)
            cleanup_stack.callback(queries[kind].stop)
        cleanup_stack.pop_all()
    return queries


def _start(spark: SparkSession, kind: str, args: argparse.Namespace) -> StreamingQuery:
    job_params = inspect.signature(_JOBS[kind]).parameters
    options = {name: value for name, value in vars(args).items() if value is not None}
    if "progress_dir" in options:
        options["progress_dir"] += f"/{kind}"
    broker = options.get("broker", job_params["broker"].default)
    options["source"] = _source(args, broker)
    options.setdefault("sink", KafkaSink(broker, dict(args.sink_option)))
    return _JOBS[kind](
        spark, **{name: options[name] for name in options if name in job_params}
    )


def _source(args: argparse.Namespace, broker: str) -> TopicSource:
    if args.input_table:
        return TableSource(args.input_table, args.max_batch_bytes)
    if args.input_dir:
        return FolderSource(args.input_dir, args.max_batches)
    return KafkaSource(broker, args.max_batch_messages, dict(args.source_option))


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_job_kind(name: str) -> str:
    if name not in _JOBS:
        raise argparse.ArgumentTypeError(f"{name!r} is none of {', '.join(_JOBS)}")
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicferry",
        description=__doc__,
        epilog="Every option has a default. A job ignores the options that it has no use for.",
    )
    add_arg = parser.add_argument
    add_arg(
        "kinds",
        nargs="*",
        type=_parse_job_kind,
        default=[formats.JSON],
        metavar="JOB",
        help=f"one or more of {', '.join(_JOBS)} (default: {formats.JSON})",
    )
    add_arg("--input-topic", "--inputTopic")
    add_arg("--output-topic", "--outputTopic")
    add_arg("--broker", help="Kafka's bootstrap servers")
    add_arg(
        "--job-name",
        "--jobName",
        help="modify: a label; json: the value of the field Job",
    )
    add_arg(
        "--progress-dir",
        help="where the jobs save their progress; a new folder starts afresh",
    )
    add_arg(
        "--until-caught-up",
        action="store_true",
        help="end after the messages that exist now",
    )
    add_arg(
        "--print-dir",
        help="modify: log the unchanged texts here, not beside the progress",
    )
    add_arg(
        "--print-to-console",
        action="store_true",
        help="modify: print them on the executors",
    )
    add_arg(
        "--set-aside-dir",
        help="Avro jobs: note refused null values here instead of failing",
    )

    add_kafka_arg = parser.add_argument_group("Spark's Kafka connector").add_argument
    repeatable = {
        "action": "append",
        "type": _parse_option,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    add_kafka_arg(
        "--source-option",
        help="for reading, such as kafka.security.protocol=SSL",
        **repeatable,
    )
    add_kafka_arg("--sink-option", help="for writing", **repeatable)

    add_limit_arg = parser.add_argument_group(
        "the most that one batch reads"
    ).add_argument
    add_limit_arg(
        "--max-batch-messages",
        type=int,
        default=KafkaSource.max_batch_messages,
        help="of Kafka",
    )
    add_limit_arg("--max-batch-bytes", type=int, help="of an --input-table")
    add_limit_arg(
        "--max-batches",
        type=int,
        default=FolderSource.max_batches,
        help="of an --input-dir",
    )

    file_group = parser.add_argument_group("files instead of a broker")
    add_source_arg = file_group.add_mutually_exclusive_group().add_argument
    add_source_arg("--input-table", help="a Parquet table of messages")
    add_source_arg("--input-dir", help="another job's --output-dir, or an archive")
    file_group.add_argument(
        "--output-dir", dest="sink", type=FolderSink, help="one folder per topic"
    )

    schema_group = parser.add_argument_group("the schema of framed messages")
    add_catalog_arg = schema_group.add_mutually_exclusive_group().add_argument
    add_catalog_arg(
        "--registry-url", dest="catalog", type=RegistryService, help="a schema registry"
    )
    add_catalog_arg(
        "--catalog", type=CatalogTable, help="a Parquet table of schema versions"
    )
    schema_group.add_argument("--subject")
    schema_group.add_argument(
        "--follow-latest",
        action="store_true",
        help="take up new versions without a restart",
    )
    return parser
