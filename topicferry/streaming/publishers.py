"""Streaming jobs that republish each message from one topic to another.

Jobs read from ``source`` and write to ``sink``; both default to the Kafka cluster at ``broker``.
Delivery is at-least-once, and there is no shuffle, so per-partition order is preserved. If
``progress_dir`` is omitted, a job checkpoints under ``spark.checkpoint.dir`` in a directory derived
from its source, its sink and the arguments that affect the serialized output.

The Avro jobs fail on a null value that their schema does not allow. If ``set_aside_dir`` is given,
they write the message's position to that dead-letter directory and continue.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicferry import defaults, formats
from topicferry.functions.text import decode_utf8
from topicferry.operators import encoding
from topicferry.sinks.console import print_texts
from topicferry.sinks.tables import Batch, BatchLog
from topicferry.sinks.topics import KafkaSink, TopicSink
from topicferry.sources.schemas import RegistryService, SchemaCatalog
from topicferry.sources.topics import KafkaSource, TopicSource
from topicferry.streaming.runner import cached, default_progress_dir, start_subscriber

PRINTED_SCHEMA = "topic string, partition_no int, msg_offset bigint, text string"
SET_ASIDE_SCHEMA = "topic string, partition_no int, msg_offset bigint, msg_time timestamp_ntz, job_kind string"

_PASSED_ON = ("partition_no", "msg_offset", "msg_time")
_DEFAULT_CATALOG = RegistryService(defaults.REGISTRY_URL)


def start_prefix_relay(
    spark: SparkSession,
    *,
    input_topic: str = defaults.RELAY_INPUT_TOPIC,
    output_topic: str = defaults.RELAY_OUTPUT_TOPIC,
    broker: str = defaults.RELAY_BROKER,
    job_name: str = defaults.RELAY_JOB_NAME,
    print_dir: str | None = None,
    print_to_console: bool = False,
    source: TopicSource | None = None,
    sink: TopicSink | None = None,
    progress_dir: str | None = None,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Relay each message with a fixed prefix and log its original text.

    The text and its position are written to ``print_dir``, which defaults to ``printed`` under the
    checkpoint directory. ``print_to_console`` prints the text to the executors' consoles instead,
    which is slower. ``job_name`` is only a label.
    """

    def print_batch(texts: DataFrame, batch: Batch, job_dir: str) -> None:
        if print_to_console:
            print_texts(texts, "text")
        else:
            BatchLog(spark, print_dir or f"{job_dir}/printed").append(
                texts.drop("msg_time"), batch
            )

    outputs = {output_topic: formats.PrefixFormat()}
    return _start(
        spark,
        job_name,
        source or KafkaSource(broker),
        input_topic,
        sink or KafkaSink(broker),
        lambda: outputs,
        tap=print_batch,
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def start_json_publisher(
    spark: SparkSession,
    *,
    input_topic: str = defaults.PUBLISH_INPUT_TOPIC,
    output_topic: str = defaults.PUBLISH_OUTPUT_TOPIC,
    broker: str = defaults.PUBLISH_BROKER,
    job_name: str = defaults.JSON_JOB_NAME,
    source: TopicSource | None = None,
    sink: TopicSink | None = None,
    progress_dir: str | None = None,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Publish each message as the JSON record ``{"Name": text, "Job": job_name}``."""
    outputs = {output_topic: formats.JsonFormat(job_name)}
    return _start(
        spark,
        job_name,
        source or KafkaSource(broker),
        input_topic,
        sink or KafkaSink(broker),
        lambda: outputs,
        variant=[job_name],
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def start_avro_publisher(
    spark: SparkSession,
    *,
    input_topic: str = defaults.PUBLISH_INPUT_TOPIC,
    output_topic: str = defaults.PUBLISH_OUTPUT_TOPIC,
    broker: str = defaults.PUBLISH_BROKER,
    set_aside_dir: str | None = None,
    source: TopicSource | None = None,
    sink: TopicSink | None = None,
    progress_dir: str | None = None,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Publish each message as an unframed Avro record with the string fields Name and Job."""
    outputs = {output_topic: formats.AvroFormat()}
    return _start(
        spark,
        defaults.AVRO_JOB_NAME,
        source or KafkaSource(broker),
        input_topic,
        sink or KafkaSink(broker),
        lambda: outputs,
        set_aside_dir=set_aside_dir,
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def start_framed_publisher(
    spark: SparkSession,
    *,
    input_topic: str = defaults.PUBLISH_INPUT_TOPIC,
    output_topic: str = defaults.PUBLISH_OUTPUT_TOPIC,
    broker: str = defaults.PUBLISH_BROKER,
    subject: str = defaults.SUBJECT,
    catalog: SchemaCatalog = _DEFAULT_CATALOG,
    follow_latest: bool = False,
    set_aside_dir: str | None = None,
    source: TopicSource | None = None,
    sink: TopicSink | None = None,
    progress_dir: str | None = None,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Publish each message as Avro using the subject's latest schema, framed with the schema ID.

    The schema is fetched at startup and, with ``follow_latest``, refreshed for every batch. A
    missing or unusable schema raises ``SchemaRefused`` before anything is written with it.
    """

    def get_latest_outputs() -> dict[str, formats.MessageFormat]:
        return {output_topic: formats.FramedFormat(catalog.latest(spark, subject))}

    initial_outputs = get_latest_outputs()
    return _start(
        spark,
        defaults.FRAMED_JOB_NAME,
        source or KafkaSource(broker),
        input_topic,
        sink or KafkaSink(broker),
        get_latest_outputs if follow_latest else lambda: initial_outputs,
        variant=[subject, catalog.location],
        set_aside_dir=set_aside_dir,
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def start_all_formats_publisher(
    spark: SparkSession,
    *,
    input_topic: str = defaults.PUBLISH_INPUT_TOPIC,
    output_topic: str = defaults.PUBLISH_OUTPUT_TOPIC,
    broker: str = defaults.PUBLISH_BROKER,
    subject: str = defaults.SUBJECT,
    catalog: SchemaCatalog = _DEFAULT_CATALOG,
    set_aside_dir: str | None = None,
    source: TopicSource | None = None,
    sink: TopicSink | None = None,
    progress_dir: str | None = None,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Publish each message as JSON, Avro and framed Avro, reading the input only once.

    The output topics are ``<output_topic>-json``, ``-avro`` and ``-framed``.
    """
    framed_format = formats.FramedFormat(catalog.latest(spark, subject))
    outputs = {
        f"{output_topic}-{fmt.kind}": fmt
        for fmt in (formats.JsonFormat(), formats.AvroFormat(), framed_format)
    }
    return _start(
        spark,
        "PublishAllFormatsJob",
        source or KafkaSource(broker),
        input_topic,
        sink or KafkaSink(broker),
        lambda: outputs,
        variant=[subject, catalog.location],
        set_aside_dir=set_aside_dir,
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def _start(
    spark: SparkSession,
    job_name: str,
    source: TopicSource,
    input_topic: str,
    sink: TopicSink,
    current_outputs: Callable[[], Mapping[str, formats.MessageFormat]],
    *,
    variant: Sequence[str] = (),
    tap: Callable[[DataFrame, Batch, str], None] | None = None,
    set_aside_dir: str | None = None,
    progress_dir: str | None,
    until_caught_up: bool,
) -> StreamingQuery:
    """Pass each decoded batch to ``tap``, then publish it to every output topic in its format.

    ``variant`` holds the arguments that affect the serialized output.
    """

    def publish_batch(packed_df: DataFrame, batch: Batch) -> None:
        texts = _unpack_from_cache(packed_df, input_topic)
        outputs = current_outputs()
        non_nullable_kinds = [
            fmt.kind for fmt in outputs.values() if not fmt.accepts_null
        ]
        use_dead_letter = set_aside_dir is not None and bool(non_nullable_kinds)
        should_cache = tap is not None or use_dead_letter or len(outputs) > 1
        with cached(packed_df) if should_cache else nullcontext():
            if tap is not None:
                tap(texts, batch, progress_dir)
            if use_dead_letter:
                # Write dead letters first: a restart may pick up a nullable schema after the sink
                # has already committed the batch without its null values.
                BatchLog(spark, set_aside_dir).append(
                    _find_refused_messages(texts, non_nullable_kinds), batch
                )
            for topic, fmt in outputs.items():
                sink.send(
                    _encode_texts(texts, fmt, skip_refused=use_dead_letter),
                    topic,
                    batch,
                )

    if progress_dir is None:
        routes = [f"{fmt.kind} to {topic}" for topic, fmt in current_outputs().items()]
        job_key = (source.location, input_topic, sink.location, *routes, *variant)
        progress_dir = default_progress_dir(spark, "publisher", *job_key)
    return start_subscriber(
        spark,
        source,
        input_topic,
        publish_batch,
        prepare=_pack_for_cache,
        to_broker=isinstance(sink, KafkaSink),
        name=job_name,
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )


def _pack_for_cache(messages: DataFrame) -> DataFrame:
    """Decode messages and cast the text to binary, since string columns are slow to cache."""
    return messages.selectExpr(
        *_PASSED_ON, f"binary({decode_utf8('msg_value')}) AS text"
    )


def _unpack_from_cache(packed_df: DataFrame, topic: str) -> DataFrame:
    return packed_df.select(
        F.lit(topic).alias("topic"), *_PASSED_ON, F.col("text").cast("string")
    )


def _encode_texts(
    texts: DataFrame, fmt: formats.MessageFormat, skip_refused: bool
) -> DataFrame:
    if skip_refused and not fmt.accepts_null:
        texts = texts.filter(F.isnotnull("text"))
    return encoding.fail_if_refused(
        encoding.encode_column(texts, "text", fmt), fmt.kind
    )


def _find_refused_messages(texts: DataFrame, job_kinds: list[str]) -> DataFrame:
    """Return the position of each null-valued message, once per job kind that rejects it."""
    nulls_df = texts.filter(F.isnull("text")).drop("text")
    return nulls_df.withColumn("job_kind", F.explode(F.lit(job_kinds)))
