"""Convert raw messages to text, records and encoded output.

Apart from the per-topic schema lookup, these are plain projections. They work on both batch and
streaming DataFrames and preserve row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry import defaults
from topicferry.formats import MessageFormat
from topicferry.functions.avro import avro_record
from topicferry.functions.sql import identifier, literal
from topicferry.functions.text import decode_utf8, is_malformed_utf8
from topicferry.operators.catalog import (
    get_latest_versions,
    build_version_history,
    with_layouts,
)
from topicferry.operators.lookup import lookup_join
from topicferry.paths import checkpointed

POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")

PUBLISHED = "published"
NULL_REFUSED = "null_refused"


def with_text(messages: DataFrame) -> DataFrame:
    """Add a ``text`` column containing ``msg_value`` decoded as UTF-8."""
    return messages.withColumn("text", F.expr(decode_utf8("msg_value")))


def decode_values(messages: DataFrame) -> DataFrame:
    """Return each message's position and decoded text, flagging malformed UTF-8 as ``repaired``."""
    text = decode_utf8("msg_value")
    is_malformed = is_malformed_utf8("msg_value")
    return messages.selectExpr(
        *POSITION_COLUMNS, f"{text} AS value", f"{is_malformed} AS repaired"
    )


def build_records(messages: DataFrame, job_name: str) -> DataFrame:
    """Build a record with Name and Job fields per message, marked ``valid`` if both are set."""
    return with_text(messages).select(
        *POSITION_COLUMNS,
        F.col("text").alias("Name"),
        F.lit(job_name).alias("Job"),
        F.col("text").isNotNull().alias("valid"),
    )


def encode(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Replace the raw ``msg_value`` with its encoded bytes, or null if the format rejects it."""
    return encode_column(with_text(messages).drop("msg_value"), "text", message_format)


def encode_column(
    df: DataFrame, text_column: str, message_format: MessageFormat
) -> DataFrame:
    """Replace ``text_column`` with an encoded ``msg_value``, which is null for rejected text."""
    other_columns = [identifier(name) for name in df.columns if name != text_column]
    value = message_format.encode(identifier(text_column))
    return df.selectExpr(*other_columns, f"{value} AS msg_value")


def with_status(encoded: DataFrame) -> DataFrame:
    """Add ``status``: 'published', or 'null_refused' if the encoded value is null."""
    status = F.when(F.isnull("msg_value"), NULL_REFUSED).otherwise(PUBLISHED)
    return encoded.withColumn("status", status)


def fail_if_refused(encoded: DataFrame, job_kind: str) -> DataFrame:
    """Fail the job if an encoded value is null, reporting the message's position.

    The null cannot be published because consumers would treat it as a tombstone.
    """
    error_msg = F.format_string(
        f"The {job_kind} format refuses the null value in topic %s, partition %d, offset %d.",
        *POSITION_COLUMNS,
    )
    return encoded.withColumn(
        "msg_value", F.coalesce("msg_value", F.raise_error(error_msg))
    )


def encode_framed_by_topic(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Encode each message as framed Avro using the latest schema of subject ``<topic>-value``.

    Adds ``schema_id`` and ``status``. A message that is not 'published' keeps its raw value so it
    can be published once the subject is fixed. Schemas are joined to the messages, so a single pass
    handles any number of topics.
    """
    schemas = with_layouts(get_latest_versions(catalog)).select(
        "subject", "schema_id", "layout"
    )
    return _encode_framed(_join_subject_schemas(messages, schemas), messages.columns)


def encode_framed_as_of(
    messages: DataFrame, catalog: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Encode like ``encode_framed_by_topic``, using the latest schema as of each ``msg_time``.

    This reproduces the output of a publisher that always used its subject's current schema. Each
    message falls in exactly one of its subject's validity periods, so the point-in-time join
    neither adds nor drops rows.
    """
    periods = with_layouts(build_version_history(catalog, registrations))
    periods = checkpointed(
        periods.select("subject", "since", "until", "schema_id", "layout")
    )
    in_period = "(msg_time < since OR msg_time >= until) IS NOT TRUE"
    return _encode_framed(
        _join_subject_schemas(messages, periods).filter(in_period), messages.columns
    )


def _join_subject_schemas(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    with_subject = messages.withColumn("subject", F.concat("topic", F.lit("-value")))
    return lookup_join(with_subject, schemas, ["subject"], "left")


def _encode_framed(messages_with_schema: DataFrame, columns: list[str]) -> DataFrame:
    status = f"""CASE
        WHEN schema_id IS NULL THEN 'no_subject'
        WHEN layout IS NULL THEN 'unusable_schema'
        WHEN msg_value IS NULL AND layout.null_lead IS NULL THEN '{NULL_REFUSED}'
        ELSE '{PUBLISHED}' END"""
    framed = avro_record("text", literal(defaults.FRAMED_JOB_NAME), "layout")
    return (
        with_text(messages_with_schema)
        .withColumn("status", F.expr(status))
        .withColumn(
            "msg_value", F.expr(f"if(status = '{PUBLISHED}', {framed}, msg_value)")
        )
        .select(*columns, "schema_id", "status")
    )
