"""Queries on the schema catalog, a table of subject, version, schema_id and schema_text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicferry.formats import WriterSchema
from topicferry.functions.avro import RecordLayout, frame_schema_id
from topicferry.functions.avro_schema import (
    USABLE,
    framed_layout,
    record_fields,
    check_schema_compatibility,
)
from topicferry.functions.sql import literal
from topicferry.operators.latest import get_latest_per_key


class SchemaRefused(ValueError):
    """Raised when a subject's latest schema is missing or unusable by the framed publisher."""


def get_latest_versions(catalog: DataFrame) -> DataFrame:
    """Return the highest version of each subject, whether or not it is usable."""
    return get_latest_per_key(catalog, ["subject"], ["version"])


def build_version_history(catalog: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return each subject's latest version for each validity interval ``[since, until)``.

    A subject's intervals cover all time: a null bound is open-ended, and the interval before the
    first version has no schema. A version takes effect at its first registration, or from the start
    if the log has none. A version registered after a higher one is never the latest. Registrations
    of versions missing from the catalog are ignored.
    """
    first_registered = registrations.groupBy("subject", "version").agg(
        F.min("registered_at").alias("since")
    )
    versions = catalog.join(
        first_registered, ["subject", "version"], "left"
    ).unionByName(catalog.select("subject").distinct(), allowMissingColumns=True)
    newest_first = Window.partitionBy("subject").orderBy(F.desc_nulls_last("version"))
    # Wrap in a struct so that min treats null as the earliest time instead of skipping it.
    since = F.struct("since")
    superseded_at = F.min(since).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn("overtaken", superseded_at)
        .filter(F.isnull("overtaken") | (since < F.col("overtaken")))
        .select(*catalog.columns, "since", F.col("overtaken.since").alias("until"))
    )


def with_layouts(schemas: DataFrame) -> DataFrame:
    """Add a compatibility ``verdict`` for each ``schema_text`` and, if usable, its ``layout``."""
    layout = f"if(verdict = '{USABLE}', {framed_layout('fields', 'schema_id')}, NULL)"
    return (
        schemas.withColumn("fields", F.expr(record_fields("schema_text")))
        .withColumn("verdict", F.expr(check_schema_compatibility("fields")))
        .withColumn("layout", F.expr(layout))
        .drop("fields")
    )


def get_layouts_by_id(catalog: DataFrame) -> DataFrame:
    """Return one ``verdict`` and ``layout`` per schema id, deduplicated across subjects."""
    return with_layouts(catalog.select("schema_id", "schema_text").distinct()).drop(
        "schema_text"
    )


def get_latest_writer_schema(catalog: DataFrame, subject: str) -> WriterSchema:
    """Fetch a subject's highest version for publishing, never falling back to an older one."""
    latest = (
        catalog.filter(F.col("subject") == subject).orderBy(F.desc("version")).first()
    )
    if latest is None:
        raise SchemaRefused(f"Subject {subject!r} has no schema.")
    spark = catalog.sparkSession
    return build_writer_schema(
        spark, subject, latest.version, latest.schema_id, latest.schema_text
    )


def build_writer_schema(
    spark: SparkSession, subject: str, version: int, schema_id: int, schema_text: str
) -> WriterSchema:
    """Build the writer schema for a version, or raise ``SchemaRefused`` with the reason."""
    schema_df = spark.sql(f"VALUES ({literal(schema_id)}, {literal(schema_text)})")
    result = with_layouts(schema_df.toDF("schema_id", "schema_text")).first()
    if result.verdict != USABLE:
        raise SchemaRefused(
            f"Version {version} of subject {subject!r} is unusable: {result.verdict}."
        )
    return WriterSchema(schema_id, RecordLayout(**result.layout.asDict()))


def check_versions(catalog: DataFrame) -> DataFrame:
    """Report whether each version is usable by the framed publisher, with the reason if not."""
    return with_layouts(_with_is_latest(catalog)).select(
        "subject",
        "version",
        "verdict",
        F.when(F.col("verdict") == USABLE, F.isnotnull("layout.null_lead")).alias(
            "name_nullable"
        ),
        "is_latest",
    )


def count_schema_usage(
    messages: DataFrame, catalog: DataFrame, subject: str
) -> DataFrame:
    """Count messages by the schema id in their frame header, without validating the payload.

    Duplicate rows at the same offset count once. ``subjects`` is the number of subjects with the
    id, and ``is_latest`` is whether the given subject currently publishes with it.
    """
    schema_id = F.expr(frame_schema_id("msg_value")).alias("schema_id")
    usage = (
        messages.select("topic", "partition_no", "msg_offset", "msg_time", schema_id)
        .distinct()
        .groupBy("schema_id")
        .agg(
            F.count("schema_id").alias("messages"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
        .filter(F.col("messages") > 0)
    )
    registered = (
        _with_is_latest(catalog)
        .groupBy("schema_id")
        .agg(
            F.count_distinct("subject").alias("subjects"),
            F.bool_or(F.col("is_latest") & (F.col("subject") == subject)).alias(
                "is_latest"
            ),
        )
    )
    return usage.join(registered, "schema_id", "left").fillna(
        {"subjects": 0, "is_latest": False}
    )


def _with_is_latest(catalog: DataFrame) -> DataFrame:
    latest = catalog.groupBy("subject").agg(
        F.max("version").alias("version"), F.lit(True).alias("is_latest")
    )
    return catalog.join(latest, ["subject", "version"], "left").fillna(
        {"is_latest": False}
    )
