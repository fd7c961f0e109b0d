"""Bulk schema registration, equivalent to a schema registry handling requests sequentially."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicferry.operators.lookup import lookup_join
from topicferry.operators.numbering import with_row_index, with_range_chunks
from topicferry.paths import checkpointed


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return distinct requests missing a subject or schema text, with the rejection ``reason``."""
    return (
        requests.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def assign_new_versions(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the new catalog rows from applying requests in order of time, then request ID.

    A schema that is new to its subject gets the subject's next version. It reuses its lowest ID
    under any subject, or gets the catalog's next ID if it has none. Only the first request per
    subject and schema text matters, so versions and IDs are assigned by ranking those requests.
    """
    first_requests = (
        requests.filter(_rejection_reason().isNull())
        .groupBy("subject", "schema_text")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("turn"))
        .join(catalog, ["subject", "schema_text"], "left_anti")
    )
    new_entries = with_range_chunks(first_requests, "turn")
    max_versions = catalog.groupBy("subject").agg(F.max("version").alias("highest"))
    schema_ids = checkpointed(_assign_schema_ids(catalog, new_entries))

    ranked = with_row_index(new_entries, ["subject"], "turn")
    ranked = lookup_join(ranked, max_versions, ["subject"], "left", spread_by="turn")
    ranked = lookup_join(ranked, schema_ids, ["schema_text"], spread_by="turn")
    version = F.coalesce("highest", F.lit(0)) + F.col("place") + 1
    return ranked.select(
        "subject", version.cast("int").alias("version"), "schema_id", "schema_text"
    )


def _rejection_reason() -> Column:
    def is_blank(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "")

    return F.when(is_blank("subject"), "no_subject").when(
        is_blank("schema_text"), "no_text"
    )


def _assign_schema_ids(catalog: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the schema ID for every existing and new schema text."""
    existing_ids = catalog.groupBy("schema_text").agg(
        F.min("schema_id").alias("schema_id")
    )
    next_id = (catalog.agg(F.max("schema_id")).first()[0] or 0) + 1
    new_schemas = (
        new_entries.groupBy("schema_text")
        .agg(F.min("turn").alias("turn"), F.min("chunk").alias("chunk"))
        .join(existing_ids, "schema_text", "left_anti")
    )
    new_ids = with_row_index(new_schemas, [], "turn").select(
        "schema_text", (F.col("place") + next_id).alias("schema_id")
    )
    return existing_ids.unionByName(new_ids)
