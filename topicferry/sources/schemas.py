"""Schema catalogs for looking up a subject's schema versions."""

import json
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from topicferry.formats import WriterSchema
from topicferry.operators.catalog import (
    SchemaRefused,
    get_latest_writer_schema,
    build_writer_schema,
)
from topicferry.sinks.tables import VersionedTable
from topicferry.sources.tables import CATALOG_SCHEMA


class SchemaCatalog(Protocol):
    """Interface the framed publisher uses to look up its writer schema."""

    location: str

    def latest(self, spark: SparkSession, subject: str) -> WriterSchema:
        """Return the subject's latest schema, or raise ``SchemaRefused`` if it is unusable."""


@dataclass(frozen=True)
class CatalogTable:
    """A schema catalog backed by plain Parquet or a table written by ``register_schemas``."""

    location: str

    def latest(self, spark: SparkSession, subject: str) -> WriterSchema:
        return get_latest_writer_schema(self.versions(spark), subject)

    def versions(self, spark: SparkSession) -> DataFrame:
        """Read all schema versions currently in the table."""
        path = VersionedTable(spark, self.location).current() or self.location
        return spark.read.schema(CATALOG_SCHEMA).parquet(path)


@dataclass(frozen=True)
class RegistryService:
    """A client for the standard schema registry REST API at the URL ``location``."""

    location: str
    timeout_seconds: float = 30

    def latest(self, spark: SparkSession, subject: str) -> WriterSchema:
        base_url = self.location.rstrip("/")
        url = f"{base_url}/subjects/{quote(subject, safe='')}/versions/latest"
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                body = json.load(response)
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                raise SchemaRefused(f"Subject {subject!r} has no schema.") from error
            raise
        return build_writer_schema(
            spark, subject, body["version"], body["id"], body["schema"]
        )
