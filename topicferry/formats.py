"""The four output message formats."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from topicferry import defaults
from topicferry.functions.avro import (
    BARE_LAYOUT,
    RecordLayout,
    avro_record,
    avro_record_size,
)
from topicferry.functions.json_text import json_record, json_record_size
from topicferry.functions.sql import Sql, literal
from topicferry.functions.text import add_prefix, prefixed_size

MODIFY, JSON, AVRO, FRAMED = JOB_KINDS = ("modify", "json", "avro", "framed")


@dataclass(frozen=True)
class WriterSchema:
    """A registered schema that is compatible with the framed publisher."""

    schema_id: int
    layout: RecordLayout


class MessageFormat(ABC):
    """Base class for serializing text into a job's output messages."""

    kind: str
    accepts_null = True

    @abstractmethod
    def encode(self, text: Sql) -> Sql:
        """Return the message bytes, or null if the text is null and the format rejects nulls."""

    @abstractmethod
    def size(self, text: Sql) -> Sql:
        """Return the message size in bytes as a bigint, without serializing the message."""


class PrefixFormat(MessageFormat):
    """Text with the relay's fixed prefix prepended."""

    kind = MODIFY

    def encode(self, text: Sql) -> Sql:
        return f"binary({add_prefix(text)})"

    def size(self, text: Sql) -> Sql:
        return prefixed_size(text)


@dataclass(frozen=True)
class JsonFormat(MessageFormat):
    """A JSON record containing the text and the job name."""

    kind = JSON
    job_name: str = defaults.JSON_JOB_NAME

    def encode(self, text: Sql) -> Sql:
        return f"binary({json_record(text, literal(self.job_name))})"

    def size(self, text: Sql) -> Sql:
        return json_record_size(text, literal(self.job_name))


class AvroFormat(MessageFormat):
    """A binary Avro record with the fixed schema and no header."""

    kind = AVRO
    accepts_null = False

    def encode(self, text: Sql) -> Sql:
        return avro_record(text, literal(defaults.AVRO_JOB_NAME), BARE_LAYOUT.as_sql())

    def size(self, text: Sql) -> Sql:
        return avro_record_size(
            text, literal(defaults.AVRO_JOB_NAME), BARE_LAYOUT.as_sql()
        )


@dataclass(frozen=True)
class FramedFormat(MessageFormat):
    """A binary Avro record prefixed with the ID of its registered schema."""

    kind = FRAMED
    schema: WriterSchema

    @property
    def accepts_null(self) -> bool:
        return self.schema.layout.name_nullable

    def encode(self, text: Sql) -> Sql:
        return avro_record(
            text, literal(defaults.FRAMED_JOB_NAME), self.schema.layout.as_sql()
        )

    def size(self, text: Sql) -> Sql:
        job = literal(defaults.FRAMED_JOB_NAME)
        return avro_record_size(text, job, self.schema.layout.as_sql())


def default_formats(schema: WriterSchema) -> list[MessageFormat]:
    """Return all four formats with their default job names."""
    return [PrefixFormat(), JsonFormat(), AvroFormat(), FramedFormat(schema)]
