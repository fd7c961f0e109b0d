"""Avro binary encoding for records in which only Name and Job are populated.

Uses only built-in Spark functions, so no Avro package is needed and the schema may vary from row to
row.
"""

from typing import NamedTuple

from topicferry.functions import varint
from topicferry.functions.sql import Sql, literal

# The schema of the JSON and bare Avro publishers, for consumers that read with an Avro library.
RECORD_SCHEMA = """{
  "type": "record",
  "name": "Employee",
  "fields": [{"name": "Name", "type": "string"}, {"name": "Job", "type": "string"}]
}"""


class RecordLayout(NamedTuple):
    """The field order and constant bytes that a schema defines for its messages.

    The frame header, union branch indices and null fields are the same in every message. A message
    is therefore two strings surrounded by constant bytes, or one string if Name is null::

        lead, Name or Job, middle, Job or Name, trail
        null_lead, Job, null_trail
    """

    name_first: bool
    lead: bytes
    middle: bytes
    trail: bytes
    null_lead: bytes | None
    null_trail: bytes | None

    @property
    def name_nullable(self) -> bool:
        """Whether the layout can encode a null Name."""
        return self.null_lead is not None

    def as_sql(self) -> Sql:
        """Return the layout as a SQL struct literal."""
        parts = (
            f"binary({literal(getattr(self, part))}) AS {part}"
            for part in self._fields[1:]
        )
        return f"struct({literal(self.name_first)} AS name_first, {', '.join(parts)})"


# The layout of RECORD_SCHEMA without a frame header.
BARE_LAYOUT = RecordLayout(True, b"", b"", b"", None, None)


def avro_record(name: Sql, job: Sql, layout: Sql) -> Sql:
    """Encode a record using a ``RecordLayout`` struct; null if a non-nullable Name is null."""
    name_bytes = avro_string(name)
    job_bytes = avro_string(job)

    def concat_fields(first: Sql, second: Sql) -> Sql:
        return (
            f"concat({layout}.lead, {first}, {layout}.middle, {second}, {layout}.trail)"
        )

    return f"""CASE
        WHEN {name} IS NULL THEN concat({layout}.null_lead, {job_bytes}, {layout}.null_trail)
        WHEN {layout}.name_first THEN {concat_fields(name_bytes, job_bytes)}
        ELSE {concat_fields(job_bytes, name_bytes)} END"""


def avro_record_size(name: Sql, job: Sql, layout: Sql) -> Sql:
    """Return the byte length of ``avro_record`` as a bigint, without building the record."""
    name_length = f"bigint(octet_length({name}))"
    extra_size = f"{varint.encoded_size(name_length)} - 1 + {name_length}"
    size_with_empty_name = f"octet_length({avro_record(literal(''), job, layout)})"
    size_with_null_name = f"octet_length({avro_record('string(NULL)', job, layout)})"
    return f"coalesce({size_with_empty_name} + {extra_size}, {size_with_null_name})"


def avro_string(text: Sql) -> Sql:
    """Encode text as a length-prefixed Avro string; null for null input."""
    return f"concat({varint.encode(f'octet_length({text})')}, binary({text}))"


def frame_header(schema_id: Sql) -> Sql:
    """Build the frame header: magic byte 0x00 followed by the 4-byte big-endian schema ID."""
    return f"unhex(lpad(hex({schema_id}), 10, '0'))"


def frame_schema_id(value: Sql) -> Sql:
    """Extract the schema ID from a message's frame header; null if there is no header."""
    has_frame = f"startswith({value}, X'00') AND octet_length({value}) >= 5"
    return f"if({has_frame}, bigint(conv(hex(substr({value}, 2, 4)), 16, 10)), NULL)"
