"""Deserialization of published messages into records.

A reader accepts a message only if it matches, byte for byte, a publisher's output for some Name and
Job. Readers never raise on malformed messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.formats import AVRO, FRAMED, JSON, WriterSchema
from topicferry.functions import avro, varint
from topicferry.functions.json_text import json_record, parse_json_record
from topicferry.functions.sql import Sql, identifier
from topicferry.operators.catalog import get_layouts_by_id
from topicferry.operators.encoding import NULL_REFUSED
from topicferry.operators.lookup import lookup_join

OK = "ok"
DAMAGED = "damaged"
OTHER = "other"
UNCHANGED = "unchanged"
REWRITTEN = "rewritten"

_STATUS_EXPR = f"if(record IS NULL, '{DAMAGED}', '{OK}') AS status"


def read_json(messages: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or 'damaged'), ``name`` and ``job`` to JSON messages."""
    return _flatten_record(
        _with_json_record(messages, "record"), messages.columns, _STATUS_EXPR
    )


def read_avro(messages: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or 'damaged'), ``name`` and ``job`` to bare Avro messages."""
    parsed = _with_avro_record(
        messages, "msg_value", avro.BARE_LAYOUT.as_sql(), "record"
    )
    return _flatten_record(parsed, messages.columns, _STATUS_EXPR)


def read_framed(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``schema_id``, ``status``, ``name`` and ``job``, reading each message with its schema."""
    status = f"""CASE
        WHEN schema_id IS NULL THEN 'no_frame'
        WHEN verdict IS NULL THEN 'unknown_schema'
        WHEN layout IS NULL THEN 'unusable_schema'
        WHEN record IS NULL THEN 'bad_body'
        ELSE '{OK}' END AS status"""
    parsed = _with_framed_record(messages, catalog, "record")
    return _flatten_record(parsed, [*messages.columns, "schema_id"], status)


def read_mixed(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``job_kind``, ``name`` and ``job`` to messages of unknown format.

    ``job_kind`` is the first of 'framed', 'json' and 'avro' whose reader accepts the whole message,
    or 'other' if none does. The first byte is not enough to detect the format, because a bare
    record with an empty Name starts with the same byte as a frame.
    """
    parsed = _with_json_record(
        _with_framed_record(messages, catalog, "as_framed"), "as_json"
    )
    unmatched_value = "if(as_framed IS NULL AND as_json IS NULL, msg_value, NULL)"
    parsed = _with_avro_record(
        parsed, unmatched_value, avro.BARE_LAYOUT.as_sql(), "as_avro"
    )
    job_kind = f"""CASE
        WHEN as_framed IS NOT NULL THEN '{FRAMED}'
        WHEN as_json IS NOT NULL THEN '{JSON}'
        WHEN as_avro IS NOT NULL THEN '{AVRO}'
        ELSE '{OTHER}' END AS job_kind"""
    parsed = parsed.withColumn(
        "record", F.expr("coalesce(as_framed, as_json, as_avro)")
    )
    return _flatten_record(parsed, messages.columns, job_kind)


def reframe(messages: DataFrame, catalog: DataFrame, target: WriterSchema) -> DataFrame:
    """Re-encode framed messages with the target schema, preserving their Name and Job.

    Adds ``status``: 'unchanged' or 'rewritten' on success. Messages that cannot be migrated keep
    their original bytes and get 'unreadable' or 'null_refused'.
    """
    status = f"""CASE
        WHEN status <> '{OK}' THEN 'unreadable'
        WHEN name IS NULL AND NOT {target.layout.name_nullable} THEN '{NULL_REFUSED}'
        WHEN schema_id = {target.schema_id} THEN '{UNCHANGED}'
        ELSE '{REWRITTEN}' END"""
    rewritten = avro.avro_record("name", "job", target.layout.as_sql())
    return (
        read_framed(messages, catalog)
        .withColumn("status", F.expr(status))
        .withColumn(
            "msg_value", F.expr(f"if(status = '{REWRITTEN}', {rewritten}, msg_value)")
        )
        .select(*messages.columns, "status")
    )


def _with_json_record(df: DataFrame, output_col: str) -> DataFrame:
    """Add the record decoded from each JSON message, or null if the message is invalid.

    A single round-trip check (re-serialize and compare) rejects unexpected whitespace, escapes,
    fields and types, as well as trailing bytes and malformed text.
    """
    text = "string(msg_value)"
    round_trips = f"members.Job IS NOT NULL AND {json_record('members.Name', 'members.Job')} = {text}"
    return (
        df.withColumn("members", F.expr(parse_json_record(text)))
        .withColumn(
            output_col,
            F.expr(
                f"if({round_trips}, {_record_struct('members.Name', 'members.Job')}, NULL)"
            ),
        )
        .drop("members")
    )


def _with_framed_record(
    df: DataFrame, catalog: DataFrame, output_col: str
) -> DataFrame:
    """Add the frame's schema id, its verdict and layout, and the decoded record or null."""
    with_schema_id = df.withColumn(
        "schema_id", F.expr(avro.frame_schema_id("msg_value"))
    )
    joined = lookup_join(
        with_schema_id, get_layouts_by_id(catalog), ["schema_id"], "left"
    )
    return _with_avro_record(joined, "msg_value", "layout", output_col)


def _with_avro_record(
    df: DataFrame, value: Sql, layout: Sql, output_col: str
) -> DataFrame:
    """Add the record decoded from Avro bytes with the given layout, or null if they are invalid.

    A message is either (lead, string, middle, string, trail) or (null_lead, string, null_trail).
    The two prefixes are equal or differ in a union branch, so the offset of the first string is
    unambiguous.
    """
    has_lead = f"startswith({value}, {layout}.lead)"
    has_null_lead = f"startswith({value}, {layout}.null_lead)"
    lead = (
        f"if({has_lead}, {layout}.lead, if({has_null_lead}, {layout}.null_lead, NULL))"
    )
    parsed = _parse_avro_string(df, f"substr({value}, length({lead}) + 1)", "first")

    has_middle = f"{has_lead} AND startswith(after_first, {layout}.middle)"
    remainder = (
        f"if({has_middle}, substr(after_first, length({layout}.middle) + 1), NULL)"
    )
    parsed = _parse_avro_string(parsed, remainder, "second")

    record = f"""CASE
        WHEN NOT is_valid_utf8(first) OR NOT is_valid_utf8(second) THEN NULL
        WHEN after_second = {layout}.trail
            THEN if({layout}.name_first, {_record_struct("first", "second")}, {_record_struct("second", "first")})
        WHEN {has_null_lead} AND after_first = {layout}.null_trail
            THEN {_record_struct("string(NULL)", "first")} END"""
    return parsed.selectExpr(*map(identifier, df.columns), f"{record} AS {output_col}")


def _parse_avro_string(df: DataFrame, value: Sql, output_col: str) -> DataFrame:
    """Split bytes into the first Avro string and ``after_<output_col>``; both null if malformed."""
    end = "if(size + length <= length(unread), int(size + length), NULL)"
    return (
        df.withColumn("unread", F.expr(value))
        .withColumn("window", F.expr(varint.read_window("unread")))
        .withColumn("size", F.expr(varint.decode_size("window")))
        .withColumn("length", F.expr(varint.decode_value("window", "size")))
        .withColumn("end", F.expr(end))
        .withColumn(output_col, F.expr("string(substr(unread, size + 1, end - size))"))
        .withColumn(f"after_{output_col}", F.expr("substr(unread, end + 1)"))
    )


def _record_struct(name: Sql, job: Sql) -> Sql:
    return f"struct({name} AS name, {job} AS job)"


def _flatten_record(
    df: DataFrame, passthrough_cols: list[str], status_expr: Sql
) -> DataFrame:
    """Select ``passthrough_cols``, ``status_expr`` and the fields of ``record``.

    The status and fields go through a single-row generator to block predicate pushdown, so a
    downstream ``where`` on the status does not duplicate the whole parsing expression.
    """
    result = (
        f"inline(array(struct({status_expr}, record.name AS name, record.job AS job)))"
    )
    return df.selectExpr(*map(identifier, passthrough_cols), result)
