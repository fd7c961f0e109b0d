"""Tests for the on-disk output of the batch jobs."""

from collections import Counter
from datetime import datetime
from pathlib import Path

from tests import model
from tests.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_VALUES,
    SCHEMAS,
    UNUSABLE_FIELDS,
    Message,
    collect_by_offset,
    catalog,
    messages,
    collect_row_counts,
    table,
    version,
)
from topicferry.batch import backfill, consume
from topicferry.formats import AvroFormat
from topicferry.sinks.tables import VersionedTable
from topicferry.sources.tables import TABLE_SCHEMAS


def current(spark, location):
    return Path(VersionedTable(spark, str(location)).current())


def list_partition_dirs(spark, location):
    root = current(spark, location)
    return {str(file.parent.relative_to(root)) for file in root.rglob("part-*")}


def test_prefixed_backfill_partitions_by_topic_and_day_and_overwrites_table(
    spark, tmp_path
):
    inputs = [
        Message("a", msg_time=datetime(2025, 3, 1, 23, 59, 59)),
        Message("A"),
        Message("a"),
    ]
    backfill.backfill_prefixed(table(spark, [*inputs, Message("gone")]), str(tmp_path))

    output_df = backfill.backfill_prefixed(table(spark, inputs), str(tmp_path))

    assert collect_row_counts(output_df, "msg_value") == {(b"modified value:text",): 3}
    assert list_partition_dirs(spark, tmp_path) == {
        "topic=a/msg_day=2025-03-01",
        "topic=a/msg_day=2025-03-09",
        "topic=A/msg_day=2025-03-09",
    }


def test_json_backfill_writes_one_line_per_message(spark, tmp_path):
    inputs = table(
        spark, messages(EDGE_CASE_VALUES, topic="a") + messages([b"x"], topic="b")
    )
    backfill.backfill_json(inputs, str(tmp_path))

    output_df = backfill.backfill_json(inputs, str(tmp_path))

    lines = Counter(
        (file.parent.name.removeprefix("topic="), line.encode())
        for file in current(spark, tmp_path).rglob("part-*")
        for line in file.read_text("utf-8").splitlines()
    )
    expected = [("a", model.json_record(text)) for text in EDGE_CASE_TEXTS]
    assert lines == Counter([*expected, ("b", model.json_record("x"))])
    assert lines == collect_row_counts(output_df, "topic", "msg_value")


def test_avro_backfill_writes_every_message_with_a_status(spark, tmp_path):
    output_df = backfill.backfill_avro(
        table(spark, messages(EDGE_CASE_VALUES, topic="a")), str(tmp_path)
    )

    assert list_partition_dirs(spark, tmp_path) == {
        "status=published/topic=a",
        "status=null_refused/topic=a",
    }
    assert collect_by_offset(output_df, "status", "msg_value") == [
        ("null_refused" if text is None else "published", model.avro_record(text))
        for text in EDGE_CASE_TEXTS
    ]


def test_framed_backfill_resolves_schema_per_topic(spark, tmp_path, any_join):
    versions = [
        version(2, schema_id, subject=f"{schema_id}-value") for schema_id in SCHEMAS
    ]
    versions += [
        version(1, 7, subject="bad-value"),
        version(2, 8, UNUSABLE_FIELDS, "bad-value"),
    ]
    topics = [*map(str, SCHEMAS), "bad", "Bad"]
    inputs = [
        message
        for topic in topics
        for message in messages(EDGE_CASE_VALUES, topic=topic)
    ]

    def get_expected_output(message):
        if message.topic == "Bad":
            return None, "no_subject", message.msg_value
        if message.topic == "bad":
            return 8, "unusable_schema", message.msg_value
        schema_id = int(message.topic)
        value = model.framed_record(
            model.decode(message.msg_value), schema_id, SCHEMAS[schema_id]
        )
        return schema_id, "published" if value else "null_refused", value

    catalog_df = catalog(spark, versions)
    output_df = backfill.backfill_framed(
        table(spark, inputs), catalog_df, str(tmp_path)
    )

    assert collect_row_counts(
        output_df, "topic", "msg_offset", "schema_id", "status", "msg_value"
    ) == Counter(
        (message.topic, message.msg_offset, *get_expected_output(message))
        for message in inputs
    )


def test_framed_backfill_uses_latest_schema_as_of_message_time(
    spark, tmp_path, any_join
):
    def make_timestamp(day):
        return datetime(2025, 3, day)

    versions = [version(1, 7), version(2, 300), version(4, 70_000)]
    versions += [version(1, 7, subject="a-value")]
    # Version 2 is registered after version 4, version 1 is re-registered, and version 9 was deleted.
    registration_days = [(1, 2), (1, 6), (4, 4), (4, 4), (2, 5), (9, 3)]
    registrations = [
        ("stream-out-value", number, make_timestamp(n))
        for number, n in registration_days
    ]
    inputs = [
        Message("stream-out", msg_offset=n, msg_time=make_timestamp(n))
        for n in range(1, 7)
    ]
    inputs += [
        Message("a", msg_offset=7, msg_time=make_timestamp(1)),
        Message("b", msg_offset=8),
    ]

    output_df = backfill.backfill_framed_as_of(
        table(spark, inputs),
        catalog(spark, versions),
        table(spark, registrations, TABLE_SCHEMAS["schema_registrations"]),
        str(tmp_path),
    )

    assert collect_by_offset(output_df, "msg_value") == [
        (
            model.framed_record("text", schema_id, SCHEMAS[schema_id])
            if schema_id
            else b"text"
        )
        for schema_id in (None, 7, 7, 70_000, 70_000, 70_000, 7, None)
    ]


def test_retry_reprocesses_only_messages_with_missing_or_unusable_schema(
    spark, tmp_path
):
    topics = ["fine", "bad", "new", "never"]
    inputs = table(
        spark, [m for topic in topics for m in messages([b"\xff", None], topic=topic)]
    )
    old_versions = [
        version(1, 7, subject="fine-value"),
        version(1, 8, UNUSABLE_FIELDS, "bad-value"),
    ]
    new_versions = [
        version(2, 70_000, subject="fine-value"),
        version(2, 7, subject="bad-value"),
    ]
    updated_catalog_df = catalog(
        spark, [*old_versions, *new_versions, version(1, 7, subject="new-value")]
    )
    first_pass_df = backfill.backfill_framed(
        inputs, catalog(spark, old_versions), f"{tmp_path}/first"
    )

    retried_df = backfill.retry_framed(
        first_pass_df, updated_catalog_df, f"{tmp_path}/second"
    )

    expected_record = model.framed_record(model.decode(b"\xff"), 7)
    assert collect_row_counts(retried_df, "topic", "status", "msg_value") == Counter(
        [
            ("fine", "published", model.framed_record(None, 70_000, SCHEMAS[70_000])),
            *((topic, "published", expected_record) for topic in ("bad", "new")),
            *((topic, "null_refused", None) for topic in ("bad", "new")),
            *(("never", "no_subject", value) for value in (b"\xff", None)),
        ]
    )


def test_land_records_writes_name_job_and_valid_columns_in_order(spark, tmp_path):
    backfill.land_records(table(spark, messages([b"", None])), str(tmp_path), "nightly")

    output_df = VersionedTable(spark, str(tmp_path)).read()
    assert output_df.columns[-3:] == ["Name", "Job", "valid"]
    assert collect_by_offset(output_df, "Name", "Job", "valid") == [
        ("", "nightly", True),
        (None, "nightly", False),
    ]


def test_any_text_column_can_be_published(spark, tmp_path):
    input_df = table(
        spark, list(enumerate(EDGE_CASE_TEXTS)), "id bigint, `the.``body``` string"
    )
    output_df = backfill.publish_column(
        input_df, "the.`body`", AvroFormat(), str(tmp_path)
    )

    assert list_partition_dirs(spark, tmp_path) == {
        "status=published",
        "status=null_refused",
    }
    expected = enumerate(map(model.avro_record, EDGE_CASE_TEXTS))
    assert collect_row_counts(output_df, "id", "msg_value") == Counter(expected)


def test_consumer_deduplicates_by_offset_and_preserves_malformed_payloads(
    spark, tmp_path
):
    inputs = messages(
        [model.avro_record("a", "j"), model.avro_record("a", "j"), b"junk", None]
    )

    output_df = consume.consume_avro(table(spark, inputs * 2), str(tmp_path))

    assert list_partition_dirs(spark, tmp_path) == {"status=ok", "status=damaged"}
    assert collect_by_offset(output_df, "name", "job", "msg_value") == [
        ("a", "j", None),
        ("a", "j", None),
        (None, None, b"junk"),
        (None, None, None),
    ]
