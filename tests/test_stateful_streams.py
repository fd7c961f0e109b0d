"""Tests for stateful streaming jobs, restarting the query for each input batch."""

import random
from collections import Counter
from datetime import timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import model
from tests.samples import (
    EDGE_CASE_VALUES,
    SAMPLE_TIMESTAMP,
    Message,
    write_parquet_atomically,
    messages,
    collect_row_counts,
    table,
    version,
)
from topicferry.sinks.log import MessageLog
from topicferry.sinks.tables import Batch, BatchLog
from topicferry.sources.schemas import CatalogTable
from topicferry.sources.tables import CATALOG_SCHEMA
from topicferry.sources.topics import DeliverySource, FolderSource, TableSource
from topicferry.streaming import archive, ordered, replays, splitter, views
from topicferry.streaming.runner import await_all


def generate_random_messages(count):
    """Generate skewed, offset-ordered messages with offset gaps and tied or late timestamps."""
    rng = random.Random(10)
    return [
        Message(
            topic=rng.choice(["transactions", "transactions", "other"]),
            partition_no=rng.choice([0, 0, 0, 1, 2]),
            msg_offset=2**33 + index * 3000,
            msg_time=SAMPLE_TIMESTAMP
            + timedelta(minutes=rng.choice([-2000, -31, -30, 0, 29, 30])),
            msg_value=rng.choice([*EDGE_CASE_VALUES, None, None]),
            msg_key=rng.choice(
                [None, b"", b"hot", b"hot", b"\xff%d" % rng.randrange(30)]
            ),
        )
        for index in range(count)
    ]


MESSAGES = generate_random_messages(400)
MICRO_BATCHES = [MESSAGES[:150], MESSAGES[150:152], [], MESSAGES[152:]]
RELAY_INPUT_MESSAGES = [
    message for message in MESSAGES if message.topic == "transactions"
]


def expected_relay_value(message):
    return model.prefixed(model.decode(message.msg_value))


def run(spark, start_job, folder, progress="progress", source=TableSource, **kwargs):
    query = start_job(
        spark,
        source(f"{folder}/inbox"),
        f"{folder}/out",
        progress_dir=f"{folder}/{progress}",
        until_caught_up=True,
        **kwargs,
    )
    await_all(query)
    return query


def run_batches_with_replay(spark, start_job, folder, batches, **kwargs):
    """Run the job on each batch, then replay the last one to simulate a crash before its commit."""
    for batch in batches:
        write_parquet_atomically(folder / "inbox", batch)
        run(spark, start_job, folder, **kwargs)
    for commit_file in (folder / "progress/commits").glob(f"*{len(batches) - 1}*"):
        commit_file.unlink()
    run(spark, start_job, folder, **kwargs)
    return f"{folder}/out"


def assert_logs_are_exact(spark, tmp_path):
    log_df = ordered.read_ordered_log(spark, f"{tmp_path}/out")
    assert collect_row_counts(
        log_df, "partition_no", "out_position", "msg_offset", "msg_value"
    ) == Counter(
        (partition, position, message.msg_offset, expected_relay_value(message))
        for partition in range(3)
        for position, message in enumerate(
            m for m in RELAY_INPUT_MESSAGES if m.partition_no == partition
        )
    )
    for file in (tmp_path / "out/messages").rglob("*.parquet"):
        positions = pq.ParquetFile(file).read()["out_position"].to_pylist()
        assert positions == sorted(positions)


def test_ordered_log_positions_are_contiguous_across_restarts(
    spark, tmp_path, many_tasks
):
    descending_batches = [batch[::-1] for batch in MICRO_BATCHES]
    run_batches_with_replay(
        spark,
        ordered.start_ordered_relay,
        tmp_path,
        descending_batches,
        source=DeliverySource,
    )
    assert_logs_are_exact(spark, tmp_path)


def test_unordered_files_are_relayed_in_small_batches_across_a_crash(
    spark, tmp_path, monkeypatch
):
    for file_index in range(4):
        write_parquet_atomically(tmp_path / "inbox", MESSAGES[file_index::4][::-1])
    original_append = BatchLog.append

    def fail_on_third_batch(log, df, batch, **options):
        if batch.number == 2:
            raise OSError("made-up outage")
        return original_append(log, df, batch, **options)

    def run_relay(limit):
        start_job = ordered.start_ordered_relay
        run(spark, start_job, tmp_path, source=DeliverySource, max_batch_messages=limit)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(BatchLog, "append", fail_on_third_batch)
        run_relay(70)
    by_partition = ordered.read_ordered_log(spark, f"{tmp_path}/out").groupBy(
        "partition_no"
    )
    assert {
        row[1]
        for row in by_partition.agg(F.count("*") - F.max("out_position")).collect()
    } == {1}
    run_relay(1000)

    assert_logs_are_exact(spark, tmp_path)
    batch_sizes = collect_row_counts(
        ordered.read_ordered_log(spark, f"{tmp_path}/out"), "batch"
    )
    assert len(batch_sizes) == 4 and max(batch_sizes.values()) < 90


@pytest.mark.parametrize("source", [TableSource, FolderSource])
def test_ordered_relay_rejects_unordered_source_before_writing(spark, tmp_path, source):
    with pytest.raises(ValueError, match="offset order"):
        run(spark, ordered.start_ordered_relay, tmp_path, source=source)
    assert list(tmp_path.iterdir()) == []


def test_ordered_relay_fails_on_out_of_order_offset(spark, tmp_path):
    batches = [messages([b"x"], offset, topic="transactions") for offset in (5, 4)]
    with pytest.raises(StreamingQueryException, match="offset 4 out of order"):
        run_batches_with_replay(
            spark, ordered.start_ordered_relay, tmp_path, batches, source=DeliverySource
        )
    assert ordered.read_ordered_log(spark, f"{tmp_path}/out").count() == 1


def test_replay_filter_deduplicates_messages(spark, tmp_path):
    output_dir = run_batches_with_replay(
        spark, replays.start_replay_filter, tmp_path, MICRO_BATCHES
    )

    distinct = {
        (message.topic, message.msg_time, message.msg_value) for message in MESSAGES
    }
    assert collect_row_counts(
        replays.read_unique_messages(spark, output_dir)
    ) == Counter(distinct)


def test_replay_filter_preserves_batch_without_duplicates(spark, tmp_path):
    batches = [messages([b"a"]), messages([b"b"], 1)]
    output_dir = run_batches_with_replay(
        spark, replays.start_replay_filter, tmp_path, batches
    )
    unique_df = replays.read_unique_messages(spark, output_dir)
    assert collect_row_counts(unique_df, "msg_value") == {(b"a",): 1, (b"b",): 1}


def test_replay_filter_handles_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7).cast("bigint"))
    later_day_batch = messages([b"a"], msg_time=SAMPLE_TIMESTAMP + timedelta(days=3))
    batches = [
        messages([b"a", None]),
        later_day_batch,
        messages([b"a", b"b", b"", None]),
    ]

    output_dir = run_batches_with_replay(
        spark, replays.start_replay_filter, tmp_path, batches
    )

    unique_df = replays.read_unique_messages(spark, output_dir)
    assert collect_row_counts(unique_df, "msg_value") == {
        (b"a",): 2,
        (b"b",): 1,
        (b"",): 1,
        (None,): 1,
    }


def test_replay_filter_ignores_uncommitted_files(spark, tmp_path):
    uncommitted_dir = (
        tmp_path / "out/_temporary/0/task_1_0001_m_000000/msg_day=2025-03-09"
    )
    write_parquet_atomically(uncommitted_dir, [Message()])
    output_dir = run_batches_with_replay(
        spark, replays.start_replay_filter, tmp_path, [[Message()]]
    )
    assert replays.read_unique_messages(spark, output_dir).count() == 1


def test_replay_filter_avoids_output_scan_and_skew_from_duplicates(spark, tmp_path):
    run_batches_with_replay(
        spark, replays.start_replay_filter, tmp_path, [messages([b"hot", b"other"])]
    )
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "out").rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"made unreadable for the test")

    write_parquet_atomically(tmp_path / "inbox", messages([b"hot"] * 30_000 + [b"new"]))
    query = run(spark, replays.start_replay_filter, tmp_path)

    for file, content in original_contents.items():
        file.write_bytes(content)
    unique_df = replays.read_unique_messages(spark, f"{tmp_path}/out")
    assert collect_row_counts(unique_df, "msg_value") == {
        (b"hot",): 1,
        (b"other",): 1,
        (b"new",): 1,
    }
    final_operator = query.recentProgress[0].stateOperators[0]
    assert final_operator.customMetrics["numDroppedDuplicateRows"] <= 4096
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_replay_filter_excludes_partial_batches_and_duplicates_after_checkpoint_loss(
    spark, tmp_path
):
    write_parquet_atomically(tmp_path / "inbox", [Message()])
    for checkpoint_name in ("first", "second"):
        query = run(spark, replays.start_replay_filter, tmp_path, checkpoint_name)
        write_parquet_atomically(
            tmp_path / f"out/run={query.id}/batch=1/revision=1",
            messages([b"broken off"]),
        )
        assert replays.read_unique_messages(spark, f"{tmp_path}/out").count() == 1


def test_archive_keeps_first_message_per_position_with_all_fields(spark, tmp_path):
    headers = [{"key": "h", "value": b""}, {"key": "h", "value": None}, None]
    imported = [
        m._replace(msg_value=b"archived first", headers=headers) for m in MESSAGES[:40]
    ]
    contiguous = messages([b"x"] * 200, -70, topic="Other", time_type=1)
    for _ in range(2):
        archive.import_messages(
            table(spark, imported * 2), f"{tmp_path}/out", "earlier"
        )

    run_batches_with_replay(
        spark,
        archive.start_archiver,
        tmp_path,
        [contiguous[::3] + MICRO_BATCHES[3], MESSAGES + contiguous * 2],
    )
    run(spark, archive.start_archiver, tmp_path, progress="fresh")

    archived_rows = archive.read_archive(spark, f"{tmp_path}/out").collect()
    actual = sorted(Message(**row.asDict(recursive=True)) for row in archived_rows)
    assert actual == sorted(imported + MESSAGES[40:] + contiguous)


def test_archive_deduplicates_positions_without_separate_state(spark, tmp_path):
    existing = [
        *messages([b"first"] * 3, 10),
        Message(topic=None),
        Message(msg_offset=None),
    ]
    log = archive.get_archive_log(spark, str(tmp_path))
    log.append(table(spark, existing), Batch("restored", 0))
    new = [Message(msg_offset=9), Message(partition_no=1, msg_offset=11)]
    duplicates = [message._replace(msg_value=b"again") for message in existing]

    archive.import_messages(table(spark, duplicates + new), str(tmp_path), "later")

    columns = ("topic", "partition_no", "msg_offset", "msg_value")
    assert collect_row_counts(log.read(), *columns) == collect_row_counts(
        table(spark, existing + new), *columns
    )
    assert [folder.name for folder in tmp_path.iterdir()] == ["all-topics"]


def test_archive_recovers_interrupted_batch_for_downstream_jobs(
    spark, tmp_path, monkeypatch
):
    write_parquet_atomically(tmp_path / "inbox", MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(
            MessageLog, "announce", Mock(side_effect=OSError("made-up outage"))
        )
        run(spark, archive.start_archiver, tmp_path)
    run(spark, archive.start_archiver, tmp_path, progress="fresh")
    archive.get_archive_log(spark, f"{tmp_path}/out").compact()

    source = FolderSource(f"{tmp_path}/out")
    run(spark, views.start_hourly_volume, tmp_path / "next", source=lambda _: source)

    hourly_rows = views.read_hourly_volume(spark, f"{tmp_path}/next/out").collect()
    assert sum(row.messages for row in hourly_rows) == len(RELAY_INPUT_MESSAGES)


def test_splitter_resumes_and_loads_newly_registered_schemas(spark, tmp_path):
    catalog = CatalogTable(f"{tmp_path}/catalog")
    framed = model.framed_record("f", 300, {"Job": "string", "Name": "string"})
    dump = messages([framed, model.avro_record(""), framed, None], topic="stream-out")
    batches = [dump[:2], dump[2:]]

    def start_splitter(spark, source, output_dir, **kwargs):
        return splitter.start_format_splitter(
            spark, source, catalog, output_dir, **kwargs
        )

    for schema_version, batch in zip(
        [version(1, 7), version(2, 300)], batches, strict=True
    ):
        write_parquet_atomically(catalog.location, [schema_version], CATALOG_SCHEMA)
        write_parquet_atomically(tmp_path / "inbox", batch)
        run(spark, start_splitter, tmp_path)

    records_df = splitter.read_split_records(spark, f"{tmp_path}/out")
    assert sorted(
        records_df.select("msg_offset", "job_kind", "name", "msg_value").collect()
    ) == [
        (0, "other", None, framed),
        (1, "avro", "", None),
        (2, "framed", "f", None),
        (3, "other", None, None),
    ]


@pytest.mark.parametrize(
    "portions", [MICRO_BATCHES, MICRO_BATCHES[::-1]], ids=["forward", "backward"]
)
def test_latest_values_are_independent_of_arrival_order(spark, tmp_path, portions):
    table_dir = run_batches_with_replay(
        spark, views.start_latest_values, tmp_path, portions
    )

    sorted_messages = sorted(
        MESSAGES, key=lambda m: (m.msg_time, m.partition_no, m.msg_offset)
    )
    latest = {(m.topic, m.msg_key): m for m in sorted_messages if m.msg_key is not None}
    expected = [
        (*key, m.msg_time, m.msg_value)
        for key, m in latest.items()
        if m.msg_value is not None
    ]
    actual_df = views.read_latest_values(spark, table_dir)
    assert 0 < len(expected) < len(latest)
    assert collect_row_counts(
        actual_df, "topic", "msg_key", "msg_time", "msg_value"
    ) == Counter(expected)


def test_hourly_volume_counts_every_message_once(spark, tmp_path):
    table_dir = run_batches_with_replay(
        spark, views.start_hourly_volume, tmp_path, MICRO_BATCHES
    )

    metrics_by_hour = {}
    for message in RELAY_INPUT_MESSAGES:
        metrics = (1, len(message.msg_value or b""), len(expected_relay_value(message)))
        metrics_by_hour.setdefault(message.msg_time.replace(minute=0), []).append(
            metrics
        )
    expected = Counter(
        (hour, *map(sum, zip(*metrics))) for hour, metrics in metrics_by_hour.items()
    )
    assert collect_row_counts(views.read_hourly_volume(spark, table_dir)) == expected

    run(spark, views.start_hourly_volume, tmp_path, progress="fresh")
    assert collect_row_counts(views.read_hourly_volume(spark, table_dir)) == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
