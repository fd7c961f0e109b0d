"""Tests for folder topics covering incomplete writes, compaction, cleanup and long batch histories."""

import os
import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import model
from tests.samples import (
    write_parquet_atomically,
    collect_by_offset,
    messages,
    collect_row_counts,
    table,
)
from topicferry import paths
from topicferry.batch.produce import produce_lines
from topicferry.sinks.tables import Batch
from topicferry.sinks.topics import FolderSink
from topicferry.sources.tables import TABLE_SCHEMAS
from topicferry.sources.topics import FolderSource
from topicferry.streaming import publishers, replays, views
from topicferry.streaming.runner import await_all, start_subscriber

TOPIC = "transactions"


class TopicFixture:
    """Helpers to write and read a topic where batch N holds a single message with offset N."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.sink = FolderSink(f"{folder}/topics")
        self.source = FolderSource(f"{folder}/topics")
        self.log = self.sink.log(spark, TOPIC)

    def write_unfinished(self, batch_id, run="w"):
        revision_dir = Path(self.log.location, f"run={run}/batch={batch_id}/revision=1")
        write_parquet_atomically(
            revision_dir, messages([b"%d" % batch_id], batch_id, topic=TOPIC)
        )
        return revision_dir

    def add(self, batch_ids, run="w"):
        """Write and commit batches as ``send`` would, without running a Spark job per batch."""
        for batch_id in batch_ids:
            (self.write_unfinished(batch_id, run) / "_SUCCESS").touch()
            self.log.announce(Batch(run, batch_id))

    def send(self, batch_id):
        batch_df = table(self.spark, messages([b"%d" % batch_id], batch_id))
        self.sink.send(batch_df, TOPIC, Batch("w", batch_id))

    def run(self, start_job, name, *args, **kwargs):
        stream_options = {
            "progress_dir": f"{self.folder}/progress/{name}",
            "until_caught_up": True,
        }
        await_all(start_job(self.spark, *args, **kwargs, **stream_options))

    def receive(self, reader_name, max_batches=1000):
        """Run the named reader and return the offsets it receives in each micro-batch."""
        batch_offsets = []
        source = FolderSource(self.source.location, max_batches)

        def start_reader(spark, **stream_options):
            def collect_offsets(batch_df, _):
                batch_offsets.append(
                    sorted(row.msg_offset for row in batch_df.collect())
                )

            return start_subscriber(
                spark,
                source,
                TOPIC,
                collect_offsets,
                name=reader_name,
                **stream_options,
            )

        self.run(start_reader, reader_name)
        return batch_offsets

    def compact_and_clean(self):
        for location in self.sink.compact(self.spark):
            (shutil.rmtree if os.path.isdir(location) else os.remove)(location)

    def offsets(self):
        return [row.msg_offset for row in self.log.read().collect()]


@pytest.fixture
def topics(spark, tmp_path):
    return TopicFixture(spark, tmp_path / "with a blank")


def test_jobs_ignore_incomplete_writes(topics):
    topics.write_unfinished(0)
    topics.send(0)
    topics.write_unfinished(1)
    output_sink = FolderSink(f"{topics.folder}/published")
    hourly_dir = f"{topics.folder}/hours"

    kwargs = {"source": topics.source, "sink": output_sink, "input_topic": TOPIC}
    topics.run(publishers.start_avro_publisher, "avro", **kwargs)
    topics.run(views.start_hourly_volume, "volume", topics.source, hourly_dir)

    records = collect_by_offset(
        output_sink.read(topics.spark, "stream-out"), "msg_value"
    )
    assert records == [model.avro_record("0")]
    assert views.read_hourly_volume(topics.spark, hourly_dir).first().messages == 1


def test_many_batches_are_delivered_exactly_once_across_compaction_and_cleanup(topics):
    topics.add(range(100))
    initial_batches = topics.receive("resumed", max_batches=60)
    for first_batch_id in (100, 200):
        topics.add(
            range(first_batch_id, first_batch_id + 100),
            run="w" if first_batch_id == 100 else "other",
        )
        topics.compact_and_clean()
    files = [
        file for file in Path(topics.log.location).rglob("[!._]*") if file.is_file()
    ]
    topics.send(199)
    topics.add(range(300, 310), run="other")

    assert list(map(len, initial_batches)) == [60, 40]
    assert Counter(file.suffix for file in files) == {".parquet": 1, ".json": 2}
    assert sum(initial_batches + topics.receive("resumed"), []) == list(range(310))
    assert topics.receive("fresh") == [list(range(310))]
    assert topics.receive("resumed") == []


def test_checkpoint_tracks_commit_files_instead_of_data_files(topics):
    topics.add(range(3))
    topics.receive("reader")
    source_log = Path(topics.folder, "progress/reader/sources/0/0").read_text()
    assert source_log.count("/_commits/") == 3 and "parquet" not in source_log


def test_batches_arrive_in_order_regardless_of_commit_file_mtime(topics):
    topics.add(range(3))
    for batch_id, mtime_delta in enumerate([3, 1, 2]):
        os.utime(
            f"{topics.log.location}/_commits/w-{batch_id}.json",
            (10**9 + mtime_delta,) * 2,
        )
    assert topics.receive("reader", max_batches=1) == [[0, 1], [2], []]


def test_interrupted_or_repeated_compaction_preserves_messages(topics, monkeypatch):
    topics.add(range(12))
    topics.write_unfinished(12)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(paths, "create_json", Mock(side_effect=OSError("made-up outage")))
        topics.log.compact()
    assert sorted(topics.offsets()) == list(range(12)) and topics.log.superseded() == []

    for _ in range(2):
        topics.compact_and_clean()
        assert topics.offsets() == list(range(12))
    topics.send(12)
    assert sorted(topics.offsets()) == list(range(13))


def test_compaction_respects_target_file_size_and_skips_full_files(topics):
    topics.add(range(8))
    topics.log.compact(
        file_bytes=paths.get_size_bytes(topics.spark, f"{topics.log.location}/run=w")
        // 3
    )
    initial_files = set(topics.log.read().inputFiles())
    topics.add(range(8, 10))
    topics.log.compact(file_bytes=8000)

    assert len(initial_files) == 4 and initial_files < set(
        topics.log.read().inputFiles()
    )
    assert sorted(topics.offsets()) == list(range(10))
    assert initial_files.isdisjoint(topics.log.read_batch(Batch("w", 9)).inputFiles())


def test_replay_filter_deduplicates_folder_topic_across_compaction(topics):
    output_dir = f"{topics.folder}/unique"
    topics.add(range(2))
    topics.write_unfinished(9)
    topics.run(replays.start_replay_filter, "filter", topics.source, output_dir)
    topics.add(range(4), run="resubmitted")
    topics.compact_and_clean()
    topics.add([4], run="resubmitted")
    topics.run(replays.start_replay_filter, "filter", topics.source, output_dir)

    unique_df = replays.read_unique_messages(topics.spark, output_dir)
    assert collect_row_counts(unique_df, "msg_value") == {
        (b"%d" % batch_id,): 1 for batch_id in range(5)
    }


def test_produced_lines_continue_partition_offsets_and_reach_subscribers(
    topics, many_tasks
):
    texts = ["a\n\n b\r\na", None, "", "\n", "é\u2028x\n", *["one\ntwo"] * 30]
    docs_df = table(topics.spark, list(enumerate(texts)), TABLE_SCHEMAS["documents"])
    headers = [("h", b"1"), ("none", None), ("h", b"")]

    first_rows = produce_lines(
        docs_df, topics.sink, partitions=3, headers=headers
    ).collect()
    topics.compact_and_clean()
    second_rows = produce_lines(docs_df, topics.sink, partitions=3).collect()

    lines = sorted((m.doc_id, m.line_no, m.msg_value.decode()) for m in first_rows)
    assert lines[:4] == [(0, 1, "a"), (0, 3, " b\r"), (0, 4, "a"), (4, 1, "é\u2028x")]
    assert all(m.headers == headers and m.msg_key is None for m in first_rows)
    assert len({(m.doc_id, m.partition_no) for m in first_rows}) == 32
    for partition in range(3):
        partition_rows = sorted(
            (m for m in first_rows + second_rows if m.partition_no == partition),
            key=lambda m: m[2],
        )
        assert (
            [m.msg_offset for m in partition_rows]
            == list(range(len(partition_rows)))
            != []
        )
        assert all(
            a.line_no < b.line_no or b.line_no == 1
            for a, b in zip(partition_rows, partition_rows[1:])
        )
    assert sum(map(len, topics.receive("reader"))) == 2 * len(first_rows) == 128
