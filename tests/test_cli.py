"""Tests for the command-line entry points."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import model
from tests.samples import write_parquet_atomically, collect_by_offset, messages, table
from topicferry import cli, compact
from topicferry.plans import cli as plans_cli
from topicferry.sinks.tables import Batch, VersionedTable
from topicferry.sinks.topics import FolderSink, KafkaSink
from topicferry.sources.topics import FolderSource, KafkaSource, TableSource
from topicferry.streaming import publishers


def test_relay_runs_from_cli_and_prints_all_messages_untruncated(spark, tmp_path):
    texts = [f"message {number} " + "x" * 200 for number in range(50)]
    values = [text.encode() for text in texts]
    write_parquet_atomically(
        tmp_path / "inbox", messages([*values, None], topic="transactions")
    )
    command = [sys.executable, "-m", "topicferry", "modify", "--until-caught-up"]
    command += [f"--input-table={tmp_path}/inbox", f"--output-dir={tmp_path}/topics"]
    command += [f"--progress-dir={tmp_path}/progress", "--print-to-console"]

    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )

    assert result.returncode == 0, result.stderr
    assert all(
        f"{text}\n" in result.stdout + result.stderr for text in [*texts, "null"]
    )
    relayed = collect_by_offset(
        FolderSink(f"{tmp_path}/topics").read(spark, "fraud"), "msg_value"
    )
    assert relayed == [b"modified value:" + value for value in [*values, b"null"]]


def test_reruns_resume_streams_and_overwrite_batch_output(spark, tmp_path):
    for offset, value in enumerate([b"a", b"b"]):
        write_parquet_atomically(
            tmp_path / "tables/topic_messages.parquet", messages([value], offset)
        )
        for name in ("publish_avro", "backfill_avro", "partition_positions"):
            plans_cli.main(
                [name, f"--data-dir={tmp_path}/tables", f"--work-dir={tmp_path}"]
            )

    streamed_df = FolderSink(f"{tmp_path}/publish_avro/topics").read(
        spark, "stream-out"
    )
    backfilled_df = VersionedTable(spark, f"{tmp_path}/backfill_avro").read()
    report_df = VersionedTable(spark, f"{tmp_path}/partition_positions").read()
    records = list(map(model.avro_record, "ab"))
    assert collect_by_offset(streamed_df, "batch", "msg_value") == list(
        enumerate(records)
    )
    assert collect_by_offset(backfilled_df, "msg_value") == records
    assert report_df.collect() == [("stream-in", 0, 0, 2, 2, 0)]


@pytest.mark.parametrize(
    ("options", "source"),
    [
        (
            ["--max-batch-messages=7", "--source-option=kafka.security.protocol=SSL"],
            KafkaSource("broker:9092", 7, {"kafka.security.protocol": "SSL"}),
        ),
        (["--input-table=table", "--max-batch-bytes=9"], TableSource("table", 9)),
        (["--input-dir=topics", "--max-batches=2"], FolderSource("topics", 2)),
    ],
)
def test_passes_connector_options_and_batch_sizes_to_job(monkeypatch, options, source):
    monkeypatch.setattr(publishers, "_start", mock_start := Mock())
    cli.launch(None, ["json", "--sink-option", "kafka.client.id=a=b", *options])
    _, _, actual_source, _, actual_sink, _ = mock_start.call_args.args
    assert actual_source == source
    assert actual_sink == KafkaSink("broker:9092", {"kafka.client.id": "a=b"})


def test_compaction_prints_superseded_paths_without_deleting_them(
    spark, tmp_path, capsys
):
    FolderSink(str(tmp_path)).send(table(spark, messages([b"a"])), "t", Batch("r", 0))
    compact.main([str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path}/topic=t/run=r/batch=0\n"
    assert (tmp_path / "topic=t/run=r/batch=0").exists()
