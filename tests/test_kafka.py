"""Tests for the Kafka source and sink, using a fake data source with the Kafka connector's schema."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests import model
from topicferry.sinks.topics import FolderSink, KafkaSink
from topicferry.sources.topics import KafkaSource
from topicferry.streaming import publishers
from topicferry.streaming.runner import await_all


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake connector that emits its reader options as one message and logs all writes."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"sent": 1}), {"sent": 1}

        def readBetweenOffsets(self, start, end):
            timestamp = datetime(2025, 11, 2, 4, 0, 0, 123000, timezone.utc)
            record = (
                b"key",
                json.dumps(self.options).encode(),
                "topic",
                3,
                2**40,
                timestamp,
                0,
            )
            return iter([record] * (end["sent"] - start["sent"]))

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            with open(self.options["log"], "a") as log_file:
                for row in rows:
                    entry = {
                        name: value.decode() for name, value in row.asDict().items()
                    }
                    print(
                        json.dumps({"row": entry, "options": self.options}),
                        file=log_file,
                    )
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def simpleStreamReader(self, schema):
            return Reader(dict(self.options))

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    spark.dataSource.register(StandIn)
    return StandIn.name()


def publish(spark, base_dir, source, sink):
    query = publishers.start_json_publisher(
        spark,
        source=source,
        sink=sink,
        progress_dir=f"{base_dir}/progress",
        until_caught_up=True,
    )
    await_all(query)


def test_source_subscribes_from_earliest_offsets(spark, tmp_path, connector):
    source = KafkaSource(
        "host:9092", 500, {"kafka.security.protocol": "SSL"}, connector
    )
    sink = FolderSink(f"{tmp_path}/topics")

    publish(spark, tmp_path, source, sink)

    (message,) = sink.read(spark, "stream-out").collect()
    assert (message.partition_no, message.msg_offset) == (3, 2**40)
    assert message.msg_time == datetime(2025, 11, 2, 4, 0, 0, 123000)
    assert json.loads(model.parse_json_record(message.msg_value)[0]) == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "stream-in",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "500",
        "kafka.security.protocol": "SSL",
    }


def test_sink_sends_only_values_with_acks_all(spark, tmp_path, connector):
    log_path = tmp_path / "sent.json"
    sink = KafkaSink("host:9092", {"log": str(log_path)}, connector)

    publish(spark, tmp_path, KafkaSource("host:9092", connector=connector), sink)

    sent = json.loads(log_path.read_text())
    assert list(sent["row"]) == ["value"]
    assert json.loads(sent["row"]["value"])["Job"] == "PublishJsonJob"
    assert sent["options"] == {
        "kafka.bootstrap.servers": "host:9092",
        "topic": "stream-out",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "log": str(log_path),
    }
