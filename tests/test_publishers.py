"""Streaming tests for the relay and publishers, using file-based sources and sinks."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests import model
from tests.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_VALUES,
    SCHEMAS,
    SAMPLE_TIMESTAMP,
    UNUSABLE_FIELDS,
    write_parquet_atomically,
    collect_by_offset,
    messages,
    collect_row_counts,
    version,
)
from topicferry import cli, paths, settings
from topicferry.operators.catalog import SchemaRefused
from topicferry.sinks.tables import BatchLog
from topicferry.sinks.topics import FolderSink
from topicferry.sources.schemas import CatalogTable
from topicferry.sources.tables import CATALOG_SCHEMA
from topicferry.sources.topics import FolderSource, TableSource, stream_files
from topicferry.streaming import publishers
from topicferry.streaming.columns import start_column_publisher
from topicferry.streaming.runner import await_all, create_isolated_session


class PublisherFixture:
    """Test harness with an input table, a schema catalog and output topics in one directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.inbox = TableSource(f"{folder}/inbox")
        self.catalog = CatalogTable(f"{folder}/catalog")
        self.topics = FolderSink(f"{folder}/topics")
        self.print_dir = f"{folder}/printed"
        self.set_aside_dir = f"{folder}/set-aside"

    def deliver(self, values, first_offset=0, **common_fields):
        write_parquet_atomically(
            self.inbox.location, messages(values, first_offset, **common_fields)
        )

    def register(self, *versions):
        write_parquet_atomically(self.catalog.location, versions, CATALOG_SCHEMA)

    def start(self, start_job, **kwargs):
        defaults = {
            "source": self.inbox,
            "sink": self.topics,
            "progress_dir": f"{self.folder}/progress/{start_job.__name__}",
            "until_caught_up": True,
        }
        return start_job(self.spark, **(defaults | kwargs))

    def run(self, start_job, **kwargs):
        await_all(self.start(start_job, **kwargs))

    def options(self):
        return [
            f"--input-table={self.inbox.location}",
            f"--catalog={self.catalog.location}",
            f"--output-dir={self.topics.location}",
            f"--print-dir={self.print_dir}",
            f"--progress-dir={self.folder}/progress",
        ]

    def values(self, topic="stream-out"):
        return collect_by_offset(self.topics.read(self.spark, topic), "msg_value")

    def printed(self):
        log = BatchLog(self.spark, self.print_dir)
        return collect_by_offset(log.read(publishers.PRINTED_SCHEMA), "text")

    def set_aside(self):
        dead_letter_df = BatchLog(self.spark, self.set_aside_dir).read(
            publishers.SET_ASIDE_SCHEMA
        )
        return sorted(dead_letter_df.select("msg_offset", "job_kind").collect())


class TopicOutageSink:
    """Sink wrapper that raises for one topic and delegates writes for all others."""

    def __init__(self, sink, unreachable_topic):
        self.sink = sink
        self.location = sink.location
        self.unreachable_topic = unreachable_topic

    def send(self, df, topic, batch):
        if topic == self.unreachable_topic:
            raise ConnectionError("made-up outage")
        self.sink.send(df, topic, batch)


class LostAckSink:
    """Sink wrapper that writes each batch and then raises, simulating a lost acknowledgement."""

    def __init__(self, sink):
        self.sink, self.location = sink, sink.location

    def send(self, df, topic, batch):
        self.sink.send(df, topic, batch)
        raise ConnectionError("made-up outage")


@pytest.fixture
def site(spark, tmp_path):
    yield PublisherFixture(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()


def wait_until_processed(query):
    """Wait twice, since the first wait can return based on a source poll that predates the call."""
    query.processAllAvailable()
    query.processAllAvailable()


def test_relay_prefixes_and_prints_only_subscribed_topic(site):
    headers = [{"key": "h", "value": b"1"}, {"key": "h", "value": None}]
    site.deliver(
        EDGE_CASE_VALUES, topic="transactions", msg_key=b"key", headers=headers
    )
    site.deliver([b"elsewhere"], topic="Transactions")

    site.run(publishers.start_prefix_relay, print_dir=site.print_dir)

    assert site.values("fraud") == list(map(model.prefixed, EDGE_CASE_TEXTS))
    assert site.printed() == EDGE_CASE_TEXTS
    output_df = site.spark.read.parquet(site.topics.location, recursiveFileLookup=True)
    assert output_df.columns == [
        "topic",
        "partition_no",
        "msg_offset",
        "msg_time",
        "msg_value",
    ]
    assert [row.msg_offset for row in output_df.collect()] == list(
        range(len(EDGE_CASE_VALUES))
    )


def test_stream_prunes_keys_and_headers_and_does_not_shuffle(site):
    site.deliver([b"a"])
    query = site.start(publishers.start_json_publisher)
    await_all(query)

    plan = query._jsq.explainInternal(False)
    assert "EqualTo(topic,stream-in)" in plan
    assert not any(word in plan for word in ("msg_key", "headers", "Exchange"))


def test_relay_recovers_without_data_loss_after_failure_between_outputs(site):
    def run_relay(**kwargs):
        site.run(publishers.start_prefix_relay, print_dir=site.print_dir, **kwargs)

    site.deliver([b"a"], topic="transactions")
    run_relay()
    site.deliver([b"b"], 1, topic="transactions")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_relay(sink=TopicOutageSink(site.topics, "fraud"))
    assert (site.printed(), len(site.values("fraud"))) == (["a", "b"], 1)

    site.deliver([b"c"], 2, topic="transactions")
    run_relay()
    files = set(site.folder.rglob("*.parquet"))
    run_relay()

    assert site.printed() == ["a", "b", "c"]
    assert site.values("fraud") == list(map(model.prefixed, "abc"))
    assert set(site.folder.rglob("*.parquet")) == files


def test_job_with_new_checkpoint_replays_into_same_output(site):
    site.deliver([b"a"])
    site.run(publishers.start_json_publisher)
    site.deliver([b"b"], 1)
    site.run(publishers.start_json_publisher, progress_dir=f"{site.folder}/fresh")
    assert site.values() == list(map(model.json_record, "aab"))


def test_default_checkpoint_is_per_job_and_persists_across_runs(site, monkeypatch):
    monkeypatch.setattr(paths, "shared_dir", lambda _: f"{site.folder}/shared")
    site.deliver([b"a"])
    for job_name in ("one", "two", "one"):
        site.run(publishers.start_json_publisher, job_name=job_name, progress_dir=None)
    assert sorted(site.values()) == [
        model.json_record("a", "one"),
        model.json_record("a", "two"),
    ]


def test_renamed_relay_resumes_and_logs_alongside_its_checkpoint(site, monkeypatch):
    monkeypatch.setattr(paths, "shared_dir", lambda _: f"{site.folder}/shared")
    site.deliver(EDGE_CASE_VALUES, topic="transactions")
    for job_name in ("one", "two"):
        site.run(publishers.start_prefix_relay, job_name=job_name, progress_dir=None)

    (site.print_dir,) = map(
        str, site.folder.glob("shared/topicferry-progress/*/printed")
    )
    assert site.values("fraud") == list(map(model.prefixed, EDGE_CASE_TEXTS))
    assert site.printed() == EDGE_CASE_TEXTS


def test_framed_jobs_with_different_subjects_use_separate_checkpoints(
    site, monkeypatch
):
    monkeypatch.setattr(paths, "shared_dir", lambda _: f"{site.folder}/shared")
    site.register(version(1, 7, subject="one"), version(1, 300, subject="two"))
    site.deliver([b"a"])
    for subject in ("one", "two", "one"):
        kwargs = {"catalog": site.catalog, "subject": subject, "progress_dir": None}
        site.run(publishers.start_framed_publisher, **kwargs)
    expected = [
        model.framed_record("a", schema_id, SCHEMAS[schema_id])
        for schema_id in (7, 300)
    ]
    assert sorted(site.values()) == expected


def test_backlog_is_split_into_micro_batches(site):
    for offset in range(0, len(EDGE_CASE_VALUES), 7):
        site.deliver(EDGE_CASE_VALUES[offset : offset + 7], offset)

    site.run(
        publishers.start_json_publisher, source=TableSource(site.inbox.location, 1)
    )

    assert site.values() == list(map(model.json_record, EDGE_CASE_TEXTS))
    assert (
        len(collect_row_counts(site.topics.read(site.spark, "stream-out"), "batch"))
        == 3
    )


@pytest.mark.parametrize(
    ("setting", "milliseconds"), [("5 minutes", 300_000), (None, 60_000)]
)
def test_trigger_interval_is_read_from_session_config(
    spark, tmp_path, setting, milliseconds
):
    site = PublisherFixture(
        create_isolated_session(spark, {settings.BATCH_INTERVAL_KEY: setting or ""}),
        tmp_path,
    )
    if setting is None:
        site.spark.conf.unset(settings.BATCH_INTERVAL_KEY)
    site.deliver([])
    query = site.start(publishers.start_json_publisher, until_caught_up=False)
    query.stop()
    assert query._jsq.streamingQuery().trigger().intervalMs() == milliseconds


def test_source_reads_files_regardless_of_age(site):
    site.deliver([b"a"])
    site.run(publishers.start_json_publisher)
    existing_files = set((site.folder / "inbox").iterdir())
    site.deliver([b"b"], 1)
    (backdated_file,) = set((site.folder / "inbox").iterdir()) - existing_files
    os.utime(backdated_file, (10**9, 10**9))

    site.run(publishers.start_json_publisher)

    assert site.values() == list(map(model.json_record, "ab"))


def test_avro_publisher_fails_on_null_value_unless_dead_letter_dir_is_set(site):
    site.deliver(EDGE_CASE_VALUES)
    with pytest.raises(
        StreamingQueryException, match="topic stream-in, partition 0, offset 2"
    ):
        site.run(publishers.start_avro_publisher)
    assert site.values() == []

    site.run(publishers.start_avro_publisher, set_aside_dir=site.set_aside_dir)

    assert site.values() == [
        model.avro_record(text) for text in EDGE_CASE_TEXTS if text is not None
    ]
    assert site.set_aside() == [(2, "avro")]


@pytest.mark.parametrize("follow_latest", [False, True])
def test_framed_publisher_rejects_invalid_subject_before_starting(site, follow_latest):
    site.deliver([b"a"])
    site.register(version(1, 7), version(2, 8, UNUSABLE_FIELDS))
    for subject in ("stream-out-value", "missing"):
        with pytest.raises(SchemaRefused):
            site.start(
                publishers.start_framed_publisher,
                catalog=site.catalog,
                subject=subject,
                follow_latest=follow_latest,
            )
    assert {path.name for path in site.folder.iterdir()} == {"inbox", "catalog"}


def test_framed_publisher_uses_new_schema_after_restart(site):
    site.register(version(1, 7))
    site.deliver([b"a", None])
    with pytest.raises(StreamingQueryException, match="framed format refuses"):
        site.run(publishers.start_framed_publisher, catalog=site.catalog)
    dead_letter_kwargs = {"catalog": site.catalog, "set_aside_dir": site.set_aside_dir}
    site.run(publishers.start_framed_publisher, **dead_letter_kwargs)

    site.register(version(2, 70_000))
    site.deliver([b"b", None], 2)
    site.run(publishers.start_framed_publisher, catalog=site.catalog)

    new_schema_records = [
        model.framed_record(text, 70_000, SCHEMAS[70_000]) for text in ("b", None)
    ]
    assert site.values() == [model.framed_record("a", 7), *new_schema_records]
    assert site.set_aside() == [(1, "framed")]


def test_null_value_stays_dead_lettered_when_batch_is_retried_with_new_schema(site):
    kwargs = {"catalog": site.catalog, "set_aside_dir": site.set_aside_dir}
    site.register(version(1, 7))
    site.deliver([b"a", None])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        failing_sink = LostAckSink(site.topics)
        site.run(publishers.start_framed_publisher, sink=failing_sink, **kwargs)

    site.register(version(2, 70_000))
    site.run(publishers.start_framed_publisher, **kwargs)

    assert site.values() == [model.framed_record("a", 7)]
    assert site.set_aside() == [(1, "framed")]


@pytest.mark.parametrize(("follow_latest", "second_id"), [(False, 7), (True, 300)])
def test_running_framed_publisher_refreshes_schema_only_with_follow_latest(
    site, follow_latest, second_id
):
    site.register(version(1, 7))
    site.deliver([b"a"])
    query = site.start(
        publishers.start_framed_publisher,
        catalog=site.catalog,
        follow_latest=follow_latest,
        until_caught_up=False,
    )
    wait_until_processed(query)

    site.register(version(2, 300))
    site.deliver([b"b"], 1)
    wait_until_processed(query)

    second_record = model.framed_record("b", second_id, SCHEMAS[second_id])
    assert site.values() == [model.framed_record("a", 7), second_record]


def test_all_formats_publisher_recovers_from_failure_between_formats(site):
    kwargs = {"catalog": site.catalog, "set_aside_dir": site.set_aside_dir}
    site.register(version(1, 7))
    site.deliver([b"a", None])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        failing_sink = TopicOutageSink(site.topics, "stream-out-avro")
        site.run(publishers.start_all_formats_publisher, sink=failing_sink, **kwargs)

    site.run(publishers.start_all_formats_publisher, **kwargs)

    assert site.values("stream-out-json") == [
        model.json_record("a"),
        model.json_record(None),
    ]
    assert site.values("stream-out-avro") == [model.avro_record("a")]
    assert site.values("stream-out-framed") == [model.framed_record("a", 7)]
    assert site.set_aside() == [(1, "avro"), (1, "framed")]


@pytest.mark.parametrize("topic", ["fraud", "odd/näme [*]=%"])
def test_running_jobs_chain_through_initially_empty_topic(site, topic):
    downstream_query = site.start(
        publishers.start_avro_publisher,
        source=FolderSource(site.topics.location),
        input_topic=topic,
        until_caught_up=False,
    )
    for offset, value in enumerate([b"a", None]):
        site.deliver([value], offset, topic="transactions")
        site.run(
            publishers.start_prefix_relay, output_topic=topic, print_dir=site.print_dir
        )
        wait_until_processed(downstream_query)

    published_df = site.topics.read(site.spark, "stream-out")
    assert collect_by_offset(published_df, "msg_time", "msg_value") == [
        (SAMPLE_TIMESTAMP, model.avro_record("modified value:a")),
        (SAMPLE_TIMESTAMP, model.avro_record("modified value:null")),
    ]


def test_await_all_raises_and_stops_other_queries_when_one_fails(site):
    site.deliver([None])
    healthy_query = site.start(publishers.start_json_publisher, until_caught_up=False)
    failing_query = site.start(publishers.start_avro_publisher, until_caught_up=False)
    with pytest.raises(StreamingQueryException, match="refuses the null value"):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_cli_launches_four_long_running_jobs(site):
    site.register(version(1, 7), version(1, 300, subject="out-value"))
    site.deliver([])
    cli_args = ["--inputTopic", "in", "--output-topic", "out", "--jobName", "given"]

    queries = cli.launch(
        site.spark, ["modify", "json", "avro", "framed", *cli_args, *site.options()]
    )
    for offset, value in enumerate([b"a", b"b"]):
        site.deliver([value], offset, topic="in")
        for query in queries.values():
            wait_until_processed(query)

    assert all(query.isActive for query in queries.values())
    assert Counter(site.values("out")) == Counter(
        value
        for text in "ab"
        for value in (
            model.prefixed(text),
            model.json_record(text, "given"),
            model.avro_record(text),
            model.framed_record(text, 7),
        )
    )


def test_cli_defaults_to_json_publisher(site):
    site.deliver([b"a"])
    await_all(*cli.launch(site.spark, ["--until-caught-up", *site.options()]).values())
    assert site.values() == [model.json_record("a")]


def test_cli_stops_all_jobs_if_one_fails_to_start(site):
    site.register(version(1, 8, UNUSABLE_FIELDS))
    site.deliver([])
    with pytest.raises(SchemaRefused):
        cli.launch(site.spark, ["json", "framed", *site.options()])
    assert site.spark.streams.active == []


def test_column_publisher_processes_only_new_files_after_restart(spark, tmp_path):
    schema = "id int, value double, body string"
    for rows in ([(1, 0.5, "a"), (1, 0.5, "a")], [(2, None, None)]):
        write_parquet_atomically(tmp_path / "table", rows, schema)
        query = start_column_publisher(
            stream_files(spark, f"{tmp_path}/table", schema),
            "body",
            f"{tmp_path}/out",
            progress_dir=f"{tmp_path}/progress",
            until_caught_up=True,
        )
        await_all(query)

    output_df = BatchLog(spark, f"{tmp_path}/out").read("id int, msg_value binary")
    assert collect_row_counts(output_df, "id", "msg_value") == {
        (1, model.json_record("a")): 2,
        (2, model.json_record(None)): 1,
    }
