"""Helpers for starting and awaiting streaming queries."""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicferry import paths, settings
from topicferry.sinks.tables import Batch
from topicferry.sources.topics import FolderSource, TopicSource


def start_stream(
    rows: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    *,
    name: str,
    progress_dir: str,
    until_caught_up: bool,
    to_broker: bool = False,
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch. The same batch is replayed after a failure."""
    run_id: Future[str] = Future()
    writer = (
        rows.writeStream.foreachBatch(
            lambda df, n: handler(df, Batch(run_id.result(), n))
        )
        # Spark requires unique names for active queries, but jobs may share a name.
        .queryName(f"{name} [{_short_hash(progress_dir)}]").option(
            "checkpointLocation", progress_dir
        )
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
    else:
        interval = settings.get_batch_interval(rows.sparkSession, to_broker)
        query = writer.trigger(processingTime=interval).start()
    run_id.set_result(query.id)
    return query


def start_subscriber(
    spark: SparkSession,
    source: TopicSource,
    topic: str | None,
    handler: Callable[[DataFrame, Batch], None],
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda messages: messages,
    progress_dir: str,
    **stream_options,
) -> StreamingQuery:
    """Run ``start_stream`` on one topic, or on all topics if ``topic`` is None.

    ``prepare`` applies row-level projections and filters. Unlike ``handler``, it is pushed down
    into the scan.
    """
    if not isinstance(source, FolderSource):
        messages = prepare(source.subscribe(spark, topic))
        return start_stream(
            messages, handler, progress_dir=progress_dir, **stream_options
        )

    def process_commits(commits: DataFrame, batch: Batch) -> None:
        handler(
            prepare(source.fetch(commits, topic, progress_dir, batch.number)), batch
        )

    commits = source.commits(spark, topic)
    return start_stream(
        commits, process_commits, progress_dir=progress_dir, **stream_options
    )


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the same config plus ``overrides``, without affecting other jobs."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to end. As soon as one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def default_progress_dir(spark: SparkSession, kind: str, *job_key: str) -> str:
    """Return a deterministic, job-specific checkpoint directory on shared storage."""
    return f"{paths.shared_dir(spark)}/topicferry-progress/{kind}-{_short_hash(repr(job_key))}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context so that multiple outputs share one read.

    Spark recomputes cached partitions from the source if their executor is lost.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
