"""Resend messages that a completed relay run failed to deliver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry import defaults
from topicferry.operators.delivery import find_undelivered
from topicferry.paths import checkpointed
from topicferry.sinks.topics import FolderSink
from topicferry.sources.tables import PUBLISHED_SCHEMA

REPAIR_RUN_ID = "repair"


def resend_missing_messages(
    input_df: DataFrame,
    output_df: DataFrame,
    sink: FolderSink,
    *,
    output_topic: str = defaults.RELAY_OUTPUT_TOPIC,
) -> DataFrame:
    """Resend and return only the messages missing from the prefix relay's output topic.

    A full replay would also restore them, but would duplicate every message already delivered.
    Previous repairs in the sink count as delivered, so a rerun sends only newly missing messages.

    Messages are matched by timestamp, so the sink must be a ``FolderSink``. Kafka would assign a
    resent message a new timestamp, causing every later repair to send it again.
    """
    if not isinstance(sink, FolderSink):
        raise ValueError(
            f"A {type(sink).__name__} does not keep the times of messages."
        )
    log = sink.log(input_df.sparkSession, output_topic)
    batch = log.next_batch(REPAIR_RUN_ID)
    previous_repairs_df = log.read(
        PUBLISHED_SCHEMA, {REPAIR_RUN_ID: range(batch.number)}
    )
    if "run" in output_df.columns:
        output_df = output_df.filter(~F.col("run").eqNullSafe(REPAIR_RUN_ID))

    delivered_df = output_df.unionByName(previous_repairs_df, allowMissingColumns=True)
    missing_df = checkpointed(find_undelivered(input_df, delivered_df))
    if not missing_df.isEmpty():
        sink.send(missing_df, output_topic, batch)
    for pending_batch in log.unannounced():
        if pending_batch.run_id == REPAIR_RUN_ID:
            log.announce(pending_batch)
    return log.read_batch(batch, PUBLISHED_SCHEMA)
