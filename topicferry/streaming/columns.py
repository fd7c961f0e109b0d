"""Publish a text column from any streaming DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from topicferry import defaults
from topicferry.formats import JsonFormat
from topicferry.operators.encoding import encode_column
from topicferry.sinks.tables import BatchLog
from topicferry.streaming.runner import start_stream


def start_column_publisher(
    rows: DataFrame,
    text_column: str,
    output_dir: str,
    *,
    job_name: str = defaults.JSON_JOB_NAME,
    progress_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Encode a stream's text column as JSON in ``msg_value`` and write it to a ``BatchLog``.

    The other columns are preserved so that each message can be traced back to its source row.
    """
    return start_stream(
        encode_column(rows, text_column, JsonFormat(job_name)),
        BatchLog(rows.sparkSession, output_dir).append,
        name=job_name,
        progress_dir=progress_dir,
        until_caught_up=until_caught_up,
    )
