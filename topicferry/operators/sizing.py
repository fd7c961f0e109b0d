"""Report encoded message sizes per format. Each report scans the messages once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicferry.formats import MessageFormat
from topicferry.functions.text import byte_length
from topicferry.operators.encoding import POSITION_COLUMNS, with_text

PERCENTILES = (50, 95, 99)

# At worst, one input byte expands to the escape \u0000. A length prefix or null literal adds a few
# more bytes.
_MAX_GROWTH_FACTOR = 6
_MAX_SLACK_BYTES = 8


def compute_size_totals(
    messages: DataFrame, formats: Sequence[MessageFormat]
) -> DataFrame:
    """Return the published count, input and output bytes, and maximum size per topic and format."""
    return (
        _count_by_size(messages, formats)
        .groupBy("topic", "job_kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("input_bytes").alias("input_bytes"),
            F.sum(F.col("messages") * F.col("output_bytes")).alias("output_bytes"),
            F.max("output_bytes").alias("max_bytes"),
        )
    )


def compute_size_percentiles(
    messages: DataFrame, formats: Sequence[MessageFormat]
) -> DataFrame:
    """Return the published message count and exact size percentiles per topic and format.

    The cumulative count runs over distinct sizes rather than messages: n distinct sizes require at
    least n(n-1)/2 bytes of messages, so even 100 TB has fewer than 15 million distinct sizes.
    """
    window = Window.partitionBy("topic", "job_kind")
    cumulative_count = F.sum("messages").over(window.orderBy("output_bytes"))
    cumulative_percent = F.floor(
        100 * cumulative_count / F.sum("messages").over(window)
    )
    percentiles = (
        F.expr(f"min(output_bytes) FILTER (WHERE percent >= {level}) AS p{level}_bytes")
        for level in PERCENTILES
    )
    return (
        _count_by_size(messages, formats)
        .groupBy("topic", "job_kind", "output_bytes")
        .agg(F.sum("messages").alias("messages"))
        .withColumn("percent", cumulative_percent)
        .groupBy("topic", "job_kind")
        .agg(F.sum("messages").alias("messages"), *percentiles)
    )


def find_oversize_messages(
    messages: DataFrame, formats: Sequence[MessageFormat], limit_bytes: int
) -> DataFrame:
    """Return one row per message and format whose encoded size exceeds ``limit_bytes``.

    Messages whose worst-case size is within the limit are filtered out before encoding.
    """
    overheads = ", ".join(fmt.size("''") for fmt in formats)
    max_payload = (
        f"{byte_length('msg_value')} * {_MAX_GROWTH_FACTOR} + {_MAX_SLACK_BYTES}"
    )
    candidates = messages.filter(
        F.expr(f"{max_payload} + array_max(array({overheads}))") > limit_bytes
    )
    sizes = _unpivot_formats(
        _with_sizes(candidates, formats, POSITION_COLUMNS), formats
    )
    return sizes.filter(F.col("output_bytes") > limit_bytes).select(
        *POSITION_COLUMNS, "job_kind", "input_bytes", "output_bytes"
    )


def _count_by_size(messages: DataFrame, formats: Sequence[MessageFormat]) -> DataFrame:
    """Count messages by topic and encoded size, aggregating before the unpivot multiplies rows."""
    counts = (
        _with_sizes(messages, formats, ["topic"])
        .groupBy("topic", *(fmt.kind for fmt in formats))
        .agg(F.count("*").alias("messages"), F.sum("input_bytes").alias("input_bytes"))
    )
    return _unpivot_formats(counts, formats)


def _with_sizes(
    messages: DataFrame, formats: Sequence[MessageFormat], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns``, the input size, and an encoded size column named for each format."""
    return with_text(messages).selectExpr(
        *keep_columns,
        f"{byte_length('msg_value')} AS input_bytes",
        *(f"{fmt.size('text')} AS {fmt.kind}" for fmt in formats),
    )


def _unpivot_formats(sizes: DataFrame, formats: Sequence[MessageFormat]) -> DataFrame:
    """Unpivot format columns into ``job_kind`` and ``output_bytes``, dropping rejected values."""
    kinds = [fmt.kind for fmt in formats]
    pairs = ", ".join(f"'{kind}', {kind}" for kind in kinds)
    stacked = sizes.selectExpr(
        "*", f"stack({len(kinds)}, {pairs}) AS (job_kind, output_bytes)"
    )
    return stacked.drop(*kinds).filter(F.isnotnull("output_bytes"))
