"""Delivery audits for a relay.

Published messages have no key, so they are matched to their inputs on timestamp and value. Rows in
a dump are deduplicated by position; every row of a folder topic counts (see ``positions``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicferry.formats import PrefixFormat
from topicferry.functions.text import fingerprint
from topicferry.operators.encoding import encode
from topicferry.operators.lookup import lookup_join
from topicferry.operators.numbering import offset_chunk, with_row_index
from topicferry.operators.positions import (
    count_messages,
    deduplicate_messages,
    is_from_folder,
)
from topicferry.paths import checkpointed

_MATCH_KEY = ("msg_time", "msg_value")
_MESSAGE_COLUMNS = ("partition_no", "msg_offset", *_MATCH_KEY)

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6%.
_SKETCH_SIZE_BITS = 15


def reconcile(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return messages whose counts differ between the prefix relay's input and output.

    The result has one row per ``msg_time`` and ``msg_value``, with ``sent`` and ``delivered``
    counts and a ``status`` of 'unexpected', 'lost' or 'duplicated'. Both topics are counted in a
    single aggregation, which avoids a many-to-many join between identical messages.
    """
    sent = F.col("sent")
    delivered = F.col("delivered")
    status = (
        F.when(sent == 0, "unexpected")
        .when(delivered < sent, "lost")
        .otherwise("duplicated")
    )
    return (
        count_messages(
            _union_expected_and_actual(inputs, outputs), [*_MESSAGE_COLUMNS, "is_input"]
        )
        .groupBy(*_MATCH_KEY)
        .agg(
            F.expr("sum(if(is_input, messages, 0)) AS sent"),
            F.expr("sum(if(is_input, 0, messages)) AS delivered"),
        )
        .filter(sent != delivered)
        .withColumn("status", status)
    )


def find_undelivered(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the expected messages missing from the output, with their input positions.

    Identical inputs are indistinguishable in the output, so the first ones by partition and offset
    are assumed to have been delivered.
    """
    lost = reconcile(inputs, outputs).filter(F.col("status") == "lost")
    delivered_counts = checkpointed(lost.select(*_MATCH_KEY, "delivered"))
    matches = lookup_join(_build_expected_outputs(inputs), delivered_counts, _MATCH_KEY)
    candidates = checkpointed(
        deduplicate_messages(matches, [*_MESSAGE_COLUMNS, "delivered"])
    )
    chunk = F.struct("partition_no", offset_chunk(F.col("msg_offset")))
    ranked = with_row_index(
        candidates.withColumn("chunk", chunk), _MATCH_KEY, "msg_offset"
    )
    return ranked.filter(F.col("place") >= F.col("delivered")).select(*_MESSAGE_COLUMNS)


def check_order(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count the prefix relay's ordering violations per input and output partition.

    ``matched`` counts messages that occur exactly once on each side. ``out_of_order`` counts those
    with a lower input offset than the previous message when sorted by output offset. Adjacent
    messages are compared within chunks of output offsets first, then across chunk boundaries.
    """
    partition_pair = ("in_partition", "out_partition")
    chunk_window = Window.partitionBy(*partition_pair, "chunk").orderBy("out_offset")
    chunk_stats = (
        _find_unique_matches(inputs, outputs)
        .withColumn("chunk", offset_chunk(F.col("out_offset")))
        .withColumn(
            "steps_back", F.col("in_offset") < F.lag("in_offset").over(chunk_window)
        )
        .groupBy(*partition_pair, "chunk")
        .agg(
            F.count("*").alias("matched"),
            F.count_if("steps_back").alias("steps_back_inside"),
            F.min_by("in_offset", "out_offset").alias("first"),
            F.max_by("in_offset", "out_offset").alias("last"),
        )
    )
    pair_window = Window.partitionBy(*partition_pair).orderBy("chunk")
    return (
        chunk_stats.withColumn(
            "steps_back", F.col("first") < F.lag("last").over(pair_window)
        )
        .groupBy(*partition_pair)
        .agg(
            F.sum("matched").alias("matched"),
            (F.sum("steps_back_inside") + F.count_if("steps_back")).alias(
                "out_of_order"
            ),
        )
    )


def estimate_duplicate_ratio(messages: DataFrame) -> DataFrame:
    """Estimate the fraction of duplicate rows (same timestamp and value) per topic and day.

    Only one sketch per task, topic and day is shuffled.
    """
    value = F.col("msg_value")
    # xxhash64 skips null arguments, so the flag distinguishes null from every other value.
    message_hash = F.xxhash64("msg_time", value.isNull(), value)
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg("identity", _SKETCH_SIZE_BITS)
    )
    return (
        messages.select(
            "topic",
            F.col("msg_time").cast("date").alias("msg_day"),
            message_hash.alias("identity"),
        )
        .groupBy("topic", "msg_day")
        .agg(
            F.count("*").alias("rows_read"),
            F.least(approx_distinct, F.count("*")).alias("distinct_estimate"),
        )
        .withColumn("copy_share", 1 - F.col("distinct_estimate") / F.col("rows_read"))
    )


def _build_expected_outputs(inputs: DataFrame) -> DataFrame:
    return _select_message_columns(encode(inputs, PrefixFormat()))


def _select_message_columns(df: DataFrame) -> DataFrame:
    return df.select(*_MESSAGE_COLUMNS, is_from_folder(df).alias("from_folder"))


def _union_expected_and_actual(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Union the relay's expected and actual output, flagging expected rows with ``is_input``."""
    expected = _build_expected_outputs(inputs).withColumn("is_input", F.lit(True))
    return expected.unionByName(
        _select_message_columns(outputs).withColumn("is_input", F.lit(False))
    )


def _find_unique_matches(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the input and output positions of messages that occur exactly once on each side."""

    def get_unique_value(column: str, side_filter: Column) -> Column:
        """Return the column's value on one side, or null if missing, ambiguous or replayed."""
        values = F.when(side_filter, F.col(column))
        is_replayed = F.count_if(side_filter & F.col("from_folder")) > 1
        return F.when((F.min(values) == F.max(values)) & ~is_replayed, F.min(values))

    is_input = F.col("is_input")
    positions = {
        "in_partition": get_unique_value("partition_no", is_input),
        "in_offset": get_unique_value("msg_offset", is_input),
        "out_partition": get_unique_value("partition_no", ~is_input),
        "out_offset": get_unique_value("msg_offset", ~is_input),
    }
    return (
        _union_expected_and_actual(inputs, outputs)
        .groupBy("msg_time", F.expr(fingerprint("msg_value")))
        .agg(*(column.alias(name) for name, column in positions.items()))
        .select(*positions)
        .dropna()
    )
