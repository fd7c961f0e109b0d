"""Scalability tests for query plans and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.samples import get_query_plan, collect_row_counts
from topicferry import defaults, formats, settings
from topicferry.operators import decoding, encoding, profiling, sizing
from topicferry.operators.catalog import get_latest_writer_schema
from topicferry.operators.latest import get_latest_per_key
from topicferry.operators.lookup import fits_broadcast, lookup_join
from topicferry.operators.numbering import offset_chunk, with_row_index
from topicferry.sources.tables import read_table, read_topic


def get_max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def topic(spark, data_dir):
    return read_topic(spark, data_dir, "topic_messages", "stream-in")


@pytest.fixture(scope="module")
def all_formats(spark, data_dir):
    catalog_df = read_table(spark, data_dir, "schema_versions")
    return formats.default_formats(
        get_latest_writer_schema(catalog_df, defaults.SUBJECT)
    )


def test_encoding_uses_single_scan_without_shuffle_or_python_udf(topic, all_formats):
    for message_format in all_formats:
        plan = get_query_plan(
            encoding.encode(topic, message_format).select("msg_value")
        )

        assert not re.search("Exchange|Python|Pandas|Arrow", plan)
        assert "EqualTo(topic,stream-in)" in plan
        assert "ReadSchema: struct<topic:string,msg_value:binary>" in plan


def test_noop_projection_is_optimized_away(topic):
    def get_relay_plan(df):
        return (
            encoding.encode(df, formats.PrefixFormat())
            ._jdf.queryExecution()
            .sparkPlan()
        )

    assert get_relay_plan(topic.withColumn("msg_value", F.col("msg_value"))).sameResult(
        get_relay_plan(topic)
    )


@pytest.mark.parametrize(
    ("read", "parser"),
    [(decoding.read_json, "from_json"), (decoding.read_avro, "conv")],
)
def test_status_filter_does_not_repeat_parsing(topic, read, parser):
    decoded_df = read(topic)
    parse_count = get_query_plan(decoded_df).count(parser)
    assert (
        0
        < parse_count
        == get_query_plan(decoded_df.where("status = 'ok'")).count(parser)
    )


def test_reports_use_single_scan_with_column_pruning(topic, all_formats):
    def get_scan_schemas(report_df):
        return re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(report_df))

    position_schema = "topic:string,partition_no:int,msg_offset:bigint"
    assert get_scan_schemas(profiling.partition_positions(topic)) == [position_schema]
    assert get_scan_schemas(sizing.compute_size_totals(topic, all_formats)) == [
        "topic:string,msg_value:binary"
    ]
    assert get_scan_schemas(sizing.compute_size_percentiles(topic, all_formats)) == [
        "topic:string,msg_value:binary"
    ]


def test_latest_per_key_uses_partial_aggregation(topic):
    assert "partial_max" in get_query_plan(
        get_latest_per_key(topic, ["msg_key"], ["msg_time"])
    )


def test_broadcast_check_uses_size_in_bytes(spark):
    assert fits_broadcast(spark.range(100).selectExpr("repeat('x', 1000)"))
    assert not fits_broadcast(
        spark.range(100).selectExpr("repeat(string(id), 1000000)")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_skewed_key_and_matches_plain_join(
    spark, any_join, many_tasks, how
):
    key_expr = "CASE WHEN id % 10 < 6 THEN 1 WHEN id % 10 < 8 THEN id % 700 END AS key"
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr("id AS msg_offset", key_expr)
    lookup_df = spark.range(600).selectExpr("id % 500 AS key", "id AS found")

    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)

    assert ("SortMergeJoin" in get_query_plan(joined_df)) == (
        settings.get_broadcast_limit(spark) == 0
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        get_max_partition_share(joined_df.withColumn("task", F.spark_partition_id()))
        < 0.3
    )


def test_row_indexing_distributes_large_group_across_tasks(spark, many_tasks):
    df = spark.range(600_000).selectExpr(
        "id", "0 AS partition_no", "id * 3 AS msg_offset"
    )
    chunked_df = df.withColumn("chunk", offset_chunk(F.col("msg_offset")))

    indexed_df = with_row_index(chunked_df, ["partition_no"], "msg_offset").where(
        "place = id"
    )

    assert indexed_df.count() == 600_000
    assert (
        get_max_partition_share(indexed_df.withColumn("task", F.spark_partition_id()))
        < 0.3
    )
