"""Scalability tests for the corpus operators: pushdown, skew, shuffles and batch sizes."""

import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, documents
from tests.samples import get_query_plan, collect_row_counts
from topicferry.llm import components, deobfuscation, runs, tasks, training
from topicferry.llm.frames import repeat_rows, with_running_total
from topicferry.paths import checkpointed


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable auto-broadcast so that Spark plans joins as if both sides were large."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, -1)
    yield
    spark.conf.unset(conf_key)


def count_max_partition_rows(df):
    return max(collect_row_counts(df, F.spark_partition_id()).values())


def capture_checkpoint_plans(monkeypatch, module):
    """Patch ``module.checkpointed`` and return a list that collects the query plan of each call."""
    plans = []

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(module, "checkpointed", checkpoint_spy)
    return plans


def get_operator_input_columns(operator, plans):
    inputs = re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize("run", [runs.license_report, runs.pii_report])
def test_scan_pushes_down_filter_prunes_columns_and_runs_udf_once(spark, data_dir, run):
    plan = get_query_plan(run(spark, data_dir).filter("score > 0 and doc_id > 5"))
    assert "GreaterThan(doc_id,5)" in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan


def test_with_text_fields_accepts_higher_order_function_output(spark):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "transform(array(id), n -> n * 50)[0] AS text"
    )
    result_df = tasks.with_text_fields(
        docs, "length long", lambda text: (len(text),), "text"
    )
    assert collect_by_id(result_df.groupBy("doc_id", "length").count(), "length") == [
        1,
        2,
        3,
    ]


def test_running_totals_for_skewed_group_are_exact_and_distributed(spark, many_tasks):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "'hot' AS pool", "id % 7 + 1 AS size"
    )
    totals_df = with_running_total(skewed_df, "pool", ["id"], F.col("size"), seed=0)

    offsets, sizes = zip(*sorted(totals_df.select("before", "size").collect()))
    assert offsets == (0, *accumulate(sizes[:-1]))
    assert count_max_partition_rows(totals_df) < 5_000


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 200001L), (NULL, 1L) AS counts(first, n)"
    )
    repeated_df = repeat_rows(counts_df, "n", "turn")

    expected = [(None, 0), *(("hot", i) for i in range(200_001))]
    assert collect_row_counts(repeated_df, "first", "turn") == dict.fromkeys(
        expected, 1
    )
    assert count_max_partition_rows(repeated_df) < 60_000


@pytest.mark.usefixtures("any_join", "many_tasks", "no_automatic_broadcast")
def test_path_compression_avoids_skew_on_shared_root(spark):
    edges_df = spark.range(1, 20_001, 1, 8).selectExpr(
        "id AS node", "bigint(id > 1) AS root"
    )
    compressed_df = components._compress_paths(edges_df)

    assert collect_row_counts(compressed_df) == {
        (node, 0): 1 for node in range(1, 20_001)
    }
    assert count_max_partition_rows(compressed_df) < 6_000


@pytest.mark.usefixtures("any_join", "many_tasks", "no_automatic_broadcast")
def test_usage_for_skewed_source_is_distributed_across_partitions(spark):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(NULL) AS source"
    )
    usage = (
        runs.build_standard_mix(docs)
        .usage()
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert len(usage) == 4_000 and sum(row.taken for row in usage) == 12_000
    assert max(Counter(row.task for row in usage).values()) < 1_200


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_deduplicates_labels_without_shuffling_texts(spark, monkeypatch):
    docs = spark.range(200).selectExpr("id % 100 AS doc_id", "string(id % 10) AS text")
    labels = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS toxic")
    plans = capture_checkpoint_plans(monkeypatch, training)
    deduplicated_df = training.deduplicate_labels_by_text(
        docs, labels, "toxic", "doc_id", "text"
    )

    assert collect_row_counts(deduplicated_df) == {(n, n % 2): 1 for n in range(10)}
    shuffled_cols = set().union(*get_operator_input_columns("Exchange", plans))
    assert "digest" in shuffled_cols and "text" not in shuffled_cols
    assert not get_operator_input_columns("BroadcastExchange", plans)


def test_sampling_unique_ids_avoids_text_shuffle_and_coalesces_partitions(
    spark, monkeypatch
):
    docs = spark.range(0, 400, 1, 40).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(400).selectExpr("id AS doc_id", "id % 2 AS toxic")
    plans = capture_checkpoint_plans(monkeypatch, training)
    examples = training.sample_labelled_texts(
        docs, labels, "toxic", 200, "doc_id", "text"
    )

    text_plans = [plan for plan in plans if "text#" in plan]
    assert text_plans and not get_operator_input_columns("Exchange", text_plans)
    assert examples.count() == count_max_partition_rows(examples) == 200


def test_rare_char_ngram_lookup_avoids_broadcast(spark, monkeypatch):
    ngram_model = deobfuscation.fit_char_ngram_model(
        documents(spark, ["river stone"]), cached_grams=3
    )
    plans = capture_checkpoint_plans(monkeypatch, deobfuscation)
    # The obfuscated words are synthetic test data.
    restored_df = deobfuscation.deobfuscate_texts(
        documents(spark, ["r1v3r st0ne", None]), ngram_model
    )

    assert collect_by_id(restored_df, "restored") == ["river stone", ""]
    assert "gram" not in set().union(
        *get_operator_input_columns("BroadcastExchange", plans)
    )


def test_vectorized_function_receives_long_texts_in_bounded_batches(spark):
    def measure_batch(texts):
        return [pc.utf8_length(texts), pa.repeat(len(texts), len(texts))]

    lengths = [3_000_000 + i for i in range(7)]
    docs = documents(spark, ["x" * length for length in lengths]).coalesce(1)
    result_df = tasks.with_bulk_fields(
        docs, "length int, together long", measure_batch, "text"
    )

    assert collect_by_id(result_df, "length") == lengths
    assert max(collect_by_id(result_df, "together")) == 3
