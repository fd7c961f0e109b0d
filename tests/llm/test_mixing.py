import random
import re
from collections import Counter, defaultdict
from statistics import mean, pvariance

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    shuffles_of_whole_rows,
    fetch_sql_rows,
)
from tests.samples import get_query_plan, collect_row_counts, table
from topicferry.llm import runs, runs_sql
from topicferry.llm.mixing import (
    mix_sources,
    named_weights,
    permute_index,
    cyclic_weights,
)

SMALL_BLOCKS = {"total_share": 1.5, "block_length": 8, "blocks_per_shard": 40}


def compute_expected_targets(sizes, weights, total):
    """Allocate ``total`` by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def assert_meets_targets(usage):
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = compute_expected_targets(sizes, weights, 1.5 * sum(sizes.values()))
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_tokens[row.source] - row.target) <= 0.5


@pytest.fixture(scope="module")
def rows():
    """Generate documents of ``doc_id:position`` tokens, skewed so that about half share one source."""
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["B", "a", "", "\uffff", "😀", None]
    texts = (
        " ".join(f"{doc_id}:{pos}" for pos in range(rng.randrange(60)))
        for doc_id in range(700)
    )
    return [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        table(spark, rows, DOCUMENTS_SCHEMA), cyclic_weights([5, 2, 1]), **SMALL_BLOCKS
    )


def test_permutations_are_bijections_that_differ_by_key(spark):
    cases_df = spark.sql("SELECT explode(array(1, 2, 3, 64, 1000)) AS size")
    cases_df = cases_df.selectExpr("*", "explode(sequence(0, size - 1)) AS index")
    permuted_cols = [
        permute_index(F.col("index"), F.col("size"), F.lit(key)) for key in (1, 2)
    ]
    results = cases_df.select("size", "index", *permuted_cols).collect()
    for column in (2, 3):
        assert sorted((row[0], row[column]) for row in results) == sorted(
            row[:2] for row in results
        )
    large_case_rows = [row for row in results if row.size == 1000]
    assert sum(row[2] == row[3] for row in large_case_rows) < 10
    assert mean(abs(row[1] - row[2]) for row in large_case_rows) == pytest.approx(
        1000 / 3, rel=0.1
    )


def test_mix_meets_source_targets_and_is_deterministic(spark, rows, mix, many_tasks):
    usage = mix.usage().collect()
    assert_meets_targets(usage)
    assert {row.target < 2 * row.source_size for row in usage} == {True, False}
    shuffled_df = table(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(5)
    shuffled_mix = mix_sources(shuffled_df, cyclic_weights([5, 2, 1]), **SMALL_BLOCKS)
    assert collect_row_counts(shuffled_mix.segments) == collect_row_counts(mix.segments)


def test_blocks_and_documents_contain_same_words(rows, mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert max(word_counts.values()) == 2
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )

    assert sorted(b.shard * 40 + b.slot for b in blocks) == list(range(len(blocks)))
    assert (
        max(
            Counter(block.source for block in blocks if len(block.tokens) != 8).values()
        )
        <= 2
    )
    for block in blocks:
        assert {rows[int(word.split(":")[0])][2] for word in block.tokens} == {
            block.source
        }


def test_source_counts_per_shard_have_multinomial_variance(mix):
    shards = defaultdict(Counter)
    for shard, _, source in collect_row_counts(mix.segments, "shard", "slot", "source"):
        shards[shard][source] += 1
    hot_counts = [shard["hot"] for shard in shards.values() if shard.total() == 40]
    hot_fraction = mean(hot_counts) / 40
    assert pvariance(hot_counts) == pytest.approx(
        40 * hot_fraction * (1 - hot_fraction), rel=0.4
    )


def test_texts_are_shuffled_once_and_only_when_requested(mix):
    assert list(map(shuffles_of_whole_rows, (mix.usage(), mix.documents()))) == [0, 1]


def test_slots_use_sort_merge_join_instead_of_broadcast(mix):
    assert re.search(
        r"SortMergeJoin.*\nLeft keys \[2\]: .*block#", get_query_plan(mix.segments)
    )


def test_plans_avoid_python_udfs_and_cross_joins(spark, data_dir, monkeypatch):
    written_dfs = []
    original_parquet = type(spark.range(1).write).parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", parquet_spy)
    mix = runs.build_standard_mix(runs.read_corpus(spark, data_dir, "documents"))
    assert written_dfs
    for df in (*written_dfs, mix.usage(), mix.documents(), mix.blocks()):
        assert not re.search(
            "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", get_query_plan(df)
        )


def test_excludes_sources_without_positive_weight_and_caps_epochs(spark):
    rows = [
        (1, " a\n b ", "kept"),
        (2, "c", "unnamed"),
        (3, "d", None),
        (4, "e", "negative"),
    ]
    weight = named_weights({"kept": 1, None: 3, "negative": -1})
    mix = mix_sources(
        table(spark, rows, DOCUMENTS_SCHEMA), weight, total_share=9, max_epochs=3
    )
    assert collect_row_counts(mix.documents()) == {rows[0]: 3, rows[2]: 3}


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    mix = runs.build_standard_mix(docs)
    usage = mix.usage().collect()
    mixed_df = mix.documents()
    assert_meets_targets(usage)
    assert len(usage) == len(set(make_edge_case_rows()))
    assert mixed_df.dtypes == docs.dtypes
    assert sum(len(row.text.split()) for row in mixed_df.collect()) == sum(
        row.taken for row in usage
    )
    empty_mix = runs.build_standard_mix(documents(spark, []))
    assert empty_mix.usage().collect() == empty_mix.blocks().collect() == []


def test_mix_usage_matches_reference_sql_and_meets_targets(spark, data_dir):
    usage = sorted(runs.mix_usage(spark, data_dir).collect())
    sizes = fetch_sql_rows(data_dir, runs_sql.DOCUMENT_AND_SOURCE_SIZES)
    assert [row[:3] for row in usage] == sorted(sizes)
    assert_meets_targets(usage)
