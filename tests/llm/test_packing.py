import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    fetch_sql_rows,
)
from tests.samples import collect_row_counts, table
from topicferry.llm import runs, runs_sql
from topicferry.llm.frames import word_count
from topicferry.llm.packing import (
    fill_batches,
    find_optimal_boundaries,
    pack_batches,
    summarize_batches,
)


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
    )


def assert_valid_packing(rows, token_budget):
    batches = defaultdict(list)
    for row in rows:
        assert (row.batch_id is None) == (
            row.n_tokens == 0
        ) and row.n_tokens <= row.padded_length
        batches[row.batch_id].append(row)
    batches.pop(None, None)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        ((bucket, padded_length),) = {
            (row.bucket, row.padded_length) for row in batch_rows
        }
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * padded_length <= token_budget
        partial_batch_counts[bucket] += len(batch_rows) < token_budget // padded_length
    assert max(partial_batch_counts.values()) <= 1


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=10),
    st.integers(1, 6),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) == min(
        num_buckets, len(histogram)
    )
    for alternative in combinations(histogram, max(len(boundaries) - 1, 0)):
        assert count_padded_tokens(histogram, boundaries) <= count_padded_tokens(
            histogram, [*alternative, *boundaries[-1:]]
        )


def test_packs_every_token_exactly_once_within_budget(spark, many_tasks):
    rng = random.Random(4)
    lengths = (
        [17] * 300 + [rng.randint(1, 250) for _ in range(600)] + [100, 200, 0, -3, None]
    )
    docs = table(spark, list(enumerate(lengths)), "doc_id bigint, tokens int")
    limits = {"max_length": 100, "buckets": 4, "token_budget": 450}

    packed_df = pack_batches(docs, "tokens", **limits)

    rows = sorted(packed_df.collect())
    assert_valid_packing(rows, 450)
    positions_by_doc = defaultdict(list)
    for row in rows:
        positions_by_doc[row.doc_id] += range(row.start, row.start + row.n_tokens)
    assert positions_by_doc == {
        doc_id: list(range(length or 0)) for doc_id, length in enumerate(lengths)
    }
    histogram = Counter(row.n_tokens for row in rows if row.n_tokens)
    padded_total = sum(
        row.n_tokens + row.n_padding for row in summarize_batches(packed_df).collect()
    )
    assert padded_total == count_padded_tokens(
        histogram, find_optimal_boundaries(histogram, 4)
    )
    assert (
        sorted(pack_batches(docs.repartition(5), "tokens", **limits).collect()) == rows
    )


def test_handles_edge_cases_and_empty_input(spark):
    packed_df = pack_batches(make_edge_case_documents(spark), word_count())
    rows = packed_df.collect()
    assert_valid_packing(rows, 65_536)
    assert sum(row.n_tokens for row in rows) == sum(
        len((r[1] or "").split()) for r in make_edge_case_rows()
    )
    assert collect_row_counts(packed_df.filter("doc_id = 4"), "copy") == {
        (0,): 1,
        (1,): 1,
    }
    assert {row.doc_id for row in rows} == {row[0] for row in make_edge_case_rows()}
    assert pack_batches(documents(spark, []), word_count()).collect() == []


def test_fill_batches_preserves_and_pads_rows_with_duplicate_ids(spark):
    rows = [
        (1, [1, 2, 3, 4, 5]),
        (1, [6, 7]),
        (1, [8, 9]),
        (1, [8, 9]),
        (None, [3]),
        (2, None),
    ]
    docs = table(spark, rows, "doc_id bigint, input array<int>")

    batches = fill_batches(
        docs, "input", 0, max_length=4, buckets=2, token_budget=4
    ).collect()

    assert [len(batch.ids) for batch in sorted(batches)] == [2, 2, 1, 1]
    assert Counter(
        (doc_id, *tokens) for batch in batches for doc_id, tokens in zip(*batch[1:])
    ) == Counter(
        [(1, 1, 2, 3, 4), (1, 5, 0), (1, 6, 7), (1, 8, 9), (1, 8, 9), (None, 3, 0)]
    )
    key_counts = collect_row_counts(
        pack_batches(docs, F.array_size("input")), "doc_id", "copy", "piece"
    )
    assert set(key_counts.values()) == {1}


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_batches(documents(spark, ["a"]), word_count(), token_budget=100)


def test_training_batches_include_all_document_words(spark, data_dir):
    rows = runs.training_batches(spark, data_dir).collect()
    tokens_per_doc = Counter()
    assert_valid_packing(rows, 65_536)
    for row in rows:
        tokens_per_doc[row.doc_id] += row.n_tokens
    sizes = fetch_sql_rows(data_dir, runs_sql.DOCUMENT_AND_SOURCE_SIZES)
    assert tokens_per_doc == {doc_id: size for doc_id, size, _ in sizes}
