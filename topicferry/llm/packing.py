"""Build training batches from length buckets that minimise padding.

Sequences are padded to their bucket's upper boundary. Dynamic programming over the length
histogram finds the boundaries that minimise padding, and each bucket is split into batches that
fill a token budget.
"""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicferry.llm.frames import document_key, repeat_rows, with_running_total
from topicferry.paths import checkpointed

MAX_LENGTH = 2048


def pack_batches(
    docs: DataFrame,
    length: Column | str,
    *,
    max_length: int = MAX_LENGTH,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign every token of every document to a batch. ``length`` is a document's token count.

    Returns one row per sequence: the id, ``copy``, ``piece``, ``start`` (token offset in the
    document), ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id``, ``slot`` and ``doc_tokens``
    (the document's total). All indices are 0-based. Batch size times padded length never exceeds
    ``token_budget``, and only the last batch of a bucket can be partial. Sequences are shuffled
    deterministically by ``seed``.

    Documents longer than ``max_length`` are split, never truncated, which also bounds the histogram
    size. A null, zero or negative length yields a row with 0 tokens and no bucket or batch. Rows
    with duplicate ids are all packed and distinguished by ``copy``; null is treated as a regular
    id. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a budget that holds the longest sequence."
        )
    length = F.col(length) if isinstance(length, str) else length
    sequences_df = checkpointed(_split_into_sequences(docs, id_col, length, max_length))
    histogram = dict(
        sequences_df.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]

    capacities = [token_budget // boundary for boundary in boundaries]
    bucket_sizes = [
        sum(
            count for seq_length, count in histogram.items() if low < seq_length <= high
        )
        for low, high in zip([0, *boundaries], boundaries)
    ]
    batch_counts = [
        -(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)
    ]
    batch_offsets = list(accumulate(batch_counts, initial=0))

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.get(F.lit(values).cast("array<long>"), "bucket")

    n_tokens = F.col("n_tokens")
    bucket = (
        F.size(F.filter(F.lit([0, *boundaries]), lambda boundary: boundary < n_tokens))
        - 1
    )
    key_cols = ["id", "copy", "piece"]
    ranked_df = with_running_total(
        sequences_df.withColumn("bucket", bucket), "bucket", key_cols, F.lit(1), seed
    )
    return ranked_df.withColumn("capacity", lookup_by_bucket(capacities)).select(
        F.col("id").alias(id_col),
        *("copy", "piece", "start", "n_tokens"),
        F.when(n_tokens > 0, F.col("bucket")).alias("bucket"),
        F.coalesce(lookup_by_bucket(boundaries), F.lit(0)).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + F.expr("before div capacity")).alias(
            "batch_id"
        ),
        F.expr("before % capacity").alias("slot"),
        F.col("length").alias("doc_tokens"),
    )


def fill_batches(
    docs: DataFrame,
    tokens: Column | str,
    pad_token,
    *,
    id_col: str = "doc_id",
    **pack_kwargs,
) -> DataFrame:
    """Build one row per batch: ``batch_id``, ``ids`` in slot order and their padded ``sequences``.

    ``tokens`` is each document's token array, and ``pack_kwargs`` are passed to ``pack_batches``.
    Documents without tokens are omitted.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    tokens_df = docs.select(F.col(id_col).alias("id"), tokens.alias("tokens"))
    tokens_df = checkpointed(
        tokens_df.select(document_key(tokens_df, "id", "tokens"), "tokens")
    )
    packed_df = pack_batches(
        tokens_df, F.array_size("tokens"), id_col="key", **pack_kwargs
    )

    max_length = pack_kwargs.get("max_length", MAX_LENGTH)
    sequences_df = (
        tokens_df.filter(F.array_size("tokens") > 0)
        .dropDuplicates(["key"])
        .selectExpr(
            "*", f"explode(sequence(0, size(tokens) - 1, {max_length})) as start"
        )
        .selectExpr("key", "start", f"slice(tokens, start + 1, {max_length}) as tokens")
    )
    n_padding = (F.col("padded_length") - F.col("n_tokens")).cast("int")
    padded = F.concat("tokens", F.array_repeat(F.lit(pad_token), n_padding)).alias(
        "padded"
    )
    slots = F.sort_array(F.collect_list(F.struct("slot", "key.id", padded)))
    batches = packed_df.join(sequences_df.hint("merge"), ["key", "start"]).groupBy(
        "batch_id"
    )
    return batches.agg(slots["id"].alias("ids"), slots["padded"].alias("sequences"))


def summarize_batches(packed_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_batches`` output into sequence, token and padding counts per batch."""
    batches = packed_df.filter("batch_id is not null").groupBy(
        "batch_id", "bucket", "padded_length"
    )
    return batches.agg(
        F.count("*").alias("n_sequences"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("padded_length") - F.col("n_tokens")).alias("n_padding"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending bucket boundaries that minimise total padding.

    ``cost[j]`` is the minimum padded token count for the j shortest lengths, and each pass allows
    one more bucket. The optimal start of the last bucket is non-decreasing in j, so each pass uses
    divide and conquer instead of trying all pairs.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = cum_counts * np.array([0, *lengths], dtype=np.int64)
    starts_by_pass = [np.zeros_like(cost)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, cost, starts = cost, np.zeros_like(cost), np.zeros_like(cost)
        ranges = [(1, len(lengths), 0, len(lengths) - 1)]
        while ranges:
            low, high, min_start, max_start = ranges.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = (
                    prev_cost[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                best_start = min_start + int(totals.argmin())
                cost[end], starts[end] = totals[best_start - min_start], best_start
                ranges += (low, end - 1, min_start, best_start), (
                    end + 1,
                    high,
                    best_start,
                    max_start,
                )
        starts_by_pass.append(starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = starts_by_pass.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(
    docs: DataFrame, id_col: str, length: Column, max_length: int
) -> DataFrame:
    n_tokens = F.greatest(length.cast("long"), F.lit(0))
    lengths_df = docs.select(F.col(id_col).alias("id"), n_tokens.alias("length"))
    last_piece_expr = f"greatest(length - 1, 0) div {max_length}"
    copy_offset_expr = (
        "sum(count) over (partition by id order by length desc) - count as earlier"
    )
    counts_df = (
        lengths_df.groupBy("id", "length").count().selectExpr("*", copy_offset_expr)
    )
    return (
        repeat_rows(counts_df, "count", "turn")
        .selectExpr("id", "length", "earlier + turn as copy")
        .selectExpr("*", f"explode(sequence(0, {last_piece_expr})) as piece")
        .selectExpr("*", f"piece * {max_length} as start")
        .selectExpr("*", f"least(length - start, {max_length}) as n_tokens")
    )
