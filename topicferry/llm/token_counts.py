"""Exact token counts using a map-side lookup of pre-token lengths.

A tokenizer splits a text into pre-tokens (roughly words) and encodes each one independently. A
text's token count is therefore the sum of its pre-token lengths. A small set of pre-tokens covers
most of a corpus, so their lengths are broadcast as a hash table. The rest are encoded on the worker
and cached across tasks. No pre-token is ever shuffled.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from topicferry.llm.encoders import Encoder, load_encoder
from topicferry.llm.tasks import iter_rows, ship_package, whole_text, with_text_fields

_MAX_CACHED_PRETOKEN_LENGTH = 48
_SAMPLE_TASKS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str = "byte_bpe_50k.json",
    *,
    tokenizer_dir: str | None = None,
    text_col: str = "text",
    table_size: int = 2**17,
    cache_size: int = 2**18,
    sample_docs: int = 8_000,
) -> DataFrame:
    """Add ``n_tokens``, matching the count from the tokenizer's own library for the full text.

    The library is ``tokenizers`` for a .json file, where a special token inside a text counts as
    one token, and ``sentencepiece`` for a .model file. No tokens are added, and there is no
    truncation or padding. Null and empty texts have 0 tokens, duplicate rows are preserved, and
    empty input produces empty output.

    The file is read from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``) on the driver. The
    broadcast table holds the ``table_size`` most frequent pre-tokens in a sample of about
    ``sample_docs`` documents, and each worker caches ``cache_size`` more. Both are limited to
    pre-tokens of at most 48 characters. These three settings affect performance only, not counts.
    """
    directory = (
        os.environ.get("TOKENIZER_DIR", "") if tokenizer_dir is None else tokenizer_dir
    )
    tokenizer_spec = tokenizer_file, Path(directory, tokenizer_file).read_bytes()
    # Fail fast on the driver if the tokenizer is unsupported, rather than in every task.
    load_encoder(*tokenizer_spec)
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(tokenizer_spec)
    texts = docs.select(whole_text(text_col))
    length_table = sc.broadcast(
        _build_length_table(texts, tokenizer, table_size, sample_docs)
    )

    def count_text_tokens(text: str) -> tuple[int]:
        length_cache = _get_worker_length_cache(tokenizer, length_table, cache_size)
        pre_tokens, n_special_tokens = length_cache.encoder.split(text)
        return (sum(map(length_cache.__getitem__, pre_tokens)) + n_special_tokens,)

    return with_text_fields(docs, "n_tokens long", count_text_tokens, text_col)


def _build_length_table(
    texts: DataFrame, tokenizer: Broadcast, table_size: int, sample_docs: int
) -> dict[str, int]:
    """Build the first-tier length table from each sample partition's most frequent pre-tokens."""

    def find_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, counts = _get_worker_encoder(tokenizer), Counter()
        for (text,) in iter_rows(batches):
            counts.update(encoder.split(text)[0])
            if len(counts) > 4 * table_size:
                counts = Counter(dict(counts.most_common(2 * table_size)))
        cacheable = [
            pre_token
            for pre_token, _ in counts.most_common(table_size)
            if len(pre_token) <= _MAX_CACHED_PRETOKEN_LENGTH
        ]
        if repeated := [pre_token for pre_token in cacheable if counts[pre_token] > 1]:
            columns = [
                repeated,
                [*map(encoder.length, repeated)],
                [*map(counts.get, repeated)],
            ]
            yield pa.record_batch(columns, ["piece", "length", "seen"])

    ship_package(texts.sparkSession)
    fraction = min(1.0, sample_docs / max(texts.count(), 1))
    sample = texts.sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    partial_counts = sample.mapInArrow(
        find_top_pre_tokens, "piece string, length long, seen long"
    ).toArrow()
    total_counts = partial_counts.group_by(
        ["piece", "length"], use_threads=False
    ).aggregate([("seen", "sum")])
    top = total_counts.sort_by([("seen_sum", "descending")]).slice(0, table_size)
    return dict(zip(top["piece"].to_pylist(), top["length"].to_pylist()))


class _TokenLengthCache(dict):
    """Pre-token lengths from the broadcast table, with a per-worker LRU cache for misses."""

    def __init__(self, table: dict[str, int], encoder: Encoder, cache_size: int):
        super().__init__(table)
        self.encoder = encoder
        self._cached_length = lru_cache(maxsize=cache_size)(encoder.length)

    def __missing__(self, pre_token: str) -> int:
        if len(pre_token) > _MAX_CACHED_PRETOKEN_LENGTH:
            return self.encoder.length(pre_token)
        return self._cached_length(pre_token)


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    return load_encoder(*tokenizer.value)


@lru_cache(maxsize=1)
def _get_worker_length_cache(
    tokenizer: Broadcast, table: Broadcast, cache_size: int
) -> _TokenLengthCache:
    """Return the worker's cache. Its tasks share it as they see the same ``Broadcast`` objects."""
    return _TokenLengthCache(table.value, _get_worker_encoder(tokenizer), cache_size)
