"""Near-duplicate detection with SimHash.

Texts are split into words on ASCII whitespace, with only A to Z lowercased. Each shingle of
consecutive words is hashed with XXH64, and a fingerprint bit is set if it is set in more than half
of the hashes. Documents are linked if their fingerprints are within a small Hamming distance, and
each connected component forms a group.

A text shorter than a shingle is treated as a single shingle. Null, empty and blank texts have
fingerprint 0 and are linked like any other text.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicferry.llm.components import connected_components
from topicferry.llm.frames import document_key
from topicferry.llm.hamming import find_close_pairs
from topicferry.llm.tasks import with_text_fields
from topicferry.operators.lookup import lookup_join
from topicferry.paths import checkpointed

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: str, shingle_words: int = 3) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer."""
    words = text.encode().lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def with_simhash(
    docs: DataFrame, shingle_words: int = 3, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``simhash`` column with the fingerprint of the full text."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return with_text_fields(
        docs, "simhash long", lambda text: (simhash(text, shingle_words),), text_col
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 32_768,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``simhash`` and ``component_id`` (the smallest id in its group).

    The search finds every pair within ``max_distance`` bits. Fingerprints are deduplicated first,
    so any number of exact duplicates is searched as a single entry. Duplicate rows are preserved
    and share a group. ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fingerprints = checkpointed(with_simhash(texts, shingle_words).drop("text"))
    hash_counts = fingerprints.groupBy("simhash").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")
    )
    distinct_hashes = checkpointed(hash_counts)

    pairs = find_close_pairs(
        distinct_hashes.select("simhash"), max_distance, shard_size
    )
    components = connected_components(pairs)
    roots = components.union(
        components.select("root", "root").toDF("node", "root").distinct()
    )
    duplicates = (
        distinct_hashes.join(roots.toDF("simhash", "root"), "simhash", "left")
        .filter("rows > 1 or root is not null")
        .select("simhash", "first", F.coalesce("root", "simhash").alias("root"))
    )
    duplicates = checkpointed(duplicates)
    group_ids = duplicates.groupBy("root").agg(F.min("first").alias("name"))
    group_by_hash = lookup_join(
        duplicates, group_ids, ["root"], spread_by="simhash"
    ).select("simhash", "name")
    return lookup_join(
        fingerprints, group_by_hash, ["simhash"], "left", spread_by="id"
    ).select(
        F.col("id").alias(id_col),
        "simhash",
        F.coalesce("name", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each near-duplicate group, ordering nulls first.

    Exactly one row per group is kept, even if rows are duplicated or different texts share an id.
    """
    keyed_docs = docs.select(
        document_key(docs, id_col, text_col), F.struct("*").alias("row")
    )
    groups = near_duplicate_groups(
        keyed_docs.select("key", F.col("row")[text_col].alias("text")),
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_col="key",
    )
    duplicate_keys = groups.filter("key != component_id").select("key").distinct()
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )
