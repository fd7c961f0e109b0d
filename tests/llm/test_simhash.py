import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    shuffles_of_whole_rows,
    fetch_sql_rows,
)
from tests.samples import collect_row_counts, table
from topicferry.llm import runs
from topicferry.llm.components import _merge_into_stars, connected_components
from topicferry.llm.hamming import VantageTree, find_close_pairs
from topicferry.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64(' '.join(s).encode(), seed=42).intdigest():064b}" for s in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def find_close_pairs_brute_force(points, max_distance):
    values = np.array(sorted(points), np.int64)
    bits = values.view(np.uint64)
    left_idx, right_idx = np.nonzero(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )
    return list(zip(values[left_idx].tolist(), values[right_idx].tolist()))


def reference_connected_components(nodes, edges):
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += neighbours[node]
    return component_ids


def generate_fingerprints(rng):
    """Generate random signed fingerprints with near-duplicates and a third in one dense cluster."""

    def flip_random_bits(point, num_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    points = [rng.getrandbits(64) for _ in range(1500)] + [0, 1, 2**63, 2**64 - 1]
    points += [flip_random_bits(point, rng.randint(1, 4)) for point in points[:500]]
    points += [flip_random_bits(points[0], rng.randint(1, 3)) for _ in range(1400)]
    return {point - 2**64 * (point >= 2**63) for point in points}


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a B", "a b c d", "É\xa0x\x1cy \x0bz\x0c w", "a a a a a b"],
    ids=len,
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("one two é"))).first()[0]
    assert simhash("One\tTWO\n é") == expected


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(8).integers(2**64, size=50_000, dtype=np.uint64)
    tree = VantageTree(points, leaf_size=64)
    comparisons = sum(
        len(tree.nodes[leaf]) * len(queries) for leaf, queries in tree.visits(points, 2)
    )
    assert comparisons < 0.04 * len(points) ** 2
    assert sum(len(queries) for _, queries in tree.visits(points, 0)) == len(points)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(2, 200), (3, 700), (2, 32_768), (0, 200)]
)
def test_overlapping_shards_emit_each_close_pair_once(
    spark, many_tasks, distance, shard_size
):
    points = generate_fingerprints(random.Random(distance))
    points_df = table(
        spark, [(point,) for point in points], "point bigint"
    ).repartition(3)
    pairs_df = find_close_pairs(points_df, distance, shard_size)
    assert collect_row_counts(pairs_df) == Counter(
        find_close_pairs_brute_force(points, distance)
    )


def test_connected_components_on_long_path_star_and_random_edges(spark, many_tasks):
    rng = random.Random(5)
    path = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (7, 7),
    ]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(350)
    ]

    components_df = connected_components(table(spark, edges * 2, "a bigint, b bigint"))

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_row_counts(components_df) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_merges_edges_of_same_node_across_chunk_boundary():
    batches = [pa.record_batch([[9], [root]], ["node", "root"]) for root in (1, 2)]
    stars = pa.Table.from_batches(_merge_into_stars(iter(batches), portion=1))
    assert {"node": 2, "root": 1} in stars.to_pylist()


def test_keeps_one_document_per_group_of_exact_and_near_duplicates(spark, any_join):
    rng = random.Random(2)
    original = generate_prose(rng, 600)
    others = [generate_prose(rng) for _ in range(20)]
    texts = [*others, f"{original} more", *[original] * 30, original.upper(), others[3]]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(21))
    assert shuffles_of_whole_rows(deduplicated_df) == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    group_by_text = {None: 0, "": 0, " \t\n": 0, "Twice the same": 4}
    assert collect_row_counts(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == Counter(
        (doc_id, group_by_text.get(text, doc_id))
        for doc_id, text, _ in make_edge_case_rows()
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (None,): 2,
        (3,): 1,
        (4,): 1,
        (6,): 1,
        (7,): 1,
    }
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_keeps_distinct_texts_with_same_id(spark):
    rows = [(1, "a text of its own", "x"), (1, "quite another one here", "x")]
    assert collect_row_counts(
        drop_near_duplicates(table(spark, rows * 2, DOCUMENTS_SCHEMA))
    ) == Counter(rows)


def test_simhash_groups_match_brute_force_on_corpus(spark, data_dir):
    texts = fetch_sql_rows(
        data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    groups = reference_connected_components(hashes, edges)
    assert sorted(runs.simhash_groups(spark, data_dir).collect()) == [
        (doc_id, f"{value:016x}", groups[doc_id]) for doc_id, value in hashes.items()
    ]
