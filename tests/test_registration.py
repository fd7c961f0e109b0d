import random
from collections import Counter
from datetime import timedelta

from tests import model
from tests.samples import (
    SCHEMAS,
    SAMPLE_TIMESTAMP,
    catalog,
    collect_row_counts,
    table,
    version,
)
from topicferry.batch.registration import register_schemas
from topicferry.sinks.tables import VersionedTable
from topicferry.sources.schemas import CatalogTable
from topicferry.sources.tables import TABLE_SCHEMAS


def register(spark, base_dir, requests, initial_rows=None):
    return register_schemas(
        table(spark, requests, TABLE_SCHEMAS["schema_requests"]),
        f"{base_dir}/catalog",
        f"{base_dir}/refused",
        None if initial_rows is None else catalog(spark, initial_rows),
    )


def register_sequentially(initial_rows, requests):
    rows = [(*row, False) for row in initial_rows]
    for _, subject, schema_text, _ in sorted(
        requests, key=lambda request: (request[3], request[0])
    ):
        if (
            subject
            and schema_text
            and not any((row[0], row[3]) == (subject, schema_text) for row in rows)
        ):
            next_version = (
                max((row[1] for row in rows if row[0] == subject), default=0) + 1
            )
            next_id = max((row[2] for row in rows), default=0) + 1
            schema_id = min(
                (row[2] for row in rows if row[3] == schema_text), default=next_id
            )
            rows.append((subject, next_version, schema_id, schema_text, True))
    return Counter(rows)


def test_bulk_registration_matches_sequential_registration(
    spark, tmp_path, any_join, many_tasks
):
    rng = random.Random(4)
    subjects = ["hot"] * 8 + ["Hot", "old", "new", " ", "", None]
    schema_texts = [f"text {n}" for n in range(150)] + ["text  1", "", None]
    initial_rows = [
        ("old", 3, 90, "text 1"),
        ("old", 8, 20, "text 2"),
        ("hot", 5, 40, "text 1"),
    ]
    requests = [
        (
            n,
            rng.choice(subjects),
            rng.choice(schema_texts),
            SAMPLE_TIMESTAMP + timedelta(hours=n * 7 % 5),
        )
        for n in range(600)
    ]
    requests += requests[:50]

    merged_df = register(spark, tmp_path, requests, initial_rows)

    assert collect_row_counts(merged_df) == register_sequentially(
        initial_rows, requests
    )
    rejected_df = VersionedTable(spark, f"{tmp_path}/refused").read()
    incomplete_ids = {
        request[:1] for request in requests if not (request[1] and request[2])
    }
    assert collect_row_counts(rejected_df, "request_id") == Counter(incomplete_ids)


def test_registration_is_idempotent_and_incremental(spark, tmp_path):
    initial_requests = [(1, "s", model.schema_text(SCHEMAS[7]), SAMPLE_TIMESTAMP)]
    new_requests = [(2, "s", model.schema_text(SCHEMAS[300]), SAMPLE_TIMESTAMP)]
    catalog_table = VersionedTable(spark, f"{tmp_path}/catalog")

    initial_counts = collect_row_counts(register(spark, tmp_path, initial_requests))
    version_dir = catalog_table.current()
    assert initial_counts == Counter([(*version(1, 1, SCHEMAS[7], "s"), True)])
    assert (
        collect_row_counts(register(spark, tmp_path, initial_requests))
        == initial_counts
    )
    assert catalog_table.current() == version_dir

    register(spark, tmp_path, initial_requests + new_requests)
    latest = CatalogTable(catalog_table.location).latest(spark, "s")
    assert (latest.schema_id, latest.layout.name_first) == (2, False)
