"""Synthetic documents and shared helpers for the corpus tests."""

import random
import re

import duckdb

from tests.samples import get_query_plan, table
from topicferry.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

LONG_TEXT = " ".join(f"word{i % 9973}" for i in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Twice the same",
    "Twice the same",
    "é 日本 😀\x00",
    LONG_TEXT,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "amount before block bucket chunk component_id copy count described Described_ epoch "
    "fingerprint id key label length lot n_tokens name notices pii pool redacted root row score "
    "shard simhash size slot start tail_probability term terms toxicity vector weight"
).split()

WORDS = (
    "the of and a to in is was for with that this from have garden river market teacher morning "
    "village library journey weather kitchen picture station evening mountain letter bridge summer "
    "walks reads opens builds finds carries paints visits quiet bright little ancient friendly "
    "green heavy simple slowly often never together school coffee street good looks"
).split()


def documents(spark, texts, source="web"):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return table(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_documents(spark):
    """Create edge-case documents with a duplicate, an all-null row, a null ID and conflicting columns."""
    return with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def make_edge_case_rows():
    rows = [
        (doc_id, text, "web" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*rows, rows[4], (None, None, None), (None, "without an id", "web")]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_prose(rng: random.Random, num_sentences=6):
    return " ".join(
        " ".join(rng.choices(WORDS, k=rng.randint(5, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def collect_by_id(frame, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(frame.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def assert_only_adds_columns(result_df, *added_cols):
    """Assert that all edge-case rows are unchanged apart from ``added_cols``, and return them."""
    passthrough_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in added_cols
    ]
    assert set(result_df.columns) == {
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        *added_cols,
    }
    assert len(result_df.columns) == len(set(result_df.columns))
    rows = result_df.collect()
    assert [tuple(row[:3]) for row in rows] == make_edge_case_rows()
    assert {row[name] for row in rows for name in passthrough_cols} == {"extra"}
    return rows


def shuffles_of_whole_rows(frame):
    """Count the shuffles of full input rows in the query plan, with auto-broadcast disabled."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    frame.sparkSession.conf.set(conf_key, -1)
    try:
        plan = get_query_plan(frame.select("*"))
    finally:
        frame.sparkSession.conf.unset(conf_key)
    # Deduplication shuffles each row in the aggregation buffer of first(), alongside valueSet.
    return len(re.findall(r"Exchange\nInput .*\b(row|valueSet)#", plan))


def fetch_sql_rows(data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "labels"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(query).fetchall()
