"""Helpers for querying Parquet tables with DuckDB and comparing the results with Spark's."""

from collections import Counter
from pathlib import Path

import duckdb

from topicferry.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    """Assert that column names, types and rows match the query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert _rows(actual) == _rows(expected)


def _rows(table):
    return Counter(tuple(row.values()) for row in table.to_pylist())
