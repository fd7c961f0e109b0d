"""Shared test data and helpers. All rows are synthetic, including the malformed values."""

import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import model
from topicferry.sources.tables import CATALOG_SCHEMA, MESSAGE_SCHEMA

# Falls in the spring-forward DST gap of the test session's time zone.
SAMPLE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

EDGE_CASE_VALUES = [
    b"plain",
    b"plain",
    None,
    b"",
    b" ",
    b"null",
    b"modified value:again",
    b'{"Name": "nested", "Job": "x"}',
    b'["quote\\"] and /slash\\',
    b"\x00\x01\b\f\n\r\t\x1f\x7f",
    "\ufeffe\u0301 é\u0085\u00a0 it’s — … € \u20ff\u2100 日本 😀".encode(),
    b"a\xffb",
    b"\xe2\x82",
    b"\xc0\x80",
    b'\xf0\x9f\x98"',
    b"x" * 63,
    b"x" * 64,
    "€".encode() * 3000,
]
EDGE_CASE_TEXTS = [model.decode(value) for value in EDGE_CASE_VALUES]

# Supported schemas keyed by schema ID. Each maps field names to Avro types.
SCHEMAS = {
    7: model.PLAIN_FIELDS,
    300: {"Job": "string", "Name": "string"},
    70_000: {"Name": ["string", "null"], "Job": ["null", "string"]},
    2
    ** 24: {
        "Nothing": "null",
        "Name": ["null", "string"],
        "Team": ["null"],
        "Job": ["string"],
    },
    2**31
    - 1: {
        "Grade": ["long", "null"],
        "Job": "string",
        "Team": ["null", "string"],
        "Name": ["null", "long", "string"],
        "Note": ["string", "null"],
    },
}
UNUSABLE_FIELDS = {**model.PLAIN_FIELDS, "Grade": "int"}


class Message(NamedTuple):
    topic: str = "stream-in"
    partition_no: int = 0
    msg_offset: int = 0
    msg_time: datetime = SAMPLE_TIMESTAMP
    msg_value: bytes | None = b"text"
    msg_key: bytes | None = None
    time_type: int = 0
    headers: list | None = None


def messages(values, start_offset=0, **common_fields):
    """Build one message per value, with consecutive offsets."""
    indexed = enumerate(values, start_offset)
    return [
        Message(msg_offset=offset, msg_value=value, **common_fields)
        for offset, value in indexed
    ]


def version(version_number, schema_id, fields=None, subject="stream-out-value"):
    """Build a schema catalog row. ``fields`` defaults to ``SCHEMAS[schema_id]``."""
    return (
        subject,
        version_number,
        schema_id,
        model.schema_text(fields or SCHEMAS[schema_id]),
    )


def table(spark, rows, schema=MESSAGE_SCHEMA):
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def catalog(spark, versions):
    return table(spark, versions, CATALOG_SCHEMA)


def write_parquet_atomically(directory, rows, schema=MESSAGE_SCHEMA):
    """Write rows to a hidden Parquet file, then atomically rename it to make it visible."""
    directory = Path(directory)
    filename = f"{uuid.uuid4().hex}.parquet"
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)


def collect_row_counts(df, *columns):
    """Collect the rows into a Counter of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def collect_by_offset(df, *columns):
    """Collect the columns in offset order, as tuples or, for a single column, as scalars."""
    rows = sorted(df.select("msg_offset", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def get_query_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression for each value, supplied as column ``x``."""
    df = table(spark, list(enumerate(values)), f"msg_offset bigint, x {data_type}")
    # Force a shuffle so the expression runs as generated code in tasks, as it does in the jobs.
    return collect_by_offset(
        df.repartition(2).selectExpr("msg_offset", f"{expression} AS y"), "y"
    )


def _to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)
