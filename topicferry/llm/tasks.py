"""Helpers for applying Python functions to Arrow batches of text inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topicferry import paths
from topicferry.llm.frames import unique_column_name

_PACKAGE = "topicferry"
_SHIP_PACKAGE_LOCK = threading.Lock()
_ROWS_PER_CHUNK = 256
_BYTES_PER_CHUNK = 8 * 2**20


def with_text_fields(
    docs: DataFrame,
    fields_ddl: str,
    func: Callable[..., tuple],
    *text_cols: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add the ``fields_ddl`` columns by applying ``func`` to each row's texts, without a shuffle.

    Only the text columns, followed by the ``also`` columns, are serialized to Python. Null texts
    are passed as empty strings.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(fields_ddl))

    def apply_to_rows(*columns: pa.Array) -> Iterator[pa.Array]:
        for rows in iter_row_chunks(columns):
            yield pa.array([func(*row) for row in rows], arrow_type)

    inputs = [*map(whole_text, text_cols), *map(F.col, also)]
    return _with_fields(docs, fields_ddl, apply_to_rows, inputs)


def with_bulk_fields(
    docs: DataFrame,
    fields_ddl: str,
    func: Callable[..., Sequence],
    text_col: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Vectorized ``with_text_fields``: ``func`` maps an array of texts to one array per field."""
    arrow_type = to_arrow_type(StructType.fromDDL(fields_ddl))

    def apply_to_chunks(*columns: pa.Array) -> Iterator[pa.Array]:
        for chunk in _slice_by_byte_size(columns[0]):
            field_arrays = func(*(column[chunk] for column in columns))
            yield pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))

    return _with_fields(
        docs, fields_ddl, apply_to_chunks, [whole_text(text_col), *map(F.col, also)]
    )


def sum_by_term(
    df: DataFrame, count_terms: Callable[..., pa.Table], *count_cols: str
) -> DataFrame:
    """Apply ``count_terms`` to chunks of rows and sum the resulting counts by term.

    The first column of ``df`` must be text. ``count_terms`` takes one array per column and returns
    a table of ``term`` and the ``count_cols``.
    """
    ship_package(df.sparkSession)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                count_terms(*batch[chunk].columns)
                for chunk in _slice_by_byte_size(batch[0])
            ]
            yield from sum_by_key(pa.concat_tables(counts)).to_batches()

    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    partial_counts = df.mapInArrow(count_batches, schema)
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def sum_by_key(counts: pa.Table) -> pa.Table:
    """Group by the first column and sum the remaining columns."""
    key, *count_cols = counts.column_names
    sums = counts.group_by(key, use_threads=False).aggregate(
        [(name, "sum") for name in count_cols]
    )
    return pa.table(
        {key: sums[key]} | {name: sums[f"{name}_sum"] for name in count_cols}
    )


def whole_text(text_col: str) -> Column:
    """Return the text as valid UTF-8: null becomes empty and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def iter_row_chunks(columns: Sequence[pa.Array]) -> Iterator[list[tuple]]:
    """Yield a batch's rows in small chunks, since Python strings can use four times the memory."""
    for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
        yield list(
            zip(
                *(
                    column.slice(start, _ROWS_PER_CHUNK).to_pylist()
                    for column in columns
                )
            )
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of a task's record batches as a tuple."""
    for batch in batches:
        for rows in iter_row_chunks(batch.columns):
            yield from rows


def rechunk_arrays(
    arrays: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into non-empty chunks of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_rows += len(array)
        if buffered_rows >= target_rows:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield np.concatenate(buffer)


def ship_package(spark: SparkSession) -> None:
    """Send this library's source to the executors, so that it need not be installed there."""
    zip_name = f"{_PACKAGE}-source.zip"
    with _SHIP_PACKAGE_LOCK:
        if any(file.endswith(zip_name) for file in spark.sparkContext.listFiles):
            return
        file_system, path = paths.resolve_hadoop_path(
            spark, f"{paths.create_scratch_dir(spark, 'code')}/{zip_name}"
        )
        with closing(file_system.create(path)) as stream:
            stream.write(_zip_package_source())
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())


def _with_fields(
    docs: DataFrame, fields_ddl: str, func: Callable, inputs: list
) -> DataFrame:
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(fields_ddl)

    @F.arrow_udf(schema)
    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(*batch.flatten())

    input_struct = F.struct(
        *(column.alias(f"input{n}") for n, column in enumerate(inputs))
    )
    result_col = unique_column_name(docs, "described")
    # The explode blocks predicate pushdown, so a filter on the result does not re-evaluate the UDF.
    result_df = docs.withColumn(
        result_col, F.explode(F.array(compute_fields(input_struct)))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def _slice_by_byte_size(texts: pa.Array) -> list[slice]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        // _BYTES_PER_CHUNK
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _zip_package_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        entries = [(_PACKAGE, resources.files(_PACKAGE))]
        for name, entry in entries:
            if entry.is_dir():
                entries.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
