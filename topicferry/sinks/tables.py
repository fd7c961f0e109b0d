"""Table sinks that tolerate failures and retries.

Nothing is overwritten or deleted. Each write goes to a new directory, which becomes visible once
Spark writes its success marker. Readers therefore never see partial output, even on object stores,
and a mistyped path cannot destroy data.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicferry import paths

_SUCCESS_MARKER = "_SUCCESS"

# Dictionary encoding and min/max statistics add overhead with no benefit on high-cardinality columns.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.enable.dictionary#msg_offset": "false",
    "parquet.enable.dictionary#msg_time": "false",
    "parquet.enable.dictionary#msg_value": "false",
    "parquet.column.statistics.enabled#msg_value": "false",
}


@dataclass(frozen=True, order=True)
class Batch:
    """Identifies a micro-batch. A job's ``run_id`` is stable for the lifetime of its checkpoint."""

    run_id: str
    number: int


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write creates a full snapshot at ``location/revision=N``.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Replace the table's contents by writing ``df`` as a new revision."""
        revision = max(self._revisions(), default=0) + 1
        writer = df.write.format(file_format).options(**WRITE_OPTIONS)
        writer.save(self._folder(revision), partitionBy=list(partition_by) or None)

    def current(self) -> str | None:
        """Return the current revision's directory, or None if no write has completed."""
        revision = self._current_revision()
        return self._folder(revision) if revision else None

    def superseded(self) -> list[str]:
        """List older revision directories, safe to delete once their readers finish."""
        current = self._current_revision()
        return [
            self._folder(revision)
            for revision in self._revisions()
            if revision < current
        ]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current revision as Parquet, inferring the schema if none is given."""
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"No complete table in {self.location}.")
        return self.spark.read.load(path, format="parquet", schema=schema)

    def _current_revision(self) -> int:
        return max(self._revisions(f"revision=*/{_SUCCESS_MARKER}"), default=0)

    def _revisions(self, pattern: str = "revision=*") -> list[int]:
        return sorted(
            map(folder_number, paths.find(self.spark, self.location, pattern))
        )

    def _folder(self, revision: int) -> str:
        return f"{self.location}/revision={revision}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only sink that stores each micro-batch once, at ``location/run=ID/batch=N``.

    Multiple jobs can write to the same log concurrently.
    """

    spark: SparkSession
    location: str

    def append(
        self, df: DataFrame, batch: Batch, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append a batch unless an earlier attempt completed it. Return True if it was written."""
        table = self.table_of(batch)
        is_new = table.current() is None
        if is_new:
            table.replace(df, partition_by)
        return is_new

    def table_of(self, batch: Batch) -> VersionedTable:
        """Return the ``VersionedTable`` that stores a batch."""
        path = f"{self.location}/run={batch.run_id}/batch={batch.number}"
        return VersionedTable(self.spark, path)

    def begun(self, run_id: str = "*") -> list[Batch]:
        """List the batches that have a directory, including incomplete ones."""
        return list(
            map(
                _parse_batch_path,
                paths.find(self.spark, self.location, f"run={run_id}/batch=*"),
            )
        )

    def complete(self, batches: Mapping[str, range] | None = None) -> dict[Batch, str]:
        """Map each complete batch to its directory. If ``batches`` is given, open only those."""
        if batches is None:
            markers = paths.find(
                self.spark, self.location, f"run=*/batch=*/revision=*/{_SUCCESS_MARKER}"
            )
            batch_dirs = (
                marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers
            )
            return {
                _parse_batch_path(path): f"{self.location}/{path}"
                for path in batch_dirs
            }
        selected = (
            batch
            for run in batches
            for batch in self.begun(run)
            if batch.number in batches[run]
        )
        return {
            batch: path
            for batch in selected
            if (path := self.table_of(batch).current())
        }

    def read(self, schema: str) -> DataFrame:
        """Read all complete batches, including the ``run`` and ``batch`` partition columns."""
        schema = f"{schema}, run string, batch bigint"
        batch_dirs = self.complete().values()
        if not batch_dirs:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*batch_dirs).drop("revision")


def replace_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of a ``VersionedTable`` and read back the new revision.

    The ``partition_by`` columns must not be null. Spark writes nulls and empty strings to the same
    partition directory, so both are returned as empty strings.
    """
    table = VersionedTable(df.sparkSession, location)
    table.replace(df, partition_by)
    string_keys = [
        name for name, dtype in df.dtypes if dtype == "string" and name in partition_by
    ]
    restored_cols = {
        name: F.coalesce(name, F.lit("")).alias(name) for name in string_keys
    }
    return table.read(df.schema).select(
        *(restored_cols.get(name, name) for name in df.columns)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    row = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(0).select(row).select("row.*")


def folder_number(relative_path: str) -> int:
    """Parse N from a path that starts with a ``name=N`` directory."""
    return int(re.match(r"\w+=(\d+)", relative_path).group(1))


def _parse_batch_path(relative_path: str) -> Batch:
    run_dir, _, batch_path = relative_path.partition("/")
    return Batch(run_dir.removeprefix("run="), folder_number(batch_path))
