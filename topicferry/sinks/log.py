"""Message log for a file-based topic: appended batches and the segments they are compacted into.

::

    run=ID/batch=N/revision=K    batch data, in the ``BatchLog`` layout
    _commits/ID-N.json           commit record marking the run's batches up to N as complete
    merged/revision=M            compacted segments; the latest ``_segments.json`` lists active ones

Streams poll the small commit records and never list the data files. Compacted rows retain their
``run`` and ``batch``, so reading a batch returns the same messages before and after compaction.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry import paths
from topicferry.sinks.tables import (
    Batch,
    BatchLog,
    VersionedTable,
    empty_table,
    folder_number,
)
from topicferry.sources.tables import MESSAGE_SCHEMA

COMMITS_DIR = "_commits"
COMMIT_SCHEMA = "log string, run string, batch bigint"

# Name of the multi-topic log, stored alongside the per-topic logs.
ALL_TOPICS = "all-topics"

_SEGMENT_MANIFEST = "_segments.json"
_ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


class _Segment(NamedTuple):
    """A compacted revision and the half-open batch range ``[start, end)`` it covers per run."""

    revision: int
    batches: dict[str, list[int]]


@dataclass(frozen=True)
class MessageLog:
    """A log that supports concurrent writers and readers alongside a single ``compact`` call.

    Each run must append its batches in ascending order, as streaming queries do.
    """

    spark: SparkSession
    location: str

    def append(self, messages: DataFrame, batch: Batch) -> None:
        """Write and commit a batch. This operation is idempotent."""
        self.store(messages, batch)
        self.announce(batch)

    def store(self, messages: DataFrame, batch: Batch) -> None:
        """Write a batch unless it already exists. Streams cannot see it until it is committed."""
        if not _is_compacted(batch, self._segments()):
            BatchLog(self.spark, self.location).append(messages, batch)

    def announce(self, batch: Batch) -> None:
        """Commit a stored batch, making it visible to streams."""
        log_name = self.location.rpartition("/")[2]
        record = {"log": log_name, "run": batch.run_id, "batch": batch.number}
        paths.create_json(self.spark, self._commit_file(batch), record)

    def announced(self) -> dict[str, int]:
        """Map each run ID to its last committed batch number plus one."""
        return {batch.run_id: batch.number + 1 for batch in sorted(self._commits())}

    def unannounced(self) -> list[Batch]:
        """List the batches that have been written but not committed."""
        stored = self._contents()[0]
        commit_ends = self.announced()
        return sorted(
            batch
            for batch in stored
            if batch.number >= commit_ends.get(batch.run_id, 0)
        )

    def next_batch(self, run_id: str) -> Batch:
        """Return the next batch of a run, for writers that have no checkpoint of their own."""
        batch_dirs, segments = self._contents()
        ends = [batch.number + 1 for batch in batch_dirs if batch.run_id == run_id]
        ends += [
            segment.batches[run_id][1]
            for segment in segments
            if run_id in segment.batches
        ]
        return Batch(run_id, max(ends, default=0))

    def read(
        self, schema: str = MESSAGE_SCHEMA, batches: Mapping[str, range] | None = None
    ) -> DataFrame:
        """Read messages with ``run`` and ``batch``, optionally filtered by per-run batch ranges."""
        df = self._read(schema, *self._contents(batches))
        if batches is None:
            return df
        predicates = (
            (F.col("run") == run)
            & F.col("batch").between(batch_ids.start, batch_ids.stop - 1)
            for run, batch_ids in batches.items()
        )
        return df.filter(
            reduce(lambda acc, predicate: acc | predicate, predicates, F.lit(False))
        )

    def read_batch(self, batch: Batch, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        """Read the messages in a single batch."""
        return self.read(schema, {batch.run_id: range(batch.number, batch.number + 1)})

    def compact(self, file_bytes: int = 256 * 2**20) -> None:
        """Compact committed batches into files of about ``file_bytes``, preserving their order.

        The last segment is also rewritten if it is under half the target file size, so the active
        file count scales with data size. Compaction takes effect once its manifest is written.
        """
        commit_ends = self.announced()
        stored, segments = self._contents()
        batch_dirs = {
            b: path
            for b, path in stored.items()
            if b.number < commit_ends.get(b.run_id, 0)
        }
        if not batch_dirs:
            return
        small_segments = [
            s for s in segments[-1:] if 2 * self._size([self._folder(s)]) < file_bytes
        ]
        num_files = (
            self._size([*batch_dirs.values(), *map(self._folder, small_segments)])
            // file_bytes
            + 1
        )

        sort_cols = ["run", "batch", "file_name", "row_index"]
        df = self._read(
            MESSAGE_SCHEMA, batch_dirs, small_segments, *_ROW_POSITION_COLUMNS
        )
        merged_table = VersionedTable(self.spark, f"{self.location}/merged")
        merged_table.replace(
            df.repartitionByRange(num_files, *sort_cols)
            .sortWithinPartitions(sort_cols)
            .drop(*sort_cols[2:])
        )

        ranges = dict(small_segments[0].batches) if small_segments else {}
        for batch in sorted(batch_dirs):
            ranges[batch.run_id] = [
                ranges.get(batch.run_id, [batch.number])[0],
                batch.number + 1,
            ]
        new_segment = _Segment(
            folder_number(merged_table.current().rpartition("/")[2]), ranges
        )
        manifest = [*segments[: len(segments) - len(small_segments)], new_segment]
        paths.create_json(
            self.spark, f"{self._folder(new_segment)}/{_SEGMENT_MANIFEST}", manifest
        )

    def superseded(self) -> list[str]:
        """List paths replaced by compaction, safe to delete once reads started before it finish.

        Stopped streams do not need them: on restart they read missed batches from the segments.
        """
        segments = self._segments()
        active_revisions = [segment.revision for segment in segments]
        last_batches = {
            Batch(run, end - 1) for s in segments for run, (_, end) in s.batches.items()
        }
        log = BatchLog(self.spark, self.location)
        revisions = map(
            folder_number, paths.find(self.spark, f"{self.location}/merged", "*=*")
        )
        return [
            *(
                log.table_of(batch).location
                for batch in log.begun()
                if _is_compacted(batch, segments)
            ),
            *(
                self._commit_file(b)
                for b in {*self._commits()} - last_batches
                if _is_compacted(b, segments)
            ),
            *(
                self._folder(_Segment(revision, {}))
                for revision in revisions
                if revision < max(active_revisions, default=0)
                and revision not in active_revisions
            ),
        ]

    def _contents(
        self, batches: Mapping[str, range] | None = None
    ) -> tuple[dict[Batch, str], list[_Segment]]:
        """Return the directory of each uncompacted batch and the segments that hold the rest."""
        # List batches first, so one that is concurrently compacted and deleted is found in a segment.
        stored, segments = (
            BatchLog(self.spark, self.location).complete(batches),
            self._segments(),
        )
        batch_dirs = {
            batch: path
            for batch, path in stored.items()
            if not _is_compacted(batch, segments)
        }
        if batches is not None:
            segments = [segment for segment in segments if _overlaps(segment, batches)]
        return batch_dirs, segments

    def _read(
        self,
        schema: str,
        batch_dirs: dict[Batch, str],
        segments: list[_Segment],
        *metadata_cols: str,
    ) -> DataFrame:
        schema = f"{schema}, run string, batch bigint"
        dfs = []
        if segments:
            dfs.append(
                self.spark.read.schema(schema).parquet(*map(self._folder, segments))
            )
        if batch_dirs:
            reader = self.spark.read.schema(schema).option("basePath", self.location)
            dfs.append(reader.parquet(*batch_dirs.values()))
        if not dfs:
            return empty_table(self.spark, schema)
        aligned_dfs = (df.select("*", *metadata_cols).drop("revision") for df in dfs)
        return reduce(DataFrame.unionByName, aligned_dfs)

    def _segments(self) -> list[_Segment]:
        merged_dir = f"{self.location}/merged"
        manifests = paths.find(
            self.spark, merged_dir, f"revision=*/{_SEGMENT_MANIFEST}"
        )
        if not manifests:
            return []
        entries = paths.read_json(
            self.spark, f"{merged_dir}/{max(manifests, key=folder_number)}"
        )
        return [_Segment(*entry) for entry in entries]

    def _commits(self) -> list[Batch]:
        filenames = paths.find(self.spark, f"{self.location}/{COMMITS_DIR}", "*.json")
        parts = (name.removesuffix(".json").rpartition("-") for name in filenames)
        return [Batch(run, int(batch_id)) for run, _, batch_id in parts]

    def _commit_file(self, batch: Batch) -> str:
        return f"{self.location}/{COMMITS_DIR}/{batch.run_id}-{batch.number}.json"

    def _folder(self, segment: _Segment) -> str:
        return f"{self.location}/merged/revision={segment.revision}"

    def _size(self, dirs: list[str]) -> int:
        return sum(paths.get_size_bytes(self.spark, path) for path in dirs)


def _overlaps(segment: _Segment, batches: Mapping[str, range]) -> bool:
    return any(
        max(start, batches[run].start) < min(end, batches[run].stop)
        for run, (start, end) in segment.batches.items()
        if run in batches
    )


def _is_compacted(batch: Batch, segments: list[_Segment]) -> bool:
    ends = (
        s.batches[batch.run_id][1]
        for s in reversed(segments)
        if batch.run_id in s.batches
    )
    return batch.number < next(ends, 0)
