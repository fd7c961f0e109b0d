"""A persistent table that supports upserts and exposes the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from topicferry import paths
from topicferry.operators.latest import get_latest_per_key
from topicferry.sinks.tables import VersionedTable, empty_table, folder_number

_STEPS_PER_COMPACTION = 8


@dataclass
class KeyedTable:
    """A single-writer, merge-on-read table that keeps the latest row per ``key`` by ``order``.

    Each upsert writes only its own rows to ``location/step=N``, and reads deduplicate by key. To
    keep reads cheap, every 8th step also compacts the previous 7, every 64th the previous 63, and
    so on, so a row is rewritten a logarithmic number of times rather than once per batch. The
    result does not depend on arrival order or duplicates, so replays are idempotent.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str]
    order: Sequence[str]
    # Cached so that an active writer does not have to list all steps for every batch.
    _last_written: int = field(default=0, init=False, repr=False)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and replace existing rows that rank lower by ``order``."""
        step = (self._last_written or self._last_step()) + 1
        steps_to_compact = set(_get_active_steps(step - 1)) - set(
            _get_active_steps(step)
        )
        if steps_to_compact:
            df = df.unionByName(self._read_steps(sorted(steps_to_compact)))
        self._table_of(step).replace(get_latest_per_key(df, self.key, self.order))
        self._last_written = step

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``keys_df``."""
        steps = _get_active_steps(self._last_written or self._last_step())
        if not steps:
            return empty_table(self.spark, self.schema)
        df = self._read_steps(steps)
        if keys_df is not None:
            df = df.join(
                keys_df.select(*self.key).distinct(), list(self.key), "left_semi"
            )
        return df if len(steps) == 1 else get_latest_per_key(df, self.key, self.order)

    def superseded(self) -> list[str]:
        """List step directories replaced by compaction, safe to delete once their readers finish."""
        last_step = self._last_step()
        compacted = {step for step in self._steps() if step < last_step} - set(
            _get_active_steps(last_step)
        )
        return [self._table_of(step).location for step in sorted(compacted)]

    def _steps(self) -> list[int]:
        return list(map(folder_number, paths.find(self.spark, self.location, "step=*")))

    def _last_step(self) -> int:
        """Return the latest complete step. Only the last step directory can be incomplete."""
        last_step = max(self._steps(), default=0)
        return (
            last_step - 1
            if last_step and self._table_of(last_step).current() is None
            else last_step
        )

    def _table_of(self, step: int) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.location}/step={step}")

    def _read_steps(self, steps: Sequence[int]) -> DataFrame:
        step_dirs = [self._table_of(step).current() for step in steps]
        return self.spark.read.schema(self.schema).parquet(*step_dirs)


def _get_active_steps(last_step: int) -> list[int]:
    """Return the steps not yet compacted into a later one, e.g. 75 -> [75, 74, 73, 72, 64]."""
    steps, stride = [], 1
    while last_step > 0:
        while last_step % (stride * _STEPS_PER_COMPACTION) == 0:
            stride *= _STEPS_PER_COMPACTION
        steps.append(last_step)
        last_step -= stride
    return steps
