"""A Parquet table with exactly-once batch merges."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadloom.schemas import Schema, to_ddl
from loadloom.sources import storage
from loadloom.sources.tables import repartition_by_size, literal_table, write_table

_COMPACTED = "whole"


class _Part(NamedTuple):
    """A folder containing the merged rows of batches ``first`` through ``last``."""

    last: int
    first: int
    batch: str

    @classmethod
    def named(cls, name: str) -> _Part:
        last, first, batch_id = name.split("-", 2)
        return cls(int(last), int(first), batch_id)

    @property
    def name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.batch}"


class MergedTable:
    """A log-structured table that merges each batch with only the most recent parts.

    Late-arriving data touches every month, so overwriting the affected partitions would rewrite
    the whole table on each batch. Instead, an existing part is merged into the new one only if it
    spans no more batches than the new part has accumulated. After n batches, each row has been
    rewritten at most log2(n) times, and a read merges at most that many parts.

    Parts are immutable and become visible only once committed to ``_merged``, so readers and
    restarts never see a partial batch. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        combine: Callable[[DataFrame], DataFrame],
        spread_by: Sequence[str] = (),
    ):
        """``combine`` reduces rows to one per key and must be associative and commutative.

        If ``spread_by`` (a subset of the key) is set, large inputs are repartitioned by it first.
        """
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._combine = combine
        self._spread_by = spread_by
        # The writer lists the committed parts once, then tracks its own commits in memory.
        self._earlier: list[_Part] | None = None
        self._written: list[_Part] = []

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        parts = _get_active_parts(self._history())
        df = self._scan(parts)
        return df if len(parts) <= 1 else self._combined(self._spread(df, parts))

    def has_merged(self, batch_id: str) -> bool:
        """Return whether the batch is already committed. For use by the writer only."""
        return any(part.batch == batch_id for part in self._writers_history())

    def merged_batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [part.batch for part in self._history() if part.batch != _COMPACTED]

    def merge(
        self, batch_id: str, changes_df: DataFrame, estimated_rows: int = 0
    ) -> None:
        """Merge a batch of about ``estimated_rows`` changes, unless it is already committed."""
        if self.has_merged(batch_id):
            return
        history = self._writers_history()
        parts = _get_active_parts(history)
        to_merge = []
        first = len(history)
        while parts and parts[-1].last - parts[-1].first <= len(history) - first:
            to_merge.append(parts.pop())
            first = to_merge[-1].first
        df = (
            changes_df.unionByName(self._scan(to_merge).select(changes_df.columns))
            if to_merge
            else changes_df
        )
        self._write(
            _Part(len(history), first, batch_id),
            self._spread(df, to_merge, estimated_rows),
        )

    def compact(self) -> None:
        """Compact all parts into one, which can be read as a plain Parquet table.

        This rewrites every row, so it is a separate step that is best run off-peak.
        """
        history = self._writers_history()
        if len(parts := _get_active_parts(history)) > 1:
            self._write(
                _Part(len(history), 0, _COMPACTED),
                self._spread(self._scan(parts), parts),
            )

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded parts, for cleanup under the owner's retention policy."""
        history = self._history()
        superseded = {
            part.name for part in set(history) - set(_get_active_parts(history))
        }
        return [
            self._path(n)
            for n in storage.list_names(self.spark, self.folder)
            if n in superseded
        ]

    def drop_superseded(self) -> None:
        """Delete this writer's superseded parts. Call only when no reader is still using them.

        Parts from earlier runs are not deleted; use ``superseded_folders`` to list them.
        """
        for part in set(self._written) - set(
            _get_active_parts(self._writers_history())
        ):
            storage.delete_owned_folder(self.spark, self._path(part.name))

    def _spread(
        self, df: DataFrame, parts: Sequence[_Part], change_count: int = 0
    ) -> DataFrame:
        """Repartition for the combine step, based on the number of stored and incoming rows."""
        if not self._spread_by:
            return df
        stored_count = self._scan(parts).count() if parts else 0
        return repartition_by_size(df, stored_count + change_count, *self._spread_by)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self.schema)

    def _write(self, part: _Part, df: DataFrame) -> None:
        write_table(self._combined(df), self._path(part.name))
        storage.write_text_file(self.spark, self._path("_merged", part.name), "")
        self._written.append(part)

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return literal_table(self.spark, [], self.schema)
        folders = [self._path(part.name) for part in parts]
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*folders)

    def _writers_history(self) -> list[_Part]:
        if self._earlier is None:
            self._earlier = self._history()
        return self._earlier + self._written

    def _history(self) -> list[_Part]:
        return [
            _Part.named(name)
            for name in storage.list_names(self.spark, self._path("_merged"))
        ]

    def _path(self, *names: str) -> str:
        return posixpath.join(self.folder, *names)


def _get_active_parts(history: Sequence[_Part]) -> list[_Part]:
    """Return the parts that have not been superseded, oldest first."""
    parts: list[_Part] = []
    for part in history:
        parts = [*(older for older in parts if older.last < part.first), part]
    return parts
