"""Incremental Parquet tables with versioned writes that never modify committed data files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators.partitioning import MAX_PUSHED_VALUES, broadcast_if_small
from codeassay.schemas import to_ddl
from codeassay.sources.storage import read_json, write_json, write_table
from codeassay.sources.tables import create_empty_df

# Compaction is skipped until a table has more than this many folders.
MAX_UNCOMPACTED_FOLDERS = 8

_PREFIX_BITS = 24


class TablePart(NamedTuple):
    """A data folder for writes starting at ``first_write``, with stored and replaced row counts."""

    folder: str
    first_write: int
    rows: int
    replaced: int = 0


class TableState(NamedTuple):
    """Snapshot of a table's parts at version ``number``, stored in state file ``slot`` (0 or 1)."""

    number: int = -1
    slot: int = 1
    parts: tuple[TablePart, ...] = ()


@dataclass(frozen=True)
class IncrementalTable:
    """A table that stores each write in its own folder and commits it by updating a state file.

    Commits alternate between two state files, so readers never see a partial write. Writes are
    idempotent per version, which makes the table an exactly-once sink for micro-batches. The newest
    folders are compacted once they outgrow an older one, so a read opens a few dozen at most, and a
    row is rewritten only when its folder doubles in size.

    Concurrent writers are not supported. Folders no longer listed by ``folders`` are retained for
    in-flight readers and must be cleaned up externally.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows as ``version``, which defaults to the next version."""
        self._write(rows, version, keep_earlier=True)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table as ``version``, which defaults to the next version."""
        self._write(rows, version, keep_earlier=False)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._rows(self._state().parts)

    def last_write(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written."""
        return self._state().number

    def folders(self) -> list[str]:
        """Return the data folders in the current snapshot."""
        return [f"{self.path}/{part.folder}" for part in self._state().parts]

    def _state(self) -> TableState:
        states = (
            read_json(self.spark, f"{self.path}/_state-{slot}.json") for slot in (0, 1)
        )
        version, slot, parts = max(filter(None, states), default=TableState())
        return TableState(version, slot, tuple(TablePart(*part) for part in parts))

    def _write(self, rows: DataFrame, version: int | None, keep_earlier: bool) -> None:
        state = self._state()
        rows = rows.select(*self.columns)
        version = state.number + 1 if version is None else version
        if version <= state.number:
            # A replayed micro-batch must still be evaluated so that the streaming state advances.
            rows.write.mode("overwrite").format("noop").save()
            return
        existing = state.parts if keep_earlier else ()
        new_part = self._add(
            rows, TablePart(f"write-{version:010d}", version, 0), existing
        )
        parts = [part for part in (*existing, new_part) if part.rows]
        if (start := _find_compaction_start([part.rows for part in parts])) is not None:
            merged = TablePart(f"merged-{version:010d}", parts[start].first_write, 0)
            parts[start:] = [self._merge(parts[start:], merged)]
        slot = 1 - state.slot
        write_json(
            self.spark,
            f"{self.path}/_state-{slot}.json",
            TableState(version, slot, tuple(parts)),
        )

    def _rows(self, parts: Sequence[TablePart]) -> DataFrame:
        return self._scan(parts, self.columns)

    def _add(
        self, rows: DataFrame, part: TablePart, existing: Sequence[TablePart]
    ) -> TablePart:
        return part._replace(rows=self._store(rows, part).count())

    def _merge(self, parts: Sequence[TablePart], merged: TablePart) -> TablePart:
        return merged._replace(rows=self._store(self._rows(parts), merged).count())

    def _store(self, rows: DataFrame, part: TablePart, subpath: str = "") -> DataFrame:
        return write_table(rows, f"{self.path}/{part.folder}{subpath}")

    def _scan(
        self, parts: Sequence[TablePart], columns: Mapping[str, str], subpath: str = ""
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, columns)
        folders = (f"{self.path}/{part.folder}{subpath}" for part in parts)
        return self.spark.read.schema(to_ddl(columns)).parquet(*folders)


@dataclass(frozen=True)
class KeyedTable(IncrementalTable):
    """An incremental table with one row per non-null ``key``, where ``append`` acts as an upsert.

    Each write records tombstones for the rows it replaces. Reads exclude those rows with an
    anti-join, broadcasting the tombstones while there are few. Rows are sorted by a prefix of the
    key hash, so lookups for small batches can skip data using Parquet statistics. Reads include
    that ``key_prefix`` and ``write_no``, the version that wrote the row.
    """

    key: Sequence[str]

    def lookup(self, batch: DataFrame) -> DataFrame:
        """Return current rows whose key is in ``batch``, which should be materialized or cached."""
        return self._lookup(batch, self._state().parts)

    def _lookup(self, batch: DataFrame, parts: Sequence[TablePart]) -> DataFrame:
        rows = self._written(parts)
        keys = batch.select(*self.key)
        if not parts:
            return rows
        num_keys = keys.count()
        if num_keys <= MAX_PUSHED_VALUES:
            prefixes = {prefix for (prefix,) in keys.select(self._prefix()).collect()}
            rows = rows.where(F.col("key_prefix").isin(prefixes))
        matched = rows.join(
            broadcast_if_small(keys, row_bound=num_keys), list(self.key), "left_semi"
        )
        return self._current(matched, parts)

    def _prefix(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*self.key), 64 - _PREFIX_BITS).cast(
            "int"
        )

    def _replaced(self, parts: Sequence[TablePart]) -> DataFrame:
        columns = {name: self.columns[name] for name in self.key} | {
            "write_no": "bigint"
        }
        return self._scan(
            [part for part in parts if part.replaced], columns, "/replaced"
        )

    def _written(self, parts: Sequence[TablePart]) -> DataFrame:
        columns = {**self.columns, "key_prefix": "int", "write_no": "bigint"}
        return self._scan(parts, columns, "/rows")

    def _rows(self, parts: Sequence[TablePart]) -> DataFrame:
        return self._current(self._written(parts), parts)

    def _current(self, rows: DataFrame, parts: Sequence[TablePart]) -> DataFrame:
        if not (num_tombstones := sum(part.replaced for part in parts)):
            return rows
        tombstones = broadcast_if_small(self._replaced(parts), row_bound=num_tombstones)
        return rows.join(tombstones, tombstones.columns, "left_anti").select(
            rows.columns
        )

    def _add(
        self, rows: DataFrame, part: TablePart, existing: Sequence[TablePart]
    ) -> TablePart:
        metadata_cols = {
            "key_prefix": self._prefix(),
            "write_no": F.lit(part.first_write).cast("bigint"),
        }
        sorted_rows = rows.withColumns(metadata_cols).sortWithinPartitions("key_prefix")
        stored = self._store(sorted_rows, part, "/rows")
        tombstones = self._lookup(stored, existing).select(*self.key, "write_no")
        num_tombstones = (
            self._store(tombstones, part, "/replaced").count() if existing else 0
        )
        return part._replace(rows=stored.count(), replaced=num_tombstones)

    def _merge(self, parts: Sequence[TablePart], merged: TablePart) -> TablePart:
        rows = self._store(self._rows(parts).orderBy("key_prefix"), merged, "/rows")
        retained_tombstones = self._replaced(parts).where(
            F.col("write_no") < merged.first_write
        )
        tombstones = self._store(retained_tombstones, merged, "/replaced")
        return merged._replace(rows=rows.count(), replaced=tombstones.count())


def _find_compaction_start(sizes: Sequence[int]) -> int | None:
    """Return the index of the first part that is no larger than all later parts combined.

    Return None if no part qualifies or there are at most ``MAX_UNCOMPACTED_FOLDERS`` parts.
    """
    if len(sizes) <= MAX_UNCOMPACTED_FOLDERS:
        return None
    return next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
    )
