"""A versioned table with upsert support, stored as plain Parquet folders."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from varietal.operators.joins import filter_by_keys
from varietal.operators.ranking import get_latest_per_key
from varietal.sources.folders import (
    list_committed_subfolders,
    is_committed,
    get_folder_size,
)

_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, updated by versioned upserts.

    An upsert writes only its own rows, to ``changes/<version>``, and becomes visible once that
    folder is committed. Upserts are therefore atomic and idempotent: an interrupted write leaves
    the table unchanged, and an already committed version is skipped. Every ``snapshot_every``
    upserts, the current rows are compacted into ``snapshots/<version>``, sorted by key, to keep
    reads fast. To bound write amplification, this happens only if the changes since the last
    snapshot are at least half its size. Committed data is never rewritten. The table assumes a
    single writer, with versions starting at 0.

    The current row for a key is the one with the highest ``newest_by`` values, and the last write
    wins ties. When ``newest_by`` is set, rows may arrive out of order or more than once.
    A table without key columns is append-only.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    snapshot_every: int = 16

    def has(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return is_committed(self.spark, self._path(_CHANGES, version))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows as the given version (default: the next one). Rows must be unique by key."""
        if version is None:
            version = self._last_version() + 1
        elif self.has(version):
            return
        self._write(df, _CHANGES, version)
        if (version + 1) % self.snapshot_every == 0 and self._is_worth_a_snapshot(
            version
        ):
            snapshot = self.read(as_of=version)
            if self.key:
                snapshot = snapshot.repartitionByRange(*self.key).sortWithinPartitions(
                    *self.key
                )
            self._write(snapshot, _SNAPSHOTS, version)

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of version ``as_of`` (inclusive).

        ``matching`` restricts the read to the given distinct values of the first key column.
        """
        folders = self._folders(self._last_version() if as_of is None else as_of)
        df = self._scan(folders)
        if matching is not None:
            df = filter_by_keys(df, matching)
        if self.key and len(folders) > 1:
            df = get_latest_per_key(df, self.key, [*self.newest_by, _VERSION_COLUMN])
        return df.drop(_VERSION_COLUMN)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the upsert with the given version."""
        return self._scan([self._path(_CHANGES, version)]).drop(_VERSION_COLUMN)

    def _folders(self, as_of: int) -> list[str]:
        """List the change folders from ``as_of`` back to the nearest snapshot, then that snapshot."""
        folders = []
        for version in range(as_of, -1, -1):
            if is_committed(
                self.spark, snapshot_path := self._path(_SNAPSHOTS, version)
            ):
                return [*folders, snapshot_path]
            if self.has(version):
                folders.append(self._path(_CHANGES, version))
        return folders

    def _is_worth_a_snapshot(self, version: int) -> bool:
        *change_sizes, base_size = (
            get_folder_size(self.spark, folder) for folder in self._folders(version)
        )
        return 2 * sum(change_sizes) >= base_size

    def _last_version(self) -> int:
        return max(
            map(
                int, list_committed_subfolders(self.spark, f"{self.folder}/{_CHANGES}")
            ),
            default=-1,
        )

    def _path(self, subfolder: str, version: int) -> str:
        return f"{self.folder}/{subfolder}/{version}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, {_VERSION_COLUMN} bigint"
        ).parquet(*folders)

    def _write(self, df: DataFrame, subfolder: str, version: int) -> None:
        versioned_df = df.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))
        versioned_df.write.parquet(self._path(subfolder, version), mode="overwrite")
