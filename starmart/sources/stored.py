"""Versioned Parquet tables with atomic commits: write a new folder, then publish it.

Readers see only published folders, so a job that fails partway leaves the previous state
intact. This module never deletes versions. Each table supports one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import merge
from starmart.schemas import conform
from starmart.scratch import discarding_intermediates, materialize
from starmart.session import create_local_df
from starmart.sources import files

_MARKER_FOLDER = "_published"
_VERSION_PREFIX = "version-"
_CHANGES_SUFFIX = "-changes"
_MERGED_SINCE = "-since-"
_NOTES = "notes"

# An append table compacts its newest folders when the folder count exceeds this limit.
_MAX_FOLDERS = 8

# Computes a small sidecar table, such as running totals, from the rows written in a version.
Note = Callable[[DataFrame], DataFrame]

# A keyed table is compacted when its delta-to-base size ratio exceeds this threshold.
_MAX_CHANGE_RATIO = 0.2


@dataclass(frozen=True)
class Versions:
    """Numbered version folders under ``path``, each published by an empty marker file."""

    spark: SparkSession
    path: str

    def published(self) -> list[str]:
        """Return the published folders, oldest first."""
        names = self._versions_in(files.join_path(self.path, _MARKER_FOLDER))
        return [files.join_path(self.path, name) for name in names]

    def current(self) -> str:
        """Return the latest published folder."""
        published = self.published()
        if not published:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return published[-1]

    def next_folder(self, suffix: str = "", skip: int = 0) -> str:
        """Return the next version path, counting unpublished ones and skipping ``skip`` numbers."""
        versions = (int(name.split("-")[1]) for name in self._versions_in(self.path))
        next_version = max(versions, default=0) + skip + 1
        return files.join_path(
            self.path, f"{_VERSION_PREFIX}{next_version:010d}{suffix}"
        )

    def publish(self, folder: str) -> None:
        """Make a fully written folder visible to readers."""
        files.create_marker(
            self.spark, files.join_path(self.path, _MARKER_FOLDER, _folder_name(folder))
        )

    def last_note(self, ddl: str) -> DataFrame:
        """Read the latest update's sidecar table, which is empty before the first update."""
        return read_folders(
            self.spark, list(map(self._note_of, self._updates()[-1:])), ddl
        )

    def _store(
        self, rows: DataFrame, folder: str, ddl: str, note: Note | None = None
    ) -> None:
        """Write the rows and, if there are any, publish them atomically with their sidecar."""
        if write_folder(rows, folder, ddl):
            if note is not None:
                note(read_folders(self.spark, [folder], ddl)).write.parquet(
                    self._note_of(folder)
                )
            self.publish(folder)

    def _updates(self) -> list[str]:
        """Return the published folders that changed the data, excluding compactions."""
        return [
            folder
            for folder in self.published()
            if _MERGED_SINCE not in _folder_name(folder)
        ]

    def _note_of(self, folder: str) -> str:
        return files.join_path(self.path, _NOTES, _folder_name(folder))

    def _versions_in(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, folder)
            if name.startswith(_VERSION_PREFIX)
        ]


def _folder_name(folder: str) -> str:
    return folder.rpartition("/")[2]


def _oldest_version(folder: str) -> int:
    """Return the earliest version included in an append table folder."""
    return int(folder.rpartition("-")[2])


def read_folders(spark: SparkSession, folders: list[str], ddl: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(ddl).parquet(*folders)
        if folders
        else create_local_df(spark, [], ddl)
    )


def write_folder(rows: DataFrame, folder: str, ddl: str) -> int:
    """Write the declared columns, matched by name, to a new folder and return the row count."""
    observation = Observation()
    conform(rows, ddl).observe(observation, F.count("*").alias("rows")).write.parquet(
        folder
    )
    return observation.get["rows"]


@dataclass(frozen=True)
class SnapshotTable(Versions):
    """An initially empty table in which each version is a full snapshot."""

    ddl: str

    def read(self) -> DataFrame:
        return read_folders(self.spark, self.published()[-1:], self.ddl)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the rows, which may be derived from ``read()``."""
        folder = self.next_folder()
        write_folder(rows, folder, self.ddl)
        self.publish(folder)


@dataclass(frozen=True)
class AppendTable(Versions):
    """An initially empty, append-only table.

    When there are too many folders, the newest are compacted into one, sorted by ``order``. An
    older folder is included only if it is at most twice their combined size, so each row is
    rewritten a logarithmic number of times and a read opens at most eight folders.
    """

    ddl: str
    order: Sequence[str] = ()

    def folders(self) -> list[str]:
        """Return the folders not superseded by compaction, oldest first."""
        active_folders: list[str] = []
        for folder in self.published():
            while active_folders and _oldest_version(
                active_folders[-1]
            ) >= _oldest_version(folder):
                active_folders.pop()
            active_folders.append(folder)
        return active_folders

    def read(self) -> DataFrame:
        return read_folders(self.spark, self.folders(), self.ddl)

    def last_append(self) -> DataFrame:
        """Read the most recently appended rows. The result is empty only if the table is."""
        return read_folders(self.spark, self._updates()[-1:], self.ddl)

    def unseen(
        self, batch: DataFrame, key: str, origin: DataFrame | None = None
    ) -> DataFrame:
        """Return the batch rows whose key is not yet in the table. See ``merge.unseen``."""
        return (
            merge.unseen(batch, self.read(), key, origin) if self.published() else batch
        )

    def append(self, rows: DataFrame, note: Note | None = None) -> None:
        """Append the rows atomically, matching columns by name."""
        self._store(rows, self.next_folder(), self.ddl, note)
        if len(folders := self.folders()) > _MAX_FOLDERS:
            self._merge_newest(folders)

    def _merge_newest(self, folders: list[str]) -> None:
        sizes = [files.total_bytes(self.spark, folder) for folder in folders]
        start = _MAX_FOLDERS - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        rows = read_folders(self.spark, folders[start:], self.ddl)
        compacted_folder = self.next_folder(
            f"{_MERGED_SINCE}{_oldest_version(folders[start])}"
        )
        self._store(
            rows.orderBy(*self.order) if self.order else rows,
            compacted_folder,
            self.ddl,
        )


@dataclass(frozen=True)
class KeyedTable(Versions):
    """An initially empty, merge-on-read table with one row per ``key``, updated by upserts.

    Each version is either a full base snapshot or a cumulative delta since the last base, so a
    small batch does not rewrite a large table and a read opens at most two folders.
    """

    ddl: str
    key: Sequence[str]

    def read(self) -> DataFrame:
        return self._stacked(self._layers())

    @discarding_intermediates()
    def put(self, rows: DataFrame, note: Note | None = None) -> None:
        """Upsert the rows by key. They may be derived from ``read()``."""
        layers = self._layers()
        sizes = [files.total_bytes(self.spark, folder) for folder in layers]
        if layers and sum(sizes[1:]) <= _MAX_CHANGE_RATIO * sizes[0]:
            folder, layers_to_rewrite = self.next_folder(_CHANGES_SUFFIX), layers[1:]
        else:
            folder, layers_to_rewrite = self.next_folder(), layers
        if layers_to_rewrite:
            updates_df = materialize(conform(rows, self.ddl))
            rows = merge.upsert(self._stacked(layers_to_rewrite), updates_df, self.key)
        self._store(rows, folder, self.ddl, note)

    def _layers(self) -> list[str]:
        """Return the latest base snapshot folder, followed by its latest delta folder, if any."""
        published = self.published()
        snapshots = [
            folder for folder in published if not folder.endswith(_CHANGES_SUFFIX)
        ]
        return sorted({*snapshots[-1:], *published[-1:]})

    def _stacked(self, layers: list[str]) -> DataFrame:
        base_df = read_folders(self.spark, layers[:1], self.ddl)
        if deltas := layers[1:]:
            return merge.upsert(
                base_df, read_folders(self.spark, deltas, self.ddl), self.key
            )
        return base_df


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the rows, then read it back."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema.toNullable().toDDL())
    table.replace(rows)
    return table.read()


def publish_record(spark: SparkSession, record: Sequence, ddl: str, path: str) -> None:
    """Overwrite the table at ``path`` with a single row, such as a fitted model."""
    SnapshotTable(spark, path, ddl).replace(create_local_df(spark, [record], ddl))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written to ``path`` by ``publish_table`` or ``publish_record``."""
    return spark.read.parquet(Versions(spark, path).current())
