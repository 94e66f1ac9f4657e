"""Versioned Parquet tables that remain readable during overwrites and upserts.

Each write goes to a new numbered folder, which becomes visible only once its commit marker is written. A failed
write therefore leaves the previous version intact. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from cohortlens.storage import publishing
from cohortlens.storage.filesystem import Location

# Once MAX_CHANGE_SETS change sets accumulate, they are merged into one to keep reads cheap. The full table is
# rewritten only if their total size has also reached MAX_CHANGED_SHARE of the snapshot's size in bytes.
MAX_CHANGE_SETS = 16
MAX_CHANGED_SHARE = 0.25

_SNAPSHOT = "snapshot"
_FOLDED = "folded"
_CHANGES = "changes"
_VERSION_NAME = re.compile(rf"\d+-({_SNAPSHOT}|{_FOLDED}|{_CHANGES})")
_MARKER = "_COMMITTED"
_KEY_FILE = "_KEY"
_ORIGIN_FILE = "_ORIGIN"


class Versions:
    """Manages the version folders of a table, model or index. Versions are never deleted here; see ``superseded``."""

    def __init__(self, root: Location):
        self.root = root

    @contextmanager
    def publish(self, kind: str = _SNAPSHOT) -> Iterator[Location]:
        """Yield a new version folder to write to, and commit it if the block exits without an error."""
        latest_version = max(
            (int(name.partition("-")[0]) for name in self._names()), default=0
        )
        folder = self.root / f"{latest_version + 1:010d}-{kind}"
        yield folder
        (folder / _MARKER).write_text("")

    def live(self) -> list[Location]:
        """Return the latest committed snapshot, then its active change sets; empty if nothing is committed."""
        folders: list[Location] = []
        for name in reversed(self._names()):
            is_already_merged = (
                folders
                and folders[0].path.endswith(_FOLDED)
                and not name.endswith(_SNAPSHOT)
            )
            if not is_already_merged and (self.root / name / _MARKER).exists():
                folders.insert(0, self.root / name)
                if name.endswith(_SNAPSHOT):
                    break
        return folders

    def require_live(self) -> list[Location]:
        """Like ``live``, but raise ``FileNotFoundError`` if nothing is committed."""
        folders = self.live()
        if not folders:
            raise FileNotFoundError(f"Nothing has been stored at {self.root.path}.")
        return folders

    def superseded(self) -> list[Location]:
        """Return obsolete version folders, which a retention job can delete once existing readers have finished."""
        live_folders = self.require_live()
        folders = (self.root / name for name in self._names())
        return [
            folder
            for folder in folders
            if folder.path < live_folders[-1].path and folder not in live_folders
        ]

    def _names(self) -> list[str]:
        return [name for name in self.root.names() if _VERSION_NAME.fullmatch(name)]


class StoredTable:
    """A versioned Parquet table. Upserts require ``key``, the non-null primary key columns."""

    def __init__(self, location: Location, key: Sequence[str] = ()):
        self.key = list(key)
        self.versions = Versions(location)
        self._spark = location.spark
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.live())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally filtered to ``keys_df``. Later writes do not affect the result."""

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_df is None
                else rows.join(keys_df, keys_df.columns, "left_semi").select(
                    *rows.columns
                )
            )

        snapshot, *change_sets = self.versions.require_live()
        snapshot_df = filter_by_keys(self._scan([snapshot]))
        if not change_sets:
            return snapshot_df
        key = self._key_of(change_sets)
        changes_df = filter_by_keys(self._scan_changes(change_sets))
        latest_df = _get_latest_records(changes_df, key).select(*snapshot_df.columns)
        return latest_df.unionByName(
            snapshot_df.join(changes_df.select(*key), key, "left_anti")
        )

    def replace(self, rows: DataFrame, fingerprint: str | None = None) -> DataFrame:
        """Create or overwrite the table and read it back. ``fingerprint`` identifies the inputs used to build it."""
        with self.versions.publish() as folder:
            rows.write.parquet(folder.path)
            if fingerprint is not None:
                (folder / _ORIGIN_FILE).write_text(fingerprint)
        self._schema = rows.schema
        self.refresh_views()
        return self._scan([folder])

    def has_origin(self, fingerprint: str) -> bool:
        """Return whether the latest write was an overwrite with this input fingerprint."""
        origin_files = [folder / _ORIGIN_FILE for folder in self.versions.live()]
        return (
            bool(origin_files)
            and origin_files[-1].exists()
            and origin_files[-1].read_text() == fingerprint
        )

    def read_or_make(
        self, fingerprint: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table, first rebuilding it with ``build_fn`` unless its input fingerprint matches."""
        return (
            self.read()
            if self.has_origin(fingerprint)
            else self.replace(build_fn(), fingerprint)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. Only ``rows`` are written, unless compaction is triggered."""
        if not self.key:
            raise ValueError(
                f"Open {self.versions.root.path} with its key columns to upsert into it."
            )
        num_live_versions = len(self.versions.live())
        if not num_live_versions:
            self.replace(rows)
            return
        self._add_change_set(rows, _CHANGES)
        if num_live_versions >= MAX_CHANGE_SETS:
            snapshot, *change_sets = self.versions.live()
            if (
                sum(folder.size() for folder in change_sets)
                >= MAX_CHANGED_SHARE * snapshot.size()
            ):
                self.compact()
            else:
                self._add_change_set(
                    _get_latest_records(self._scan_changes(change_sets), self.key),
                    _FOLDED,
                )

    def refresh_views(self) -> None:
        """Point the table's view at the current version in every database where its folder is published."""
        for database in publishing.get_published_databases(self.versions.root):
            publishing.create_or_alter_view(
                self.versions.root, database, self._as_sql()
            )

    def compact(self) -> None:
        """Rewrite the table as a single snapshot: a plain Parquet folder that any engine can read."""
        self.replace(self.read())

    def _add_change_set(self, rows: DataFrame, kind: str) -> None:
        with self.versions.publish(kind) as folder:
            rows.write.parquet(folder.path)
            (folder / _KEY_FILE).write_text(json.dumps(self.key))
        self.refresh_views()

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _scan_changes(self, change_sets: Sequence[Location]) -> DataFrame:
        return self._scan(change_sets).withColumn("_file", col("_metadata.file_path"))

    def _key_of(self, change_sets: Sequence[Location]) -> list[str]:
        return self.key or json.loads((change_sets[0] / _KEY_FILE).read_text())

    def _as_sql(self) -> str:
        """Return the SQL equivalent of ``read``, for use as a view definition."""
        live_folders = self.versions.require_live()
        snapshot, *change_sets = (
            f"parquet.{publishing.quoted(folder.uri())}" for folder in live_folders
        )
        if not change_sets:
            return f"SELECT * FROM {snapshot}"
        columns = ", ".join(
            map(publishing.quoted, self._scan(live_folders[:1]).columns)
        )
        key = ", ".join(map(publishing.quoted, self._key_of(live_folders[1:])))
        changes_sql = " UNION ALL ".join(
            f"SELECT {columns}, {seq} _age FROM {table}"
            for seq, table in enumerate(change_sets)
        )
        return f"""WITH changes AS ({changes_sql})
            SELECT {columns} FROM {snapshot} LEFT ANTI JOIN changes USING ({key}) UNION ALL
            SELECT {columns} FROM (SELECT *, max(_age) OVER (PARTITION BY {key}) _last FROM changes)
            WHERE _age = _last"""


def _get_latest_records(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_num = row_number().over(Window.partitionBy(*key).orderBy(desc("_file")))
    return (
        changes_df.withColumn("_age", row_num)
        .filter(col("_age") == 1)
        .drop("_age", "_file")
    )
