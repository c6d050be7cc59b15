"""Parquet tables committed together atomically, as numbered versions under one root folder.

Data files are immutable. Each version has a manifest listing the paths of every table, and becomes
visible only once its commit marker is written as the last step. If a job fails midway, the previous
version stays current and a rerun reuses the version number. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywing.sources.folders import OwnedFolder, HadoopPath
from tallywing.sources.tables import WriteResult, write_table

_VERSION_PREFIX = "version-"
_VERSION_PATTERN = re.compile(_VERSION_PREFIX + "[0-9]{10}")
_MANIFEST_FILE = "_contents.json"
_COMMIT_MARKER = "_COMMITTED"
# Number of recent versions retained for readers still using them. Version 0 is always retained.
_RETAINED_VERSIONS = 10


class VersionedFolder:
    """Versioned tables under one root folder. Methods default to the latest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._own_folders: dict[str, OwnedFolder] = {}
        self._recently_used: deque[set[str]] = deque(maxlen=_RETAINED_VERSIONS)

    def latest(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        names = HadoopPath(self.spark, self.root).names()
        candidates = (
            int(name[len(_VERSION_PREFIX) :])
            for name in reversed(names)
            if _VERSION_PATTERN.fullmatch(name)
        )
        return next(
            (
                version
                for version in candidates
                if self._path(version, _COMMIT_MARKER).exists()
            ),
            -1,
        )

    def contents(self, version: int | None = None) -> dict[str, list[str]]:
        """Return the manifest: each table's paths relative to the root. Empty before version 0."""
        version = self.latest() if version is None else version
        return (
            json.loads(self._path(version, _MANIFEST_FILE).read_text())
            if version >= 0
            else {}
        )

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a table. If ``schema`` is given, a table not yet written is read as empty."""
        return self.read_paths(self.contents(version).get(table, []), schema)

    def read_paths(
        self, paths: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        """Read Parquet from the given paths, which are relative to the root."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(f"{self.root}/{path}" for path in paths))

    def superseded(self, retained_versions: int = _RETAINED_VERSIONS) -> Iterator[str]:
        """Yield the distinct data folders not referenced by version 0 or a retained version.

        A job deletes only data that it wrote, so cleaning these up is left to the folder's owner.
        """
        latest_version = self.latest()
        oldest_retained = max(1, latest_version + 1 - max(1, retained_versions))
        next_version_paths = (
            _referenced_paths(self.contents(oldest_retained))
            if oldest_retained > 1
            else set()
        )
        for version in reversed(range(1, oldest_retained)):
            version_paths = _referenced_paths(self.contents(version))
            stale_paths = (
                path
                for path in version_paths - next_version_paths
                if not path.startswith(_folder_name(0))
            )
            yield from sorted(f"{self.root}/{path}" for path in stale_paths)
            next_version_paths = version_paths

    @contextmanager
    def revise(self) -> Iterator[PendingVersion]:
        """Open the next version for writing and commit it if the block exits without error.

        A long-running job deletes the table data it wrote once no retained version references it.
        """
        version = self.latest() + 1
        pending_version = PendingVersion(self, version)
        yield pending_version
        self._path(version, _MANIFEST_FILE).write_text(
            json.dumps(pending_version.contents)
        )
        self._path(version, _COMMIT_MARKER).write_text("")
        self._own_folders |= pending_version.own_folders if version else {}
        self._recently_used.append(
            {
                "/".join(p.split("/")[:2])
                for p in _referenced_paths(pending_version.contents)
            }
        )
        for path in self._own_folders.keys() - set().union(*self._recently_used):
            self._own_folders.pop(path).discard()

    def _path(self, version: int, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{_folder_name(version)}/{name}")


class PendingVersion:
    """An uncommitted version. Tables it does not write carry over from the previous version."""

    def __init__(self, folder: VersionedFolder, version: int):
        self._folder = folder
        self._name = _folder_name(version)
        self.number = version
        self.contents = folder.contents(version - 1)
        self.own_folders: dict[str, OwnedFolder] = {}

    def append(self, table: str, df: DataFrame) -> WriteResult:
        """Append rows to a table."""
        return self.replace(table, df, keep=self.contents.get(table, []))

    def append_split(self, df: DataFrame, target_table: Column) -> DataFrame:
        """Append each row to its ``target_table`` in one pass and return all written rows."""
        for path in self._write_parts(
            "split", df.withColumn("table", target_table), "table"
        ):
            self.contents.setdefault(path.rpartition("=")[2], []).append(path)
        return self._folder.read_paths([f"{self._name}/split"], df.schema)

    def replace(
        self, table: str, df: DataFrame, keep: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite a table with ``df``, retaining the existing paths listed in ``keep``."""
        self.contents[table] = [*keep, f"{self._name}/{table}"]
        return write_table(df, str(self._place_for(table)))

    def replace_parts(
        self, table: str, df: DataFrame, partition_by: str, keep: Sequence[str]
    ) -> None:
        """Like ``replace``, but partition by a column and record one path per partition."""
        self.contents[table] = [*keep, *self._write_parts(table, df, partition_by)]

    def _write_parts(self, name: str, df: DataFrame, partition_by: str) -> list[str]:
        output_path = self._place_for(name)
        df.write.option("partitionOverwriteMode", "static").parquet(
            str(output_path), "overwrite", partition_by
        )
        return [f"{self._name}/{name}/{partition}" for partition in output_path.names()]

    def _place_for(self, name: str) -> HadoopPath:
        relative_path = f"{self._name}/{name}"
        output_path = HadoopPath(
            self._folder.spark, f"{self._folder.root}/{relative_path}"
        )
        if not output_path.exists():
            self.own_folders[relative_path] = OwnedFolder(
                self._folder.spark, str(output_path)
            )
        return output_path


def _referenced_paths(manifest: dict[str, list[str]]) -> set[str]:
    return {path for paths in manifest.values() for path in paths}


def _folder_name(version: int) -> str:
    return f"{_VERSION_PREFIX}{version:010d}"
