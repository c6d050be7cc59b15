"""Path utilities for Hadoop-compatible file systems and the shared working folder."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tallywing.parameters import ArgumentError

log = logging.getLogger(__name__)

_HIDDEN_PREFIXES = ("_", ".")


class HadoopPath:
    """A path resolved through the Hadoop FileSystem API, as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch all entries at once; one JVM call per entry would take minutes for a large folder.
        statuses = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java("scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def first_data_file(self) -> str | None:
        """Recursively search this glob's matches for the first non-hidden, non-empty file."""
        return _first_data_file(self._fs, self._fs.globStatus(self._path) or [])

    def byte_count(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small metadata file."""
        self.write_joined(text, [])

    def write_joined(self, prefix: str, files: Iterable[HadoopPath]) -> None:
        """Write ``prefix``, then concatenate ``files``, streaming them through a small buffer."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(prefix.encode()))
            for file in files:
                with closing(file._fs.open(file._path)) as source:
                    source.transferTo(stream)
        finally:
            stream.close()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


def _first_data_file(
    file_system: JavaObject, statuses: Iterable[JavaObject]
) -> str | None:
    for status in statuses:
        path = status.getPath()
        if path.getName().startswith(_HIDDEN_PREFIXES):
            continue
        if status.isDirectory():
            if data_file := _first_data_file(file_system, file_system.listStatus(path)):
                return data_file
        elif status.getLen():
            return path.toString()
    return None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class OwnedFolder(HadoopPath):
    """A new folder created by this object, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> OwnedFolder:
        """Create a temporary subfolder of the working folder, deleted on exit at the latest."""
        folder = cls(spark, f"{get_working_folder(spark)}/scratch-{uuid.uuid4().hex}")
        folder._fs.deleteOnExit(folder._path)
        return folder

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def get_working_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the session's ``spark.checkpoint.dir``.

    Only a local session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywing-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return ``output_folder`` if set, or a new persistent path under the working folder."""
    folder = output_folder or f"{get_working_folder(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("%s: writing to %s", label, folder)
    return str(folder)


def claim_state_folder(spark: SparkSession, folder: str, purpose: str) -> None:
    """Record a state folder's purpose, raising an error if it already has a different one."""
    purpose_file = HadoopPath(spark, f"{folder}/_purpose")
    existing_purpose = purpose_file.read_text() if purpose_file.exists() else ""
    if not existing_purpose:
        purpose_file.write_text(purpose)
    elif existing_purpose != purpose:
        raise ArgumentError(f"{folder} holds {existing_purpose}, not {purpose}")
