"""Helpers for paths on any Spark-configured file system and for shared scratch storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


class StoragePath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString().rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def hidden_sibling(self, suffix: str) -> StoragePath:
        """Return a unique sibling path that Spark ignores when reading the parent directory."""
        parent = self.uri.rpartition("/")[0]
        return StoragePath(
            self._spark, f"{parent}/.{self.name}.{suffix}-{_generate_unique_token()}"
        )

    def fresh_child(self, prefix: str) -> OwnedStoragePath:
        """Return a unique child path owned by the current run."""
        return OwnedStoragePath(
            self._spark, f"{self.uri}/{prefix}{_generate_unique_token()}"
        )

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or ``[]`` if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._files.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes = "") -> OwnedStoragePath:
        """Atomically create a new file with the given content."""
        write_path = self.hidden_sibling("draft") if content else self
        stream = self._files.create(write_path._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if content:
            write_path.move_to(self)
        return OwnedStoragePath(self._spark, self.uri)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class OwnedStoragePath(StoragePath):
    """A file or directory created by the current run. Only owned paths can be deleted."""

    def remove(self) -> None:
        """Recursively delete this path."""
        self._files.delete(self._path, True)


def _generate_unique_token() -> str:
    return uuid.uuid4().hex


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/ridemix/{name}-{_generate_unique_token()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` a DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridemix-"))
    return sc.getCheckpointDir()
