"""A partitioned Parquet table with atomic commits.

Spark's built-in overwrite replaces directories one at a time, so an interrupted job can leave a mix
of old and new data. Here each change is written to a new directory and then committed with a small
manifest file that lists the directories making up the table::

    <table>/data/write=<token>/<column>=<value>/*.parquet
    <table>/_side/write=<token>/<column>=_<name>/*.parquet
    <table>/_versions/0000000007.json

The manifest also stores the job's progress metadata, so data and progress are always consistent.
For the same reason, a job can store its own records, such as rejected lines, in *auxiliary
partitions*. These have names starting with an underscore, are read only when requested by name, and
are stored separately from the data. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from ridemix.sources.sinks import write_table
from ridemix.sources.storage import StoragePath, OwnedStoragePath

# Number of versions for which a long-running writer retains its obsolete files for slow readers.
RETAINED_VERSIONS = 20

# Number of writes a partition can accumulate before the next append compacts it.
MAX_PIECES = 100

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(value: Column) -> Column:
    """Return the partition name Spark uses for a date, integer or simple string value."""
    return coalesce(value.cast("string"), lit(_NULL_PARTITION))


def _is_auxiliary_partition(partition: str) -> bool:
    return partition.startswith("_") and partition != _NULL_PARTITION


class VersionedTable:
    """The table at ``path``, pinned to the version this instance opened or last committed.

    ``partition_by`` is required only when creating the table. Partitions are identified by the
    :func:`partition_name` of that column's values. Rows are shuffled into evenly sized files by
    default; disable ``rebalance`` when each task writes to only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._rebalance = rebalance
        self._data = StoragePath(spark, f"{path}/data")
        self._side = StoragePath(spark, f"{path}/_side")
        self._versions = StoragePath(spark, f"{path}/_versions")
        self._note: dict[str, Any] = {}
        self._last_use: dict[OwnedStoragePath, int] = {}
        self._state = {
            "version": 0,
            "partition_by": partition_by,
            "writes": {},
            "progress": {},
        }
        if manifest_names := self._versions.names("*.json"):
            self._state = json.loads((self._versions / manifest_names[-1]).read_text())

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self._state["version"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata committed by the writer."""
        return self._state["progress"]

    @property
    def partitions(self) -> set[str]:
        """The names of all non-empty partitions, excluding auxiliary partitions."""
        return {
            name for name in self._state["writes"] if not _is_auxiliary_partition(name)
        }

    @property
    def is_log(self) -> bool:
        """Whether this is a changelog, which needs the job's own reader to drop superseded rows."""
        return self.progress.get("is_log", False)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        names_df = rows.select(
            partition_name(col(self._state["partition_by"]))
        ).distinct()
        return {name for (name,) in names_df.collect()}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all data partitions by default."""
        writes = self._state["writes"]
        names = self.partitions if partitions is None else partitions
        return self._read_pieces(
            (write, name) for name in names for write in writes.get(name, ())
        )

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit, excluding auxiliary partitions."""
        write = self._state.get("last_write")
        writes = self._state["writes"]
        return self._read_pieces(
            (write, name) for name in self.partitions if write in writes[name]
        )

    def merged_with(
        self, totals: DataFrame, keys: Sequence[str], merge: Sequence[Column]
    ) -> DataFrame:
        """Combine new and stored totals per key in the affected partitions, using ``merge``.

        ``totals`` is evaluated twice, so it should be derived from written or checkpointed data.
        """
        if not self.exists:
            return totals
        existing_df = self.read(self.partitions_of(totals)).select(*totals.columns)
        return (
            totals.union(existing_df)
            .groupBy(*keys, self._state["partition_by"])
            .agg(*merge)
        )

    @contextmanager
    def noting(self, **progress: Any) -> Iterator[None]:
        """Attach progress metadata to the commit made inside the ``with`` block."""
        self._note = progress
        try:
            yield
        finally:
            self._note = {}

    def append(
        self, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Append rows, first compacting partitions that have reached :data:`MAX_PIECES` writes.

        For changelog tables, pass ``resolve`` to drop superseded rows during compaction.
        """
        to_compact = [
            name
            for name, dirs in self._state["writes"].items()
            if len(dirs) >= MAX_PIECES
        ]
        if to_compact:
            existing_df = self.read(to_compact)
            self._change(
                resolve(existing_df) if resolve else existing_df,
                True,
                cleared=to_compact,
                note={},
            )
        metadata = self._note | {"is_log": True} if resolve else self._note
        self._change(rows, overwrite=False, cleared=(), note=metadata)

    def overwrite_partitions(
        self, rows: DataFrame, also_clear: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, which may derive from the replaced data."""
        self._change(rows, overwrite=True, cleared=also_clear, note=self._note)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version, for storage cleanup."""
        used = self._used_writes()
        roots = (self._data, self._side)
        return [
            f"{root.uri}/{name}"
            for root in roots
            for name in root.names()
            if name not in used
        ]

    def _read_pieces(self, fragments: Iterable[tuple[str, str]]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table version in {self._versions.uri}")
        schema = StructType.fromJson(self._state["schema"])
        column = self._state["partition_by"]
        paths_by_root: dict[str, list[str]] = {}
        for write, name in sorted(fragments):
            root = (self._side if _is_auxiliary_partition(name) else self._data).uri
            paths_by_root.setdefault(root, []).append(f"{root}/{write}/{column}={name}")
        dfs = [
            self._spark.read.schema(schema).option("basePath", root).parquet(*paths)
            for root, paths in paths_by_root.items()
        ] or [self._spark.read.schema(schema).parquet()]
        return reduce(DataFrame.union, (df.select(*schema.names) for df in dfs))

    def _change(
        self,
        rows: DataFrame,
        overwrite: bool,
        cleared: Collection[str],
        note: dict[str, Any],
    ) -> None:
        column = self._state["partition_by"]
        version = self._state["version"] + 1
        write_dir = self._data.fresh_child("write=")
        if self._rebalance:
            write_table(rows, write_dir.uri, [column])
        else:
            rows.write.partitionBy(column).parquet(write_dir.uri)

        writes = {
            key: dirs
            for key, dirs in self._state["writes"].items()
            if key not in cleared
        }
        for name in write_dir.names(f"{column}=*"):
            partition = name.partition("=")[2]
            retained_writes = () if overwrite else writes.get(partition, ())
            writes[partition] = [*retained_writes, write_dir.name]
            if _is_auxiliary_partition(partition):
                (write_dir / name).move_to(self._side / write_dir.name / name)
        manifest = {
            "version": version,
            "partition_by": column,
            "schema": rows.schema.jsonValue(),
            "writes": writes,
            "last_write": write_dir.name,
            "progress": self.progress | note,
        }
        manifest_file = (self._versions / f"{version:010d}.json").create(
            json.dumps(manifest)
        )
        self._state = manifest
        self._last_use |= {write_dir: version, manifest_file: version}
        self._remove_own_outdated_files()

    def _used_writes(self) -> set[str]:
        return {write for writes in self._state["writes"].values() for write in writes}

    def _remove_own_outdated_files(self) -> None:
        used = self._used_writes()
        version = self._state["version"]
        for owned_path, last_used_version in list(self._last_use.items()):
            if owned_path.name in used:
                self._last_use[owned_path] = version
            elif version - last_used_version > RETAINED_VERSIONS:
                owned_path.remove()
                del self._last_use[owned_path]
