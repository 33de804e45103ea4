"""A partitioned Parquet table with atomic commits.

Overwriting partitions in place is not atomic: a failure partway through leaves a mix of old and new data.
Instead, Spark writes the changed partitions to a new folder, and a versioned manifest lists the folders
that make up the table. Data files are immutable, so a job can keep reading the snapshot it is replacing.
"""

import dataclasses
import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from candlewake.files import OwnedFolder, SharedPath
from candlewake.operators.joins import skew_join
from candlewake.session import create_empty_df

# Maps each job name to its last committed batch ID.
Progress = Mapping[str, int]

# Wildcard partition value for an unpartitioned folder; matches every partition.
ANY = "any"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after the snapshot that this write was based on."""


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """A committed table version, mapping each data folder to its partition.

    `progress` is committed atomically with the data, so a restarted job knows which batches it has applied.
    """

    version: int = 0
    folders: Mapping[str, str] = dataclasses.field(default_factory=dict)
    progress: Progress = dataclasses.field(default_factory=dict)

    def has_applied(self, progress: Progress) -> bool:
        return all(
            job in self.progress and batch <= self.progress[job]
            for job, batch in progress.items()
        )

    def folders_of(self, partitions: Collection[str] | None) -> set[str]:
        return {
            name
            for name, part in self.folders.items()
            if partitions is None or part == ANY or part in partitions
        }


class VersionedTable:
    """A table with optimistic concurrency control: a write fails if its base snapshot is no longer the latest.

    `partition` must evaluate to a non-null integer for every row. Columns are resolved by name on write:
    those not in `schema` are dropped, and missing ones are filled with null.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        if not location:
            raise ValueError("a store location is required")
        self.spark = spark
        self.key = list(key)
        self._root = SharedPath(spark, location)
        self._no_rows = create_empty_df(spark, schema)
        self._partition = partition

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or version 0 if nothing has been written."""
        # Versions are contiguous, so an exponential search finds the latest without a directory listing.
        version, step = 0, 1
        while step:
            if self._pointer(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            Snapshot(**json.loads(self._pointer(version).read_text()))
            if version
            else Snapshot()
        )

    def read(
        self,
        snapshot: Snapshot | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all or some partitions of a snapshot (the latest by default), isolated from later writes."""
        return self._scan((snapshot or self.snapshot()).folders_of(partitions))

    def read_added(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Read the rows appended between two snapshots."""
        return self._scan(after.folders.keys() - before.folders.keys())

    def partitions_of(self, df: DataFrame) -> set[str]:
        if self._partition is None:
            return {ANY}
        return set(
            df.agg(collect_set(self._partition).cast("array<string>")).first()[0]
        )

    def obsolete_folders(self) -> list[str]:
        """List folders left by old snapshots and failed writes. They are safe to delete once no job reads them."""
        snapshot = self.snapshot()
        data = self._root / "data"
        writes = (
            [name for name in data.list_names() if name < f"{snapshot.version + 1:08d}"]
            if data.exists()
            else []
        )
        folders = {
            f"data/{write}/{name}"
            for write in writes
            for name in (data / write).list_names("part=*")
        }
        return [
            f"{self._root}/{name}" for name in sorted(folders - set(snapshot.folders))
        ]

    def adopt(self, parquet_path: str) -> Snapshot:
        """Initialize a new table from existing Parquet data, which is read in place until the first rewrite."""
        return self._commit(
            Snapshot(), {str(SharedPath(self.spark, parquet_path)): ANY}, None
        )

    def append(
        self, base: Snapshot, df: DataFrame, progress: Progress | None = None
    ) -> Snapshot:
        """Append `df` without modifying existing rows."""
        return self._commit(base, {**base.folders, **self._write(base, df)}, progress)

    def overwrite(
        self,
        base: Snapshot,
        df: DataFrame,
        progress: Progress | None = None,
        partitions: Collection[str] | None = None,
        arranged: bool = False,
    ) -> Snapshot:
        """Overwrite the rows of `read(base, partitions)`, by default the whole table, with `df`.

        Set `arranged` to skip the shuffle if `df` is already clustered, with few table partitions per task.
        """
        replaced = base.folders_of(partitions)
        unchanged = {
            name: part for name, part in base.folders.items() if name not in replaced
        }
        return self._commit(base, unchanged | self._write(base, df, arranged), progress)

    def replace(
        self,
        base: Snapshot,
        df: DataFrame,
        keys: DataFrame | None = None,
        progress: Progress | None = None,
        partitions: Collection[str] | None = None,
    ) -> Snapshot:
        """Delete the rows matching `keys` and insert `df`, rewriting only the affected partitions.

        `keys` defaults to the keys in `df`; include extra keys to delete their rows. Pass `partitions` if known.
        """
        keys = (df if keys is None else keys).select(*self.key).distinct()
        if partitions is None:
            matched_df = skew_join(self.read(base), keys, self.key, "left_semi")
            partitions = self.partitions_of(
                matched_df.unionByName(df.to(self._no_rows.schema))
            )
        unmatched_df = skew_join(
            self.read(base, partitions), keys, self.key, "left_anti"
        )
        return self.overwrite(
            base,
            unmatched_df.unionByName(df.to(self._no_rows.schema)),
            progress,
            partitions,
        )

    def _commit(
        self, base: Snapshot, folders: Mapping[str, str], progress: Progress | None
    ) -> Snapshot:
        """Commit the next version with a folder rename, which succeeds for only one concurrent writer."""
        snapshot = Snapshot(
            base.version + 1, folders, {**base.progress, **(progress or {})}
        )
        manifest_json = json.dumps(dataclasses.asdict(snapshot))
        staging_dir = OwnedFolder(self.spark, f"{self._root}/versions", "_draft")
        (staging_dir / "manifest.json").write_text(manifest_json)
        staging_dir.rename(self._root / f"versions/{snapshot.version:08d}")
        if self._pointer(snapshot.version).read_text() != manifest_json:
            raise ConcurrentWriteError(
                f"version {snapshot.version} of {self._root} was written by another job"
            )
        return snapshot

    def _write(
        self, base: Snapshot, df: DataFrame, arranged: bool = False
    ) -> dict[str, str]:
        write_dir = f"data/{base.version + 1:08d}-{uuid.uuid4().hex}"
        df = df.to(self._no_rows.schema)
        if self._partition is None:
            df.write.parquet(f"{self._root}/{write_dir}/part={ANY}")
        else:
            # Rebalance to split large partitions across tasks. Sort so that key filters can skip row groups.
            df = df.withColumn("part", self._partition)
            df = df if arranged else df.hint("rebalance", "part")
            writer = df.sortWithinPartitions("part", *self.key).write.option(
                "compression", "zstd"
            )
            writer.partitionBy("part").parquet(f"{self._root}/{write_dir}")
        partition_dirs = (self._root / write_dir).list_names("part=*")
        return {
            f"{write_dir}/{folder}": folder.removeprefix("part=")
            for folder in partition_dirs
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders. Managed folders are stored relative to the root so the table can be moved."""
        root = str(self._root)
        paths = [
            f"{root}/{name}" if name.startswith("data/") else name
            for name in sorted(folders)
        ]
        return (
            self.spark.read.schema(self._no_rows.schema).parquet(*paths)
            if paths
            else self._no_rows
        )

    def _pointer(self, version: int) -> SharedPath:
        return self._root / f"versions/{version:08d}/manifest.json"
