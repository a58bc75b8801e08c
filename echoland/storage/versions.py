"""Versioned outputs that support overwrite, append and upsert using immutable files.

An output is a folder of numbered versions, each written once by a standard Spark write. A
version is committed once its ``_SUCCESS`` marker exists. As a result, readers never see partial
writes, interrupted writes do not affect the result, and a replayed micro-batch is identified by
its version number and skipped. Each output supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoland.functions.conditions import null_safe_join_condition
from echoland.storage.filesystem import (
    NewTextFile,
    escape_glob,
    exists,
    glob,
    join_path,
    qualify_path,
    read_text,
    delete_recursively,
)

VERSION_COLUMN = "table_version"
VERSIONS_PER_SNAPSHOT = 64

_SUCCESS_MARKER = "_SUCCESS"
_SCHEMA_FILE = "_schema.txt"
_AREA_FOLDER = "in_area"

RowFilter = Callable[[DataFrame], DataFrame]


class VersionedFolder:
    """A folder whose latest version replaces the earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def versions(self) -> dict[int, str]:
        """Return the path of each committed version, in ascending version order."""
        version_paths: dict[int, str] = {}
        for marker in glob(
            self.spark, join_path(escape_glob(self.path), "v[0-9]*-*", _SUCCESS_MARKER)
        ):
            folder = marker.rsplit("/", 1)[0]
            version_paths.setdefault(
                int(folder.rsplit("/v", 1)[1].split("-")[0]), folder
            )
        return version_paths

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def latest(self) -> str:
        versions = self._existing_versions()
        return versions[max(versions)]

    def publish(self, save: Callable[[str], None], version: int | None = None) -> str:
        """Write a version (the next by default) unless already committed, and return its path."""
        versions = self.versions()
        if version is None:
            version = max(versions, default=-1) + 1
        if version in versions:
            return versions[version]
        folder = join_path(self.path, f"v{version:08d}-{uuid.uuid4().hex[:8]}")
        save(folder)
        if not exists(self.spark, marker := join_path(folder, _SUCCESS_MARKER)):
            NewTextFile(self.spark, marker).close()
        return folder

    def _existing_versions(self) -> dict[int, str]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions


class AppendTable(VersionedFolder):
    """An append-only Parquet table, read as the union of all its versions."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        self.publish(df.write.parquet, version)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not already in the table."""
        self.append(
            _anti_join_on_keys(df, self.read(), keys) if self.versions() else df
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(
            *map(escape_glob, self._existing_versions().values())
        )


class KeyedTable(VersionedFolder):
    """A merge-on-read Parquet table that returns the latest row for each key.

    An upsert writes only the changed rows. Versions are periodically compacted into a snapshot,
    which serves as the base for later reads. If ``area`` names an integer column that is constant
    for each key, every version is partitioned by area. Reads of specific areas then prune the
    other partitions, and a snapshot contains only the areas changed since the previous snapshot.

    Folders superseded by two snapshots are deleted, but only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        area: str | None = None,
        versions_per_snapshot: int = VERSIONS_PER_SNAPSHOT,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._area = area
        self._versions_per_snapshot = versions_per_snapshot
        self._snapshots = VersionedFolder(spark, join_path(path, "snapshots"))
        self._schema_path = join_path(path, _SCHEMA_FILE)
        self._own_folders: set[str] = set()

    def has(self, version: int) -> bool:
        """Return whether a version was committed, even if it has since been compacted."""
        return version in self.versions() or version <= max(
            self._snapshots.versions(), default=-1
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Write rows with unique keys as a version (the next by default) and return its number."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            versioned_df = df.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint"))
            if not exists(self.spark, self._schema_path):
                with NewTextFile(self.spark, self._schema_path) as schema_file:
                    schema_file.write_line(
                        ", ".join(map(" ".join, versioned_df.dtypes))
                    )
            self.publish(lambda folder: self._write(versioned_df, folder), version)
        if version and version % self._versions_per_snapshot == 0:
            self.compact()
        return version

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the given version."""
        return self._read_parquet([self.versions()[version]]).drop(VERSION_COLUMN)

    def read(self) -> DataFrame:
        return self.read_with_version().drop(VERSION_COLUMN)

    def read_with_version(
        self,
        areas: Collection[int] | None = None,
        row_filter: RowFilter = lambda df: df,
    ) -> DataFrame:
        """Return the latest row and its version for each key, optionally limited to ``areas``.

        ``row_filter`` is applied before versions are merged, to avoid merging unneeded rows. For
        each key, it must either keep all rows or drop all rows.
        """
        versions = self._existing_versions()
        base_versions = self._snapshots.versions() or dict([min(versions.items())])
        base_df = row_filter(self._read_snapshots(list(base_versions.values()), areas))
        delta_folders = [
            folder
            for version, folder in versions.items()
            if version > max(base_versions)
        ]
        if not delta_folders:
            return base_df

        # The base holds most of the table, so filter it with an anti join to avoid sorting it by version.
        delta_df = row_filter(self._read_parquet(delta_folders, areas))
        unchanged_df = _anti_join_on_keys(base_df, delta_df, self._keys)
        if len(delta_folders) > 1:
            version_window = Window.partitionBy(*self._keys).orderBy(
                F.desc(VERSION_COLUMN)
            )
            delta_df = delta_df.withColumn("_age", F.row_number().over(version_window))
            delta_df = delta_df.filter(F.col("_age") == 1).drop("_age")
        return unchanged_df.unionByName(delta_df)

    def compact(self) -> None:
        """Compact the versions written since the last snapshot into a new snapshot."""
        versions = self._existing_versions()
        previous_snapshots = self._snapshots.versions()
        compacted_version = max(previous_snapshots, default=-1)
        delta_folders = [
            folder
            for version, folder in versions.items()
            if version > compacted_version
        ]
        if not delta_folders:
            return
        snapshot_df = self.read_with_version(
            set().union(*self._standing_areas(delta_folders).values())
        )
        self._snapshots.publish(
            lambda folder: self._write(snapshot_df, folder), max(versions)
        )

        # Data already superseded as of the previous snapshot is not needed by in-flight reads.
        for version, folder in versions.items():
            if version <= compacted_version and folder in self._own_folders:
                delete_recursively(self.spark, folder)
        retained_areas = self._standing_areas(list(previous_snapshots.values()))
        for folder in self._own_folders.intersection(previous_snapshots.values()):
            if folder not in retained_areas:
                delete_recursively(self.spark, folder)
                continue
            for area in self._standing_areas([folder])[folder] - retained_areas[folder]:
                delete_recursively(
                    self.spark, join_path(folder, f"{_AREA_FOLDER}={area}")
                )

    def _write(self, df: DataFrame, folder: str) -> None:
        if self._area:
            output_df = df.withColumn(_AREA_FOLDER, F.col(self._area))
            output_df.hint("rebalance", _AREA_FOLDER).write.partitionBy(
                _AREA_FOLDER
            ).parquet(folder)
        else:
            df.write.parquet(folder)
        self._own_folders.add(qualify_path(self.spark, folder))

    def _standing_areas(
        self, folders: Sequence[str], areas: Collection[int] | None = None
    ) -> dict[str, set[int]]:
        """Group the given areas (all by default) by the latest folder that contains them.

        An unpartitioned table is treated as a single area.
        """
        if not (self._area and folders):
            return {folder: {0} for folder in folders[-1:]}
        area_dfs = (
            self._scan(folder, areas).select(
                _AREA_FOLDER, F.lit(folder_index).alias("place")
            )
            for folder_index, folder in enumerate(folders)
        )
        latest_folder_df = (
            _union_by_name(area_dfs).groupBy(_AREA_FOLDER).agg(F.max("place"))
        )
        areas_by_folder: dict[str, set[int]] = {}
        for area, folder_index in latest_folder_df.collect():
            areas_by_folder.setdefault(folders[folder_index], set()).add(int(area))
        return areas_by_folder

    def _read_snapshots(
        self, folders: Sequence[str], areas: Collection[int] | None
    ) -> DataFrame:
        """Read each of the given areas (all if None) from the latest folder that contains it."""
        areas_by_folder = (
            self._standing_areas(folders, areas) if len(folders) > 1 else {}
        )
        if not areas_by_folder:
            return self._read_parquet(folders[-1:], areas)
        return _union_by_name(
            self._read_parquet([folder], area_ids)
            for folder, area_ids in areas_by_folder.items()
        )

    def _read_parquet(
        self, folders: Sequence[str], areas: Collection[int] | None = None
    ) -> DataFrame:
        if self._area:
            return _union_by_name(self._scan(folder, areas) for folder in folders).drop(
                _AREA_FOLDER
            )
        return self.spark.read.schema(self._schema).parquet(*map(escape_glob, folders))

    def _scan(self, folder: str, areas: Collection[int] | None) -> DataFrame:
        """Read one version, using Spark's partition discovery and pruning to select the areas."""
        reader = self.spark.read.schema(f"{self._schema}, {_AREA_FOLDER} bigint")
        df = reader.parquet(escape_glob(folder))
        if areas is None:
            return df
        # A SQL string predicate needs a single JVM call instead of one per area.
        return df.filter(
            f"{_AREA_FOLDER} IN ({','.join(map(str, areas))})" if areas else "false"
        )

    @cached_property
    def _schema(self) -> str:
        return read_text(self.spark, self._schema_path).strip()


def _union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _anti_join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    right_keys_df = right_df.select(
        *(F.col(key).alias(f"_taken_{key}") for key in keys)
    )
    join_condition = null_safe_join_condition(
        list(map(F.col, keys)), list(map(F.col, right_keys_df.columns))
    )
    return left_df.join(right_keys_df, join_condition, "left_anti")
