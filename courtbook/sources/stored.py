"""Versioned Parquet tables with atomic overwrites and upserts.

Each write goes to a new folder ``<table>/version=<n>`` and is committed by adding a marker file
next to its data files. A job that fails midway therefore leaves the table unchanged, and a job may
read a table while it writes the next version. Nothing is deleted here: obsolete versions are only
listed, so that they can be cleaned up externally.

Concurrent writes to the same table are not supported.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtbook.operators.joins import lookup
from courtbook.runtime import files
from courtbook.sources import external

_FULL = "full"
_CHANGE = "change"
_CATALOG_MARKER_PREFIX = "_catalog."
_LABEL_PATTERN = re.compile(r"[\w.-]*")
_MARKER_PATTERN = re.compile(
    rf"/version=(\d+)/_published\.({_FULL}|{_CHANGE})-({_LABEL_PATTERN.pattern})$"
)


class _Version(NamedTuple):
    number: int
    kind: str
    label: str


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table at ``path``: the latest full snapshot plus the deltas written since.

    A write may have a label, such as a build id or a micro-batch id. Repeating the latest write
    with the same label is a no-op, which makes retries idempotent.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    compact_after: int = 50

    def exists(self) -> bool:
        return bool(self._live_versions())

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._live_versions()), default=0)

    def read(self, exclude_label_prefix: str = "") -> DataFrame:
        """Read the table, ignoring writes whose labels start with ``exclude_label_prefix``, if set."""
        versions = self._live_versions(exclude_label_prefix)
        if not versions:
            raise FileNotFoundError(f"No published table at {self.path}")
        if not self.key or len(versions) == 1:
            return self._scan(versions).drop("version")
        base_df = self._scan(versions[:1])
        deltas_df = self._scan(versions[1:])
        latest_versions_df = deltas_df.groupBy(*self.key).agg(
            F.max("version").alias("version")
        )
        unchanged_df = lookup(base_df, latest_versions_df, self.key, "anti")
        changed_df = lookup(
            deltas_df, latest_versions_df, [*self.key, "version"], "semi"
        )
        return unchanged_df.unionByName(changed_df).drop("version")

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        if self.has_write(label):
            return self.read()
        return self.spark.read.schema(df.schema).parquet(
            self._publish(df, _FULL, label)
        )

    def merge(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, replacing all rows with a matching key, or append if the table has no key.

        Only ``df`` is written. Once ``compact_after`` deltas have accumulated, they are compacted
        into a new snapshot to keep reads cheap. A table in the catalog is compacted immediately.
        """
        if not self.has_write(label):
            self._publish(df, _CHANGE, label)
        if len(self._live_versions()) > (
            1 if self._catalog_names() else self.compact_after
        ):
            self.compact()

    def compact(self) -> None:
        """Compact all deltas into a new snapshot, which keeps the latest write's label."""
        self._publish(self.read(), _FULL, self._live_versions()[-1].label)

    def register(self, name: str, schema: StructType, description: str = "") -> None:
        """Register the table in the catalog as ``name``. Later writes update its location."""
        if len(self._live_versions()) > 1:
            self.compact()
        external.register_external_table(
            self.spark, name, self._folder(self.version()), schema, description
        )
        if name not in self._catalog_names():
            files.touch(self.spark, f"{self.path}/{_CATALOG_MARKER_PREFIX}{name}")

    def unused_folders(self) -> list[str]:
        """List superseded and abandoned version folders, excluding possibly in-progress writes."""
        live_versions = {version.number for version in self._live_versions()}
        unused_versions = sorted(set(self._started_versions()) - live_versions)
        return [
            self._folder(number)
            for number in unused_versions
            if number < max(live_versions, default=0)
        ]

    def has_write(self, label: str) -> bool:
        """Return whether the latest committed write has this (non-empty) label."""
        return bool(label) and [
            version.label for version in self._live_versions()[-1:]
        ] == [label]

    def _publish(self, df: DataFrame, kind: str, label: str) -> str:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        folder = self._folder(1 + max(self._started_versions(), default=0))
        df.write.parquet(folder, compression="zstd")
        # Update the catalog before committing: if the job fails in between, a retry redoes both.
        if kind == _FULL:
            for name in self._catalog_names():
                external.update_table_location(self.spark, name, folder, df.schema)
        files.touch(self.spark, f"{folder}/_published.{kind}-{label}")
        return folder

    def _catalog_names(self) -> list[str]:
        markers = files.glob_paths(self.spark, f"{self.path}/{_CATALOG_MARKER_PREFIX}*")
        return [
            marker.rpartition(f"/{_CATALOG_MARKER_PREFIX}")[-1] for marker in markers
        ]

    def _started_versions(self) -> list[int]:
        folders = files.glob_paths(self.spark, f"{self.path}/version=*")
        return [int(folder.rpartition("=")[-1]) for folder in folders]

    def _live_versions(self, exclude_label_prefix: str = "") -> list[_Version]:
        markers = files.glob_paths(self.spark, f"{self.path}/version=*/_published.*")
        parsed_markers = [
            match.groups() for match in map(_MARKER_PATTERN.search, markers) if match
        ]
        versions = sorted(
            _Version(int(number), kind, label) for number, kind, label in parsed_markers
        )
        if exclude_label_prefix:
            versions = [
                version
                for version in versions
                if not version.label.startswith(exclude_label_prefix)
            ]
        base_version = max(
            (version.number for version in versions if version.kind == _FULL), default=0
        )
        return [version for version in versions if version.number >= base_version]

    def _scan(self, versions: list[_Version]) -> DataFrame:
        folders = [self._folder(version.number) for version in versions]
        return self.spark.read.option("basePath", self.path).parquet(*folders)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"
